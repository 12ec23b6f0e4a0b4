"""Streaming jobs that enforce the daily ad click cap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide.functions.times import HOUR
from clicktide.operators.windows import Windows
from clicktide.plans.ads import (
    CAP_KEYS,
    DAILY_CAP,
    SLIDE_S,
    filter_valid_clicks,
    build_cap_warnings,
)
from clicktide.sources.tables import AD_CLICKS, Table
from clicktide.streaming.event_time import count_per_window
from clicktide.streaming.job import (
    DEFAULT_DELAY_S,
    BatchHandler,
    StreamJob,
    with_cached_batch,
)
from clicktide.streaming.keyed_state import emit_first_n_per_day
from clicktide.streaming.replay import replay

PROVINCE_COUNTS = Table(
    "province_clicks", "window_end bigint, province string, cnt bigint"
)
BLACKLIST = Table(
    "blacklist",
    "user_id bigint, ad_id bigint, utc_day date, warned_s bigint, reset_s bigint, msg string",
)


def ad_blacklist(
    job: StreamJob, source: str, *, cap: int = DAILY_CAP, delay_s: int = DEFAULT_DELAY_S
) -> None:
    """Warn once when a user clicks the same ad more than 100 times in a UTC day."""

    def publish_warnings(ranked_clicks: DataFrame, batch_id: int) -> None:
        job.publish(BLACKLIST, build_cap_warnings(ranked_clicks, cap), batch_id)

    _number_daily_clicks(job, source, cap, delay_s, publish_warnings)


def ad_clicks_by_province(
    job: StreamJob,
    source: str,
    *,
    cap: int = DAILY_CAP,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Cap clicks, warn once per offender, and count the past hour's billable clicks per province."""

    @with_cached_batch
    def apply_click_cap(ranked_clicks: DataFrame, batch_id: int) -> None:
        job.publish(BLACKLIST, build_cap_warnings(ranked_clicks, cap), batch_id)
        billable_clicks = ranked_clicks.where(col("nth") <= cap).select(
            "province", "epoch_s"
        )
        job.send("kept_clicks", billable_clicks, batch_id)

    _number_daily_clicks(job, source, cap, delay_s, apply_click_cap)
    # The upstream query emits clicks in event-time order, so no further watermark delay is needed.
    billable_stream = job.with_watermark(
        job.receive("kept_clicks", "province string, epoch_s bigint"), 0
    )
    job.append(
        PROVINCE_COUNTS,
        count_per_window(billable_stream, Windows(window_s, slide_s), ["province"]),
    )


def _number_daily_clicks(
    job: StreamJob, source: str, cap: int, delay_s: int, batch_handler: BatchHandler
) -> None:
    """Emit the first ``cap + 1`` clicks per user, ad and day, once no earlier click can arrive."""
    clicks = filter_valid_clicks(job.read(source, AD_CLICKS)).drop("city")
    emit_first_n_per_day(job, clicks, CAP_KEYS, cap + 1, delay_s, batch_handler)


def replay_ad_blacklist(spark: SparkSession, tables: str) -> DataFrame:
    """Replay historical clicks through ``ad_blacklist`` and return the warnings."""
    return replay(spark, tables, ad_blacklist, AD_CLICKS).result(BLACKLIST)


def replay_ad_clicks_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Replay historical clicks through ``ad_clicks_by_province`` and return the counts."""
    return replay(spark, tables, ad_clicks_by_province, AD_CLICKS).result(
        PROVINCE_COUNTS
    )
