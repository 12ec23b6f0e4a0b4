"""Streaming jobs for app marketing events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide.functions.times import HOUR
from clicktide.operators.windows import Windows
from clicktide.plans.marketing import (
    GAP_STATS,
    SLIDE_S,
    filter_promotion_events,
    total_labels,
    with_epoch_seconds,
)
from clicktide.sources.tables import MARKETING_EVENTS, Table
from clicktide.streaming.event_time import DUE_COLUMN, count_per_window
from clicktide.streaming.job import DEFAULT_DELAY_S, StreamJob
from clicktide.streaming.ordered import for_each_window
from clicktide.streaming.replay import replay

COUNTS = Table(
    "marketing_counts",
    "window_start bigint, window_end bigint, channel string, behavior string, cnt bigint",
)
DISTINCT_EVENTS = Table(
    "distinct_marketing_events",
    "user_id string, behavior string, channel string, epoch_ms bigint",
)
PAUSE_REPORT = Table(
    "marketing_pauses",
    f"window_end bigint, channel string, behavior string, {GAP_STATS.schema}",
)


def marketing_total(
    job: StreamJob,
    source: str,
    *,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Publish the total marketing event count per sliding window, excluding uninstalls."""
    counts = _count_marketing_events(
        job, source, Windows(window_s, slide_s), [], delay_s
    )
    job.append(COUNTS, counts.select("*", *total_labels()))


def marketing_by_channel(
    job: StreamJob,
    source: str,
    *,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Publish marketing event counts per sliding window, channel and behaviour."""
    keys = ["channel", "behavior"]
    job.append(
        COUNTS,
        _count_marketing_events(job, source, Windows(window_s, slide_s), keys, delay_s),
    )


def marketing_dedup(
    job: StreamJob, source: str, *, delay_s: int = DEFAULT_DELAY_S
) -> None:
    """Deduplicate redelivered or resent marketing events and append them to a table."""
    events = job.watermarked(
        with_epoch_seconds(job.read(source, MARKETING_EVENTS)), delay_s
    )
    # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
    job.append(
        DISTINCT_EVENTS, events.groupBy(DUE_COLUMN, *DISTINCT_EVENTS.columns).count()
    )


def marketing_pauses(
    job: StreamJob,
    source: str,
    *,
    window_s: int = HOUR,
    slide_s: int = HOUR,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Publish the median and max gap between events per closed window, channel and behaviour."""
    events = filter_promotion_events(job.read(source, MARKETING_EVENTS))
    keys = ["channel", "behavior"]
    publish = partial(job.publish, PAUSE_REPORT)
    for_each_window(
        job, events, Windows(window_s, slide_s), keys, GAP_STATS, delay_s, publish
    )


def _count_marketing_events(
    job: StreamJob, source: str, windows: Windows, keys: list[str], delay_s: int
) -> DataFrame:
    events = job.watermarked(
        filter_promotion_events(job.read(source, MARKETING_EVENTS)), delay_s
    )
    counts = count_per_window(events, windows, keys)
    return counts.withColumn("window_start", col("window_end") - windows.size_s)


def replay_marketing_total(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``marketing_total`` and return the totals."""
    return replay(
        spark, tables, marketing_total, MARKETING_EVENTS, order="epoch_ms"
    ).result(COUNTS)


def replay_marketing_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``marketing_by_channel`` and return the counts."""
    job = replay(
        spark, tables, marketing_by_channel, MARKETING_EVENTS, order="epoch_ms"
    )
    return job.result(COUNTS)


def replay_marketing_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``marketing_dedup`` and return the deduplicated events."""
    job = replay(spark, tables, marketing_dedup, MARKETING_EVENTS, order="epoch_ms")
    return job.result(DISTINCT_EVENTS)


def replay_marketing_pauses(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``marketing_pauses`` and return the gap statistics."""
    job = replay(spark, tables, marketing_pauses, MARKETING_EVENTS, order="epoch_ms")
    return job.result(PAUSE_REPORT)
