"""Streaming jobs that rank the most requested URLs and revise the rankings for late log lines.

Lateness is determined per row from arrival order, so micro-batch boundaries do not affect the
result. The state holds one count per URL and slide for the windows that are still open. One count
per URL and window would take 120 times as many rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from clicktide.functions.times import HOUR
from clicktide.operators.lateness import LatenessPolicy
from clicktide.operators.ranking import format_leaderboard, collect_ranking, rank_spans
from clicktide.operators.windows import Windows, clip_spans
from clicktide.plans import urls
from clicktide.sources.access_log import extract_requests
from clicktide.sources.tables import ACCESS_LOG, Table
from clicktide.streaming.job import StreamJob
from clicktide.streaming.ordered import MicroBatch, process_in_arrival_order, with_marks
from clicktide.streaming.replay import replay

LEADERBOARDS = Table(
    "url_leaderboards",
    "window_end bigint, ranking array<struct<rnk:bigint,url:string,cnt:bigint>>, board string",
)
VERSIONS = Table(
    "url_leaderboard_versions",
    "window_end bigint, version int, as_of_s bigint, board string",
)
LATE_REQUESTS = Table(
    "late_requests", "seq bigint, url string, epoch_s bigint, behind_s bigint"
)

SPANS_SCHEMA = "url string, first_end bigint, last_end bigint, cnt bigint"
LEADERBOARD_PARTITION_S = 6 * HOUR


def hot_urls(
    job: StreamJob,
    source: str,
    *,
    window_s: int = urls.WINDOW_S,
    slide_s: int = urls.SLIDE_S,
    top: int = 5,
    delay_s: int = urls.DELAY_S,
    lateness_s: int = urls.LATENESS_S,
    zone: str = "UTC",
) -> None:
    """Upsert each window's top URLs and leaderboard text, updating them as late lines arrive.

    Requests that exceed the allowed lateness of all their windows go to ``late_requests``.
    """
    policy = LatenessPolicy(Windows(window_s, slide_s), delay_s, lateness_s)

    @with_marks
    def process_batch(batch: MicroBatch) -> DataFrame:
        job.publish(
            LATE_REQUESTS,
            urls.get_dropped_late_requests(batch.rows, policy),
            batch.batch_id,
        )
        spans = batch.carried.unionByName(urls.count_by_window_span(batch.rows, policy))
        ranked = rank_spans(
            _clip_to_revisable_windows(spans, batch, policy), policy.windows, "url", top
        )
        leaderboards = collect_ranking(ranked, "url").withColumn(
            "board", format_leaderboard(urls.URL_LEADERBOARD_STYLE, "url")
        )
        job.upsert_windows(
            LEADERBOARDS, leaderboards, batch.batch_id, LEADERBOARD_PARTITION_S
        )
        return _filter_open_spans(spans, batch, policy)

    process_in_arrival_order(
        job, _read_requests(job, source, zone), process_batch, SPANS_SCHEMA
    )


def hot_urls_revision_feed(
    job: StreamJob,
    source: str,
    *,
    window_s: int = urls.WINDOW_S,
    slide_s: int = urls.SLIDE_S,
    top: int = 5,
    delay_s: int = urls.DELAY_S,
    lateness_s: int = urls.LATENESS_S,
    zone: str = "UTC",
) -> None:
    """Append every version of each window's URL leaderboard to a feed for subscribers.

    Version 1 is the leaderboard at window close. Each later second of log time in which late lines
    change the leaderboard produces a new version, emitted once the log has moved past that second.
    """
    policy = LatenessPolicy(Windows(window_s, slide_s), delay_s, lateness_s)

    @with_marks
    def process_batch(batch: MicroBatch) -> DataFrame:
        spans = batch.carried.unionByName(
            urls.count_by_span_and_revision(batch.rows, policy)
        )
        versions = urls.build_leaderboard_versions(
            _clip_to_revisable_windows(spans, batch, policy), policy, top
        )
        is_new = col("as_of_s").between(batch.previous_clock_s, batch.clock_s - 1)
        job.publish(VERSIONS, versions.where(is_new), batch.batch_id)
        return _filter_open_spans(spans, batch, policy)

    state_schema = f"{SPANS_SCHEMA}, revised_s bigint"
    process_in_arrival_order(
        job, _read_requests(job, source, zone), process_batch, state_schema
    )


def _read_requests(job: StreamJob, source: str, zone: str) -> DataFrame:
    return extract_requests(job.read(source, ACCESS_LOG), zone).select(
        "seq", "epoch_s", "url"
    )


def _clip_to_revisable_windows(
    spans: DataFrame, batch: MicroBatch, policy: LatenessPolicy
) -> DataFrame:
    """Clip spans to windows that are published as of this batch and were not final before it."""
    final_s = batch.previous_clock_s - policy.grace_s
    published_s = batch.clock_s - policy.delay_s
    return clip_spans(spans, policy.windows, final_s, published_s)


def _filter_open_spans(
    spans: DataFrame, batch: MicroBatch, policy: LatenessPolicy
) -> DataFrame:
    return spans.where(col("last_end") > batch.clock_s - policy.grace_s)


def replay_hot_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored log through ``hot_urls`` and return final rankings, one row per rank."""
    job = replay(spark, tables, hot_urls, ACCESS_LOG, order="seq")
    return job.result(LEADERBOARDS).select("window_end", inline("ranking"))


def replay_hot_urls_revision_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored log through ``hot_urls_revision_feed`` and return the emitted versions."""
    return replay(
        spark, tables, hot_urls_revision_feed, ACCESS_LOG, order="seq"
    ).result(VERSIONS)
