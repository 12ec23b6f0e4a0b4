"""URL rankings by request count, and the effect of late data on their ten-minute windows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lit,
    row_number,
    struct,
)

from clicktide.functions.times import MINUTE
from clicktide.operators.lateness import LatenessPolicy, with_watermark
from clicktide.operators.ranking import (
    LeaderboardStyle,
    format_leaderboard,
    filter_candidate_spans,
    collect_ranking,
    rank_counts,
    rank_spans,
)
from clicktide.operators.windows import Windows, count_spans, sum_blocks, sum_spans
from clicktide.sources.access_log import extract_requests
from clicktide.sources.tables import ACCESS_LOG

WINDOW_S = 10 * MINUTE
SLIDE_S = 5
DELAY_S = 1
LATENESS_S = MINUTE

# Text format of the URL leaderboard: a time heading, then rank, URL and request count.
URL_LEADERBOARD_STYLE = LeaderboardStyle(
    heading="时间：", line="NO%d: URL=%s 访问量=%d", rule="=" * 29
)


def hot_urls(
    spark: SparkSession,
    tables: str,
    *,
    window_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    top: int = 5,
    zone: str = "UTC",
) -> DataFrame:
    """Rank the most requested URLs per ten-minute sliding window, including all late requests."""
    windows = Windows(window_s, slide_s)
    requests = extract_requests(ACCESS_LOG.read(spark, tables).select("line"), zone)
    return rank_spans(count_spans(requests, windows, ["url"]), windows, "url", top)


def late_requests(
    spark: SparkSession,
    tables: str,
    *,
    window_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    delay_s: int = DELAY_S,
    lateness_s: int = LATENESS_S,
    zone: str = "UTC",
) -> DataFrame:
    """Find the requests that exceeded the allowed lateness for all of their windows."""
    policy = LatenessPolicy(Windows(window_s, slide_s), delay_s, lateness_s)
    return get_dropped_late_requests(
        _read_watermarked_requests(spark, tables, zone), policy
    )


def url_window_revisions(
    spark: SparkSession,
    tables: str,
    *,
    window_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    delay_s: int = DELAY_S,
    lateness_s: int = LATENESS_S,
    zone: str = "UTC",
) -> DataFrame:
    """Count on-time requests, late updates and dropped requests per window."""
    windows = Windows(window_s, slide_s)
    policy = LatenessPolicy(windows, delay_s, lateness_s)
    request_counts = (
        _read_watermarked_requests(spark, tables, zone)
        .groupBy(
            windows.first_end().alias("first"),
            policy.first_open_end().alias("open"),
            policy.first_unpublished_end().alias("unpublished"),
        )
        .count()
    )
    # A request is dropped from its oldest windows, is a late update to the next ones and is on
    # time for the rest.
    ranges_by_status = {
        "on_time": (col("unpublished"), col("first") + window_s),
        "revising": (col("open"), col("unpublished")),
        "lost": (col("first"), col("open")),
    }
    spans = array(
        *(
            struct(
                start.alias("first_end"),
                (stop - slide_s).alias("last_end"),
                *(
                    (col("count") * int(measure == status)).alias(measure)
                    for measure in ranges_by_status
                ),
            )
            for status, (start, stop) in ranges_by_status.items()
        )
    )
    non_empty_spans = request_counts.select(inline(spans)).where(
        col("first_end") <= col("last_end")
    )
    return sum_spans(non_empty_spans, windows, measures=list(ranges_by_status))


def get_dropped_late_requests(requests: DataFrame, policy: LatenessPolicy) -> DataFrame:
    """Return watermarked requests dropped from all windows, with their lag behind the watermark."""
    lag_s = (col("mark_s") - col("epoch_s")).alias("behind_s")
    return requests.where(policy.is_too_late()).select("seq", "url", "epoch_s", lag_s)


def count_by_window_span(requests: DataFrame, policy: LatenessPolicy) -> DataFrame:
    """Count watermarked requests by span of open windows: ``url, first_end, last_end, cnt``."""
    return (
        requests.where(~policy.is_too_late())
        .groupBy(
            "url",
            policy.first_open_end().alias("first_end"),
            policy.windows.last_end().alias("last_end"),
        )
        .agg(count("*").alias("cnt"))
    )


def count_by_span_and_revision(
    requests: DataFrame, policy: LatenessPolicy
) -> DataFrame:
    """Count requests like ``count_by_window_span``, also grouping by ``revised_s``: the watermark
    at which a request updated already published windows, or null where it was on time.
    """
    windows = policy.windows
    first_unpublished_end = policy.first_unpublished_end()
    spans = array(
        struct(
            col("mark_s").alias("revised_s"),
            policy.first_open_end().alias("first_end"),
            (first_unpublished_end - windows.slide_s).alias("last_end"),
        ),
        struct(
            lit(None).cast("bigint").alias("revised_s"),
            first_unpublished_end.alias("first_end"),
            windows.last_end().alias("last_end"),
        ),
    )
    return (
        requests.select("url", inline(spans))
        .where(col("first_end") <= col("last_end"))
        .groupBy("url", "revised_s", "first_end", "last_end")
        .agg(count("*").alias("cnt"))
    )


def build_leaderboard_versions(
    spans: DataFrame, policy: LatenessPolicy, top: int
) -> DataFrame:
    """Build every version of each window's leaderboard: ``window_end, version, as_of_s, board``.

    ``spans`` is the output of ``count_by_span_and_revision``. A version counts the requests
    received by the time the watermark advanced past ``as_of_s``, and is emitted only if it differs
    from the previous version.
    """
    windows = policy.windows
    is_on_time = col("revised_s").isNull()
    candidate_spans = filter_candidate_spans(
        spans, windows, "url", top, assured=is_on_time
    )
    count_deltas = sum_blocks(
        candidate_spans, windows, ["url", "revised_s"]
    ).withColumn(
        "as_of_s", coalesce("revised_s", col("window_end") + (policy.delay_s - 1))
    )
    # A window has at most one version per second of allowed lateness.
    window_spec = Window.partitionBy("window_end")
    version_times = collect_set("as_of_s").over(window_spec)
    counts = (
        count_deltas.withColumn("moments", version_times)
        .select("*", explode("moments").alias("moment"))
        .where(col("as_of_s") <= col("moment"))
        .groupBy("window_end", col("moment").alias("as_of_s"), "url")
        .agg(F.sum("cnt").alias("cnt"))
    )
    version_window = window_spec.orderBy("as_of_s")
    return (
        collect_ranking(
            rank_counts(counts, "url", top, ["as_of_s"]), "url", ["as_of_s"]
        )
        .withColumn(
            "unchanged", col("ranking").eqNullSafe(lag("ranking").over(version_window))
        )
        .where(~col("unchanged"))
        .select(
            "window_end",
            row_number().over(version_window).alias("version"),
            "as_of_s",
            format_leaderboard(URL_LEADERBOARD_STYLE, "url").alias("board"),
        )
    )


def _read_watermarked_requests(
    spark: SparkSession, tables: str, zone: str
) -> DataFrame:
    lines = ACCESS_LOG.read(spark, tables)
    return with_watermark(
        extract_requests(lines, zone).select("seq", "url", "epoch_s"), spread_like=lines
    )
