"""Ingest raw text into typed tables and run data quality checks on the feeds.

A loaded table has the name and schema that downstream jobs expect, with line order preserved in
``seq``, so ``output`` can be used as their ``tables`` directory.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, greatest, lit

from clicktide.functions.columns import null_to_zero, all_not_null
from clicktide.operators.timeline import Timeline
from clicktide.session import new_scratch_path
from clicktide.sources.access_log import REQUESTS, is_request, parse_log
from clicktide.sources.feeds import FEEDS, is_valid, get_rejected_lines
from clicktide.sources.sinks import overwrite_text, overwrite_table
from clicktide.sources.tables import ACCESS_LOG, FEED_LINES, MARKETING_EVENTS, Table
from clicktide.sources.text_files import read_lines, read_numbered_lines

LAG_THRESHOLDS_MS = {"behind": 0, "over_1s": 1000, "over_5s": 5000, "over_60s": 60_000}


class InvalidLineError(ValueError):
    """Raised when a line fails to parse in strict mode."""


def load_feed(
    spark: SparkSession,
    feed: str,
    source: str,
    output: str,
    *,
    strict: bool = False,
    continues: str | None = None,
) -> DataFrame:
    """Load the text files of a feed (behavior, ad_click, login, order, receipt) into its table.

    A rerun overwrites the table. Invalid lines are written unchanged to <output>/quarantine; in
    strict mode the first one fails the load before anything is written. Sequence numbers start at
    zero, or resume from a previous load if continues is set to its output directory.
    """
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {', '.join(FEEDS)}")
    feed_spec = FEEDS[feed]
    invalid_lines = feed_spec.parse(read_lines(spark, source)).where(~is_valid())
    _quarantine_invalid_lines(
        invalid_lines, f"{output}/quarantine/{feed}", feed_spec.reason(), strict
    )
    records = feed_spec.parse(read_numbered_lines(spark, source)).where(is_valid())
    if continues is not None:
        first_seq = (
            feed_spec.table.read(spark, continues)
            .agg(null_to_zero(F.max("seq") + 1))
            .first()[0]
        )
        records = records.withColumn("seq", col("seq") + first_seq)
    return overwrite_table(
        records.select(*feed_spec.table.columns), feed_spec.table.path(output)
    )


def load_access_log(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Load web server logs into the requests table, parsing timestamps in the given time zone.

    A rerun overwrites the table. Invalid lines are written unchanged to <output>/quarantine.
    """
    invalid_lines = parse_log(read_lines(spark, source), zone).where(~is_request())
    _quarantine_invalid_lines(
        invalid_lines,
        f"{output}/quarantine/{ACCESS_LOG.name}",
        lit("no time or no url"),
        strict,
    )
    requests = parse_log(read_numbered_lines(spark, source), zone).where(is_request())
    return overwrite_table(requests.select(*REQUESTS.columns), REQUESTS.path(output))


def store_access_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Store raw web server log lines, preserving their order, in the table the URL jobs read."""
    return overwrite_table(read_numbered_lines(spark, source), ACCESS_LOG.path(output))


def feed_quarantine(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """List every stored feed line that fails to parse, with the invalid field and the reason.

    Overwrites <output>/rejected_lines.
    """
    output = output or new_scratch_path(spark, "quarantine")
    return overwrite_table(
        get_rejected_lines(FEED_LINES.read(spark, tables)), f"{output}/rejected_lines"
    )


def feed_disorder_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each feed's out-of-order events to help choose a watermark delay for streaming.

    A row's lag is how far its event time is behind the latest event time that arrived before it.
    """
    feed_tables = [*(feed.table for feed in FEEDS.values()), MARKETING_EVENTS]

    def read_event_times(feed_index: int, table: Table) -> DataFrame:
        time_ms = (
            col("epoch_ms") if table is MARKETING_EVENTS else col("epoch_s") * 1000
        )
        df = table.read(spark, tables)
        return df.select(lit(feed_index).alias("feed"), "seq", time_ms.alias("time_ms"))

    event_times = reduce(
        DataFrame.union, (read_event_times(*entry) for entry in enumerate(feed_tables))
    )
    with_running_max = (
        Timeline.of(event_times.where(all_not_null("time_ms")), ["feed"], ["seq"])
        .max_before(newest_ms=col("time_ms"))
        .rows
    )
    # Add a placeholder row per feed so that empty feeds are still reported.
    all_feeds = spark.range(len(feed_tables), numPartitions=1).select(
        col("id").cast("int").alias("feed")
    )
    lag_ms = greatest(null_to_zero(col("newest_ms") - col("time_ms")), lit(0))
    return (
        with_running_max.unionByName(all_feeds, allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            count("time_ms").alias("timed"),
            *(
                count_if(lag_ms > threshold).alias(name)
                for name, threshold in LAG_THRESHOLDS_MS.items()
            ),
            F.max(lag_ms).alias("max_lag_ms"),
        )
        .withColumn("feed", get(lit([table.name for table in feed_tables]), "feed"))
    )


def _quarantine_invalid_lines(
    invalid_lines: DataFrame, quarantine_path: str, reason: Column, strict: bool
) -> None:
    if strict:
        first_invalid = invalid_lines.select("line", reason.alias("reason")).first()
        if first_invalid is not None:
            raise InvalidLineError(f"{first_invalid.reason}: {first_invalid.line!r}")
        invalid_lines = invalid_lines.limit(0)
    overwrite_text(invalid_lines, quarantine_path)
