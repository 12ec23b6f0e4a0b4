"""Streaming ingestion of the text feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from clicktide.sources.feeds import FEEDS, is_valid, get_rejected_lines
from clicktide.sources.tables import FEED_LINES, Table
from clicktide.streaming.job import StreamJob, with_cached_batch
from clicktide.streaming.replay import replay

QUARANTINE = Table(
    "rejected_lines", f"{FEED_LINES.schema}, bad_field int, reason string"
)


def feed_ingest(job: StreamJob, source: str) -> None:
    """Parse incoming lines from all five feeds into typed tables, and quarantine invalid lines.

    The output directory can be used as the input tables directory for the batch jobs.
    """

    @with_cached_batch
    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        job.publish(QUARANTINE, get_rejected_lines(lines), batch_id)
        for feed in FEEDS.values():
            parsed = feed.parse(lines.where(col("feed") == feed.name))
            job.publish(feed.table, parsed.where(is_valid()), batch_id)

    job.each_batch("ingest", job.read(source, FEED_LINES), ingest_batch)


def summarize_ingestion(job: StreamJob) -> DataFrame:
    """Return accepted and rejected counts and the event-time range per feed for ``feed_ingest``."""
    accepted = [
        job.result(feed.table).select(lit(feed.name).alias("feed"), "epoch_s")
        for feed in FEEDS.values()
    ]
    rejected = job.result(QUARANTINE).select("feed", lit(None).alias("epoch_s"))
    return (
        reduce(DataFrame.union, [*accepted, rejected])
        .groupBy("feed")
        .agg(
            count("epoch_s").alias("accepted"),
            count_if(col("epoch_s").isNull()).alias("rejected"),
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
        )
    )


def replay_feed_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Replay historical lines through ``feed_ingest`` and return the ingestion summary."""
    return summarize_ingestion(
        replay(spark, tables, feed_ingest, FEED_LINES, order="seq")
    )
