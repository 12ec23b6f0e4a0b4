"""Run any streaming job on raw text files instead of Parquet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from clicktide.operators.timeline import Timeline
from clicktide.sources.feeds import FEEDS, Feed, is_valid
from clicktide.sources.tables import ACCESS_LOG, Table
from clicktide.streaming.job import StreamJob

# A line's seq is batch_id * LINES_PER_BATCH plus its position within the micro-batch.
LINES_PER_BATCH = 1 << 36


class TextStreamJob(StreamJob):
    """A streaming job that reads feed text files or web server logs from its input directories.

    An upstream query numbers the lines in arrival order and parses them. A feed's invalid lines
    are written to the ``rejected_<feed>`` output table.
    """

    def read(self, folder: str, table: Table) -> DataFrame:
        """Read the text files arriving in ``folder`` as a stream with the schema of ``table``."""
        feed = next((feed for feed in FEEDS.values() if feed.table == table), None)
        if feed is None and table != ACCESS_LOG:
            raise ValueError(f"{table.name} has no text format")

        def ingest_batch(lines: DataFrame, batch_id: int) -> DataFrame:
            rows = _assign_seq(lines, batch_id)
            if feed is not None:
                rows = feed.parse(rows)
                rejected_table = Table(
                    f"rejected_{feed.name}", "seq bigint, line string, reason string"
                )
                self.publish(
                    rejected_table, _filter_invalid_lines(rows, feed), batch_id
                )
                rows = rows.where(is_valid())
            return rows.select(*table.columns)

        file_metadata = struct(
            "_metadata.file_modification_time",
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
        raw_lines = read_text(self, folder).withColumn("origin", file_metadata)
        return self.relay(f"{table.name}_intake", raw_lines, ingest_batch, table.schema)


def read_text(job: StreamJob, folder: str) -> DataFrame:
    """Read the text files arriving in ``folder`` as a stream with a single ``line`` column."""
    return job.reader().schema("line string").text(folder)


def read_records(job: StreamJob, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's valid records without ``seq``, for jobs that do not depend on arrival order.

    Invalid lines are written to the ``rejected_<feed>`` output table.
    """
    parsed = feed.parse(read_text(job, folder))
    job.append(
        Table(f"rejected_{feed.name}", "line string, reason string"),
        _filter_invalid_lines(parsed, feed),
    )
    return parsed.where(is_valid()).select(*feed.fields)


def _filter_invalid_lines(parsed: DataFrame, feed: Feed) -> DataFrame:
    return parsed.where(~is_valid()).withColumn("reason", feed.reason())


def _assign_seq(lines: DataFrame, batch_id: int) -> DataFrame:
    lines_with_id = lines.withColumn("row", monotonically_increasing_id())
    ordered = (
        Timeline.of(lines_with_id, [], ["origin", "row"]).numbered("position").rows
    )
    return ordered.select(
        (col("position") + batch_id * LINES_PER_BATCH).alias("seq"), "line"
    )
