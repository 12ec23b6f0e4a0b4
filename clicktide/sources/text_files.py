"""Text file readers that preserve line order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from clicktide.functions.columns import row_index_in_partition
from clicktide.operators.timeline import Timeline

# Above this file count, offsets use a shuffle join instead of a broadcast join.
MAX_BROADCAST_FILES = 200_000

# Sequence IDs reserved per byte, and padding bytes added per file. Together they reserve enough
# IDs after the start of each file split for all the lines that a single task can read.
SEQ_IDS_PER_BYTE = 1 << 12
FILE_PADDING = 1 << 21


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of text files, into a ``line`` column."""
    return spark.read.schema("line string").text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``seq, line``, with ``seq`` increasing within each file and across files by name.

    Sequence numbers are not consecutive. They are derived from byte offsets, so the lines are read
    once and never shuffled.
    """
    file_path = col("_metadata.file_path").alias("file")
    file_sizes = spark.read.format("binaryFile").load(path).select(file_path, "length")
    ordered_files = Timeline.of(file_sizes, [], ["file"])
    offsets = ordered_files.sum_before(offset=col("length") + FILE_PADDING).rows
    lines = read_lines(spark, path)
    if len(lines.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)

    split_start = col("_metadata.file_block_start").alias("split")
    indexed_lines = lines.select(
        "line", file_path, split_start, row_index_in_partition().alias("row")
    )
    seq = (col("offset") + col("split")) * SEQ_IDS_PER_BYTE + col("row")
    return indexed_lines.join(offsets, "file").select(seq.alias("seq"), "line")
