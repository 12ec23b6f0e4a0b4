"""Idempotent writes: running one twice gives the same result as running it once.

Functions that overwrite an output first check for an ownership marker, so a mistaken output path
cannot destroy unrelated data.
"""

import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from clicktide.session import cached, get_shuffle_partitions
from clicktide.sources import folders


def print_rows(rows: DataFrame) -> None:
    """Print a header and all rows as tab-separated values, fetching one partition at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")


def write_intermediate_data(rows: DataFrame, path: str) -> None:
    """Write to a job-managed directory, overwriting any output from previous attempts."""
    _overwrite_writer(rows).parquet(path)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the written table."""
    _claim_output_path(rows.sparkSession, path)
    write_intermediate_data(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_text(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with text files containing the ``line`` column of ``rows`` verbatim."""
    _claim_output_path(rows.sparkSession, path)
    rows.select("line").write.mode("overwrite").text(path)


def overwrite_partitioned_by_tag(
    rows: DataFrame, path: str, tag_col: str, values: Iterable[str]
) -> DataFrame:
    """Overwrite ``path`` in one pass, with a ``<tag_col>=<value>`` partition for each of ``values``."""
    spark = rows.sparkSession
    _claim_output_path(spark, path)
    _overwrite_writer(rows).partitionBy(tag_col).parquet(path)
    for value in values:
        folders.make_folder(spark, f"{path}/{tag_col}={value}")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    _claim_output_path(rows.sparkSession, path)
    repartitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), partition_col
    )
    writer = repartitioned.write.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").partitionBy(partition_col).parquet(path)
    folders.make_folder(rows.sparkSession, path)


def upsert(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    journal_path: str,
    version: int,
) -> None:
    """Upsert ``updates`` into the table at ``path``, matching existing rows on ``keys``.

    Only affected partitions are rewritten. Their unchanged rows are first saved to ``journal_path``,
    so a partially failed write can be recovered by retrying with the same ``version``.
    """
    spark = updates.sparkSession
    backup_path = f"{journal_path}/version={version}"
    if not folders.exists(spark, path):
        replace_partitions(updates, path, partition_col)
        return
    with cached(updates):
        affected_partitions = updates.agg(collect_set(partition_col)).first()[0]
        if not affected_partitions:
            return
        if not (
            folders.is_write_complete(spark, journal_path)
            and folders.exists(spark, backup_path)
        ):
            existing = spark.read.schema(updates.schema).parquet(path)
            unchanged = (
                existing.where(col(partition_col).isin(affected_partitions))
                .join(updates, list(keys), "left_anti")
                .withColumn("version", lit(version))
            )
            overwrite_partitioned_by_tag(
                unchanged, journal_path, "version", [str(version)]
            )
        merged = updates.unionByName(
            spark.read.schema(updates.schema).parquet(backup_path)
        )
        replace_partitions(merged, path, partition_col)


def _claim_output_path(spark: SparkSession, path: str) -> None:
    """Write a hidden ownership marker next to a new output; raise if it is unmarked and non-empty."""
    parent, name = posixpath.split(path)
    marker_path = posixpath.join(parent, f".{name}.clicktide")
    if not folders.exists(spark, marker_path):
        if folders.list_folder(spark, path):
            raise FileExistsError(
                f"{path} was not written by clicktide and will not be replaced"
            )
        folders.write_text_line(spark, marker_path, "a rerun may replace this output")


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a full-table overwrite writer that emits ``_SUCCESS``, regardless of session config."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
