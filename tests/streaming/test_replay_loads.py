"""Tests for splitting historical data into replay loads."""

from collections import Counter

from pyspark.sql.functions import input_file_name

from clicktide.session import settings
from clicktide.streaming.replay import (
    ROWS_PER_LOAD_SETTING,
    replay_rows,
    write_parquet_loads,
)


def test_single_sorted_partition_is_split_into_multiple_files(spark, monkeypatch):
    monkeypatch.setattr("clicktide.streaming.replay.ROWS_PER_PARTITION", 25)
    staged_rows = []

    def write_and_capture(df, path):
        write_parquet_loads(df, path)
        written_df = spark.read.parquet(path).withColumn("file", input_file_name())
        staged_rows.extend(written_df.orderBy("epoch_s").collect())

    history_df = spark.range(500, numPartitions=1).selectExpr(
        "nullif(id, 0) AS epoch_s"
    )
    with settings(spark, {ROWS_PER_LOAD_SETTING: 100}):
        replay_rows(
            [history_df], lambda job, source: None, write_loads=write_and_capture
        )
    loads = [row.load for row in staged_rows]
    assert len(loads) == 500 and loads == sorted(loads) and set(loads) == set(range(5))
    assert max(Counter(row.file for row in staged_rows).values()) == 25
