"""Replay historical data through a streaming job to backfill its outputs or test a change.

The data is split into at least two consecutive loads. They are ingested one at a time, restarting
from the checkpoint for each, so the job's state stays as small as it is on a live stream.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clicktide.session import (
    new_scratch_path,
    settings,
    get_shuffle_partitions,
    temporary_folder,
    get_unset_defaults,
)
from clicktide.sources import folders
from clicktide.sources.tables import Table
from clicktide.streaming.job import NO_EMPTY_BATCHES, StreamJob

ROWS_PER_LOAD_SETTING = "spark.clicktide.replayRowsPerLoad"
MIN_LOADS = 2
MAX_ROWS_PER_CORE = 500_000
ROWS_PER_PARTITION = 250_000
# Above this many loads, shuffle the rows first so that no task writes a file for every load.
MAX_FILES_PER_TASK = 16
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# A replay's checkpoint is temporary and has a single writer, so it can skip the safeguards
# that cost several file operations per state partition and batch.
PRIVATE_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# Each replay run ends before Spark would compact the state changelog into a snapshot, so with
# changelog checkpointing enabled, every restart would reapply the changes of all earlier loads.
SNAPSHOT_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}

# Writes rows to a path, partitioned by their ``load`` column into ``load=<n>`` subdirectories.
LoadWriter = Callable[[DataFrame, str], None]


def replay(
    spark: SparkSession,
    tables: str,
    define_job: Callable[..., None],
    *inputs: Table,
    order: str = "epoch_s",
    **parameters: object,
) -> StreamJob:
    """Run ``define_job(job, *folders, **parameters)`` to completion over the stored ``inputs``.

    Each load is a range of the ``order`` column. Splitting by event time produces no late rows;
    splitting by ``seq`` preserves the original lateness. Outputs are written to a new directory
    under the shared directory and can be read with the returned job's ``result`` method.
    """
    input_dfs = [table.read(spark, tables) for table in inputs]
    return replay_rows(input_dfs, partial(define_job, **parameters), order)


def write_parquet_loads(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``load``, in small files so all cores can read each load."""
    rows.write.option("maxRecordsPerFile", ROWS_PER_PARTITION).partitionBy(
        "load"
    ).parquet(path)


def replay_rows(
    input_dfs: Sequence[DataFrame],
    define_job: Callable[..., None],
    order: str = "epoch_s",
    write_loads: LoadWriter = write_parquet_loads,
) -> StreamJob:
    """Like ``replay``, but take one DataFrame per job input and support any file format."""
    spark = input_dfs[0].sparkSession
    order_values = reduce(DataFrame.union, (df.select(order) for df in input_dfs))
    num_loads, num_partitions = _plan_loads(spark, order_values.count())
    snapshot_settings = get_unset_defaults(spark, SNAPSHOT_SETTINGS)
    with temporary_folder(spark) as work_dir:
        job = StreamJob(
            spark,
            new_scratch_path(spark, "replay"),
            f"{work_dir}/checkpoint",
            keep_late=order == "seq",
            spark_settings={
                **PRIVATE_CHECKPOINT_SETTINGS,
                **snapshot_settings,
                PARTITIONS_SETTING: num_partitions,
            },
        )
        input_dirs = [f"{work_dir}/input-{index}" for index in range(len(input_dfs))]
        num_loads = _stage_loads(
            input_dfs, input_dirs, order_values, num_loads, write_loads
        )
        define_job(job, *(f"{input_dir}/landed" for input_dir in input_dirs))
        for load_id in range(num_loads):
            for input_dir in input_dirs:
                if folders.exists(spark, f"{input_dir}/staged/load={load_id}"):
                    folders.rename(
                        spark,
                        f"{input_dir}/staged/load={load_id}",
                        f"{input_dir}/landed/{load_id}",
                    )
            if load_id < num_loads - 1:
                # Results that become due after this load are emitted with the next one.
                with settings(spark, NO_EMPTY_BATCHES):
                    job.drain()
        job.finish()
        return job


def _plan_loads(spark: SparkSession, rows: int) -> tuple[int, int]:
    """Return the number of loads and state partitions to use for the given row count.

    Spark cannot coalesce streaming state partitions, so small inputs start with few partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    max_partitions = get_shuffle_partitions(spark)
    rows_per_load = int(
        spark.conf.get(ROWS_PER_LOAD_SETTING, str(MAX_ROWS_PER_CORE * cores))
    )
    target_partitions = max(
        cores, math.ceil(min(rows, rows_per_load) / ROWS_PER_PARTITION)
    )
    return max(MIN_LOADS, math.ceil(rows / rows_per_load)), min(
        target_partitions, max_partitions
    )


def _stage_loads(
    input_dfs: Sequence[DataFrame],
    input_dirs: Sequence[str],
    order_values: DataFrame,
    num_loads: int,
    write_loads: LoadWriter,
) -> int:
    """Write each input to ``<input_dir>/staged/load=<n>``, using the same range boundaries."""
    order = order_values.columns[0]
    probabilities = [load_id / num_loads for load_id in range(1, num_loads)]
    boundaries = sorted(
        set(order_values.approxQuantile(order, probabilities, 0.1 / num_loads))
    ) or [0.0]
    for df, input_dir in zip(input_dfs, input_dirs):
        staged = df.withColumn("load", _assign_load_id(col(order), boundaries))
        if num_loads > MAX_FILES_PER_TASK:
            staged = staged.hint("rebalance", "load")
        write_loads(staged, f"{input_dir}/staged")
        folders.make_folder(df.sparkSession, f"{input_dir}/landed")
    return len(boundaries) + 1


def _assign_load_id(
    value: Column, boundaries: Sequence[float], offset: int = 0
) -> Column:
    """Build a binary search expression for ``offset`` plus the count of boundaries <= ``value``."""
    if not boundaries:
        return lit(offset)
    middle = len(boundaries) // 2
    left = _assign_load_id(value, boundaries[:middle], offset)
    right = _assign_load_id(value, boundaries[middle + 1 :], offset + middle + 1)
    return when(value >= boundaries[middle], right).otherwise(left)
