"""Repartitioning helpers that scale the partition count with input size.

Spark sizes a task by the compressed bytes it reads. When each row then fans out into many rows
or a wide aggregate, the task can need a hundred times that much memory.
"""

import math
from statistics import mean

from pyspark.sql import DataFrame

from clicktide.sources.folders import resolve_hadoop_path

BYTES_PER_TASK_SETTING = "spark.clicktide.inputBytesPerTask"
DEFAULT_BYTES_PER_TASK = 4 << 20
MAX_TASKS = 20_000
FILE_SAMPLE_SIZE = 32


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the input file sizes of ``df``, with at least one per core."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    bytes_per_task = int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK))
    )
    sampled_paths = (
        resolve_hadoop_path(spark, name)
        for name in files[:: len(files) // FILE_SAMPLE_SIZE + 1]
    )
    sizes = [
        file_system.getFileStatus(path).getLen() for file_system, path in sampled_paths
    ]
    estimated_tasks = math.ceil(len(files) * mean(sizes or [0]) / bytes_per_task)
    return max(spark.sparkContext.defaultParallelism, min(estimated_tasks, MAX_TASKS))


def spread(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, defaulting to ``estimate_task_count(df)``.

    For small inputs, Spark chooses the partition count.
    """
    tasks = tasks or estimate_task_count(df)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)
