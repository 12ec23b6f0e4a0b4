"""Two-pass shuffle of a corpus into training shards.

The first pass uses a seeded hash to partition documents into buckets that fit in memory. The
second shuffles each bucket with Fisher-Yates and writes it. Concatenating the buckets gives a
uniform random permutation of the corpus (Sanders, "Random Permutations on Distributed, External
and Hierarchical Memory", 1998), and the shards are equal-sized slices of that permutation.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from clicktide.llm.corpus import unique_column_name
from clicktide.llm.ranges import array_literal
from clicktide.session import materialize, get_shuffle_partitions


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int = 8,
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Shuffle ``docs``, write them to ``path`` partitioned by ``shard``, and return the output.

    ``path`` must not exist. Shard sizes differ by at most one row, and ``slot`` is the zero-based
    row index within a shard. The order is deterministic for the same documents, ``seed`` and
    ``bucket_bytes``, regardless of input partitioning or task retries. All columns are preserved,
    including nulls and duplicate rows, except that existing ``shard`` and ``slot`` are replaced.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    spark = docs.sparkSession
    docs = docs.where(col("doc_id").isNotNull()).drop("shard", "slot")
    num_rows, text_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    estimated_bytes = (text_bytes or 0) + 16 * len(docs.columns) * num_rows
    num_buckets = max(1, math.ceil(estimated_bytes / bucket_bytes))

    # Each task gets consecutive buckets, so a shard's files are in slot order when sorted by name.
    num_tasks = min(num_buckets, get_shuffle_partitions(spark))
    task_col = unique_column_name(docs, "task")
    bucket_col = unique_column_name(docs, "bucket")
    bucketed = docs.withColumn(
        bucket_col, pmod(xxhash64(lit(seed), "doc_id"), lit(num_buckets))
    )
    bucketed = bucketed.withColumn(
        task_col, floor(col(bucket_col) * num_tasks / num_buckets).cast("int")
    )
    offsets = _compute_bucket_offsets(
        bucketed.select(task_col, bucket_col).toDF("task", "bucket"), num_tasks
    )

    def shuffle_bucket(key: tuple, records: pa.Table, offset: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            records, [("doc_id", "ascending"), ("text", "ascending")]
        )
        order = order.to_numpy().copy()
        # Fisher-Yates shuffle. NumPy guarantees RandomState's stream is stable across versions.
        np.random.RandomState([seed, key[1].as_py()]).shuffle(order)
        position = offset["start"][0].as_py() + np.arange(len(order))
        shard = position * num_shards // num_rows
        slot = position - (shard * num_rows + num_shards - 1) // num_shards
        shuffled = records.drop_columns([task_col, bucket_col]).take(order)
        shuffled = shuffled.append_column("slot", pa.array(slot))
        return shuffled.append_column("shard", pa.array(shard, pa.int32()))

    schema = StructType(list(docs.schema)).add("slot", "long").add("shard", "integer")
    (
        bucketed.repartitionById(num_tasks, task_col)
        .groupBy(task_col, bucket_col)
        .cogroup(offsets.repartitionById(num_tasks, "task").groupBy("task", "bucket"))
        .applyInArrow(shuffle_bucket, schema)
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path, compression="zstd")
    )
    return spark.read.schema(schema).parquet(path)


def _compute_bucket_offsets(bucketed: DataFrame, num_tasks: int) -> DataFrame:
    """Return the global starting row offset of each bucket as ``task, bucket, start``."""
    bucket_counts = materialize(bucketed.groupBy("task", "bucket").count())
    task_counts = dict(bucket_counts.groupBy("task").sum("count").collect())
    task_offsets = np.cumsum(
        [0, *(task_counts.get(task, 0) for task in range(num_tasks))]
    )
    local_offset = F.sum("count").over(
        Window.partitionBy("task").orderBy("bucket")
    ) - col("count")
    global_offset = array_literal(task_offsets)[col("task")] + local_offset
    return bucket_counts.select("task", "bucket", global_offset.alias("start"))
