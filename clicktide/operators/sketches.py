"""Probabilistic sketches whose size is bounded regardless of row count or cardinality."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from clicktide.functions.columns import ColumnLike
from clicktide.functions.hashing import bitmap_offset

# HyperLogLog with 2**14 registers: at most 16 KiB, with a standard error of 0.8%.
HLL_PRECISION = 14
# Frequent-item sketches are merged in this many tasks per group before the final merge.
MERGE_FAN_IN = 64


def distinct_sketch(column: ColumnLike) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(column, HLL_PRECISION)


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of ``position``."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def with_bitmap_word(df: DataFrame, column: str, num_bits: int) -> DataFrame:
    """Add ``word`` and ``mask``, locating the id in ``column`` in a bitmap of ``num_bits`` bits.

    The bitmap is stored as one row per non-zero word, built with ``bit_or(mask)``. It is
    partitioned like any other table, and stays small while sparse.
    """
    offset = col("_offset")
    return (
        df.withColumn("_offset", bitmap_offset(column, num_bits))
        .withColumns({"word": shiftright(offset, 6), "mask": _bit_mask(offset)})
        .drop("_offset")
    )


def count_set_bits() -> Column:
    """Aggregate the words of a bitmap into the number of bits set."""
    return F.sum(bit_count("mask"))


def frequent_items(
    df: DataFrame, group_keys: Sequence[str], item: str, share: float, error: float
) -> DataFrame:
    """Return each group's heavy hitters as ``group_keys, item, cnt_estimate, total``.

    Includes every item with at least ``share`` of the group's rows, and none with less than
    ``share - error``. Estimates are off by less than ``error`` times the exact ``total``.
    """
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    # A sketch that tracks m items has an error below 3.5 / m of the row count.
    max_tracked = math.ceil(8 / error)
    max_results = min(max_tracked, math.ceil(1 / (share - error)))
    threshold = share - error / 2
    partial_sketches = (
        df.select(*group_keys, col(item).alias("_item"))
        .withColumn("_merge_task", spark_partition_id() % MERGE_FAN_IN)
        .groupBy(*group_keys, "_merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(_item, {max_tracked})").alias("_sketch"),
            count("*").alias("total"),
        )
    )
    merged = partial_sketches.groupBy(*group_keys).agg(
        expr(f"approx_top_k_combine(_sketch, {max_tracked})").alias("_sketch"),
        F.sum("total").alias("total"),
    )
    top_items = expr(f"approx_top_k_estimate(_sketch, {max_results})")
    return merged.select(
        *group_keys, inline(top_items).alias(item, "cnt_estimate"), "total"
    ).where(col("cnt_estimate") >= threshold * col("total"))


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as a table with one row per 256-bit block.

    All bits of a value lie in one block, so building is an aggregation and probing is an equi-join;
    the filter is never collected on a single node. At 16 bits per value, the false positive rate
    is about 0.15%.
    """

    blocks: int

    WORDS = ("word_0", "word_1", "word_2", "word_3")

    @classmethod
    def sized_for(cls, capacity: int, bits_per_value: int = 16) -> "BlockedBloomFilter":
        """Create a filter sized for ``capacity`` distinct values."""
        return cls(max(1, math.ceil(capacity * bits_per_value / (64 * len(cls.WORDS)))))

    def block(self, column: str) -> Column:
        """Return the index of the block that a value hashes to."""
        return pmod(xxhash64(column), lit(self.blocks))

    def build(
        self, df: DataFrame, column: str, group_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Build one filter per group, as rows of ``group_keys, block`` and the block's words."""
        return df.groupBy(*group_keys, self.block(column).alias("block")).agg(
            *(bit_or(self._mask(column, word)).alias(word) for word in self.WORDS)
        )

    def contains(self, column: str) -> Column:
        """Return whether the value may be present. The row must be left-joined to its block."""
        masks = {word: self._mask(column, word) for word in self.WORDS}
        checks = (
            col(word).bitwiseAND(mask).eqNullSafe(mask) for word, mask in masks.items()
        )
        return reduce(operator.and_, checks)

    @staticmethod
    def _mask(column: str, word: str) -> Column:
        hashed = xxhash64(column, lit(word))
        return _bit_mask(hashed).bitwiseOR(_bit_mask(shiftright(hashed, 6)))
