"""Skew-tolerant window operations over each key's ordered events.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task, so a crawler or a
service account stalls the job. A ``Timeline`` splits such hot keys into consecutive *slices*, runs
the window within each slice, and carries one summary row from slice to slice. Like Spark's range
partitioner, it picks boundaries from a sample; they affect load balancing but never the result.
Without a hot key, the plan is a plain window. Either way the source is read twice: once for the
sample, and once for the shuffle that windows and summaries share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    rand,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from clicktide.functions.columns import (
    with_pushdown_barrier,
    join_null_safe,
    null_to_zero,
    row_index_in_partition,
)
from clicktide.session import truncate_lineage, materialize, get_shuffle_partitions

EVENT_ORDER = ("epoch_s", "seq")

MIN_SLICE_ROWS_SETTING = "spark.clicktide.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 2000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 50
# Limits the sample, the boundaries in the plan, and the broadcast summaries (one row per slice).
MAX_SLICES = 8192
# Each sliced scan doubles the plan size, so longer chains materialize their rows once and then
# truncate the lineage of their summaries.
LAZY_SCANS = 3

SLICE, HEAVY = "_slice", "_heavy"


@dataclass(frozen=True)
class _Aggregator:
    """An associative aggregation in three forms: over a window, over a slice, and pairwise."""

    running: Callable[[Column], Column]
    total: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within keys. Each scan adds columns; chained scans share one shuffle."""

    _sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _has_slices: bool = False
    _scans: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = EVENT_ORDER,
        spread_like: DataFrame | None = None,
    ) -> Timeline:
        """Order ``df`` by the non-null ``order`` columns within ``keys``, or globally if no keys.

        Those columns are sampled eagerly to compute slice boundaries. ``spread_like`` is a cheaper
        DataFrame to sample instead, with a similar distribution, such as unparsed lines. If there
        is a hot key, all columns of ``df`` are shuffled, so select the needed ones first.
        """
        boundaries = _SliceBoundaries.place(
            df if spread_like is None else spread_like, keys, order
        )
        if boundaries is None:
            return cls(df, tuple(keys), tuple(order))
        # Spark reuses an exchange only if its consumers push no projection or filter of their own
        # into it. A generator blocks both kinds of pushdown.
        non_key_cols = {name: col(name) for name in df.columns if name not in keys}
        shuffled = (
            boundaries.number(df, SLICE)
            .repartition(*keys, SLICE)
            .select(
                *keys,
                SLICE,
                with_pushdown_barrier(
                    **non_key_cols, **{HEAVY: col(SLICE).isNotNull()}
                ),
            )
        )
        return cls(
            shuffled.select(*df.columns, SLICE, HEAVY), tuple(keys), tuple(order), True
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        return self._sliced.drop(SLICE, HEAVY)

    def previous(self, **values: Column) -> Timeline:
        """Add the last non-null value of each expression over the preceding rows."""
        return self._scan(values, self._picking(last, max_by))

    def following(self, **values: Column) -> Timeline:
        """Add the first non-null value of each expression over the following rows."""
        return self._scan(values, self._picking(last, min_by), direction=desc)

    def earliest(self, **values: Column) -> Timeline:
        """Add the first non-null value of each expression over the preceding rows."""
        return self._scan(values, self._picking(first, min_by))

    def max_before(self, **values: Column) -> Timeline:
        """Add the maximum of each expression over the preceding rows (null for the first row)."""
        return self._scan(values, _Aggregator(F.max, F.max, greatest))

    def sum_before(self, **values: Column) -> Timeline:
        """Add the sum of each expression over the preceding rows (0 for the first row)."""
        summed = self._scan(
            values,
            _Aggregator(F.sum, F.sum, lambda a, b: null_to_zero(a) + null_to_zero(b)),
        )
        filled = summed._sliced.withColumns(
            {name: null_to_zero(name) for name in values}
        )
        return replace(summed, _sliced=filled)

    def numbered(self, name: str) -> Timeline:
        """Add a 1-based row number within each key."""
        counted = self.sum_before(**{name: lit(1)})
        return replace(counted, _sliced=counted._sliced.withColumn(name, col(name) + 1))

    def _picking(
        self, window_fn: Callable[..., Column], agg_fn: Callable[..., Column]
    ) -> _Aggregator:
        return _Aggregator(
            running=lambda value: window_fn(value, ignorenulls=True),
            total=lambda value: agg_fn(
                value, when(value.isNotNull(), struct(*self.order))
            ),
            combine=(
                coalesce
                if window_fn is last
                else lambda local, carry: coalesce(carry, local)
            ),
        )

    def _scan(
        self,
        values: dict[str, Column],
        aggregator: _Aggregator,
        direction: Callable[[str], Column] = asc,
    ) -> Timeline:
        def preceding_window(
            partition_cols: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        slice_keys = (*self.keys, SLICE) if self._has_slices else self.keys
        slice_window = preceding_window(slice_keys, self.order)
        sliced = (
            materialize(self._sliced) if self._scans == LAZY_SCANS else self._sliced
        )
        scanned = sliced.withColumns(
            {
                name: aggregator.running(value).over(slice_window)
                for name, value in values.items()
            }
        )
        if not self._has_slices:
            return replace(self, _sliced=scanned)

        carry_cols = {name: f"_carried_{name}" for name in values}
        summary_window = preceding_window(self.keys, [SLICE])
        summaries = (
            sliced.where(col(HEAVY))
            .groupBy(*slice_keys)
            .agg(
                *(
                    aggregator.total(value).alias(carry_cols[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    c: aggregator.running(col(c)).over(summary_window)
                    for c in carry_cols.values()
                }
            )
        )
        if self._scans >= LAZY_SCANS:
            summaries = truncate_lineage(summaries)
        merged = (
            join_null_safe(scanned, broadcast(summaries), slice_keys, "left")
            .withColumns(
                {
                    name: aggregator.combine(col(name), col(c))
                    for name, c in carry_cols.items()
                }
            )
            .drop(*carry_cols.values())
        )
        return replace(self, _sliced=merged, _scans=self._scans + 1)


def split_heavy_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a slice ID column ``name`` that range-partitions each hot key by ``order``."""
    boundaries = _SliceBoundaries.place(df, keys, order)
    return (
        df.withColumn(name, lit(0))
        if boundaries is None
        else boundaries.number(df, name)
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """A sorted array of the ``position`` values at which hot keys are split."""

    position: Column
    points: Column
    size: int
    is_heavy: Column

    @classmethod
    def place(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> _SliceBoundaries | None:
        """Compute boundaries for keys that span more than two slices; None if no key does."""
        spark = df.sparkSession
        positions = df.select(*keys, *order)
        min_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        num_slices = min(
            SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES
        )
        position = struct(*keys, *order).cast(positions.schema.toNullable())
        key_hash = xxhash64(*keys) if keys else lit(0)
        samples_by_key = _sample_positions(
            positions, key_hash, position, SAMPLES_PER_SLICE * num_slices
        )
        estimated_rows = sum(
            weight for samples in samples_by_key.values() for _, weight in samples
        )
        rows_per_slice = max(min_rows, estimated_rows / num_slices)
        starts_by_key = {
            key: list(_slice_starts(samples, rows_per_slice))
            for key, samples in samples_by_key.items()
        }
        hot_keys = [key for key, starts in starts_by_key.items() if len(starts) >= 2]
        if not hot_keys:
            return None
        points = [point for key in hot_keys for point in starts_by_key[key]]
        points_array = from_json(
            lit(f"[{','.join(points)}]"), ArrayType(positions.schema)
        )
        return cls(
            position, sort_array(points_array), len(points), key_hash.isin(hot_keys)
        )

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a slice ID: the number of boundaries at or before the row, or null for non-hot keys.

        This is a binary search, unrolled so that it stays in generated code.
        """
        df = df.withColumns({"_position": self.position, name: when(self.is_heavy, 0)})
        slice_id = col(name)
        for power in reversed(range(self.size.bit_length())):
            probe = slice_id + (1 << power)
            boundary_reached = try_element_at(self.points, probe) <= col("_position")
            df = df.withColumn(name, when(boundary_reached, probe).otherwise(slice_id))
        return df.drop("_position")


def _sample_positions(
    df: DataFrame, key: Column, position: Column, sample_size: int
) -> dict[int, list[tuple[str, float]]]:
    """Sample up to ``sample_size`` positions as (JSON, weight) pairs, sorted within each key.

    A weight estimates how many rows the sample represents. This uses priority sampling (Duffield
    et al., 2007), which needs no row count up front. Later rows and partitions are increasingly
    downsampled, so the number of candidates grows only logarithmically with each.
    """
    downsample_factor = greatest(
        lit(1.0),
        (spark_partition_id() + 1) * (row_index_in_partition() + 1) / sample_size,
    )
    sample_struct = struct("position", to_json("position"), "weight", "draw")
    groups = (
        df.select(key, position, downsample_factor, rand(0))
        .toDF("key", "position", "weight", "draw")
        .where("draw * weight < 1")
        .orderBy("draw")
        .limit(sample_size)
        .groupBy("key")
        .agg(
            transform(
                sort_array(collect_list(sample_struct)),
                lambda s: s.dropFields("position"),
            )
        )
        .collect()
    )
    draws = [draw for _, samples in groups for *_, draw in samples]
    min_weight = 1 / max(draws) if len(draws) == sample_size else 1
    return {
        key: [(pos, max(weight, min_weight)) for pos, weight, _ in samples]
        for key, samples in groups
    }


def _slice_starts(
    samples: Sequence[tuple[str, float]], rows_per_slice: float
) -> Iterator[str]:
    """Yield the sampled positions that start each of a key's slices after the first."""
    row_count = 0.0
    for position, weight in samples:
        if row_count >= rows_per_slice:
            yield position
            row_count = 0.0
        row_count += weight
