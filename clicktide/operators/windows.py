"""Counts over tumbling and sliding event-time windows.

``F.window`` copies each row once per window, up to 720 times for the windows used here. These
operators work on *spans* instead: rows that add their measures to every window ending between
``first_end`` and ``last_end``, inclusive. A span becomes one positive and one negative delta in a
running sum, so the cost scales with input size plus output size rather than their product.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from clicktide.functions.columns import ColumnLike
from clicktide.functions.times import floor_to, period_end
from clicktide.operators.spreading import spread

# Running sums restart after this many window lengths, which bounds the rows sorted together.
WINDOWS_PER_BLOCK = 4
# With at most this many windows per row, a key's counts in a block fit in one short array.
ARRAY_OVERLAP = 16


@dataclass(frozen=True)
class Windows:
    """Windows ``[end - size_s, end)`` whose ends are the multiples of ``slide_s``."""

    size_s: int
    slide_s: int

    def __post_init__(self) -> None:
        if self.slide_s <= 0 or self.size_s <= 0 or self.size_s % self.slide_s:
            raise ValueError("a window's size must be a positive multiple of its slide")

    @classmethod
    def tumbling(cls, size_s: int) -> Windows:
        """Create contiguous, non-overlapping windows."""
        return cls(size_s, size_s)

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size_s // self.slide_s

    def first_end(self, seconds: ColumnLike = "epoch_s") -> Column:
        """Return the end of the earliest window containing ``seconds``."""
        return period_end(self.slide_s, seconds)

    def last_end(self, seconds: ColumnLike = "epoch_s") -> Column:
        """Return the end of the latest window containing ``seconds``."""
        return floor_to(seconds, self.slide_s) + self.size_s

    def each_end(
        self, first: ColumnLike = "first_end", last: ColumnLike = "last_end"
    ) -> Column:
        """Explode into one ``window_end`` row per window from ``first`` to ``last``."""
        return explode(sequence(first, last, lit(self.slide_s))).alias("window_end")


def count_spans(
    events: DataFrame, windows: Windows, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events into one span per key and slide: ``keys, first_end, cnt, last_end``."""
    return (
        events.groupBy(*keys, windows.first_end().alias("first_end"))
        .agg(count("*").alias("cnt"))
        .withColumn("last_end", col("first_end") + (windows.size_s - windows.slide_s))
    )


def clip_spans(
    spans: DataFrame, windows: Windows, after_s: int, until_s: int
) -> DataFrame:
    """Clip spans to the windows that end in ``(after_s, until_s]``."""
    slide_s = windows.slide_s
    clipped = spans.withColumns(
        {
            "first_end": greatest("first_end", lit((after_s // slide_s + 1) * slide_s)),
            "last_end": least("last_end", lit(until_s // slide_s * slide_s)),
        }
    )
    return clipped.where(col("first_end") <= col("last_end"))


def split_into_blocks(spans: DataFrame, windows: Windows, block_s: int) -> DataFrame:
    """Split spans so that each one's window ends fall in one ``block`` of ``block_s`` seconds."""
    blocks = sequence(
        floor_to("first_end", block_s), floor_to("last_end", block_s), lit(block_s)
    )
    return spans.withColumn("block", explode(blocks)).withColumns(
        {
            "first_end": greatest("first_end", "block"),
            "last_end": least("last_end", col("block") + (block_s - windows.slide_s)),
        }
    )


def sum_blocks(
    block_spans: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    measures: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum measures per window, like ``sum_spans``, for spans already split into blocks."""
    endpoints = array(
        struct(col("first_end").alias("_at"), lit(1).alias("_sign")),
        struct(
            (col("last_end") + windows.slide_s).alias("_at"), lit(-1).alias("_sign")
        ),
    )
    deltas = (
        block_spans.select(*keys, "block", *measures, inline(endpoints))
        .groupBy(*keys, "block", "_at")
        .agg(*(F.sum(col(name) * col("_sign")).alias(name) for name in measures))
    )
    ordered_window = Window.partitionBy("block", *keys).orderBy("_at")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = deltas.select(
        *keys,
        col("_at").alias("first_end"),
        (lead("_at").over(ordered_window) - windows.slide_s).alias("last_end"),
        *(F.sum(name).over(running_window).alias(name) for name in measures),
    )
    non_empty = running_totals.where(sum(map(col, measures)) > 0)
    return non_empty.select(windows.each_end(), *keys, *measures)


def sum_into_arrays(
    spans: DataFrame, windows: Windows, keys: Sequence[str], measure: str = "cnt"
) -> DataFrame:
    """Return an array of per-window sums per key and window-sized block: ``block, keys, _counts``."""
    sums = [
        expr(
            f"sum(if(block + {offset_s} BETWEEN first_end AND last_end, `{measure}`, 0))"
        )
        for offset_s in range(0, windows.size_s, windows.slide_s)
    ]
    block_spans = spread(
        split_into_blocks(spans, windows, windows.size_s), "block", *keys
    )
    return block_spans.groupBy("block", *keys).agg(array(*sums).alias("_counts"))


def sum_spans(
    spans: DataFrame,
    windows: Windows,
    keys: Sequence[str] = (),
    measures: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum non-negative counts per window: ``window_end, keys, measures``. Omit all-zero rows.

    The spans must be pre-aggregated, so that a key has a bounded number of them per block.
    """
    if windows.overlap <= ARRAY_OVERLAP and len(measures) == 1:
        [measure], window_end = (
            measures,
            col("block") + col("_step").cast("bigint") * windows.slide_s,
        )
        return (
            sum_into_arrays(spans, windows, keys, measure)
            .select("block", *keys, posexplode("_counts").alias("_step", measure))
            .where(col(measure) > 0)
            .select(window_end.alias("window_end"), *keys, measure)
        )
    block_spans = split_into_blocks(spans, windows, WINDOWS_PER_BLOCK * windows.size_s)
    return sum_blocks(spread(block_spans, "block", *keys), windows, keys, measures)


def count_per_window(
    events: DataFrame, windows: Windows, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per window and key: ``window_end, keys, cnt``. Empty windows are omitted."""
    spans = count_spans(events, windows, keys)
    if windows.overlap == 1:
        return spans.select(col("first_end").alias("window_end"), *keys, "cnt")
    return sum_spans(spans, windows, keys)


def distinct_per_window(events: DataFrame, windows: Windows, column: str) -> DataFrame:
    """Return the exact distinct count of ``column`` per window: ``window_end, cnt``."""
    events = events.where(col(column).isNotNull())
    if windows.overlap == 1:
        by_window = events.groupBy(windows.first_end().alias("window_end"))
        return by_window.agg(count_distinct(column).alias("cnt"))

    # In a window-sized block, every span touches the block's start or end. A value's spans
    # therefore merge into one prefix and one suffix interval, however often it occurs.
    spans = events.select(
        column,
        windows.first_end().alias("first_end"),
        windows.last_end().alias("last_end"),
    )
    block, slide_s = col("block"), windows.slide_s
    is_prefix = col("first_end") == block
    next_block = block + windows.size_s
    interval_bounds = (
        split_into_blocks(spans, windows, windows.size_s)
        .groupBy("block", column)
        .agg(
            F.max(when(is_prefix, col("last_end"))).alias("until"),
            F.min(when(is_prefix, next_block).otherwise(col("first_end"))).alias(
                "again"
            ),
        )
    )
    intervals = array(
        struct(block.alias("first_end"), col("until").alias("last_end")),
        struct(
            greatest("again", col("until") + slide_s).alias("first_end"),
            (next_block - slide_s).alias("last_end"),
        ),
    )
    block_spans = interval_bounds.select(
        "block", inline(intervals), lit(1).alias("cnt")
    )
    return sum_blocks(
        block_spans.where(col("first_end") <= col("last_end")), windows, ()
    )
