"""Streaming window aggregations, backed by Spark's state store and finalized by the watermark.

Groups are keyed by integer window ends, exactly as in the batch operators. An additional timestamp
column in the grouping key tells Spark when the group is complete.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, timestamp_seconds

from clicktide.functions.columns import ColumnLike, as_column
from clicktide.functions.times import CALENDAR_LIMIT_S, floor_to, period_end
from clicktide.operators.windows import WINDOWS_PER_BLOCK, Windows

# The watermark column: the end of a row's event-time second, or of its window.
DUE_COLUMN = "due"

# Sentinel times before the first event and after the last, with headroom to avoid overflow.
BEGINNING_S, END_S = -(2**62), 2**62

# Up to this many windows per row, a second aggregation stage would cost more than it saves.
MAX_SINGLE_STAGE_OVERLAP = 100


def add_seconds_clamped(seconds: int, time_col: ColumnLike = "epoch_s") -> Column:
    """Add ``seconds`` to ``time_col``, clamping extreme values first to prevent overflow."""
    return least(greatest(time_col, lit(BEGINNING_S // 2)), lit(END_S // 2)) + seconds


def to_clamped_timestamp(epoch_s: ColumnLike) -> Column:
    """Convert epoch seconds to a timestamp, clamped to the range a watermark can advance past.

    Spark's watermark starts at 1970 and would drop anything earlier as late.
    """
    return timestamp_seconds(
        least(greatest(as_column(epoch_s), lit(1)), lit(CALENDAR_LIMIT_S))
    )


def with_due_time(stream: DataFrame, epoch_s: ColumnLike) -> DataFrame:
    """Replace the stream's watermark column with a timestamp derived from ``epoch_s``.

    The new column inherits the watermark through its metadata, as the result of ``F.window`` does.
    """
    due_time = to_clamped_timestamp(epoch_s).alias(
        DUE_COLUMN, metadata=stream.schema[DUE_COLUMN].metadata
    )
    return stream.select(
        due_time, *(name for name in stream.columns if name != DUE_COLUMN)
    )


def group_by_window(stream: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    """Group a watermarked stream by its ``window_end`` column and ``keys``."""
    return with_due_time(stream, "window_end").groupBy(DUE_COLUMN, "window_end", *keys)


def group_by_tumbling_window(
    events: DataFrame, window_s: int, keys: Sequence[str] = ()
) -> GroupedData:
    """Group watermarked events by tumbling window and ``keys``."""
    return group_by_window(events.withColumn("window_end", period_end(window_s)), keys)


def count_per_window(
    events: DataFrame, windows: Windows, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per window and key for append mode, returning ``window_end, keys, cnt``.

    Events are pre-aggregated per slide, so window overlap does not multiply the work per event.
    Finalized slides are then rolled up into windows. High overlaps use two stages, for example
    24 slides into two minutes and 30 of those into an hour, instead of 720 at once.
    """
    counts = group_by_tumbling_window(events, windows.slide_s, keys).agg(
        count("*").alias("cnt")
    )
    pane_s = windows.slide_s
    block_s = WINDOWS_PER_BLOCK * windows.size_s
    for num_panes in _factor_overlap(windows.overlap):
        stage_windows = Windows(num_panes * pane_s, pane_s)
        last_end = col("window_end") + (stage_windows.size_s - pane_s)
        # Adjacent panes share windows. Colocate them for partial aggregation before the next shuffle.
        colocated = counts.repartition(*keys, floor_to("window_end", block_s))
        exploded = colocated.select(
            DUE_COLUMN, stage_windows.each_end("window_end", last_end), *keys, "cnt"
        )
        counts = group_by_window(exploded, keys).agg(F.sum("cnt").alias("cnt"))
        pane_s = stage_windows.size_s
    return counts.drop(DUE_COLUMN)


def _factor_overlap(overlap: int) -> list[int]:
    """Return factors above 1 whose product is ``overlap``, using the closest pair if it is large."""
    limit = math.isqrt(overlap) if overlap > MAX_SINGLE_STAGE_OVERLAP else 1
    first_factor = max(
        factor for factor in range(1, limit + 1) if overlap % factor == 0
    )
    return [factor for factor in (first_factor, overlap // first_factor) if factor > 1]
