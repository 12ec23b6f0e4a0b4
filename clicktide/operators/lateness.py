"""Per-row late data detection based on arrival order.

A row's *watermark* (``mark_s``) is the maximum event time among the rows that arrived before it.
Spark's built-in watermark advances only between micro-batches and drops late rows silently.
Per-row watermarks are independent of batching, and allow late rows to be kept and counted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, greatest, inline, least, lit, struct

from clicktide.functions.times import floor_to, period_end
from clicktide.operators.timeline import Timeline
from clicktide.operators.windows import Windows


def with_watermark(
    events: DataFrame, keys: Sequence[str] = (), spread_like: DataFrame | None = None
) -> DataFrame:
    """Add the watermark ``mark_s``, tracked per ``keys``. It is null on each key's first row."""
    timeline = Timeline.of(events, keys, ["seq"], spread_like)
    return timeline.max_before(mark_s=col("epoch_s")).rows


def find_window_closing_events(
    events: DataFrame, size_s: int, delay_s: int
) -> DataFrame:
    """Find the first row to advance the watermark ``delay_s`` past each tumbling window's end.

    Returns ``window_end, closing_seq``. This identifies the same late rows as per-row watermarks,
    without sorting the events.
    """
    window_end = period_end(size_s)
    closed_end = floor_to(col("epoch_s") - delay_s, size_s)
    entries = array(
        struct(window_end.alias("window_end"), lit(None).cast("bigint").alias("seq")),
        struct(closed_end.alias("window_end"), "seq"),
    )
    window_ends = (
        events.select(inline(entries))
        .groupBy("window_end")
        .agg(F.min("seq").alias("seq"))
    )
    latest_first = Window.orderBy(desc("window_end"))
    return window_ends.select(
        "window_end", F.min("seq").over(latest_first).alias("closing_seq")
    )


@dataclass(frozen=True)
class LatenessPolicy:
    """Defines when windows are published and how long late rows may still update them.

    A window is published when the watermark is ``delay_s`` past its end, and is finalized
    ``lateness_s`` after that. The column expressions require ``epoch_s`` and ``mark_s``.
    """

    windows: Windows
    delay_s: int = 0
    lateness_s: int = 0

    @property
    def grace_s(self) -> int:
        """Seconds the watermark must advance past a window's end to finalize it."""
        return self.delay_s + self.lateness_s

    def first_open_end(self) -> Column:
        """Return the end of the row's first open window, or one slide past its last if none."""
        return self._first_end_after(self.grace_s)

    def first_unpublished_end(self) -> Column:
        """Return the row's first unpublished window end, or one slide past its last if none."""
        return self._first_end_after(self.delay_s)

    def is_too_late(self) -> Column:
        """Return whether all of the row's windows were already finalized when it arrived."""
        return self.first_open_end() > self.windows.last_end()

    def _first_end_after(self, wait_s: int) -> Column:
        windows = self.windows
        earliest_end = greatest(
            windows.first_end(), windows.first_end(col("mark_s") - wait_s)
        )
        return least(earliest_end, windows.last_end() + windows.slide_s)
