"""Burst detection: group events into fixed-length windows anchored at their first event.

A trigger event outside an open burst starts a new one, with a fixed deadline ``horizon_s`` later.
Triggers up to and including the deadline belong to the burst, and a cancelling event in that time
discards it. Because the deadline does not extend, this is not a session window.

Each burst's start depends on the previous one's, so a key's timestamps are scanned in order.
The scan is partitioned into time blocks, which distributes a continuously active key across tasks.
Only the last burst of a block can extend into the next, so it is carried over between blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    get,
    inline,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clicktide.functions.columns import search_sorted, join_null_safe, let
from clicktide.functions.times import floor_to
from clicktide.operators.timeline import EVENT_ORDER, Timeline

# A time block spans MIN_BLOCK_S seconds or HORIZONS_PER_BLOCK horizons, whichever is longer.
MIN_BLOCK_S, HORIZONS_PER_BLOCK = 4096, 16


def find_bursts(
    events: DataFrame,
    keys: Sequence[str],
    trigger_condition: Column,
    horizon_s: int,
    weight: Column | None = None,
) -> DataFrame:
    """Return each key's uncancelled bursts as ``keys, first_s, last_s, size``.

    Any event that does not match ``trigger_condition`` is a cancellation, so filter out unrelated
    events first. ``weight`` lets one row count as multiple triggers.
    """
    epoch_s = col("epoch_s")
    cancel_s = col("cancel_s")
    is_trigger = col("_is_trigger")
    flagged_events = events.select(
        *keys,
        *EVENT_ORDER,
        trigger_condition.eqNullSafe(True).alias("_is_trigger"),
        (lit(1) if weight is None else weight).alias("_weight"),
    )

    # Drop triggers cancelled within the same second, then aggregate the rest to one row per key
    # and second. This bounds the row count even for a hot key.
    triggers_per_second = (
        Timeline.of(flagged_events, keys)
        .following(cancel_s=when(~is_trigger, epoch_s))
        .rows.where(is_trigger & ~cancel_s.eqNullSafe(epoch_s))
        .groupBy(*keys, "cancel_s", "epoch_s")
        .agg(F.sum("_weight").alias("size"))
    )
    segment_keys = [*keys, "cancel_s"]
    block_s = max(MIN_BLOCK_S, HORIZONS_PER_BLOCK * horizon_s)
    blocks = triggers_per_second.groupBy(
        *segment_keys, floor_to(epoch_s, block_s).alias("block")
    ).agg(sort_array(collect_list(struct("epoch_s", "size"))).alias("seconds"))
    carryovers = _find_carryover_bursts(blocks, segment_keys, block_s, horizon_s)
    burst_starts = _prefix_scan(
        col("seconds.epoch_s"),
        col("open_s"),
        lambda open_s, event_s: when(event_s <= open_s + horizon_s, open_s).otherwise(
            event_s
        ),
    )
    assigned = zip_with(
        "seconds", burst_starts, lambda row, start: row.withField("first_s", start)
    )
    return (
        join_null_safe(blocks, carryovers, [*segment_keys, "block"], "left")
        .select(*segment_keys, inline(assigned))
        .where(cancel_s.isNull() | (cancel_s > col("first_s") + horizon_s))
        .groupBy(*keys, "first_s")
        .agg(F.max(epoch_s).alias("last_s"), F.sum("size").alias("size"))
    )


def _prefix_scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold ``step`` over ``values`` and return the integer accumulator after each element.

    Results are accumulated in a string, which Spark copies in bulk rather than element by element.
    """

    def make_state(current: Column, history: Column) -> Column:
        return struct(current, history).cast("struct<reached: bigint, trail: string>")

    def update_state(acc: Column, value: Column) -> Column:
        current = step(acc.reached, value)
        return make_state(current, concat_ws(",", acc.trail, current))

    final_state = aggregate(values, make_state(initial, lit(None)), update_state)
    return split(final_state.trail, ",").cast("array<bigint>")


def _find_carryover_bursts(
    blocks: DataFrame, segment_keys: Sequence[str], block_s: int, horizon_s: int
) -> DataFrame:
    """Find the bursts that may carry over into each block, as ``segment_keys, block, open_s``.

    ``open_s`` is the start of the previous block's last burst. Each block precomputes it for every
    possible start of its first burst, so the task that scans a whole segment reads only these
    small lookup tables.
    """

    def build_lookup(timestamps: Column) -> Column:
        def next_burst_start(open_s: Column, _: Column) -> Column:
            return coalesce(
                get(timestamps, search_sorted(timestamps, open_s + horizon_s)), open_s
            )

        iterations = F.slice(timestamps, 1, block_s // (horizon_s + 1))
        starts = F.slice(
            timestamps, 1, search_sorted(timestamps, col("block") + (horizon_s - 1)) + 1
        )
        return transform(
            starts,
            lambda start: struct(
                start.alias("first"),
                aggregate(iterations, start, next_burst_start).alias("last"),
            ),
        )

    def propagate_carryover(open_s: Column, lookup: Column) -> Column:
        candidates = F.filter(
            lookup, lambda row: open_s.isNull() | (row.first > open_s + horizon_s)
        )
        return candidates[0].last

    next_block = col("block") + block_s
    carryover_blocks = blocks.where(
        element_at("seconds", -1).epoch_s + horizon_s >= next_block
    )
    lookup_rows = let(col("seconds.epoch_s"), build_lookup)
    block_lookup = struct(next_block.alias("block"), lookup_rows.alias("rows"))
    lookups = carryover_blocks.groupBy(*segment_keys).agg(
        sort_array(collect_list(block_lookup)).alias("tables")
    )
    carryover_starts = _prefix_scan(col("tables.rows"), lit(None), propagate_carryover)
    return lookups.select(
        *segment_keys,
        inline(arrays_zip("tables.block", carryover_starts)).alias("block", "open_s"),
    )
