"""Order-sensitive stream processing built on the batch operators.

A keyed state function would process all rows of a hot key in one Python task. Instead, these
helpers pass each micro-batch to ordinary DataFrame code, along with an event-time clock and the
few recent rows that the previous batch saved as state. Hot keys are split as they are in batch
jobs, and each detector has a single implementation for historical and streaming data.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from clicktide.functions.times import floor_to
from clicktide.operators.bursts import find_bursts
from clicktide.operators.lateness import with_watermark
from clicktide.operators.patterns import Pattern, match_pattern
from clicktide.operators.window_functions import WholeWindowFunction
from clicktide.operators.windows import Windows, clip_spans
from clicktide.session import cached
from clicktide.streaming.carry import BatchState, ScalarState, RollingBatchState
from clicktide.streaming.event_time import DUE_COLUMN, END_S, with_due_time
from clicktide.streaming.job import (
    END_OF_INPUT,
    BatchHandler,
    StreamJob,
    with_cached_batch,
)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's input rows, state from earlier batches, and previous and current clock."""

    batch_id: int
    rows: DataFrame
    carried: DataFrame
    previous_clock_s: int
    clock_s: int
    _caches: ExitStack = field(default_factory=ExitStack)

    def reuse(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until this micro-batch has been processed."""
        return self._caches.enter_context(cached(df))

    def take(
        self, handle: "TurnHandler", state: BatchState | RollingBatchState
    ) -> None:
        """Run ``handle`` on this micro-batch and save the rows it returns to ``state``."""
        with self._caches:
            state.leave(self.batch_id, self.clock_s, handle(self))


# Publishes a micro-batch's results and returns the rows to save as state for the next batch.
MicroBatchHandler = Callable[[MicroBatch], DataFrame]


def process_in_event_time_order(
    job: StreamJob,
    streams: Sequence[DataFrame],
    delay_s: int,
    handle: MicroBatchHandler,
    state_schema: StructType | str,
    timer_offsets_s: Sequence[int],
    grain_s: int = 1,
    only: Column | None = None,
    keep_s: int | None = None,
) -> None:
    """Buffer events until the watermark passes them, then deliver them to ``handle``.

    Event times are rounded down to ``grain_s``, and duplicate rows are collapsed into one with
    their count in ``cnt``. The state store holds only timer timestamps. Events are never looked up
    by key, so they are buffered in Parquet, which suits bulk writes.

    By the end of a batch, every event before its ``clock_s`` has been delivered. ``handle`` also
    runs when the watermark passes an event's time plus any of ``timer_offsets_s``, so deadlines
    fire for idle keys. All ``streams`` must have the same columns, and the slowest sets the clock.

    If ``keep_s`` is set, ``handle`` returns only the rows to append to the state, and they are
    retained for at least that long in event time.
    """
    columns = streams[0].columns
    if keep_s is None:
        state = BatchState(job.state_folder("time_order"), state_schema)
    else:
        state = RollingBatchState(
            job.state_folder("recent_turns"), state_schema, keep_s
        )
    watermarked = (
        reduce(
            DataFrame.unionByName,
            (job.watermarked(events, delay_s) for events in streams),
        )
        .where(lit(True) if only is None else only)
        .withColumn("epoch_s", floor_to("epoch_s", grain_s))
    )
    deadlines = array(
        *(col("epoch_s") + offset_s for offset_s in (grain_s, *timer_offsets_s))
    )
    timers = with_due_time(
        watermarked.select(DUE_COLUMN, explode(deadlines).alias("due_s")), "due_s"
    )
    fired_timers = timers.groupBy(DUE_COLUMN, "due_s").count().select("due_s")
    events = watermarked.select(*columns)
    event_buffer = BatchState(job.state_folder("waiting_events"), events.schema)

    @with_cached_batch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_clock_s, buffered = event_buffer.into(batch_df, batch_id)
        clock_s = batch_df.agg(greatest(F.max("due_s"), lit(previous_clock_s))).first()[
            0
        ]
        new_events = batch_df.where(col("epoch_s") > previous_clock_s - grain_s).select(
            *columns
        )
        pending = buffered.union(new_events)
        is_due = col("epoch_s") <= clock_s - grain_s
        if clock_s == previous_clock_s:
            state.pass_on(batch_df.sparkSession, batch_id)
        else:
            _, state_rows = state.into(batch_df, batch_id)
            due_events = (
                pending.where(is_due).groupBy(*columns).agg(count("*").alias("cnt"))
            )
            with cached(due_events) as rows:
                MicroBatch(batch_id, rows, state_rows, previous_clock_s, clock_s).take(
                    handle, state
                )
        event_buffer.leave(batch_id, clock_s, pending.where(~is_due))

    job.each_batch(
        "time_order",
        events.unionByName(fired_timers, allowMissingColumns=True),
        process_batch,
    )


def process_in_arrival_order(
    job: StreamJob,
    events: DataFrame,
    handle: MicroBatchHandler,
    state_schema: StructType | str,
) -> None:
    """Deliver events to ``handle`` as they arrive. The clock is the maximum event time seen so far.

    Files must arrive in ``seq`` order. An out-of-order file fails the job.
    """
    state = BatchState(job.state_folder("arrival_order"), state_schema)
    seq_state = ScalarState(job.state_folder("last_arrival"), (-(2**63) - 1,))

    @with_cached_batch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_clock_s, state_rows = state.into(batch_df, batch_id)
        time_s = when(col(END_OF_INPUT), END_S).otherwise(col("epoch_s"))
        clock_s, min_seq, max_seq = batch_df.agg(
            greatest(F.max(time_s), lit(previous_clock_s)), F.min("seq"), F.max("seq")
        ).first()
        [previous_max_seq] = seq_state.raise_to(
            batch_df.sparkSession, batch_id, max_seq
        )
        if min_seq is not None and min_seq < previous_max_seq:
            raise ValueError(
                f"seq {min_seq} landed after seq {previous_max_seq} had been processed"
            )
        rows = batch_df.where(isnull(END_OF_INPUT)).drop(END_OF_INPUT)
        MicroBatch(batch_id, rows, state_rows, previous_clock_s, clock_s).take(
            handle, state
        )

    job.each_batch("arrival_order", job.with_end_of_input(events), process_batch)


def with_marks(handle: MicroBatchHandler) -> MicroBatchHandler:
    """Wrap a ``process_in_arrival_order`` handler to add the cross-batch watermark ``mark_s``."""

    def wrapper(batch: MicroBatch) -> DataFrame:
        watermark_s = greatest("mark_s", lit(batch.previous_clock_s))
        watermarked = batch.reuse(
            with_watermark(batch.rows).withColumn("mark_s", watermark_s)
        )
        return handle(replace(batch, rows=watermarked))

    return wrapper


def advance_pattern(
    batch: MicroBatch, keys: Sequence[str], pattern: Pattern, fields: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the ``match_pattern`` rows resolved in this batch and the events to keep as state."""
    events = batch.carried.union(batch.rows.select(*batch.carried.columns))
    attempts = match_pattern(events, keys, pattern, fields)
    resolved = attempts.where(
        col("decided_s").between(batch.previous_clock_s, batch.clock_s - 1)
    )
    return resolved, events.where(col("epoch_s") > batch.clock_s - pattern.within_s)


def for_each_match(
    job: StreamJob,
    events: DataFrame,
    keys: Sequence[str],
    pattern: Pattern,
    delay_s: int,
    publish: BatchHandler,
    fields: Sequence[str] = (),
    only: Column | None = None,
) -> None:
    """Match a pattern on a stream and publish each match and each timeout once.

    Events that do not satisfy ``only`` advance the clock but are otherwise ignored.
    """
    if pattern.within_s is None:
        raise ValueError("a pattern on a stream needs a time limit")

    def process_batch(batch: MicroBatch) -> DataFrame:
        resolved, retained_events = advance_pattern(batch, keys, pattern, fields)
        publish(resolved, batch.batch_id)
        return retained_events

    process_in_event_time_order(
        job,
        [events],
        delay_s,
        process_batch,
        events.schema,
        [pattern.within_s],
        only=only,
    )


def for_each_burst(
    job: StreamJob,
    events: DataFrame,
    keys: Sequence[str],
    trigger_condition: Column,
    cancel_condition: Column,
    horizon_s: int,
    delay_s: int,
    publish: BatchHandler,
) -> None:
    """Detect bursts on a stream and publish each one once, after its deadline has passed.

    Events that match neither condition advance the clock but are otherwise ignored.
    """
    weight_expr = when(trigger_condition, 1).when(cancel_condition, -1).cast("bigint")
    weighted = events.select(*keys, "epoch_s", "seq", weight_expr.alias("weight"))
    weight = col("weight")
    # An open burst of any size is stored as two trigger events, at its first and last second.
    boundary_events = array(
        struct(col("first_s").alias("epoch_s"), col("size").alias("weight")),
        struct(col("last_s").alias("epoch_s"), lit(0).cast("bigint").alias("weight")),
    )

    def process_batch(batch: MicroBatch) -> DataFrame:
        rows = batch.rows.unionByName(batch.carried, allowMissingColumns=True)
        bursts = batch.reuse(find_bursts(rows, keys, weight >= 0, horizon_s, weight))
        is_closed = col("first_s") + horizon_s < batch.clock_s
        publish(bursts.where(is_closed), batch.batch_id)
        return bursts.where(~is_closed).select(*keys, inline(boundary_events))

    state_schema = weighted.drop("seq").schema
    has_weight = weight.isNotNull()
    process_in_event_time_order(
        job,
        [weighted],
        delay_s,
        process_batch,
        state_schema,
        [horizon_s + 1],
        only=has_weight,
    )


def for_each_window(
    job: StreamJob,
    events: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    window_fn: WholeWindowFunction,
    delay_s: int,
    publish: BatchHandler,
) -> None:
    """Apply ``window_fn`` once to all rows of each key and window when the window closes."""
    spans = window_fn.spans(events, windows, keys)

    def process_batch(batch: MicroBatch) -> DataFrame:
        copy_index = explode(sequence(lit(1), "cnt"))
        new_events = batch.rows.select("event.*", copy_index.alias("_copy"))
        current_spans = batch.carried.union(window_fn.spans(new_events, windows, keys))
        closing_spans = clip_spans(
            current_spans, windows, batch.previous_clock_s, batch.clock_s
        )
        publish(window_fn.apply_to_spans(closing_spans, windows, keys), batch.batch_id)
        return current_spans.where(col("last_end") > batch.clock_s)

    event_struct = struct(*dict.fromkeys([*keys, *window_fn.columns, "epoch_s"])).alias(
        "event"
    )
    timer_offsets_s = range(2 * windows.slide_s, windows.size_s + 1, windows.slide_s)
    streams = [events.select("epoch_s", event_struct)]
    process_in_event_time_order(
        job,
        streams,
        delay_s,
        process_batch,
        spans.schema,
        timer_offsets_s,
        windows.slide_s,
    )
