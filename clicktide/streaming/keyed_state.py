"""Long-lived keyed state, stored as one small entry per key in native streaming aggregations.

Each helper chains two queries. The first buffers events until the watermark passes them, so they
are emitted in event-time order. The second aggregates them into their key's state entry. As a
result, a micro-batch writes only the entries it updates, no Python runs in a task, and a hot key's
rows are partially aggregated in every task before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from clicktide.functions.times import period_end
from clicktide.operators.caps import first_n_per_day, with_reset_time
from clicktide.operators.timeline import EVENT_ORDER
from clicktide.streaming.carry import ScalarState
from clicktide.streaming.event_time import (
    DUE_COLUMN,
    with_due_time,
    group_by_window,
    add_seconds_clamped,
)
from clicktide.streaming.job import BatchHandler, StreamJob, with_cached_batch

# A retention period long enough that state never expires.
UNBOUNDED_RETENTION_S = 2**60

# Receives the state entries updated by a micro-batch, a predicate that checks whether the clock
# reached a given time in this batch, and the batch ID.
StateEntryHandler = Callable[[DataFrame, Callable[[Column], Column], int], None]


def aggregate_keyed_state(
    job: StreamJob,
    streams: Sequence[DataFrame],
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    retention_s: int,
    delay_s: int,
    handle: StateEntryHandler,
) -> None:
    """Aggregate columns per key and pass a key's state to ``handle`` when an event for it is due.

    ``aggregations`` maps column names to duplicate-insensitive aggregate functions, such as
    ``F.min``. An event is due at the end of its second, and again at its ``alarm_s``, if set. It is
    then retained for at least ``retention_s`` and at most twice as long. The slowest of the
    ``streams`` determines the event-time clock.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (job.watermarked(stream, delay_s) for stream in streams),
    )
    scheduled = events.withColumn(
        "due_s", explode(array_compact(array(add_seconds_clamped(1), "alarm_s")))
    )
    buffered = (
        with_due_time(scheduled, "due_s")
        .groupBy(DUE_COLUMN, "due_s", *keys)
        .agg(*agg_exprs)
    )
    due_events = job.hand_over("due_events", buffered.drop(DUE_COLUMN)).withColumn(
        "epoch_s", col("due_s") - 1
    )

    max_due_s = F.max("due_s").alias("due_s")
    is_unbounded = retention_s >= UNBOUNDED_RETENTION_S
    if is_unbounded:
        entries = due_events.groupBy(*keys).agg(*agg_exprs, max_due_s)
    else:
        # Spark evicts state by window. Each spans two retention periods and is read in the second.
        period_end_s = period_end(retention_s)
        window_ends = explode(array(period_end_s, period_end_s + retention_s))
        windowed_events = job.with_watermark(due_events, 0).withColumn(
            "window_end", window_ends
        )
        entries = group_by_window(windowed_events, keys).agg(*agg_exprs, max_due_s)
    clock_state = ScalarState(job.state_folder("keyed_clock"))

    @with_cached_batch
    def process_batch(updated_entries: DataFrame, batch_id: int) -> None:
        clock_s = updated_entries.agg(F.max("due_s")).first()[0]
        [previous_clock_s] = clock_state.raise_to(
            updated_entries.sparkSession, batch_id, clock_s
        )

        def is_reached(time_s: Column) -> Column:
            is_in_batch = time_s.between(previous_clock_s + 1, clock_s)
            if is_unbounded:
                return is_in_batch
            return is_in_batch & (
                period_end(retention_s, time_s - 1) == col("window_end")
            )

        if clock_s is not None:
            handle(updated_entries, is_reached, batch_id)

    # Spark 4.1 cannot cache a micro-batch with a known sort order. Coalescing drops that metadata.
    unordered = entries.coalesce(2**31 - 1)
    job.each_batch("keyed_state", unordered, process_batch, mode="update")


def emit_first_n_per_day(
    job: StreamJob,
    events: DataFrame,
    keys: Sequence[str],
    n: int,
    delay_s: int,
    publish: BatchHandler,
) -> None:
    """Publish each key's first ``n`` events per UTC day, numbered by event time in ``nth``.

    The state holds one count per key and day, plus the events that are not yet due, which are
    distributed across all tasks regardless of key.
    """
    buffered = (
        job.watermarked(events, delay_s).groupBy(DUE_COLUMN, *events.columns).count()
    )

    def select_first_n(due_events: DataFrame, _batch_id: int) -> DataFrame:
        copy_index = explode(sequence(lit(1), least("count", lit(n))))
        return first_n_per_day(
            due_events.withColumn("count", copy_index), keys, n
        ).select(*events.columns)

    # Count each event in two groups: its own, to emit it again, and null, for its key's total.
    candidates = job.with_watermark(
        job.relay("due_events", buffered, select_first_n, events.schema), 0
    )
    event = col("event")
    day_keys = [*keys, "reset_s"]
    event_groups = explode(array(struct(*events.columns), lit(None)))
    entries = with_reset_time(candidates).withColumn("event", event_groups)
    grouped = with_due_time(entries, coalesce(event.epoch_s + 1, "reset_s")).groupBy(
        DUE_COLUMN, *day_keys, event
    )

    def publish_numbered_events(updated_counts: DataFrame, batch_id: int) -> None:
        day_window = Window.partitionBy(*day_keys)
        count = col("count")
        previous_count = F.sum(when(event.isNull(), count).otherwise(-count)).over(
            day_window
        )
        running_count = F.sum(count).over(
            day_window.orderBy(*(event[name] for name in EVENT_ORDER))
        )
        numbered = updated_counts.withColumn("earlier", previous_count).where(
            event.isNotNull()
        )
        numbered = numbered.withColumn("last", col("earlier") + running_count)
        nth = explode(sequence(col("last") - count + 1, "last")).alias("nth")
        publish(numbered.select("event.*", nth).where(col("nth") <= n), batch_id)

    job.each_batch(
        "daily_counts", grouped.count(), publish_numbered_events, mode="update"
    )
