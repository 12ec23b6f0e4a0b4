"""Streaming order status history in arrival order, including superseded statuses.

The first query reduces the feed to *steps*: rows with an earlier creation or payment time than any
preceding row for that order in the micro-batch, each tagged with the maximum event time seen before
it arrived. It also keeps pending deadlines in state and emits the order id when one expires. The
second query accumulates each order's steps in Spark's state store and rebuilds the history of the
updated orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from clicktide.functions.columns import all_not_null
from clicktide.operators.timeline import Timeline
from clicktide.plans import orders
from clicktide.sources.tables import ORDER_EVENTS, Table
from clicktide.streaming.carry import ScalarState
from clicktide.streaming.event_time import BEGINNING_S
from clicktide.streaming.job import StreamJob, with_cached_batch
from clicktide.streaming.ordered import MicroBatch, process_in_arrival_order, with_marks
from clicktide.streaming.replay import replay

HISTORY = Table(
    "status_history",
    "order_id bigint, version bigint, status string, create_s bigint, pay_s bigint",
)

DEADLINES_SCHEMA = "order_id bigint, deadline_s bigint"
UPDATES_SCHEMA = (
    "order_id bigint, turn bigint, clock_s bigint, step struct<"
    "seq: bigint, turn: bigint, mark_s: bigint, create_s: bigint, pay_s: bigint>"
)


def order_status_revisions(
    job: StreamJob,
    source: str,
    *,
    limit_s: int = orders.PAY_LIMIT_S,
    disorder_s: int = 0
) -> None:
    """Append every order status change to a history table, evaluating all orders after each row.

    The watermark is the maximum event time seen so far minus ``disorder_s``. An order with only a
    creation or only a payment gets its status once the watermark passes its deadline. The history
    is independent of micro-batch boundaries, and order state is never evicted.
    """

    @with_marks
    def send_updates(batch: MicroBatch) -> DataFrame:
        batch_id_col, clock_col = (
            lit(value).cast("bigint") for value in (batch.batch_id, batch.clock_s)
        )
        steps = batch.reuse(
            _extract_order_steps(batch.rows).withColumn("turn", batch_id_col)
        )
        deadlines = batch.carried.union(
            steps.select("order_id", _deadline(limit_s, disorder_s))
        )
        is_expired = col("deadline_s") < batch.clock_s
        step = struct("seq", "turn", "mark_s", "create_s", "pay_s").alias("step")
        updates = steps.select("order_id", step).unionByName(
            deadlines.where(is_expired).select("order_id"), allowMissingColumns=True
        )
        job.send(
            "news",
            updates.withColumns({"turn": batch_id_col, "clock_s": clock_col}),
            batch.batch_id,
        )
        return deadlines.where(~is_expired)

    events = job.read(source, ORDER_EVENTS).where(all_not_null("epoch_s")).drop("tx_id")
    process_in_arrival_order(job, events, send_updates, DEADLINES_SCHEMA)
    progress = ScalarState(job.state_folder("history_progress"), (-1, BEGINNING_S))
    progress_aggs = F.max("turn").alias("turn"), F.max("clock_s").alias("clock_s")

    @with_cached_batch
    def publish_history(order_state: DataFrame, batch_id: int) -> None:
        previous_batch_id, previous_clock_s = progress.raise_to(
            order_state.sparkSession, batch_id, *order_state.agg(*progress_aggs).first()
        )
        is_new = (col("turn") > previous_batch_id) | (
            col("expired_s") >= previous_clock_s
        )
        job.publish(
            HISTORY,
            _build_status_history(order_state, limit_s, disorder_s).where(is_new),
            batch_id,
        )

    updates_by_order = job.receive("news", UPDATES_SCHEMA).groupBy("order_id")
    order_state = updates_by_order.agg(
        collect_list("step").alias("steps"), *progress_aggs
    )
    job.each_batch("history", order_state, publish_history, mode="update")


def with_superseded_by(history: DataFrame) -> DataFrame:
    """Add ``superseded_by``, the status of the order's next version."""
    version_window = Window.partitionBy("order_id").orderBy("version")
    return history.withColumn("superseded_by", lead("status").over(version_window))


def _extract_order_steps(events: DataFrame) -> DataFrame:
    timeline = Timeline.of(
        orders.filter_create_and_pay_events(events), ["order_id", "event_type"], ["seq"]
    )
    with_prior_earliest = timeline.max_before(record=-col("epoch_s")).rows
    new_earliest_events = with_prior_earliest.where(
        isnull("record") | (-col("epoch_s") > col("record"))
    )
    return new_earliest_events.withColumns(orders.order_event_times())


def _deadline(limit_s: int, disorder_s: int) -> Column:
    """Return the inclusive deadline for a missing creation or payment, or null if both exist."""
    deadline_s = coalesce(col("create_s") + limit_s, "pay_s") + disorder_s
    return when(~all_not_null("create_s", "pay_s"), deadline_s)


def _build_status_history(
    order_state: DataFrame, limit_s: int, disorder_s: int
) -> DataFrame:
    """Build all status versions with their step's batch id (``turn``) and deadline (``expired_s``).

    Each step yields at most one status: immediately if the order has both a creation and a
    payment, and otherwise only if its deadline expires before the order's next step.
    """
    arrival_window = Window.partitionBy("order_id").orderBy("seq")
    steps = order_state.select(
        "order_id", col("clock_s").alias("now_s"), inline("steps")
    )
    snapshots = steps.withColumns(
        {
            "create_s": F.min("create_s").over(arrival_window),
            "pay_s": F.min("pay_s").over(arrival_window),
            "until_s": coalesce(lead("mark_s").over(arrival_window), "now_s"),
        }
    )
    return (
        snapshots.withColumn("expired_s", _deadline(limit_s, disorder_s))
        .where("expired_s IS NULL OR expired_s < until_s")
        .withColumn("status", orders.payment_status(limit_s))
        .withColumn("before", lag("status").over(arrival_window))
        .where("status IS DISTINCT FROM before")
        .withColumn("version", row_number().over(arrival_window).cast("bigint"))
    )


def replay_order_status_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events in arrival order and return the ``order_status_revisions`` history."""
    job = replay(spark, tables, order_status_revisions, ORDER_EVENTS, order="seq")
    return with_superseded_by(job.result(HISTORY))
