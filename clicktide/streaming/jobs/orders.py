"""Streaming jobs for order payment timeouts and statuses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, isnull, lit, when

from clicktide.functions.times import DAY
from clicktide.operators.ranking import top_n
from clicktide.plans import orders
from clicktide.sources.tables import ORDER_EVENTS, Table
from clicktide.streaming.event_time import add_seconds_clamped
from clicktide.streaming.job import DEFAULT_DELAY_S, StreamJob
from clicktide.streaming.keyed_state import UNBOUNDED_RETENTION_S, aggregate_keyed_state
from clicktide.streaming.ordered import for_each_match
from clicktide.streaming.replay import replay

_TIMES = "order_id bigint, create_s bigint, pay_s bigint"
PAID_CREATIONS = Table("paid_orders", f"create_seq bigint, {_TIMES}, status string")
TIMED_OUT_CREATIONS = Table("timed_out_orders", PAID_CREATIONS.schema)
PAID_STATUSES = Table("paid_statuses", f"{_TIMES}, status string, revision bigint")
TIMEOUT_STATUSES = Table("timeout_statuses", PAID_STATUSES.schema)


def order_timeout(
    job: StreamJob,
    source: str,
    *,
    limit_s: int = orders.PAY_LIMIT_S,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Report each order creation as paid, or as timed out if unpaid after ``limit_s``."""
    is_paid = col("status") == orders.PAID

    def publish_outcomes(match_attempts: DataFrame, batch_id: int) -> None:
        routes = {PAID_CREATIONS: is_paid, TIMED_OUT_CREATIONS: ~is_paid}
        job.route(routes, orders.creation_outcomes(match_attempts), batch_id)

    pattern = orders.create_then_pay_pattern(limit_s)
    for_each_match(
        job,
        _read_order_steps(job, source),
        ["order_id"],
        pattern,
        delay_s,
        publish_outcomes,
    )


def order_status(
    job: StreamJob,
    source: str,
    *,
    limit_s: int = orders.PAY_LIMIT_S,
    retention_s: int = 7 * DAY,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Track each order's status, routing paid orders to one table and the rest to another.

    A status based on a missing event is provisional. If the event arrives within the retention
    period, a row with a higher revision supersedes it.
    """
    is_paid = col("status") == orders.PAID
    emit_time_s = when(
        isnull("pay_s"), add_seconds_clamped(limit_s + 1, "create_s")
    ).otherwise(add_seconds_clamped(1, greatest("create_s", "pay_s")))

    def publish_statuses(
        state: DataFrame, is_reached: Callable[[Column], Column], batch_id: int
    ) -> None:
        statuses = state.where(is_reached(emit_time_s)).withColumns(
            {
                "status": orders.payment_status(limit_s),
                "revision": lit(batch_id).cast("bigint"),
            }
        )
        job.route(
            {PAID_STATUSES: is_paid, TIMEOUT_STATUSES: ~is_paid}, statuses, batch_id
        )

    time_columns = orders.order_event_times()
    timer_s = when(
        orders.is_event_type(orders.CREATE), add_seconds_clamped(limit_s + 1)
    )
    events = _read_order_steps(job, source).withColumns(
        {**time_columns, "alarm_s": timer_s}
    )
    aggregations = dict.fromkeys(time_columns, F.min)
    aggregate_keyed_state(
        job,
        [events],
        ["order_id"],
        aggregations,
        retention_s + limit_s,
        delay_s,
        publish_statuses,
    )


def read_latest_statuses(job: StreamJob) -> DataFrame:
    """Return each order's latest status across both outputs of ``order_status``."""
    statuses = job.result(PAID_STATUSES).union(job.result(TIMEOUT_STATUSES))
    return top_n(statuses, ["order_id"], [desc("revision")], 1).drop("rnk", "revision")


def _read_order_steps(job: StreamJob, source: str) -> DataFrame:
    return orders.filter_create_and_pay_events(job.read(source, ORDER_EVENTS)).drop(
        "tx_id"
    )


def replay_order_timeout(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``order_timeout`` and return the union of both outputs."""
    job = replay(spark, tables, order_timeout, ORDER_EVENTS)
    return job.result(PAID_CREATIONS).union(job.result(TIMED_OUT_CREATIONS))


def replay_order_status(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``order_status`` and return each order's final status."""
    return read_latest_statuses(
        replay(
            spark, tables, order_status, ORDER_EVENTS, retention_s=UNBOUNDED_RETENTION_S
        )
    )
