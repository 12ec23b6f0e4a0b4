"""Streaming jobs that match and reconcile payments with receipts."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, pmod, struct, when

from clicktide.functions.times import DAY
from clicktide.plans import payments
from clicktide.sources.feeds import ORDER_FEED, RECEIPT_FEED
from clicktide.sources.tables import ORDER_EVENTS, PAY_RECEIPTS, Table
from clicktide.streaming.event_time import DUE_COLUMN, add_seconds_clamped
from clicktide.streaming.job import DEFAULT_DELAY_S, StreamJob
from clicktide.streaming.keyed_state import UNBOUNDED_RETENTION_S, aggregate_keyed_state
from clicktide.streaming.replay import replay
from clicktide.streaming.text_input import read_records

PAIRS = Table(
    "payment_pairs",
    "pay_seq bigint, receipt_seq bigint, tx_id string, order_id bigint, event_type string, "
    "pay_s bigint, pay_channel string, receipt_s bigint",
)
RECONCILIATION_TABLES = {
    status: Table(
        status,
        "tx_id string, status string, order_id bigint, pay_s bigint, pay_channel string, "
        "receipt_s bigint",
    )
    for status in payments.STATUSES
}


def match_payments(
    job: StreamJob,
    order_source: str,
    receipt_source: str,
    *,
    before_s: int = payments.RECEIPT_BEFORE_S,
    after_s: int = payments.RECEIPT_AFTER_S,
    delay_s: int = DEFAULT_DELAY_S,
    salts: int = 4,
) -> None:
    """Interval-join payments to their receipts from ``before_s`` earlier to ``after_s`` later.

    Spark does not split skewed keys in a streaming join, so the join key is salted: each
    transaction's payments are spread across the salts and its receipts are replicated to all of
    them. The number of salts must stay the same for the lifetime of a checkpoint.
    """
    payment_events, receipts = (
        job.watermarked(stream, delay_s)
        for stream in _read_orders_and_receipts(job, order_source, receipt_source)
    )
    payment_events = payment_events.withColumn("salt", pmod(F.hash("seq"), lit(salts)))
    receipts = receipts.withColumnRenamed(DUE_COLUMN, "receipt_due").withColumn(
        "receipt_salt", explode(lit(list(range(salts))))
    )
    # Repeat the time bounds on the watermarked columns so that Spark can evict join state.
    time_bounds = col("receipt_due").between(
        col(DUE_COLUMN) - expr(f"INTERVAL {max(before_s, 0)} SECONDS"),
        col(DUE_COLUMN) + expr(f"INTERVAL {max(after_s, 0)} SECONDS"),
    )
    same_salt = col("salt") == col("receipt_salt")
    job.append(
        PAIRS,
        payments.join_payments_to_receipts(
            payment_events, receipts, before_s, after_s, time_bounds & same_salt
        ),
    )


def reconcile_payments(
    job: StreamJob,
    order_source: str,
    receipt_source: str,
    *,
    wait_s: int = payments.WAIT_S,
    retention_s: int = 7 * DAY,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Route transactions to three outputs: matched, unmatched payments and unmatched receipts.

    Only the first payment and the first receipt of a transaction are used. Its id stays in state
    for the retention period, so that duplicates and refunds are not reported as new.
    """
    payment_events, receipts = _read_orders_and_receipts(
        job, order_source, receipt_source
    )
    _reconcile(job, payment_events, receipts, ["seq"], wait_s, retention_s, delay_s)


def reconcile_from_files(
    job: StreamJob,
    order_files: str,
    receipt_files: str,
    *,
    wait_s: int = payments.WAIT_S,
    retention_s: int = 7 * DAY,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Reconcile like ``reconcile_payments``, reading raw text files from two landing directories.

    Invalid lines go to ``rejected_order`` and ``rejected_receipt``. Timestamp ties within a
    transaction are broken by the smallest order id or channel, so file order does not matter.
    """
    payment_events = payments.filter_valid_transactions(
        read_records(job, order_files, ORDER_FEED)
    )
    receipts = payments.filter_valid_transactions(
        read_records(job, receipt_files, RECEIPT_FEED)
    )
    _reconcile(job, payment_events, receipts, [], wait_s, retention_s, delay_s)


def read_reconciliation_results(job: StreamJob) -> DataFrame:
    """Return the union of the three reconciliation outputs written so far."""
    return reduce(DataFrame.union, map(job.result, RECONCILIATION_TABLES.values()))


def _reconcile(
    job: StreamJob,
    payment_events: DataFrame,
    receipts: DataFrame,
    tiebreakers: list[str],
    wait_s: int,
    retention_s: int,
    delay_s: int,
) -> None:
    status = col("status")
    last_event_s = greatest("pay_s", "receipt_s")
    emit_time_s = add_seconds_clamped(1, last_event_s) + when(
        status == payments.MATCHED, 0
    ).otherwise(wait_s)

    def publish_results(
        state: DataFrame, is_reached: Callable[[Column], Column], batch_id: int
    ) -> None:
        nested_fields = (
            "pay.order_id",
            "pay.pay_s",
            "receipt.pay_channel",
            "receipt.receipt_s",
        )
        reconciled = payments.reconcile(
            state.select("*", *nested_fields), wait_s, keep=state.columns
        )
        routes = {
            table: status == name for name, table in RECONCILIATION_TABLES.items()
        }
        job.route(routes, reconciled.where(is_reached(emit_time_s)), batch_id)

    def build_state_input(
        events: DataFrame, struct_name: str, detail_column: str
    ) -> DataFrame:
        event_struct = struct(
            col("epoch_s").alias(f"{struct_name}_s"), *tiebreakers, detail_column
        ).alias(struct_name)
        return events.select(
            "tx_id",
            "epoch_s",
            event_struct,
            add_seconds_clamped(wait_s + 1).alias("alarm_s"),
        )

    streams = [
        build_state_input(payment_events, "pay", "order_id"),
        build_state_input(receipts, "receipt", "pay_channel"),
    ]
    aggregations = {"pay": F.min, "receipt": F.min}
    aggregate_keyed_state(
        job,
        streams,
        ["tx_id"],
        aggregations,
        retention_s + 2 * wait_s,
        delay_s,
        publish_results,
    )


def _read_orders_and_receipts(
    job: StreamJob, order_source: str, receipt_source: str
) -> list[DataFrame]:
    return [
        payments.filter_valid_transactions(job.read(order_source, ORDER_EVENTS)),
        payments.filter_valid_transactions(job.read(receipt_source, PAY_RECEIPTS)),
    ]


def replay_match_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``match_payments`` and return the matched pairs."""
    return replay(spark, tables, match_payments, ORDER_EVENTS, PAY_RECEIPTS).result(
        PAIRS
    )


def replay_reconcile_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``reconcile_payments`` and return the union of its outputs."""
    job = replay(
        spark,
        tables,
        reconcile_payments,
        ORDER_EVENTS,
        PAY_RECEIPTS,
        retention_s=UNBOUNDED_RETENTION_S,
    )
    return read_reconciliation_results(job)
