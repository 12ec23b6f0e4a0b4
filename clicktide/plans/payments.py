"""Reconciliation of order payments against payment provider receipts.

Any order event with a timestamp and a transaction ID counts as a payment. Receipts require the
same two fields. Transaction IDs must match exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    try_subtract,
    when,
)

from clicktide.functions.columns import all_not_null
from clicktide.functions.parsing import empty_as_null
from clicktide.functions.times import HOUR, period_end
from clicktide.operators.joins import first_per_key, interval_join
from clicktide.operators.timeline import EVENT_ORDER
from clicktide.plans import orders
from clicktide.sources.feeds import ORDER_FEED, RECEIPT_FEED, Feed, is_valid
from clicktide.sources.sinks import overwrite_partitioned_by_tag, overwrite_text
from clicktide.sources.tables import ORDER_EVENTS, PAY_RECEIPTS
from clicktide.sources.text_files import read_lines

WAIT_S = 5
RECEIPT_BEFORE_S, RECEIPT_AFTER_S = 3, 5

MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
STATUSES = (MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT)


def filter_valid_transactions(df: DataFrame) -> DataFrame:
    """Keep order events or receipts with a timestamp and a non-empty transaction ID."""
    return df.where(all_not_null("epoch_s") & (col("tx_id") != ""))


def join_payments_to_receipts(
    payments: DataFrame,
    receipts: DataFrame,
    before_s: int,
    after_s: int,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join each payment to its receipts from ``before_s`` before to ``after_s`` after it."""
    joined = interval_join(
        payments.withColumnsRenamed({"seq": "pay_seq", "epoch_s": "pay_s"}),
        receipts.withColumnsRenamed({"seq": "receipt_seq", "epoch_s": "receipt_s"}),
        "tx_id",
        ("pay_s", "receipt_s"),
        before_s,
        after_s,
        also=extra_condition,
    )
    payment_cols = ["order_id", "event_type", "pay_s"]
    receipt_cols = ["pay_channel", "receipt_s"]
    return joined.select(
        "pay_seq", "receipt_seq", "tx_id", *payment_cols, *receipt_cols
    )


def join_transaction_sides(
    first_payments: DataFrame, first_receipts: DataFrame
) -> DataFrame:
    """Full outer join payments and receipts on ``tx_id``, which must be unique in each input."""
    payments = first_payments.select("tx_id", "order_id", col("epoch_s").alias("pay_s"))
    receipts = first_receipts.select(
        "tx_id", "pay_channel", col("epoch_s").alias("receipt_s")
    )
    return payments.join(receipts, "tx_id", "full")


def reconcile(
    transactions: DataFrame, wait_s: int, keep: Sequence[str] = ("tx_id",)
) -> DataFrame:
    """Emit one matched row per transaction, or an unmatched row for each side present.

    Expects the output of ``join_transaction_sides``. Columns in ``keep`` are passed through.
    """
    status = col("status")
    statuses = when(
        try_subtract("receipt_s", "pay_s").between(-wait_s, wait_s), array(lit(MATCHED))
    ).otherwise(
        array(
            when(all_not_null("pay_s"), UNMATCHED_PAY),
            when(all_not_null("receipt_s"), UNMATCHED_RECEIPT),
        )
    )

    def null_if_status(excluded_status: str, *names: str) -> list[Column]:
        return [
            when(status != excluded_status, col(name)).alias(name) for name in names
        ]

    return (
        transactions.withColumn("status", explode(statuses))
        .where(status.isNotNull())
        .select(
            *keep,
            "status",
            *null_if_status(UNMATCHED_RECEIPT, "order_id", "pay_s"),
            *null_if_status(UNMATCHED_PAY, "pay_channel", "receipt_s"),
        )
    )


def match_payments(
    spark: SparkSession,
    tables: str,
    *,
    before_s: int = RECEIPT_BEFORE_S,
    after_s: int = RECEIPT_AFTER_S,
) -> DataFrame:
    """Match payments to their receipts from ``before_s`` seconds before to ``after_s`` after."""
    return join_payments_to_receipts(
        *_read_payments_and_receipts(spark, tables), before_s, after_s
    )


def reconcile_payments(
    spark: SparkSession, tables: str, *, wait_s: int = WAIT_S
) -> DataFrame:
    """Match each transaction's first payment and receipt if at most ``wait_s`` seconds apart."""
    return reconcile(_read_transactions(spark, tables), wait_s)


def reconcile_from_files(
    spark: SparkSession,
    order_files: str,
    receipt_files: str,
    output: str,
    *,
    wait_s: int = WAIT_S,
) -> DataFrame:
    """Reconcile raw order and receipt text files and write the result partitioned by status.

    Overwrites <output>/reconciled and writes invalid lines to <output>/quarantine. Each side is
    deduplicated to the earliest record per transaction, with ties broken by the smallest order
    ID or channel.
    """

    def ingest_and_deduplicate(feed: Feed, source: str, tiebreak_col: str) -> DataFrame:
        parsed = feed.parse(read_lines(spark, source))
        overwrite_text(parsed.where(~is_valid()), f"{output}/quarantine/{feed.name}")
        valid_records = filter_valid_transactions(parsed.where(is_valid()))
        sort_cols = ["epoch_s", tiebreak_col]
        return first_per_key(
            valid_records.select("tx_id", *sort_cols), ["tx_id"], sort_cols
        )

    transactions = join_transaction_sides(
        ingest_and_deduplicate(ORDER_FEED, order_files, "order_id"),
        ingest_and_deduplicate(RECEIPT_FEED, receipt_files, "pay_channel"),
    )
    return overwrite_partitioned_by_tag(
        reconcile(transactions, wait_s), f"{output}/reconciled", "status", STATUSES
    )


def reconciliation_breaks(
    spark: SparkSession, tables: str, *, wait_s: int = WAIT_S
) -> DataFrame:
    """Classify reconciliation breaks: a missing side, an early or late receipt, or duplicates."""
    payments, receipts = _read_payments_and_receipts(spark, tables)
    combined = payments.select("tx_id", col("epoch_s").alias("pay_s")).unionByName(
        receipts.select("tx_id", col("epoch_s").alias("receipt_s")),
        allowMissingColumns=True,
    )
    tx_stats = combined.groupBy("tx_id").agg(
        count("pay_s").alias("pays"),
        count("receipt_s").alias("receipts"),
        (F.min("receipt_s") - F.min("pay_s")).alias("lag_s"),
    )
    reason = (
        when(col("receipts") == 0, "no_receipt")
        .when(col("pays") == 0, "no_payment")
        .when(col("lag_s") < -wait_s, "receipt_early")
        .when(col("lag_s") > wait_s, "receipt_late")
        .when(greatest("pays", "receipts") > 1, "repeated")
    )
    classified = tx_stats.select(
        "tx_id", reason.alias("reason"), "pays", "receipts", "lag_s"
    )
    return classified.where(all_not_null("reason"))


def payment_channel_health(
    spark: SparkSession, tables: str, *, wait_s: int = WAIT_S, window_s: int = HOUR
) -> DataFrame:
    """Compute receipt match counts and lag statistics per window and payment channel."""
    lag_s = col("receipt_s") - col("pay_s")
    return (
        _read_transactions(spark, tables)
        .where(all_not_null("receipt_s"))
        .groupBy(period_end(window_s, "receipt_s").alias("window_end"), "pay_channel")
        .agg(
            count("*").alias("receipts"),
            count_if(lag_s.between(-wait_s, wait_s)).alias("matched"),
            count_if(lag_s.isNull()).alias("orphans"),
            avg(lag_s).alias("mean_lag_s"),
            F.max(lag_s).alias("max_lag_s"),
        )
    )


def order_settlement(
    spark: SparkSession,
    tables: str,
    *,
    limit_s: int = orders.PAY_LIMIT_S,
    wait_s: int = WAIT_S,
) -> DataFrame:
    """Report each order's payment status and its number of transactions confirmed by a receipt."""
    events = orders.filter_create_and_pay_events(
        ORDER_EVENTS.read(spark, tables)
    ).withColumn(
        "tx_id", when(orders.is_event_type(orders.PAY), empty_as_null("tx_id"))
    )
    payments = (
        events.where(all_not_null("tx_id"))
        .select("order_id", "tx_id", "epoch_s")
        .distinct()
    )
    receipts = filter_valid_transactions(PAY_RECEIPTS.read(spark, tables))
    receipt_times = receipts.select(
        "tx_id", col("epoch_s").alias("receipt_s")
    ).distinct()
    confirmations = interval_join(
        payments,
        receipt_times,
        "tx_id",
        ("epoch_s", "receipt_s"),
        wait_s,
        wait_s,
        "left_semi",
    ).select("order_id", "tx_id", lit(True).alias("confirmed"))

    status = orders.payment_status(limit_s)
    return (
        events.unionByName(confirmations, allowMissingColumns=True)
        .groupBy("order_id", "tx_id")
        .agg(*orders.earliest_event_times(), bool_or("confirmed").alias("confirmed"))
        .groupBy("order_id")
        .agg(
            F.min("create_s").alias("create_s"),
            F.min("pay_s").alias("pay_s"),
            count("tx_id").alias("tx_count"),
            count("confirmed").alias("confirmed"),
        )
        .select(
            "order_id",
            status.alias("status"),
            "tx_count",
            "confirmed",
            ((status == orders.PAID) & (col("confirmed") > 0)).alias("settled"),
        )
    )


def _read_payments_and_receipts(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return (
        filter_valid_transactions(ORDER_EVENTS.read(spark, tables)),
        filter_valid_transactions(PAY_RECEIPTS.read(spark, tables)),
    )


def _read_transactions(spark: SparkSession, tables: str) -> DataFrame:
    payments, receipts = _read_payments_and_receipts(spark, tables)
    return join_transaction_sides(
        first_per_key(payments.select("tx_id", *EVENT_ORDER, "order_id"), ["tx_id"]),
        first_per_key(receipts, ["tx_id"]),
    )
