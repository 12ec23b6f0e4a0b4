"""Order payment status and timeout detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from clicktide.functions.columns import all_not_null
from clicktide.functions.times import HOUR, MINUTE, period_end
from clicktide.operators.patterns import Pattern, match_pattern
from clicktide.sources.tables import ORDER_EVENTS

PAY_LIMIT_S = 15 * MINUTE

# Values of the event_type column, and order statuses spelled as downstream consumers expect.
CREATE, PAY = "create", "pay"
PAID = "payed"
TIMED_OUT = "timeout"
PAID_LATE = "payed but already timeout"
PAID_NOT_CREATED = "payed but not created"

DELAY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def is_event_type(event_type: str) -> Column:
    """Return a predicate that is true for rows with the given event type."""
    return col("event_type") == event_type


def filter_create_and_pay_events(events: DataFrame) -> DataFrame:
    """Keep create and pay events with a non-null order ID and timestamp."""
    return events.where(
        all_not_null("order_id", "epoch_s") & col("event_type").isin(CREATE, PAY)
    )


def create_then_pay_pattern(limit_s: int) -> Pattern:
    """Build a pattern matching a create event and the next pay event less than ``limit_s`` later."""
    return (
        Pattern.begin(CREATE, is_event_type(CREATE))
        .followed_by(PAY, is_event_type(PAY))
        .within(limit_s)
    )


def creation_outcomes(matches: DataFrame) -> DataFrame:
    """Label each ``create_then_pay_pattern`` match as paid if complete, otherwise timed out."""
    return matches.select(
        col("create.seq").alias("create_seq"),
        "order_id",
        col("create.epoch_s").alias("create_s"),
        col("pay.epoch_s").alias("pay_s"),
        when(col("complete"), PAID).otherwise(TIMED_OUT).alias("status"),
    )


def order_event_times() -> dict[str, Column]:
    """Return ``create_s`` and ``pay_s`` timestamp expressions, each null for other event types."""
    return {
        f"{event_type}_s": when(is_event_type(event_type), col("epoch_s"))
        for event_type in (CREATE, PAY)
    }


def earliest_event_times() -> list[Column]:
    """Return aggregate expressions for an order's earliest ``create_s`` and ``pay_s``."""
    return [
        F.min(event_time).alias(name)
        for name, event_time in order_event_times().items()
    ]


def payment_status(limit_s: int) -> Column:
    """Derive an order's payment status from its ``create_s`` and ``pay_s``."""
    create_s = col("create_s")
    pay_s = col("pay_s")
    return (
        when(pay_s.isNull(), TIMED_OUT)
        .when(create_s.isNull(), PAID_NOT_CREATED)
        .when(pay_s - create_s <= limit_s, PAID)
        .otherwise(PAID_LATE)
    )


def order_timeout(
    spark: SparkSession, tables: str, *, limit_s: int = PAY_LIMIT_S
) -> DataFrame:
    """Check whether a payment followed each create event in less than ``limit_s`` seconds."""
    events = filter_create_and_pay_events(ORDER_EVENTS.read(spark, tables))
    return creation_outcomes(
        match_pattern(events, ["order_id"], create_then_pay_pattern(limit_s))
    )


def order_status(
    spark: SparkSession, tables: str, *, limit_s: int = PAY_LIMIT_S
) -> DataFrame:
    """Compute each order's final status from its earliest create and pay events."""
    events = filter_create_and_pay_events(ORDER_EVENTS.read(spark, tables))
    orders = events.groupBy("order_id").agg(*earliest_event_times())
    return orders.withColumn("status", payment_status(limit_s))


def payment_delay_quantiles(
    spark: SparkSession, tables: str, *, window_s: int = HOUR, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate payment delay quantiles per window of order creation time.

    Each quantile is an observed delay, with a relative rank error of at most ``1 / accuracy``.
    """
    delay_s = col("pay_s") - col("create_s")
    quantiles = percentile_approx(delay_s, list(DELAY_QUANTILES.values()), accuracy)
    return (
        order_status(spark, tables)
        .where(all_not_null("create_s", "pay_s"))
        .groupBy(period_end(window_s, "create_s").alias("window_end"))
        .agg(
            count("*").alias("paid_orders"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )
