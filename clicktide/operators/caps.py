"""Daily caps on the number of events counted per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from clicktide.functions.times import DAY, period_end
from clicktide.operators.ranking import top_n
from clicktide.operators.timeline import EVENT_ORDER, Timeline

KEPT = "kept"
WARNING = "warning"
DROPPED = "dropped"


def with_reset_time(events: DataFrame) -> DataFrame:
    """Add ``reset_s``, the UTC midnight at which the event's day ends and its cap resets."""
    return events.withColumn("reset_s", period_end(DAY))


def with_daily_row_number(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``reset_s`` and ``nth``, the event's row number within its key and day."""
    return Timeline.of(with_reset_time(events), [*keys, "reset_s"]).numbered("nth").rows


def cap_status(cap: int) -> Column:
    """Return the status of the ``nth`` event. Only the first event over the cap is a warning."""
    nth = col("nth")
    return when(nth <= cap, KEPT).when(nth == cap + 1, WARNING).otherwise(DROPPED)


def first_n_per_day(events: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the rows of ``with_daily_row_number`` where ``nth`` is at most ``n``.

    For small ``n``, Spark drops the excess events of a hot key (such as a bot) before the shuffle.
    """
    if n > int(
        events.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_daily_row_number(events, keys).where(col("nth") <= n)
    first_events = top_n(with_reset_time(events), [*keys, "reset_s"], EVENT_ORDER, n)
    return first_events.select(*events.columns, "reset_s", col("rnk").alias("nth"))
