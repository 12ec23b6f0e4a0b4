"""Event-time interval joins and related join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from clicktide.functions.times import floor_div
from clicktide.operators.timeline import EVENT_ORDER

# Wider buckets replicate fewer rows; narrower ones reduce comparisons for a hot key.
INTERVALS_PER_BUCKET = 4
MAX_BROADCAST_ROWS = 500_000


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_columns: tuple[str, str],
    before_s: int,
    after_s: int,
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on ``key`` where the right row is between ``before_s`` before and ``after_s`` after
    the left row, inclusive. Supports both batch and streaming DataFrames.

    ``time_columns`` names the left and right time columns, and ``key`` must be the only column name
    the two sides share. ``how`` is ``inner`` or ``left_semi``; ``also`` is an extra join condition.

    The join key includes a time bucket, so a hot key's rows are distributed across tasks and
    compared only with rows nearby in time. Each right row is replicated to every bucket that could
    contain a match (at most two).
    """
    if how not in ("inner", "left_semi"):
        raise ValueError("an interval join is 'inner' or 'left_semi'")
    if before_s + after_s < 0:
        raise ValueError("the interval is empty")
    left_s, right_s = map(col, time_columns)
    lag_s = right_s - left_s
    bucket_s = INTERVALS_PER_BUCKET * (before_s + after_s + 1)
    candidate_buckets = sequence(
        floor_div(right_s - after_s, bucket_s), floor_div(right_s + before_s, bucket_s)
    )
    condition = [
        col(key) == col("_right_key"),
        col("_bucket") == col("_right_bucket"),
        # Avoid a pair of inequalities, which a streaming join would try to parse as time bounds.
        lag_s == greatest(least(lag_s, lit(after_s)), lit(-before_s)),
        *([] if also is None else [also]),
    ]
    bucketed_right = right.withColumnRenamed(key, "_right_key").withColumn(
        "_right_bucket", explode(candidate_buckets)
    )
    return (
        left.withColumn("_bucket", floor_div(left_s, bucket_s))
        .join(bucketed_right, condition, how)
        .drop("_bucket", "_right_key", "_right_bucket")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the first row per key, nulls first. Each task shuffles only one row per key."""
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*order, *other_columns)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*")


def broadcast_if_small(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``MAX_BROADCAST_ROWS``.

    Runs a count, so use it on cached or materialized data with narrow rows. If ``df`` collects
    other rows into arrays, pass those as ``source_df`` to count them instead.
    """
    df_to_count = df if source_df is None else source_df
    return broadcast(df) if df_to_count.count() <= MAX_BROADCAST_ROWS else df


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate so a join on its grouping key can use skew join optimization.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. Without
    the hint, it would run the final aggregation inside the join's stage and never split.
    """
    return aggregated.hint("rebalance")
