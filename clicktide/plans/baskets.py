"""Market basket analysis: items purchased by the same customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, nullif, struct

from clicktide.functions.columns import null_to_zero, all_not_null
from clicktide.operators.joins import enable_skew_join
from clicktide.plans.behavior import BUY, has_behavior
from clicktide.session import materialize
from clicktide.sources.tables import BEHAVIOR_EVENTS


def items_bought_together(
    spark: SparkSession, tables: str, *, min_buyers: int = 2
) -> DataFrame:
    """Find the pairs of items that share at least two buyers, with confidence and lift.

    Every user is counted, but one account that buys the whole catalogue cannot blow up the
    self-join: each item's top buyer (the one with the largest basket) is excluded from it and
    added back with a lookup. No pair is lost, because the lower-ranked of two shared buyers is not
    the top buyer of either item.
    """
    if min_buyers < 2:
        raise ValueError("a pair takes at least two shared buyers")
    events = BEHAVIOR_EVENTS.read(spark, tables).where(
        has_behavior(BUY) & all_not_null("user_id", "item_id")
    )
    purchases = materialize(events.select("user_id", "item_id").distinct())
    basket_sizes = materialize(
        purchases.groupBy("user_id").agg(count("*").alias("basket"))
    )
    with_basket_size = purchases.join(basket_sizes, "user_id")
    item_stats = with_basket_size.groupBy("item_id").agg(
        count("*").alias("buyers"),
        F.max(struct("basket", "user_id")).user_id.alias("keenest"),
    )
    item = struct("item_id", "buyers", "keenest")
    other_buyers = purchases.join(enable_skew_join(item_stats), "item_id").where(
        "user_id != keenest"
    )
    other_buyers = materialize(other_buyers.select("user_id", item.alias("a")))
    a, b = col("a"), col("b")
    pairs = other_buyers.join(other_buyers.toDF("user_id", "b"), "user_id").where(
        a.item_id < b.item_id
    )
    pair_counts = pairs.groupBy("a", "b").agg(count("*").alias("shared_buyers"))

    # Add back each item's top buyer if they bought the other item. A shared top buyer counts once.
    for top_buyer, other_item_id in (
        (a.keenest, b.item_id),
        (nullif(b.keenest, a.keenest), a.item_id),
    ):
        with_join_keys = pair_counts.withColumns(
            {"user_id": top_buyer, "item_id": other_item_id}
        )
        joined = with_join_keys.join(
            purchases.withColumn("also", lit(1)), ["user_id", "item_id"], "left"
        )
        shared_buyers = col("shared_buyers") + null_to_zero("also")
        pair_counts = joined.select("a", "b", shared_buyers.alias("shared_buyers"))

    symmetric_pairs = inline(array(struct(a, b), struct(b.alias("a"), a.alias("b"))))
    confidence = col("shared_buyers") / a.buyers
    return (
        pair_counts.where(col("shared_buyers") >= min_buyers)
        .select("shared_buyers", symmetric_pairs)
        .select(
            a.item_id.alias("item_id"),
            b.item_id.alias("other_item_id"),
            "shared_buyers",
            confidence.alias("confidence"),
            (confidence * basket_sizes.count() / b.buyers).alias("lift"),
        )
    )
