"""Recommendations of unseen items based on each user's category affinity.

The model is P(item | user) = P(category | user) * P(item | category), with the user's category
distribution smoothed toward the global one. Item order within a category is therefore the same
for all users, and items outside a user's viewed categories follow global popularity. Items are
ranked once per ranking group (the ``shelf`` column: each category, plus a global group), and a
user's exact top N is among the highest-ranked unseen items in that user's groups. This avoids a
cross join of users and items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from clicktide.functions.times import DAY, floor_to
from clicktide.operators.joins import broadcast_if_small, enable_skew_join
from clicktide.operators.ranking import top_n
from clicktide.operators.spreading import spread, estimate_task_count
from clicktide.operators.timeline import Timeline
from clicktide.plans.behavior import read_views
from clicktide.session import materialize

# Sentinel ranking group IDs. Category IDs are 32-bit, so these cannot collide with them.
WHOLE_SHOP, NO_CATEGORY = 1 << 32, 1 << 33


def item_recommendations(
    spark: SparkSession, tables: str, *, top: int = 10, smoothing: float = 3.0
) -> DataFrame:
    """Recommend up to ``top`` unseen items per user, holding out the latest day's views."""
    views = read_views(spark, tables, "user_id", "item_id")
    test_day_s = views.agg(floor_to(F.max("epoch_s"), DAY)).first()[0]
    return recommend(views.where(col("epoch_s") < lit(test_day_s)), top, smoothing)


def recommend(views: DataFrame, top: int, smoothing: float) -> DataFrame:
    """Return each user's ``top`` highest-scoring items among those viewed only by other users.

    The output columns are ``user_id, rnk, item_id, score``. ``smoothing`` is the weight of the
    global prior, as a pseudo-count of items.
    """
    category = coalesce(col("category_id").cast("bigint"), lit(NO_CATEGORY))
    interactions = materialize(
        views.groupBy("user_id", "item_id").agg(F.min(category).alias("shelf"))
    )
    item_ranks = materialize(_rank_by_popularity(interactions))

    # If a user's j-th seen item in a group has rank p, then p - j unseen items rank above it.
    seen_ranks = materialize(
        interactions.drop("shelf")
        .join(item_ranks, "item_id")
        .select("user_id", "shelf", "place")
    )
    num_unseen_above = col("place") - col("nth_seen")
    top_unseen_ranks = array(
        *(n + count_if(num_unseen_above < n) for n in range(1, top + 1))
    )
    user_affinities = materialize(
        Timeline.of(seen_ranks, ["user_id", "shelf"], ["place"])
        .numbered("nth_seen")
        .rows.groupBy("user_id", "shelf")
        .agg(count("*").alias("seen_items"), top_unseen_ranks.alias("places"))
    )

    # The candidate set is usually small, so broadcast it to avoid reshuffling the user rows.
    candidate_ranks = user_affinities.select(
        "shelf", explode("places").alias("place")
    ).distinct()
    candidates = materialize(
        item_ranks.join(candidate_ranks, ["shelf", "place"], "left_semi")
    )
    category_affinity = when(col("shelf") != WHOLE_SHOP, col("seen_items")).otherwise(0)
    score = category_affinity * col("category_share") + smoothing * col("shop_share")
    scored = (
        spread(user_affinities, "user_id", tasks=estimate_task_count(views))
        .withColumn("place", explode("places"))
        .join(broadcast_if_small(candidates), ["shelf", "place"])
        .groupBy("user_id", "item_id")
        .agg(F.max(score).alias("score"))
    )
    return top_n(scored, ["user_id"], [desc("score"), "item_id"], top)


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank each item by viewer count (``place``), in its most frequent category and globally."""
    primary_category = max_by("shelf", struct("count", -col("shelf")))
    items = materialize(
        interactions.groupBy("item_id", "shelf")
        .count()
        .groupBy("item_id")
        .agg(F.sum("count").alias("viewers"), primary_category.alias("shelf"))
    )
    category_totals = items.groupBy("shelf").agg(
        F.sum("viewers").alias("category_viewers")
    )
    viewers = col("viewers")

    def explode_groups(df: DataFrame) -> DataFrame:
        group_id = explode(array("shelf", lit(WHOLE_SHOP)))
        return df.withColumn("shelf", group_id).withColumn("unpopularity", -viewers)

    shares = items.join(enable_skew_join(category_totals), "shelf").withColumns(
        {
            "category_share": viewers / col("category_viewers"),
            "shop_share": viewers / interactions.count(),
        }
    )
    timeline = Timeline.of(
        explode_groups(shares),
        ["shelf"],
        ["unpopularity", "item_id"],
        explode_groups(items),
    )
    return timeline.numbered("place").rows.select(
        "shelf", "place", "item_id", "category_share", "shop_share"
    )
