"""User journey analysis: sessions, transitions and purchase funnels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, when

from clicktide.functions.columns import all_not_null
from clicktide.functions.times import HOUR, MINUTE, utc_day
from clicktide.operators.bursts import find_bursts
from clicktide.operators.graphs import page_rank
from clicktide.operators.patterns import Pattern, match_pattern
from clicktide.operators.ranking import top_n
from clicktide.operators.sequences import (
    compute_funnel,
    find_transitions,
    with_session_start,
)
from clicktide.plans.behavior import (
    BUY,
    CART,
    FAVORITE,
    VIEW,
    has_behavior,
    read_behavior,
    read_views,
)

SESSION_GAP_S = 30 * MINUTE
USER_AND_ITEM = ("user_id", "item_id")


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions for a session: ``end_s, cnt, views, buys``."""
    return [
        F.max("epoch_s").alias("end_s"),
        count("*").alias("cnt"),
        count_if(has_behavior(VIEW)).alias("views"),
        count_if(has_behavior(BUY)).alias("buys"),
    ]


def user_sessions(
    spark: SparkSession, tables: str, *, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Sessionize each user's events, splitting on more than 30 minutes of inactivity."""
    events = read_behavior(spark, tables, "user_id").drop("category_id")
    return (
        with_session_start(events, ["user_id"], gap_s)
        .groupBy("user_id", "start_s")
        .agg(*session_aggregates(), count_distinct("item_id").alias("distinct_items"))
    )


def behavior_transitions(
    spark: SparkSession, tables: str, *, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Compute the count, share and mean time gap of each transition between behaviours."""
    transitions = find_transitions(
        read_behavior(spark, tables, "user_id"), ["user_id"], "behavior", gap_s
    )
    transition_stats = transitions.groupBy("source", "target").agg(
        count("*").alias("cnt"), F.sum("gap_s").alias("gaps_s")
    )
    return transition_stats.select(
        col("source").alias("from_behavior"),
        col("target").alias("to_behavior"),
        "cnt",
        (col("cnt") / F.sum("cnt").over(Window.partitionBy("source"))).alias("share"),
        (col("gaps_s") / col("cnt")).alias("mean_gap_s"),
    )


def next_viewed_items(
    spark: SparkSession, tables: str, *, gap_s: int = SESSION_GAP_S, top: int = 5
) -> DataFrame:
    """List the top items viewed directly after each item, ranked by unique visitors."""
    transition_counts = (
        _find_item_transitions(read_views(spark, tables, *USER_AND_ITEM), gap_s)
        .groupBy(col("source").alias("item_id"), col("target").alias("next_item_id"))
        .agg(count_distinct("user_id").alias("visitors"), count("*").alias("moves"))
    )
    return top_n(
        transition_counts, ["item_id"], [desc("visitors"), "next_item_id"], top
    )


def item_navigation_rank(
    spark: SparkSession,
    tables: str,
    *,
    gap_s: int = SESSION_GAP_S,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Score items with PageRank over the graph of item-to-item view transitions."""
    views = read_views(spark, tables, *USER_AND_ITEM)
    items = views.select(col("item_id").alias("node")).distinct()
    edges = (
        _find_item_transitions(views, gap_s)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(items, edges, damping, tolerance).withColumnRenamed(
        "node", "item_id"
    )


def category_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count users per day and category who viewed, then carted or favourited, then bought."""
    events = (
        read_behavior(spark, tables, "user_id", "category_id")
        .where(has_behavior(VIEW, CART, FAVORITE, BUY))
        .withColumn("utc_day", utc_day())
    )
    stages = {
        "viewers": has_behavior(VIEW),
        "interested": has_behavior(CART, FAVORITE),
        "buyers": has_behavior(BUY),
    }
    group_cols = ["utc_day", "category_id"]
    return compute_funnel(events, ["user_id", *group_cols], stages, by=group_cols)


def purchase_pattern(
    spark: SparkSession, tables: str, *, within_s: int = HOUR
) -> DataFrame:
    """Match views that led to an add-to-cart within an hour, and report if a purchase followed."""
    pattern = (
        Pattern.begin("view", has_behavior(VIEW))
        .followed_by("cart", has_behavior(CART))
        .followed_by("buy", has_behavior(BUY))
        .within(within_s)
    )
    events = read_behavior(spark, tables, *USER_AND_ITEM).where(
        has_behavior(VIEW, CART, BUY)
    )
    return (
        match_pattern(events, USER_AND_ITEM, pattern)
        .where(all_not_null("cart"))
        .select(
            col("view.seq").alias("view_seq"),
            *USER_AND_ITEM,
            *(col(step.name).epoch_s.alias(f"{step.name}_s") for step in pattern.steps),
            when(col("complete"), "complete").otherwise("timeout").alias("status"),
        )
    )


def build_cart_reminders(cart_bursts: DataFrame, wait_s: int) -> DataFrame:
    """Build one reminder per burst of add-to-cart events not cancelled by a purchase."""
    return cart_bursts.select(
        *USER_AND_ITEM,
        col("first_s").alias("cart_s"),
        (col("first_s") + wait_s).alias("deadline_s"),
        col("size").alias("carts"),
    )


def cart_abandonment(
    spark: SparkSession, tables: str, *, wait_s: int = HOUR
) -> DataFrame:
    """Find items that were added to a cart but not purchased within an hour."""
    events = read_behavior(spark, tables, *USER_AND_ITEM).where(has_behavior(CART, BUY))
    return build_cart_reminders(
        find_bursts(events, USER_AND_ITEM, has_behavior(CART), wait_s), wait_s
    )


def _find_item_transitions(views: DataFrame, gap_s: int) -> DataFrame:
    """Find consecutive views of different items within a session."""
    return find_transitions(views, ["user_id"], "item_id", gap_s).where(
        "source != target"
    )
