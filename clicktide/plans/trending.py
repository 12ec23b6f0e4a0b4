"""Item rankings by view count. Duplicate records are counted; ties go to the lower item id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    timestamp_seconds,
    when,
)

from clicktide.functions.columns import ColumnLike, as_column, all_not_null
from clicktide.functions.parsing import extract_json_integer
from clicktide.functions.times import (
    HOUR,
    MINUTE,
    epoch_seconds,
    floor_div,
    period_end,
    truncated_div,
    utc_day,
)
from clicktide.operators.ranking import (
    LeaderboardStyle,
    format_leaderboard,
    collect_ranking,
    rank_spans,
    top_n,
)
from clicktide.operators.sketches import frequent_items
from clicktide.operators.spreading import estimate_task_count
from clicktide.operators.window_functions import MergeableFunction
from clicktide.operators.windows import Windows, count_per_window, count_spans
from clicktide.plans.behavior import VIEW, has_behavior, read_views
from clicktide.sources.feeds import BEHAVIOR_FEED, is_valid
from clicktide.sources.sinks import overwrite_text, overwrite_table
from clicktide.sources.tables import BEHAVIOR_EVENTS
from clicktide.sources.text_files import read_lines

SLIDE_S = 5 * MINUTE

# Text format of the item leaderboard: a time heading, then rank, item id and click count.
ITEM_LEADERBOARD_STYLE = LeaderboardStyle(
    heading="时间：", line="NO:%d:商品ID：%d点击次数：%d", rule="=" * 30
)

FEED_VIEW = "behavior_feed"
COUNTS_VIEW = "item_window_counts"

# Each slide contributes to windows ending in up to two different hours. It is shuffled once per
# hour, and that hour's twelve windows are summed in a single aggregation.
_HOURLY_WINDOW_SUMS_SQL = ", ".join(
    f"sum(if(hour + {end_offset} - slide_start BETWEEN 300 AND 3600, views, 0))"
    for end_offset in range(0, HOUR, SLIDE_S)
)

COUNT_VIEWS_SQL = f"""
    WITH slides AS (
        SELECT epoch_s - pmod(epoch_s, 300) AS slide_start, item_id, count(*) AS views
        FROM {FEED_VIEW}
        WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
        GROUP BY ALL
    ), pieces AS (
        SELECT /*+ REPARTITION(:tasks, hour, item_id) */
            slide_start - pmod(slide_start, 3600) + ahead AS hour, slide_start, item_id, views
        FROM slides LATERAL VIEW explode(array(0, 3600)) AS ahead
    ), hours AS (
        SELECT hour, item_id, array({_HOURLY_WINDOW_SUMS_SQL}) AS counts FROM pieces GROUP BY hour, item_id
    )
    SELECT hour + step * 300 AS window_end, item_id, cnt
    FROM hours LATERAL VIEW posexplode(counts) AS step, cnt
    WHERE cnt > 0
"""

TOP_FIVE_SQL = f"""
    SELECT window_end, CAST(place AS BIGINT) AS rnk, item_id, cnt
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS place
        FROM ({COUNT_VIEWS_SQL})
    )
    WHERE place <= 5
"""

RANK_COUNTS_SQL = f"""
    SELECT window_end, CAST(place AS BIGINT) AS rnk, item_id, cnt
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS place
        FROM {COUNTS_VIEW}
    )
    WHERE place <= :top
"""


def rank_trending(
    events: DataFrame,
    key: ColumnLike,
    time: ColumnLike,
    where: Column,
    windows: Windows,
    top: int,
) -> DataFrame:
    """Rank the most frequent values of ``key`` per window in any event table.

    ``time`` is a timestamp or epoch seconds. Returns ``window_end, rnk, item_id, cnt``
    for every window whose end fits in a 64-bit integer.
    """
    seconds = epoch_seconds(time, events.select(time).schema[0].dataType)
    item_events = (
        events.where(where)
        .select(as_column(key).alias("item_id"), seconds.alias("epoch_s"))
        .where(all_not_null("item_id", "epoch_s"))
        # Convert to slide units so window arithmetic does not overflow on extreme timestamps.
        .withColumn("epoch_s", floor_div("epoch_s", windows.slide_s))
    )
    scaled_windows = Windows(windows.overlap, 1)
    ranked = rank_spans(
        count_spans(item_events, scaled_windows, ["item_id"]),
        scaled_windows,
        "item_id",
        top,
    )
    end = col("window_end")
    fits_int64 = end.between(
        -(2**63 // windows.slide_s), (2**63 - 1) // windows.slide_s
    )
    return ranked.where(fits_int64).withColumn("window_end", end * windows.slide_s)


def hot_items(
    spark: SparkSession,
    tables: str,
    *,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    top: int = 3,
) -> DataFrame:
    """Rank the most viewed items over a one-hour window sliding every five minutes."""
    events = BEHAVIOR_EVENTS.read(spark, tables)
    return rank_trending(
        events,
        "item_id",
        "epoch_s",
        has_behavior(VIEW),
        Windows(window_s, slide_s),
        top,
    )


def hot_items_sql(
    spark: SparkSession, tables: str, *, statement: str = TOP_FIVE_SQL
) -> DataFrame:
    """Run a SQL statement against the behavior_feed temp view.

    The view has the columns of behavior_events plus ts, which is epoch_s as a timestamp.
    The default statement ranks the five most viewed items per sliding hour. A statement may use
    the :tasks parameter, a partition count estimated from the input size.
    """
    events = BEHAVIOR_EVENTS.read(spark, tables)
    events.withColumn("ts", timestamp_seconds("epoch_s")).createOrReplaceTempView(
        FEED_VIEW
    )
    return spark.sql(statement, args={"tasks": estimate_task_count(events)})


def rank_via_temp_view(counts: DataFrame, top: int) -> DataFrame:
    """Expose ``window_end, item_id, cnt`` as the view item_window_counts, and rank it in SQL."""
    counts.createOrReplaceTempView(COUNTS_VIEW)
    return counts.sparkSession.sql(RANK_COUNTS_SQL, args={"top": top})


def hot_items_view(
    spark: SparkSession,
    tables: str,
    *,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    top: int = 5,
) -> DataFrame:
    """Register view counts per item and window as a temp view for analysts, then rank the items."""
    views = read_views(spark, tables, "item_id")
    return rank_via_temp_view(
        count_per_window(views, Windows(window_s, slide_s), ["item_id"]), top
    )


def hot_items_from_events(
    spark: SparkSession,
    tables: str,
    *,
    table: str = "events",
    json_column: str = "props",
    json_key: str = "k",
    time: str = "ts",
    where: str = "event_type = 'view'",
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    top: int = 3,
) -> DataFrame:
    """Rank trending items in an external event table that stores the item id as a JSON property."""
    events = spark.read.parquet(f"{tables}/{table}.parquet")
    item_id = extract_json_integer(json_column, json_key)
    return rank_trending(
        events, item_id, time, expr(where), Windows(window_s, slide_s), top
    )


def format_item_leaderboards(ranked: DataFrame) -> DataFrame:
    """Format each window's item ranking as a text leaderboard, returning ``window_end, board``."""
    leaderboard = format_leaderboard(ITEM_LEADERBOARD_STYLE, "item_id").alias("board")
    return collect_ranking(ranked, "item_id").select("window_end", leaderboard)


def hot_items_from_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    top: int = 3,
) -> DataFrame:
    """Build one formatted leaderboard per window from raw behaviour text files.

    Overwrites <output>/leaderboards. Invalid lines are written to <output>/quarantine.
    """
    parsed = BEHAVIOR_FEED.parse(read_lines(spark, source))
    overwrite_text(
        parsed.where(~is_valid()), f"{output}/quarantine/{BEHAVIOR_FEED.name}"
    )
    ranked = rank_trending(
        parsed,
        "item_id",
        "epoch_s",
        is_valid() & has_behavior(VIEW),
        Windows(window_s, slide_s),
        top,
    )
    return overwrite_table(format_item_leaderboards(ranked), f"{output}/leaderboards")


def hot_items_by_category(
    spark: SparkSession,
    tables: str,
    *,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    top: int = 3,
) -> DataFrame:
    """Rank the most viewed items within each category, per sliding hour."""
    windows = Windows(window_s, slide_s)
    views = read_views(spark, tables, "category_id", "item_id")
    spans = count_spans(views, windows, ["category_id", "item_id"])
    return rank_spans(spans, windows, "item_id", top, ["category_id"])


def hot_item_streaks(
    spark: SparkSession,
    tables: str,
    *,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    top: int = 3,
) -> DataFrame:
    """Find each item's streaks of consecutive windows in the top N, with their start and length."""
    ranked = hot_items(spark, tables, window_s=window_s, slide_s=slide_s, top=top)
    row_num = row_number().over(Window.partitionBy("item_id").orderBy("window_end"))
    return (
        ranked.withColumn(
            "streak", col("window_end") - row_num.cast("bigint") * slide_s
        )
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            count("*").alias("n_windows"),
            F.min("rnk").alias("best_rnk"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def rising_items(
    spark: SparkSession, tables: str, *, window_s: int = HOUR, top: int = 5
) -> DataFrame:
    """Rank items by their hour-over-hour increase in views."""
    end = period_end(window_s)
    current_and_next_end = posexplode(array(end, end + window_s)).alias(
        "hours_back", "window_end"
    )
    gains = (
        read_views(spark, tables, "item_id")
        .select("item_id", current_and_next_end)
        .groupBy("window_end", "item_id")
        .agg(
            count_if(col("hours_back") == 0).alias("cnt"),
            count_if(col("hours_back") == 1).alias("prev_cnt"),
        )
        .withColumn("gain", col("cnt") - col("prev_cnt"))
    )
    return top_n(
        gains.where("gain > 0"), ["window_end"], [desc("gain"), "item_id"], top
    )


def hot_items_approx(
    spark: SparkSession, tables: str, *, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find heavy hitters with at least the given share of a day's views, using bounded memory."""
    views = read_views(spark, tables, "item_id").withColumn("utc_day", utc_day())
    heavy_hitters = frequent_items(views, ["utc_day"], "item_id", share, error)
    return heavy_hitters.withColumnRenamed("total", "day_views")


def mean_view_time(
    spark: SparkSession, tables: str, *, window_s: int = HOUR
) -> DataFrame:
    """Compute the mean event time of each item's views per hour."""
    # Sum offsets within the window, because summing a hot item's epoch seconds would overflow.
    totals = (
        read_views(spark, tables, "item_id")
        .groupBy(period_end(window_s).alias("window_end"), "item_id")
        .agg(
            count("*").alias("cnt"),
            F.sum(pmod("epoch_s", lit(window_s))).alias("offsets"),
        )
    )
    start = col("window_end") - window_s
    offset_sum = col("offsets")
    cnt = col("cnt")
    rounding_adjusted_sum = when(start < 0, offset_sum + cnt - 1).otherwise(offset_sum)
    return totals.select(
        "window_end",
        "item_id",
        "cnt",
        (start + offset_sum / cnt).alias("mean_s"),
        (start + truncated_div(rounding_adjusted_sum, cnt)).alias("whole_mean_s"),
    )


def _entropy_terms(items: pa.Table) -> dict[str, float]:
    views = items["cnt"].to_numpy()
    return {
        "views": views.sum(),
        "items": len(views),
        "weighted_logs": views @ np.log(views),
    }


def item_spread(spark: SparkSession, tables: str, *, window_s: int = HOUR) -> DataFrame:
    """Measure how evenly each category's hourly views are distributed across its items.

    effective_items is the number of equally popular items that would give the same entropy. This
    job is also the reference example of a custom mergeable aggregation per key and window.
    """
    total_views = F.sum("views")
    item_count = F.sum("items")
    effective_items = total_views / exp(F.sum("weighted_logs") / total_views)
    diversity_agg = MergeableFunction(
        columns=["item_id"],
        summarize=_entropy_terms,
        summary_schema="views bigint, items bigint, weighted_logs double",
        merge={
            "cnt": total_views,
            "distinct_items": item_count,
            "effective_items": least(
                greatest(effective_items, lit(1.0)), item_count.cast("double")
            ),
        },
    )
    events = read_views(spark, tables, "category_id", "item_id")
    return diversity_agg.apply(events, Windows.tumbling(window_s), ["category_id"])
