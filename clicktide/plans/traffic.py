"""Page view and unique visitor metrics. A visitor is a non-null user with at least one view."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    try_divide,
)

from clicktide.functions.columns import null_to_zero
from clicktide.functions.hashing import BITMAP_BITS
from clicktide.functions.times import DAY, HOUR, MINUTE, floor_to, period_end, utc_day
from clicktide.operators.sketches import (
    BlockedBloomFilter,
    count_set_bits,
    distinct_sketch,
    with_bitmap_word,
)
from clicktide.operators.timeline import Timeline
from clicktide.operators.windows import Windows, count_per_window, distinct_per_window
from clicktide.plans.behavior import BUY, VIEW, has_behavior, read_behavior, read_views
from clicktide.session import materialize, new_scratch_path
from clicktide.sources.sinks import overwrite_table


def page_views(spark: SparkSession, tables: str, *, window_s: int = HOUR) -> DataFrame:
    """Count page views per hour.

    Map-side partial aggregation means a skewed hour needs no salting.
    """
    return count_per_window(read_views(spark, tables), Windows.tumbling(window_s))


def unique_visitors(
    spark: SparkSession, tables: str, *, output: str | None = None, window_s: int = HOUR
) -> DataFrame:
    """Compute exact unique visitor counts per hour and overwrite <output>/unique_visitors."""
    views = read_views(spark, tables, "user_id")
    counts = distinct_per_window(views, Windows.tumbling(window_s), "user_id")
    output = output or new_scratch_path(spark, "visitors")
    return overwrite_table(
        counts.withColumnRenamed("cnt", "uv"), f"{output}/unique_visitors"
    )


def unique_visitors_bitmap(
    spark: SparkSession, tables: str, *, window_s: int = HOUR, bits: int = BITMAP_BITS
) -> DataFrame:
    """Estimate hourly unique visitors with a fixed-size bitmap, which never overcounts."""
    return (
        with_bitmap_word(read_views(spark, tables, "user_id"), "user_id", bits)
        .groupBy(period_end(window_s).alias("window_end"), "word")
        .agg(bit_or("mask").alias("mask"))
        .groupBy("window_end")
        .agg(count_set_bits().alias("uv"))
    )


def sliding_unique_visitors(
    spark: SparkSession, tables: str, *, window_s: int = HOUR, slide_s: int = 5 * MINUTE
) -> DataFrame:
    """Compute exact unique visitor counts over a one-hour window sliding every five minutes."""
    views = read_views(spark, tables, "user_id")
    counts = distinct_per_window(views, Windows(window_s, slide_s), "user_id")
    return counts.withColumnRenamed("cnt", "uv")


def running_unique_visitors(
    spark: SparkSession, tables: str, *, window_s: int = HOUR
) -> DataFrame:
    """Compute the running hourly unique visitor count after each page view, in arrival order."""
    views = read_views(spark, tables, "user_id").withColumn(
        "window_end", period_end(window_s)
    )
    # Add a marker row that sorts just before each visitor's first view. Joining it to their views
    # instead would send all rows of a hot key, such as a crawler, to one task.
    first_seen = views.groupBy("window_end", "user_id").agg(F.min("seq").alias("seq"))
    events = views.select("window_end", "seq", lit(True).alias("is_view")).union(
        first_seen.select("window_end", "seq", lit(False))
    )
    timeline = Timeline.of(
        events,
        ["window_end"],
        ["seq", "is_view"],
        spread_like=views.withColumn("is_view", lit(True)),
    )
    running_counts = timeline.sum_before(uv=(~col("is_view")).cast("int")).rows
    return running_counts.where("is_view").select("seq", "window_end", "uv")


def traffic_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Report views, visitors, purchases and buyers per hour, per day and overall."""
    per_user_hour = (
        read_behavior(spark, tables)
        .where(has_behavior(VIEW, BUY))
        .groupBy("user_id", floor_to("epoch_s", HOUR).alias("hour_s"))
        .agg(
            count_if(has_behavior(VIEW)).alias("views"),
            count_if(has_behavior(BUY)).alias("buys"),
        )
    )
    period_starts = {
        "hour": col("hour_s"),
        "day": floor_to("hour_s", DAY),
        "all": lit(None).cast("bigint"),
    }
    periods = array(
        *(
            struct(lit(grain).alias("grain"), start.alias("start_s"))
            for grain, start in period_starts.items()
        )
    )
    per_user = (
        per_user_hour.select("user_id", "views", "buys", inline(periods))
        .groupBy("grain", "start_s", "user_id")
        .agg(F.sum("views").alias("views"), F.sum("buys").alias("buys"))
    )
    # Emit the grand total row even when the input is empty.
    grand_total_row = spark.range(1, numPartitions=1).select(lit("all").alias("grain"))
    has_user_id = col("user_id").isNotNull()
    return (
        per_user.unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("grain", "start_s")
        .agg(
            null_to_zero(F.sum("views")).alias("views"),
            count_if(has_user_id & (col("views") > 0)).alias("visitors"),
            null_to_zero(F.sum("buys")).alias("buys"),
            count_if(has_user_id & (col("buys") > 0)).alias("buyers"),
        )
        .withColumn("views_per_visitor", try_divide("views", "visitors"))
    )


def visitor_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily retention for visitor cohorts defined by first visit date."""
    views = read_views(spark, tables, "user_id")
    # Deduplicate to one row per visitor and day, regardless of view count.
    visits = views.select("user_id", utc_day().alias("day")).distinct()
    cohort_counts = (
        visits.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("visitors"))
    )
    retention = cohort_counts.withColumn(
        "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
    )
    return retention.withColumn("share", col("visitors") / col("cohort_size"))


def summarize_visitors(views: DataFrame) -> DataFrame:
    """Aggregate a view count and a fixed-size HLL sketch of visitors per category and hour."""
    return views.groupBy("category_id", floor_to("epoch_s", HOUR).alias("hour_s")).agg(
        count("*").alias("views"), distinct_sketch("user_id").alias("visitors")
    )


def roll_up_visitors(summaries: DataFrame) -> DataFrame:
    """Roll up hourly summaries to daily and all-time (null ``utc_day``) totals per category."""
    return (
        summaries.withColumn("utc_day", utc_day("hour_s"))
        .groupingSets(
            [["category_id", "utc_day"], ["category_id"]], "category_id", "utc_day"
        )
        .agg(
            F.sum("views").alias("views"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("uv_estimate"),
        )
    )


def visitor_summary_rollup(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write hourly visitor sketches per category and roll them up to daily and all-time counts.

    Overwrites <output>/visitor_summaries. The rollup reads only that table.
    """
    summaries = summarize_visitors(read_views(spark, tables, "user_id", "category_id"))
    output = output or new_scratch_path(spark, "visitors")
    return roll_up_visitors(overwrite_table(summaries, f"{output}/visitor_summaries"))


def returning_visitors_approx(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    bits_per_visitor: int = 16,
) -> DataFrame:
    """Classify daily visitors as new or returning, using a Bloom filter instead of stored ids.

    There are no false negatives; a few new visitors per thousand are misclassified as returning.
    <output>/seen_visitors stores the filter blocks as of the start of each day.
    """
    daily_visits = materialize(
        read_views(spark, tables, "user_id")
        .groupBy(utc_day().alias("utc_day"), "user_id")
        .agg(count("*").alias("views"))
    )
    uv_estimate = daily_visits.agg(
        hll_sketch_estimate(distinct_sketch("user_id"))
    ).first()[0]
    bloom = BlockedBloomFilter.sized_for(uv_estimate, bits_per_visitor)

    block_window = Window.partitionBy("block").orderBy("utc_day")
    preceding_days = block_window.rowsBetween(Window.unboundedPreceding, -1)
    bloom_blocks = bloom.build(daily_visits, "user_id", ["utc_day"]).withColumns(
        {word: bit_or(word).over(preceding_days) for word in bloom.WORDS}
    )
    output = output or new_scratch_path(spark, "visitors")
    bloom_blocks = overwrite_table(bloom_blocks, f"{output}/seen_visitors")
    return (
        daily_visits.withColumn("block", bloom.block("user_id"))
        .join(bloom_blocks, ["utc_day", "block"], "left")
        .select(
            "utc_day",
            "user_id",
            "views",
            bloom.contains("user_id").alias("seen_before"),
        )
    )
