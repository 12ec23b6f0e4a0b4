"""Ad click jobs with a fraud cap: only a user's first 100 clicks per ad and UTC day are billed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from clicktide.functions.columns import null_to_zero, all_not_null
from clicktide.functions.times import HOUR, utc_day
from clicktide.operators import caps
from clicktide.operators.ranking import rank_counts
from clicktide.operators.timeline import Timeline
from clicktide.operators.windows import Windows, count_per_window
from clicktide.plans.behavior import BUY, has_behavior, read_behavior
from clicktide.session import new_scratch_path
from clicktide.sources.sinks import overwrite_partitioned_by_tag
from clicktide.sources.tables import AD_CLICKS

DAILY_CAP = 100
SLIDE_S = 5
CAP_KEYS = ("user_id", "ad_id")
INVALID = "invalid"

# Message template for blacklist warnings.
WARNING_MESSAGE = "Click over {cap} times today."


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    """Return the clicks with a non-null user, ad and timestamp."""
    return clicks.where(all_not_null(*CAP_KEYS, "epoch_s"))


def count_daily_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Count valid stored clicks per user, ad and day: ``user_id, ad_id, utc_day, clicks``."""
    clicks = filter_valid_clicks(AD_CLICKS.read(spark, tables))
    return clicks.groupBy(*CAP_KEYS, utc_day().alias("utc_day")).agg(
        count("*").alias("clicks")
    )


def build_cap_warnings(numbered_clicks: DataFrame, cap: int) -> DataFrame:
    """Build a warning for each click that is the first to exceed the cap, based on ``nth``."""
    return caps.with_reset_time(numbered_clicks.where(col("nth") == cap + 1)).select(
        *CAP_KEYS,
        utc_day().alias("utc_day"),
        col("epoch_s").alias("warned_s"),
        "reset_s",
        lit(WARNING_MESSAGE.format(cap=cap)).alias("msg"),
    )


def ad_click_cap(
    spark: SparkSession, tables: str, *, output: str | None = None, cap: int = DAILY_CAP
) -> DataFrame:
    """Classify clicks as kept, warning, dropped or invalid, and write them partitioned by status.

    Overwrites <output>/judged_clicks.
    """
    clicks = AD_CLICKS.read(spark, tables).select("seq", *CAP_KEYS, "epoch_s")
    classified = caps.with_daily_row_number(
        filter_valid_clicks(clicks), CAP_KEYS
    ).select(*clicks.columns, "nth", caps.cap_status(cap).alias("verdict"))
    invalid = clicks.where(~all_not_null(*CAP_KEYS, "epoch_s")).withColumn(
        "verdict", lit(INVALID)
    )
    output = output or new_scratch_path(spark, "clicks")
    return overwrite_partitioned_by_tag(
        classified.unionByName(invalid, allowMissingColumns=True),
        f"{output}/judged_clicks",
        "verdict",
        [caps.KEPT, caps.WARNING, caps.DROPPED, INVALID],
    )


def ad_blacklist(
    spark: SparkSession, tables: str, *, cap: int = DAILY_CAP
) -> DataFrame:
    """List one warning for every user, ad and day over the cap in the stored history."""
    clicks = filter_valid_clicks(AD_CLICKS.read(spark, tables))
    return build_cap_warnings(caps.first_n_per_day(clicks, CAP_KEYS, cap + 1), cap)


def ad_clicks_by_province(
    spark: SparkSession,
    tables: str,
    *,
    cap: int = DAILY_CAP,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
) -> DataFrame:
    """Count billable clicks per province and sliding hour. Null provinces form their own group."""
    billable_clicks = _read_capped_clicks(spark, tables, cap)
    return count_per_window(billable_clicks, Windows(window_s, slide_s), ["province"])


def top_ads_by_province(
    spark: SparkSession,
    tables: str,
    *,
    cap: int = DAILY_CAP,
    window_s: int = HOUR,
    top: int = 3,
) -> DataFrame:
    """Rank each province's ads per hour by billable clicks."""
    billable_clicks = _read_capped_clicks(spark, tables, cap)
    counts = count_per_window(
        billable_clicks, Windows.tumbling(window_s), ["province", "ad_id"]
    )
    return rank_counts(counts, "ad_id", top, ["province"])


def ad_click_conversions(
    spark: SparkSession, tables: str, *, cap: int = DAILY_CAP, within_s: int = HOUR
) -> DataFrame:
    """Report billable clicks, over-cap clicks and attributed purchases per ad and day.

    Uses last-click attribution: a purchase of the advertised item is attributed to the buyer's
    last billable click on its ad within the preceding hour, and counted on the day of the click.
    """
    billable_count = least("clicks", lit(cap))
    click_counts = count_daily_clicks(spark, tables).select(
        "ad_id",
        "utc_day",
        billable_count.alias("kept"),
        (col("clicks") - billable_count).alias("dropped"),
    )

    def to_events(df: DataFrame, ad_id_col: str, is_purchase: bool) -> DataFrame:
        flag = lit(is_purchase).alias("is_purchase")
        return df.select(
            "user_id", col(ad_id_col).alias("ad_id"), "epoch_s", flag, "seq"
        )

    buy_events = read_behavior(spark, tables, "user_id", "item_id").where(
        has_behavior(BUY)
    )
    purchases = to_events(buy_events, "item_id", True)
    timeline = Timeline.of(
        purchases.union(
            to_events(_read_capped_clicks(spark, tables, cap), "ad_id", False)
        ),
        CAP_KEYS,
        ["epoch_s", "is_purchase", "seq"],
        spread_like=purchases,
    )
    conversions = (
        timeline.max_before(click_s=when(~col("is_purchase"), col("epoch_s")))
        .rows.where(col("is_purchase") & (col("epoch_s") - col("click_s") <= within_s))
        .select("ad_id", utc_day("click_s").alias("utc_day"), lit(1).alias("purchases"))
    )
    return (
        click_counts.unionByName(conversions, allowMissingColumns=True)
        .groupBy("ad_id", "utc_day")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("kept", "dropped", "purchases")
            )
        )
    )


def _read_capped_clicks(spark: SparkSession, tables: str, cap: int) -> DataFrame:
    return caps.first_n_per_day(
        filter_valid_clicks(AD_CLICKS.read(spark, tables)), CAP_KEYS, cap
    )
