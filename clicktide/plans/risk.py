"""Risk analytics: suspicious accounts and the accounts linked to them by shared IP addresses."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    lower,
    percentile_approx,
    when,
)

from clicktide.functions.columns import all_not_null
from clicktide.functions.parsing import empty_as_null
from clicktide.functions.times import MINUTE, floor_to, utc_day
from clicktide.operators.graphs import assign_components, compute_shortest_hops
from clicktide.operators.joins import enable_skew_join
from clicktide.operators.ranking import top_n
from clicktide.plans.ads import DAILY_CAP, count_daily_clicks, filter_valid_clicks
from clicktide.plans.logins import is_failed_login, login_fail_pairs
from clicktide.session import materialize
from clicktide.sources.tables import AD_CLICKS, LOGIN_EVENTS

CLICK_FEATURES = ("peak_minute_clicks", "top_ad_clicks", "ads", "provinces")
# Values above this quantile are clipped when fitting the baseline, so bots cannot skew it.
NORMAL_QUANTILE = 0.99


def risky_users(
    spark: SparkSession, tables: str, *, cap: int = DAILY_CAP, max_gap_s: int = 2
) -> DataFrame:
    """List users with click-fraud warnings, login-failure alerts or both, per day."""
    over_cap_counts = count_daily_clicks(spark, tables).where(col("clicks") > cap)
    login_alerts = login_fail_pairs(spark, tables, max_gap_s=max_gap_s).select(
        "user_id", utc_day("last_fail_s").alias("utc_day"), "first_seq"
    )
    return (
        over_cap_counts.unionByName(login_alerts, allowMissingColumns=True)
        .groupBy("user_id", "utc_day")
        .agg(
            count("ad_id").alias("capped_ads"), count("first_seq").alias("login_alerts")
        )
    )


def login_fraud_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Find fraud rings as connected components in the user-IP graph of failed logins."""
    failure_edges = _user_ip_edges(
        LOGIN_EVENTS.read(spark, tables).where(is_failed_login())
    )
    components = assign_components(materialize(failure_edges.distinct()))
    component_sizes = components.groupBy("group").agg(
        count_distinct("member").alias("ring_users"),
        count_distinct("link").alias("ring_ips"),
    )
    return (
        components.select("member", "group")
        .distinct()
        .join(enable_skew_join(component_sizes), "group")
        .select(
            col("member").alias("user_id"),
            col("group").alias("ring_id"),
            "ring_users",
            "ring_ips",
        )
    )


def blacklist_proximity(
    spark: SparkSession, tables: str, *, cap: int = DAILY_CAP
) -> DataFrame:
    """Compute each account's hop count to the nearest click fraudster via shared login IPs."""
    fraudsters = count_daily_clicks(spark, tables).where(col("clicks") > cap)
    distances = compute_shortest_hops(
        fraudsters.select(col("user_id").alias("member")),
        _user_ip_edges(LOGIN_EVENTS.read(spark, tables)),
    )
    return distances.select(
        col("member").alias("user_id"), "hops", col("source").alias("source_user_id")
    )


def click_anomaly_scores(
    spark: SparkSession,
    tables: str,
    *,
    cap: int = DAILY_CAP,
    suspect_score: float = 40.0
) -> DataFrame:
    """Score each user's most anomalous day of ad clicks to detect bots that evade the daily cap.

    Each user-day has four features: peak clicks per minute, clicks on the most-clicked ad, and
    the distinct ad and province counts. A geometric distribution is fitted to each feature using
    the user-days within the cap. The score is the sum of -ln P(X >= x) over the features. A
    user-day is suspect if it scores at least ``suspect_score`` without exceeding the cap. Suspect
    days take precedence over days that exceed the cap when selecting each user's row.
    """
    user_days = materialize(
        _build_click_features(filter_valid_clicks(AD_CLICKS.read(spark, tables)))
    )
    user_days = user_days.withColumn("over_cap", col("top_ad_clicks") > cap)
    weights = _fit_surprisal_weights(user_days.where(~col("over_cap")))
    score = sum(
        _excess_over_baseline(feature) * weight for feature, weight in weights.items()
    )
    scored = user_days.withColumn("score", score).withColumn(
        "suspect", ~col("over_cap") & (col("score") >= suspect_score)
    )
    sort_cols = [desc("suspect"), desc("score"), "utc_day"]
    return top_n(scored, ["user_id"], sort_cols, 1).drop("rnk")


def _user_ip_edges(logins: DataFrame) -> DataFrame:
    valid_logins = logins.where(all_not_null("user_id") & (col("ip") != ""))
    return valid_logins.select(col("user_id").alias("member"), col("ip").alias("link"))


def _build_click_features(clicks: DataFrame) -> DataFrame:
    key_cols = ["user_id", "utc_day"]
    dimensions = ["minute", "ad_id", "province"]
    dimension_counts = (
        clicks.withColumns(
            {
                "utc_day": utc_day(),
                "minute": floor_to("epoch_s", MINUTE),
                "province": lower(empty_as_null("province")),
            }
        )
        .groupingSets([[*key_cols, dim] for dim in dimensions], *key_cols, *dimensions)
        .agg(count("*").alias("cnt"))
    )
    minute_clicks, ad_clicks = (
        when(all_not_null(dim), col("cnt")) for dim in ("minute", "ad_id")
    )
    return dimension_counts.groupBy(*key_cols).agg(
        F.sum(ad_clicks).alias("clicks"),
        F.max(minute_clicks).alias("peak_minute_clicks"),
        F.max(ad_clicks).alias("top_ad_clicks"),
        count("ad_id").alias("ads"),
        count("province").alias("provinces"),
    )


def _excess_over_baseline(feature: str) -> Column:
    """Return the amount by which a feature exceeds 1, its value on a single-click day."""
    return greatest(col(feature) - 1, lit(0))


def _fit_surprisal_weights(normal_days: DataFrame) -> dict[str, float]:
    """Fit a geometric distribution per feature and return the weights -ln P(X > x | X >= x)."""
    clip_limits = normal_days.agg(
        *(
            percentile_approx(_excess_over_baseline(feature), NORMAL_QUANTILE)
            for feature in CLICK_FEATURES
        )
    ).first()
    num_days, *totals = normal_days.agg(
        count("*"),
        *(
            F.sum(least(_excess_over_baseline(feature), lit(max(limit or 0, 1))))
            for feature, limit in zip(CLICK_FEATURES, clip_limits)
        ),
    ).first()
    return {
        feature: math.log1p((num_days + 1) / ((total or 0) + 1))
        for feature, total in zip(CLICK_FEATURES, totals)
    }
