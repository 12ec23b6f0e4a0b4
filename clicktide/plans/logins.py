"""Detection of repeated login failures.

Each user's attempts are ordered by event time, then by arrival order. An attempt is a failure
only if its type is exactly ``fail``; any other type, including null, ends a failure streak.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    element_at,
    format_string,
    lit,
    struct,
    when,
)

from clicktide.functions.columns import all_not_null
from clicktide.operators.bursts import find_bursts
from clicktide.operators.patterns import Pattern, match_pattern
from clicktide.operators.timeline import Timeline
from clicktide.sources.tables import LOGIN_EVENTS

# Values of the event_type column, and the alert messages.
FAIL, SUCCESS = "fail", "success"
BURST_MESSAGE = "login fail in %d seconds for %d times."
PAIR_MESSAGE = "login fail"
PATTERN_MESSAGE = "login fail!"


def is_failed_login() -> Column:
    """Return a predicate that is true for failed logins and is never null."""
    return col("event_type").eqNullSafe(FAIL)


def filter_valid_attempts(logins: DataFrame) -> DataFrame:
    """Keep login attempts with a non-null user ID and timestamp."""
    return logins.where(all_not_null("user_id", "epoch_s"))


def repeated_failure_pattern(times: int, within_s: int, consecutive: bool) -> Pattern:
    """Build a pattern matching ``times`` failures that span less than ``within_s`` seconds."""
    if times < 2:
        raise ValueError("a repeat takes at least two failures")
    return Pattern.begin("fails", is_failed_login(), times, consecutive).within(
        within_s
    )


def build_repeat_alerts(
    matches: DataFrame, message: str = PATTERN_MESSAGE
) -> DataFrame:
    """Build one alert for each complete match of ``repeated_failure_pattern``."""
    first_fail = element_at("fails", 1)
    last_fail = element_at("fails", -1)
    return matches.where("complete").select(
        first_fail.seq.alias("first_seq"),
        last_fail.seq.alias("last_seq"),
        "user_id",
        first_fail.epoch_s.alias("first_fail_s"),
        last_fail.epoch_s.alias("last_fail_s"),
        lit(message).alias("msg"),
    )


def build_burst_alerts(bursts: DataFrame, horizon_s: int, min_fails: int) -> DataFrame:
    """Build one alert for each burst of at least ``min_fails`` failures."""
    return bursts.where(col("size") >= min_fails).select(
        "user_id",
        col("first_s").alias("first_fail_s"),
        col("last_s").alias("last_fail_s"),
        col("size").alias("fails"),
        format_string(BURST_MESSAGE, lit(horizon_s), "size").alias("msg"),
    )


def login_fail_bursts(
    spark: SparkSession, tables: str, *, horizon_s: int = 2, min_fails: int = 2
) -> DataFrame:
    """Find bursts of consecutive failures within ``horizon_s`` seconds of the first failure."""
    bursts = find_bursts(
        _read_attempts(spark, tables), ["user_id"], is_failed_login(), horizon_s
    )
    return build_burst_alerts(bursts, horizon_s, min_fails)


def login_fail_pairs(
    spark: SparkSession, tables: str, *, max_gap_s: int = 2
) -> DataFrame:
    """Find pairs of consecutive failures at most ``max_gap_s`` seconds apart.

    Pairs can overlap: three consecutive failures produce two pairs.
    """
    pattern = repeated_failure_pattern(2, max_gap_s + 1, consecutive=True)
    matches = match_pattern(_read_attempts(spark, tables), ["user_id"], pattern)
    return build_repeat_alerts(matches, PAIR_MESSAGE).drop("last_seq")


def login_fail_pattern(
    spark: SparkSession, tables: str, *, within_s: int = 5
) -> DataFrame:
    """Match the pattern of two consecutive failures less than ``within_s`` seconds apart."""
    return login_fail_repeats_strict(spark, tables, times=2, within_s=within_s).drop(
        "last_seq"
    )


def login_fail_repeats_strict(
    spark: SparkSession, tables: str, *, times: int = 2, within_s: int = 10
) -> DataFrame:
    """Find ``times`` consecutive failures in less than ``within_s`` seconds."""
    pattern = repeated_failure_pattern(times, within_s, consecutive=True)
    return build_repeat_alerts(
        match_pattern(_read_attempts(spark, tables), ["user_id"], pattern)
    )


def login_fail_repeats_relaxed(
    spark: SparkSession, tables: str, *, times: int = 2, within_s: int = 10
) -> DataFrame:
    """Find ``times`` failures in less than ``within_s`` seconds, ignoring other attempts."""
    pattern = repeated_failure_pattern(times, within_s, consecutive=False)
    failures = _read_attempts(spark, tables).where(is_failed_login())
    return build_repeat_alerts(match_pattern(failures, ["user_id"], pattern))


def login_success_after_failures(
    spark: SparkSession, tables: str, *, min_fails: int = 5, within_s: int = 60
) -> DataFrame:
    """Flag likely brute-force logins: a success shortly after a streak of failures."""
    non_failure = when(~is_failed_login(), struct("seq", "ip", "event_type", "epoch_s"))
    streaks = (
        Timeline.of(_read_attempts(spark, tables), ["user_id"])
        .following(ending=non_failure)
        .rows.where(is_failed_login() & (col("ending.event_type") == SUCCESS))
        .groupBy(
            col("ending.seq").alias("seq"),
            "user_id",
            col("ending.ip").alias("ip"),
            col("ending.epoch_s").alias("success_s"),
        )
        .agg(
            count("*").alias("fails"),
            F.min("epoch_s").alias("first_fail_s"),
            count_distinct("ip").alias("fail_ips"),
            F.max("epoch_s").alias("last_fail_s"),
        )
    )
    is_within_limit = col("success_s") - col("last_fail_s") < within_s
    return streaks.where(is_within_limit & (col("fails") >= min_fails)).drop(
        "last_fail_s"
    )


def _read_attempts(spark: SparkSession, tables: str) -> DataFrame:
    return filter_valid_attempts(LOGIN_EVENTS.read(spark, tables))
