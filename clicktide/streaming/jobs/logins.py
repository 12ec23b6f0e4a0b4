"""Streaming login alert jobs, using the detectors in ``clicktide.plans.logins``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from clicktide.functions.times import MINUTE
from clicktide.plans.logins import (
    PAIR_MESSAGE,
    filter_valid_attempts,
    build_burst_alerts,
    is_failed_login,
    build_repeat_alerts,
    repeated_failure_pattern,
)
from clicktide.sources.tables import LOGIN_EVENTS, Table
from clicktide.streaming.event_time import group_by_tumbling_window, group_by_window
from clicktide.streaming.job import StreamJob
from clicktide.streaming.ordered import (
    MicroBatch,
    advance_pattern,
    for_each_burst,
    for_each_match,
    process_in_arrival_order,
    with_marks,
)
from clicktide.streaming.replay import replay

DELAY_S = 5

_SPAN = "user_id bigint, first_fail_s bigint, last_fail_s bigint"
BURST_ALERTS = Table("burst_alerts", f"{_SPAN}, fails bigint, msg string")
PAIR_ALERTS = Table("pair_alerts", f"first_seq bigint, {_SPAN}, msg string")
REPEAT_ALERTS = Table(
    "repeat_alerts", f"first_seq bigint, last_seq bigint, {_SPAN}, msg string"
)
LATE_LOGINS = Table(
    "late_logins", "seq bigint, user_id bigint, event_type string, epoch_s bigint"
)
ATTACK_SOURCES = Table(
    "attack_sources",
    "window_end bigint, ip string, attempts bigint, fails bigint, failed_users bigint",
)


def login_fail_bursts(
    job: StreamJob,
    source: str,
    *,
    horizon_s: int = 2,
    min_fails: int = 2,
    delay_s: int = DELAY_S,
) -> None:
    """Alert when a user has at least ``min_fails`` failures within ``horizon_s`` of the first."""

    def publish_alerts(bursts: DataFrame, batch_id: int) -> None:
        job.publish(
            BURST_ALERTS, build_burst_alerts(bursts, horizon_s, min_fails), batch_id
        )

    attempts = _read_login_attempts(job, source)
    for_each_burst(
        job,
        attempts,
        ["user_id"],
        is_failed_login(),
        ~is_failed_login(),
        horizon_s,
        delay_s,
        publish_alerts,
    )


def login_fail_pairs(
    job: StreamJob, source: str, *, max_gap_s: int = 2, delay_s: int = DELAY_S
) -> None:
    """Alert on each pair of consecutive failed logins by a user at most ``max_gap_s`` apart."""

    def publish_alerts(match_attempts: DataFrame, batch_id: int) -> None:
        job.publish(
            PAIR_ALERTS, build_repeat_alerts(match_attempts, PAIR_MESSAGE), batch_id
        )

    pattern = repeated_failure_pattern(2, max_gap_s + 1, consecutive=True)
    for_each_match(
        job,
        _read_login_attempts(job, source),
        ["user_id"],
        pattern,
        delay_s,
        publish_alerts,
    )


def login_fail_repeats(
    job: StreamJob,
    source: str,
    *,
    times: int = 2,
    within_s: int = 10,
    strict: bool = False,
    delay_s: int = DELAY_S,
) -> None:
    """Alert on ``times`` failures within ``within_s``; if ``strict``, they must be consecutive."""

    def publish_alerts(match_attempts: DataFrame, batch_id: int) -> None:
        job.publish(REPEAT_ALERTS, build_repeat_alerts(match_attempts), batch_id)

    pattern = repeated_failure_pattern(times, within_s, strict)
    event_filter = None if strict else is_failed_login()
    for_each_match(
        job,
        _read_login_attempts(job, source),
        ["user_id"],
        pattern,
        delay_s,
        publish_alerts,
        only=event_filter,
    )


def login_fail_pattern(
    job: StreamJob, source: str, *, within_s: int = 5, disorder_s: int = DELAY_S
) -> None:
    """Detect two consecutive failed logins within ``within_s``, allowing out-of-order events.

    Attempts that arrive more than ``disorder_s`` out of order are written to the late logins
    table, regardless of micro-batch boundaries.
    """
    pattern = repeated_failure_pattern(2, within_s, consecutive=True)
    is_late = col("mark_s") > col("epoch_s") + disorder_s

    @with_marks
    def process_batch(batch: MicroBatch) -> DataFrame:
        job.publish(LATE_LOGINS, batch.rows.where(is_late), batch.batch_id)
        on_time_batch = replace(
            batch,
            rows=batch.rows.where(~is_late).drop("mark_s"),
            previous_clock_s=batch.previous_clock_s - disorder_s,
            clock_s=batch.clock_s - disorder_s,
        )
        resolved_attempts, recent_logins = advance_pattern(
            on_time_batch, ["user_id"], pattern
        )
        job.publish(PAIR_ALERTS, build_repeat_alerts(resolved_attempts), batch.batch_id)
        return recent_logins

    attempts = _read_login_attempts(job, source)
    process_in_arrival_order(job, attempts, process_batch, attempts.schema)


def login_attack_sources(
    job: StreamJob,
    source: str,
    *,
    window_s: int = 10 * MINUTE,
    min_users: int = 10,
    delay_s: int = DELAY_S,
) -> None:
    """Alert on IPs with failed logins for at least ``min_users`` users in a tumbling window."""
    attempts = filter_valid_attempts(job.read(source, LOGIN_EVENTS)).where(
        col("ip") != ""
    )
    attempts = job.watermarked(attempts, delay_s)
    counts_by_ip_and_user = group_by_tumbling_window(
        attempts, window_s, ["ip", "user_id"]
    ).agg(count("*").alias("attempts"), count_if(is_failed_login()).alias("fails"))
    counts_by_ip = group_by_window(counts_by_ip_and_user, ["ip"]).agg(
        count_if(col("fails") > 0).alias("failed_users"),
        F.sum("attempts").alias("attempts"),
        F.sum("fails").alias("fails"),
    )
    job.append(ATTACK_SOURCES, counts_by_ip.where(col("failed_users") >= min_users))


def _read_login_attempts(job: StreamJob, source: str) -> DataFrame:
    return filter_valid_attempts(job.read(source, LOGIN_EVENTS)).drop("ip")


def replay_login_fail_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``login_fail_bursts`` and return the alerts."""
    return replay(spark, tables, login_fail_bursts, LOGIN_EVENTS).result(BURST_ALERTS)


def replay_login_fail_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``login_fail_pairs`` and return the alerts."""
    return replay(spark, tables, login_fail_pairs, LOGIN_EVENTS).result(PAIR_ALERTS)


def replay_login_fail_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through non-strict ``login_fail_repeats`` and return the alerts."""
    return replay(spark, tables, login_fail_repeats, LOGIN_EVENTS).result(REPEAT_ALERTS)


def replay_login_fail_repeats_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through strict ``login_fail_repeats`` and return the alerts."""
    job = replay(spark, tables, login_fail_repeats, LOGIN_EVENTS, strict=True)
    return job.result(REPEAT_ALERTS)


def replay_login_fail_pattern(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events in arrival order through ``login_fail_pattern``; return the alerts."""
    return replay(spark, tables, login_fail_pattern, LOGIN_EVENTS, order="seq").result(
        PAIR_ALERTS
    )


def replay_login_attack_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``login_attack_sources`` and return the alerts."""
    return replay(spark, tables, login_attack_sources, LOGIN_EVENTS).result(
        ATTACK_SOURCES
    )
