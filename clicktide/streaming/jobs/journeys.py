"""Streaming jobs for sessionization, cart abandonment and custom pattern matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, element_at, size, when

from clicktide.functions.columns import all_not_null
from clicktide.functions.times import HOUR, MINUTE
from clicktide.operators.patterns import Pattern
from clicktide.plans.behavior import BUY, CART, has_behavior
from clicktide.plans.journeys import (
    USER_AND_ITEM,
    SESSION_GAP_S,
    build_cart_reminders,
    session_aggregates,
)
from clicktide.sources.tables import BEHAVIOR_EVENTS, Table
from clicktide.streaming.job import DEFAULT_DELAY_S, StreamJob
from clicktide.streaming.ordered import for_each_burst, for_each_match
from clicktide.streaming.replay import replay
from clicktide.streaming.visits import group_by_session

SESSIONS = Table(
    "sessions",
    "user_id bigint, start_s bigint, end_s bigint, cnt bigint, views bigint, buys bigint",
)
REMINDERS = Table(
    "cart_reminders",
    "user_id bigint, item_id bigint, cart_s bigint, deadline_s bigint, carts bigint",
)

# Two consecutive views, immediately followed by an add-to-cart or favorite, and later a purchase.
BROWSE_THEN_BUY_PATTERN = """[
    {"name": "browse", "where": "behavior = 'pv'", "times": 2, "consecutive": true},
    {"name": "interest", "where": "behavior IN ('cart', 'fav')", "strict": true},
    {"name": "purchase", "where": "behavior = 'buy'"}
]"""


def user_sessions(
    job: StreamJob,
    source: str,
    *,
    gap_s: int = SESSION_GAP_S,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Publish each user session once it closes after more than 30 minutes of inactivity."""
    sessions = group_by_session(
        job, _read_behavior_events(job, source, "user_id"), "user_id", gap_s, delay_s
    )
    job.append(
        SESSIONS, sessions.agg(F.min("epoch_s").alias("start_s"), *session_aggregates())
    )


def cart_abandonment(
    job: StreamJob, source: str, *, wait_s: int = HOUR, delay_s: int = DEFAULT_DELAY_S
) -> None:
    """Emit a reminder when an item added to the cart is not purchased within an hour."""

    def publish_reminders(cart_bursts: DataFrame, batch_id: int) -> None:
        job.publish(REMINDERS, build_cart_reminders(cart_bursts, wait_s), batch_id)

    events = _read_behavior_events(job, source, *USER_AND_ITEM)
    for_each_burst(
        job,
        events,
        USER_AND_ITEM,
        has_behavior(CART),
        has_behavior(BUY),
        wait_s,
        delay_s,
        publish_reminders,
    )


def build_pattern_tables(key: str = "user_id") -> tuple[Table, Table]:
    """Build the match and timeout table definitions that ``custom_pattern`` uses for ``key``."""
    key_schema = ", ".join(
        f"{name} {BEHAVIOR_EVENTS.columns[name]}" for name in key.split(",")
    )
    schema = (
        f"{key_schema}, first_seq bigint, last_seq bigint, first_s bigint, last_s bigint, events int, "
        "last_step string, status string"
    )
    return Table("pattern_matches", schema), Table("pattern_timeouts", schema)


def custom_pattern(
    job: StreamJob,
    source: str,
    *,
    steps: str = BROWSE_THEN_BUY_PATTERN,
    key: str = "user_id",
    within_s: int = 30 * MINUTE,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Match a user-defined pattern per key, and write matches and timeouts to separate tables.

    The steps are a JSON list. Each has a "name", a SQL condition "where", and optionally "strict",
    "times" and "consecutive". The key is a column name or a comma-separated list of names.
    """
    pattern = Pattern.from_json(steps, within_s)
    matches_table, timeouts_table = build_pattern_tables(key)

    events_by_step = {step.name: step.events() for step in pattern.steps}
    matched_events = concat(*events_by_step.values())
    first_event = element_at(matched_events, 1)
    last_event = element_at(matched_events, -1)
    summary_columns = {
        "first_seq": first_event.seq,
        "last_seq": last_event.seq,
        "first_s": first_event.epoch_s,
        "last_s": last_event.epoch_s,
        "events": size(matched_events),
        "last_step": coalesce(
            *(
                when(size(events_by_step[name]) > 0, name)
                for name in reversed(events_by_step)
            )
        ),
        "status": when(col("complete"), "complete").otherwise("timeout"),
    }

    def publish_results(match_attempts: DataFrame, batch_id: int) -> None:
        is_complete = col("status") == "complete"
        results = match_attempts.withColumns(summary_columns).select(
            *matches_table.columns
        )
        job.route(
            {matches_table: is_complete, timeouts_table: ~is_complete},
            results,
            batch_id,
        )

    keys = key.split(",")
    for_each_match(
        job,
        _read_behavior_events(job, source, *keys),
        keys,
        pattern,
        delay_s,
        publish_results,
    )


def _read_behavior_events(
    job: StreamJob, source: str, *required_columns: str
) -> DataFrame:
    return job.read(source, BEHAVIOR_EVENTS).where(
        all_not_null("epoch_s", *required_columns)
    )


def replay_user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Replay historical events through ``user_sessions`` and return the sessions."""
    return replay(spark, tables, user_sessions, BEHAVIOR_EVENTS).result(SESSIONS)


def replay_cart_abandonment(spark: SparkSession, tables: str) -> DataFrame:
    """Replay historical events through ``cart_abandonment`` and return the reminders."""
    return replay(spark, tables, cart_abandonment, BEHAVIOR_EVENTS).result(REMINDERS)


def replay_custom_pattern(spark: SparkSession, tables: str) -> DataFrame:
    """Replay historical events through the default ``custom_pattern``; return matches and timeouts."""
    job = replay(spark, tables, custom_pattern, BEHAVIOR_EVENTS)
    matches_table, timeouts_table = build_pattern_tables()
    return job.result(matches_table).union(job.result(timeouts_table))
