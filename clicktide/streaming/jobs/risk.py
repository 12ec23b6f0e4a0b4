"""Streaming risk jobs that report pattern-matched events and purchases after a login alert."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when
from pyspark.sql.types import StructType

from clicktide.functions.columns import all_not_null
from clicktide.functions.times import DAY, MINUTE
from clicktide.operators.patterns import Pattern, explode_matched_events
from clicktide.operators.timeline import EVENT_ORDER, Timeline
from clicktide.plans.behavior import BUY, has_behavior
from clicktide.plans.logins import (
    filter_valid_attempts,
    build_repeat_alerts,
    repeated_failure_pattern,
)
from clicktide.sources.tables import BEHAVIOR_EVENTS, LOGIN_EVENTS, Table
from clicktide.streaming.job import DEFAULT_DELAY_S, StreamJob
from clicktide.streaming.ordered import (
    MicroBatch,
    advance_pattern,
    for_each_match,
    process_in_event_time_order,
)
from clicktide.streaming.replay import replay

REVIEWS = Table(
    "purchases_to_review",
    "seq bigint, user_id bigint, item_id bigint, buy_s bigint, alerts bigint, last_alert_s bigint",
)

# State holds recent logins and active alerts. Alert rows have an alert count instead of a seq.
WATCHLIST_SCHEMA = (
    "user_id bigint, epoch_s bigint, seq bigint, event_type string, alerts bigint"
)

# Three consecutive failures, eventually followed by a success.
FAILURES_THEN_LOGIN_PATTERN = """[
    {"name": "fails", "where": "event_type = 'fail'", "times": 3, "consecutive": true},
    {"name": "entry", "where": "event_type = 'success'"}
]"""


def build_evidence_table(feed: Table) -> Table:
    """Build the ``pattern_evidence`` output table definition for the given feed's columns."""
    return Table(
        "pattern_evidence", f"first_seq bigint, nth bigint, step string, {feed.schema}"
    )


def pattern_evidence(
    job: StreamJob,
    source: str,
    *,
    schema: str = LOGIN_EVENTS.schema,
    key: str = "ip",
    steps: str = FAILURES_THEN_LOGIN_PATTERN,
    within_s: int = MINUTE,
    fields: str = "*",
    delay_s: int = DEFAULT_DELAY_S,
) -> Table:
    """Match a user-defined pattern on any feed and write the events in each match.

    ``schema`` must include ``seq`` and ``epoch_s``. ``steps`` has the same format as in
    ``custom_pattern``. ``key`` and the output ``fields`` are comma-separated column names. Rows
    with a null or empty key cannot be attributed to an entity and are dropped.
    """
    pattern = Pattern.from_json(steps, within_s)
    keys = key.split(",")
    events = job.read(source, Table.like("feed", StructType.fromDDL(schema)))
    events = events.where(all_not_null("epoch_s"))
    for name in keys:
        events = events.where(col(name).cast("string") != "")
    projected = events.select(*fields.split(","))
    table = build_evidence_table(Table.like("feed", projected.schema))

    def publish_evidence(match_attempts: DataFrame, batch_id: int) -> None:
        job.publish(table, explode_matched_events(match_attempts, pattern), batch_id)

    payload_columns = [name for name in projected.columns if name not in EVENT_ORDER]
    for_each_match(
        job, events, keys, pattern, delay_s, publish_evidence, payload_columns
    )
    return table


def purchases_after_login_alert(
    job: StreamJob,
    login_source: str,
    behavior_source: str,
    *,
    max_gap_s: int = 2,
    watch_s: int = DAY,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Flag for review each purchase made within ``watch_s`` after two consecutive failed logins."""
    pattern = repeated_failure_pattern(2, max_gap_s + 1, consecutive=True)
    is_login = col("is_login")
    null_string = lit(None).cast("string")

    def process_batch(batch: MicroBatch) -> DataFrame:
        recent_logins = batch.carried.where(isnull("alerts")).drop("alerts")
        login_batch = replace(
            batch, rows=batch.rows.where(is_login), carried=recent_logins
        )
        resolved_attempts, recent_logins = advance_pattern(
            login_batch, ["user_id"], pattern
        )
        new_alerts = (
            build_repeat_alerts(resolved_attempts)
            .groupBy("user_id", "last_fail_s")
            .count()
        )
        previous_alerts = batch.carried.where(all_not_null("alerts")).select(
            "user_id", "epoch_s", "alerts"
        )
        alerts = batch.reuse(previous_alerts.union(new_alerts))
        flagged_purchases = _count_preceding_alerts(
            batch.rows.where(~is_login), alerts, watch_s
        )
        job.publish(REVIEWS, flagged_purchases, batch.batch_id)
        active_alerts = alerts.where(col("epoch_s") >= batch.clock_s - watch_s)
        return recent_logins.unionByName(active_alerts, allowMissingColumns=True)

    logins = filter_valid_attempts(job.read(login_source, LOGIN_EVENTS)).drop("ip")
    behavior = job.read(behavior_source, BEHAVIOR_EVENTS).where(
        all_not_null("user_id", "epoch_s")
    )
    streams = [
        logins.withColumns(
            {
                "is_login": lit(True),
                "item_id": lit(None).cast("bigint"),
                "behavior": null_string,
            }
        ),
        behavior.drop("category_id").withColumns(
            {"is_login": lit(False), "event_type": null_string}
        ),
    ]
    process_in_event_time_order(
        job,
        streams,
        delay_s,
        process_batch,
        WATCHLIST_SCHEMA,
        [],
        only=is_login | has_behavior(BUY),
    )


def _count_preceding_alerts(
    purchases: DataFrame, alerts: DataFrame, watch_s: int
) -> DataFrame:
    """Count active alerts per purchase with a running sum, avoiding join fan-out on hot keys."""
    event_time = col("epoch_s")
    alert_count = col("alerts")
    alert_deltas = array(
        struct(event_time, alert_count.alias("change")),
        struct(
            (event_time + (watch_s + 1)).alias("epoch_s"),
            (-alert_count).alias("change"),
        ),
    )
    purchase_events = purchases.select("user_id", "epoch_s", "seq", "item_id", "cnt")
    combined_events = alerts.select("user_id", inline(alert_deltas)).unionByName(
        purchase_events, allowMissingColumns=True
    )
    return (
        Timeline.of(
            combined_events.withColumn("is_buy", all_not_null("cnt")),
            ["user_id"],
            ["epoch_s", "is_buy"],
        )
        .sum_before(alerts=col("change"))
        .max_before(last_alert_s=when(col("change") > 0, event_time))
        .rows.where("is_buy AND alerts > 0")
        .withColumnRenamed("epoch_s", "buy_s")
    )


def replay_pattern_evidence(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored logins through the default ``pattern_evidence``; return the matched events."""
    job = replay(spark, tables, pattern_evidence, LOGIN_EVENTS)
    return job.result(build_evidence_table(LOGIN_EVENTS))


def replay_purchases_after_login_alert(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``purchases_after_login_alert``; return flagged purchases."""
    job = replay(
        spark, tables, purchases_after_login_alert, LOGIN_EVENTS, BEHAVIOR_EVENTS
    )
    return job.result(REVIEWS)
