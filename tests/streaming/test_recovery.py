"""Crashes, rate limits and multi-load replays cause no data loss or duplicates in any output."""

import pytest
from pyspark.errors import StreamingQueryException

from clicktide.expected import load_expected_sql
from clicktide.session import settings
from clicktide.sources.tables import BEHAVIOR_EVENTS, LOGIN_EVENTS, ORDER_EVENTS
from clicktide.streaming.carry import BatchState
from clicktide.streaming.job import StreamJob
from clicktide.streaming.jobs import ads, logins, orders, payments, traffic
from clicktide.streaming.replay import ROWS_PER_LOAD_SETTING
from tests.streaming.harness import SMALL_STATE_SETTINGS, Rig
from tests.support import assert_matches_sql


def crash_after(target_class: type, method_name: str, rig: Rig, monkeypatch) -> None:
    """Fail a micro-batch after the given method has written its data but before Spark commits."""
    original_method = getattr(target_class, method_name)

    def write_then_fail(*args) -> None:
        original_method(*args)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(target_class, method_name, write_then_fail)
        rig.job().drain()


def test_replayed_batch_does_not_duplicate_alerts(spark, tmp_path, monkeypatch):
    rig = Rig(spark, tmp_path, logins.login_fail_pattern, LOGIN_EVENTS)
    rig.feed([(1, "ip", "fail", 100)])
    rig.land([(1, "ip", "fail", 101), (1, "ip", "fail", 200)])
    crash_after(BatchState, "leave", rig, monkeypatch)
    rig.land([(1, "ip", "fail", 201), (1, "ip", "fail", 195)]).job().finish()
    alerts = rig.written(logins.PAIR_ALERTS, "first_fail_s", "last_fail_s")
    assert alerts == [(100, 101), (200, 201)]
    assert rig.written(logins.LATE_LOGINS, "epoch_s") == [(195,)]


def test_upsert_is_idempotent_on_batch_replay(spark, tmp_path, monkeypatch):
    rig = Rig(spark, tmp_path, traffic.unique_visitors_bitmap, BEHAVIOR_EVENTS)
    rig.feed([(1, 1, 1, "pv", 10), (1, 1, 1, "pv", 3610)])
    rig.land([(2, 1, 1, "pv", 3620)])
    crash_after(BatchState, "leave", rig, monkeypatch)
    rig.job().drain()
    assert rig.written(traffic.VISITORS) == [(3600, 1), (7200, 2)]


def test_crash_between_outputs_writes_rows_exactly_once(spark, tmp_path, monkeypatch):
    rig = Rig(spark, tmp_path, orders.order_status, ORDER_EVENTS, delay_s=0)
    rig.land(
        [
            (1, "create", "", 1),
            (1, "pay", "a", 2),
            (2, "pay", "b", 3),
            (3, "create", "", 9),
        ]
    )
    crash_after(StreamJob, "publish", rig, monkeypatch)
    crash_after(StreamJob, "route", rig, monkeypatch)
    rig.land([(3, "pay", "c", 10)]).job().finish()
    assert rig.written(orders.PAID_STATUSES, "order_id") == [(1,), (3,)]
    assert rig.written(orders.TIMEOUT_STATUSES, "order_id") == [(2,)]


def test_pending_files_are_processed_before_end_of_input(spark, tmp_path):
    rig = Rig(spark, tmp_path, traffic.page_views, BEHAVIOR_EVENTS)
    for epoch_s in (1, 2, 3):
        rig.land([(1, 1, 1, "pv", epoch_s)])
    for _ in range(2):
        rig.job(files_per_trigger=1).finish()
        assert rig.written(traffic.PAGE_VIEWS) == [(3600, 3)]


@pytest.mark.parametrize(
    "job, sql_name",
    [
        (payments.replay_match_payments, "match_payments"),
        (ads.replay_ad_blacklist, "ad_blacklist"),
    ],
    ids=["two_inputs", "chained_queries"],
)
def test_replay_split_by_event_time_has_no_late_rows(
    spark, awkward_tables, job, sql_name
):
    with settings(spark, {**SMALL_STATE_SETTINGS, ROWS_PER_LOAD_SETTING: 300}):
        assert_matches_sql(
            job(spark, awkward_tables), awkward_tables, load_expected_sql(sql_name)
        )


@pytest.mark.parametrize(
    "job, sql_name",
    [
        (logins.replay_login_fail_bursts, "login_fail_bursts"),
        (orders.replay_order_status, "order_status"),
    ],
    ids=["time_order", "keyed_state"],
)
def test_cache_loss_does_not_change_results(
    spark, awkward_tables, monkeypatch, job, sql_name
):
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    with settings(spark, SMALL_STATE_SETTINGS):
        assert_matches_sql(
            job(spark, awkward_tables), awkward_tables, load_expected_sql(sql_name)
        )
