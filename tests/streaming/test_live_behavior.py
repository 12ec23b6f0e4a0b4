"""Tests for the intermediate output that streaming jobs emit before their input ends."""

from clicktide.sources.tables import (
    ACCESS_LOG,
    AD_CLICKS,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    MARKETING_EVENTS,
    ORDER_EVENTS,
    PAY_RECEIPTS,
    Table,
)
from clicktide.streaming.jobs import (
    ads,
    journeys,
    logins,
    marketing,
    order_history,
    orders,
    payments,
    risk,
    traffic,
    trending,
    urls,
)
from tests.streaming.harness import Rig
from tests.support import collect_sorted_rows

DAY = 86_400


def view(epoch_s: int, user: int = 1, item: int = 1) -> tuple:
    return (user, item, None, "pv", epoch_s)


def make_log_row(minute_and_second: str, url: str) -> tuple:
    """Return a row containing a synthetic access log line."""
    return (f"ip - - 01/01/1970:00:{minute_and_second} +0000 GET {url}",)


def count_state_rows(rig: Rig) -> int:
    """Process the available input and count the rows left in the last query's state store."""
    progress = rig.run_side_by_side()[-1].lastProgress
    return sum(operator.numRowsTotal for operator in progress.stateOperators)


def test_hourly_window_closes_after_watermark_delay_and_is_never_updated(
    spark, tmp_path, caplog
):
    rig = Rig(spark, tmp_path, traffic.page_views, BEHAVIOR_EVENTS, delay_s=10)
    rig.feed([view(5), view(3609)])
    assert rig.written(traffic.PAGE_VIEWS) == []
    rig.feed([view(3599), view(3610)])
    assert rig.written(traffic.PAGE_VIEWS) == [(3600, 2)]
    rig.feed([view(7)])
    assert rig.written(traffic.PAGE_VIEWS) == [(3600, 2)]
    assert "later than the allowed delay" in caplog.text


def test_visitor_counts_are_emitted_before_window_closes(spark, tmp_path):
    rig = Rig(spark, tmp_path, traffic.unique_visitors_bitmap, BEHAVIOR_EVENTS, bits=4)
    rig.feed([view(5, user=1), view(6, user=2)])
    assert rig.written(traffic.VISITORS) == [(3600, 2)]
    # In a 4-bit bitmap, users 1 and 5 collide on the same offset.
    rig.feed([view(7, user=2), view(8, user=3), view(9, user=5)])
    assert rig.written(traffic.VISITORS) == [(3600, 3)]


def test_visitor_estimates_count_a_returning_user_once(spark, tmp_path):
    rig = Rig(spark, tmp_path, traffic.unique_visitors_approx, BEHAVIOR_EVENTS)
    rig.feed([view(5, user) for user in range(30)])
    assert rig.written(traffic.VISITOR_ESTIMATES) == [(3600, 30, 30)]
    rig.feed([view(6, user) for user in range(20, 40)])
    assert rig.written(traffic.VISITOR_ESTIMATES) == [(3600, 50, 40)]


def test_rankings_are_emitted_for_slides_without_new_events(spark, tmp_path):
    rig = Rig(spark, tmp_path, trending.hot_items, BEHAVIOR_EVENTS, delay_s=0)
    rig.feed([view(5, item=7), view(900, item=8)])
    assert rig.written(trending.RANKINGS) == [(end, 1, 7, 1) for end in (300, 600, 900)]


def test_every_retraction_removes_a_row_inserted_earlier(spark, tmp_path):
    rig = Rig(
        spark,
        tmp_path,
        trending.hot_items_changelog,
        BEHAVIOR_EVENTS,
        window_s=300,
        top=1,
    )
    rig.feed([view(1, item=1), view(2, item=2)])
    rig.feed([view(3, item=2)])
    assert rig.written(trending.CHANGELOG) == [
        (0, True, 300, 1, 1, 1),
        (1, False, 300, 1, 1, 1),
        (1, True, 300, 1, 2, 2),
    ]


def test_late_requests_update_leaderboard_within_one_minute_allowed_lateness(
    spark, tmp_path
):
    rig = Rig(
        spark, tmp_path, urls.hot_urls, ACCESS_LOG, window_s=600, slide_s=600, top=1
    )
    rig.feed([make_log_row("00:01", "/a"), make_log_row("10:01", "/clock")])
    header = "时间：1970-01-01 00:10:00.0"
    separator = "=" * 29
    assert rig.written(urls.LEADERBOARDS, "board") == [
        (f"{header}\nNO1: URL=/a 访问量=1\n{separator}",)
    ]
    rig.feed(
        [make_log_row("00:02", "/b")] * 2
        + [make_log_row("11:01", "/clock"), make_log_row("00:03", "/b")]
    )
    assert rig.written(urls.LEADERBOARDS, "board") == [
        (f"{header}\nNO1: URL=/b 访问量=2\n{separator}",)
    ]
    assert rig.written(urls.LATE_REQUESTS) == [(6, "/b", 3, 658)]


def test_burst_alert_is_emitted_without_further_events_from_the_user(spark, tmp_path):
    rig = Rig(spark, tmp_path, logins.login_fail_bursts, LOGIN_EVENTS)
    rig.feed(
        [(1, "ip", "fail", 101), (1, "ip", "fail", 100), (2, "ip", "success", 107)]
    )
    assert rig.written(logins.BURST_ALERTS) == []
    rig.feed([(2, "ip", "success", 108)])
    assert [alert[:4] for alert in rig.written(logins.BURST_ALERTS)] == [
        (1, 100, 101, 2)
    ]


def test_unpaid_order_times_out_and_paid_order_is_emitted_immediately(spark, tmp_path):
    rig = Rig(spark, tmp_path, orders.order_timeout, ORDER_EVENTS, delay_s=0)
    rig.feed(
        [
            (1, "create", "", 100),
            (2, "create", "", 100),
            (2, "pay", "t", 110),
            (3, "create", "", 111),
        ]
    )
    assert rig.written(orders.PAID_CREATIONS, "order_id") == [(2,)]
    assert rig.written(orders.TIMED_OUT_CREATIONS) == []
    rig.feed([(4, "create", "", 1000)])
    assert rig.written(orders.TIMED_OUT_CREATIONS, "order_id") == [(1,)]


def test_provisional_status_is_superseded_and_expired_orders_are_evicted(
    spark, tmp_path
):
    rig = Rig(
        spark, tmp_path, orders.order_status, ORDER_EVENTS, delay_s=0, retention_s=DAY
    )
    rig.feed([(1, "create", "", 100), (2, "pay", "t", 100), (3, "create", "", 1001)])
    provisional = [(1, "timeout"), (2, "payed but not created")]
    assert rig.written(orders.TIMEOUT_STATUSES, "order_id", "status") == provisional

    rig.feed(
        [(1, "pay", "u", 1100), (2, "create", "", 1100), (4, "create", "", 3 * DAY)]
    )
    rig.feed([(4, "create", "", 3 * DAY + 10)])
    rig.land([(4, "create", "", 3 * DAY + 20)])
    # Only order 4 remains in state, once in each of its two retention windows.
    assert count_state_rows(rig) == 2
    assert rig.written(orders.PAID_STATUSES, "order_id") == [(2,)]
    assert collect_sorted_rows(
        orders.read_latest_statuses(rig.job()), "order_id", "status"
    ) == [
        (1, "payed but already timeout"),
        (2, "payed"),
        (3, "timeout"),
    ]


def test_blacklist_warning_is_emitted_same_day_once_watermark_passes(spark, tmp_path):
    rig = Rig(spark, tmp_path, ads.ad_blacklist, AD_CLICKS, cap=2, delay_s=10)
    rig.feed([(1, 9, "p", "c", ts) for ts in (100, 120, 125)])
    assert rig.written(ads.BLACKLIST) == []
    rig.feed([(1, 9, "p", "c", ts) for ts in (115, 131)])
    assert rig.written(ads.BLACKLIST, "warned_s", "msg") == [
        (120, "Click over 2 times today.")
    ]


def test_payment_join_evicts_rows_that_can_no_longer_match(spark, tmp_path):
    rig = Rig(
        spark, tmp_path, payments.match_payments, ORDER_EVENTS, PAY_RECEIPTS, delay_s=0
    )
    pay_times = [100, 200, 300, 400]
    rig.land(
        [(1, "pay", "t", ts) for ts in pay_times],
        [("t", "card", ts + 5) for ts in pay_times],
    )
    # State holds only the last payment, plus a copy of the last receipt for each of the four salts.
    assert count_state_rows(rig) == 1 + 4
    assert rig.written(payments.PAIRS, "pay_s") == [(ts,) for ts in pay_times]


def test_reconciliation_waits_for_the_slower_stream(spark, tmp_path):
    rig = Rig(
        spark,
        tmp_path,
        payments.reconcile_payments,
        ORDER_EVENTS,
        PAY_RECEIPTS,
        delay_s=0,
    )

    def read_statuses() -> list[tuple]:
        tables = payments.RECONCILIATION_TABLES.values()
        return [
            row for table in tables for row in rig.written(table, "tx_id", "status")
        ]

    rig.feed(
        [(1, "pay", "a", 100), (2, "pay", "b", 100), (3, "pay", "z", 900)],
        [("c", "card", 50)],
    )
    assert read_statuses() == []
    # After a restart, Spark only knows a stream's own watermark once that stream has new data.
    rig.feed([(4, "pay", "z", 901)], [("a", "card", 98), ("y", "card", 106)])
    assert read_statuses() == [
        ("a", "matched"),
        ("b", "unmatched_pay"),
        ("c", "unmatched_receipt"),
    ]


def test_custom_sql_determines_which_events_are_counted(spark, tmp_path):
    statement = """
        SELECT window_end, item_id, count(*) AS cnt
        FROM behavior_windows WHERE behavior = 'buy' GROUP BY due, window_end, item_id
    """
    options = {"statement": statement, "window_s": 60, "slide_s": 60, "delay_s": 0}
    rig = Rig(spark, tmp_path, trending.hot_items_sql, BEHAVIOR_EVENTS, **options)
    rig.feed([(1, 8, None, "buy", 0), (1, 9, None, "buy", 59), view(59, item=8)])
    rig.feed([(1, 9, None, "buy", ts) for ts in (59, 60, None)])
    assert rig.written(trending.RANKINGS) == [(60, 1, 9, 2), (60, 2, 8, 1)]


def test_page_views_alone_advance_watermark_to_trigger_cart_reminder(spark, tmp_path):
    rig = Rig(spark, tmp_path, journeys.cart_abandonment, BEHAVIOR_EVENTS, delay_s=0)
    rig.feed([(1, 1, None, "cart", 100), view(200), view(3701, user=2)])
    assert rig.written(journeys.REMINDERS) == [(1, 1, 100, 3700, 1)]


def test_chained_queries_run_concurrently(spark, tmp_path):
    window_options = {"window_s": 10, "slide_s": 10}
    rig = Rig(
        spark,
        tmp_path,
        ads.ad_clicks_by_province,
        AD_CLICKS,
        cap=1,
        delay_s=0,
        **window_options,
    )
    queries = rig.job().start()
    try:
        clicks = [(1, 101), (1, 102), (2, 103), (3, 110), (4, 111)]
        rig.land([(user, 9, "p", "c", ts) for user, ts in clicks])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert rig.written(ads.PROVINCE_COUNTS) == [(110, "p", 2)]
    assert rig.written(ads.BLACKLIST, "user_id", "warned_s") == [(1, 102)]


def test_custom_sql_ranking_is_updated_as_events_arrive(spark, tmp_path):
    aggregation_sql = """
        SELECT window_end AS until, user_id AS who, max(epoch_s) AS `last seen`
        FROM behavior_windows GROUP BY due, window_end, user_id
    """
    ranking_sql = "SELECT until, max_by(who, `last seen`) AS `latest one` FROM window_counts GROUP BY 1"
    options = {
        "counting": aggregation_sql,
        "ranking": ranking_sql,
        "key": "who",
        "window_column": "until",
    }
    rig = Rig(
        spark,
        tmp_path,
        trending.custom_ranking_sql,
        BEHAVIOR_EVENTS,
        window_s=300,
        **options,
    )
    rig.feed([view(-20, user=1), view(-30, user=2)])
    rig.feed([view(-10, user=2), view(17 * 10**14, user=3)])
    schema = "revision bigint, is_insert boolean, until bigint, `latest one` bigint"
    assert rig.written(Table("rankings_changes", schema)) == [
        (0, True, 0, 1),
        (1, False, 0, 1),
        (1, True, 0, 2),
        (1, True, 17 * 10**14 + 100, 3),
    ]


def test_history_records_timeout_for_idle_order_and_later_revisions(spark, tmp_path):
    rig = Rig(spark, tmp_path, order_history.order_status_revisions, ORDER_EVENTS)
    rig.feed([(1, "create", "", 100), (2, "pay", "t", 1000)])
    assert rig.written(order_history.HISTORY) == []
    rig.feed([(None, "modify", "", 1001)])
    initial_revisions = [
        (1, 1, "timeout", 100, None),
        (2, 1, "payed but not created", None, 1000),
    ]
    assert rig.written(order_history.HISTORY) == initial_revisions
    rig.feed([(1, "pay", "u", 1002), (1, "create", "", 100), (1, "pay", "u", 1000)])
    assert rig.written(order_history.HISTORY) == [
        initial_revisions[0],
        (1, 2, "payed but already timeout", 100, 1002),
        (1, 3, "payed", 100, 1000),
        initial_revisions[1],
    ]


def test_pattern_evidence_outputs_selected_fields_for_custom_schema(spark, tmp_path):
    steps = """[{"name": "paid", "where": "event_type = 'pay'", "times": 2},
                {"name": "back", "where": "event_type = 'refund'", "strict": true}]"""
    options = {
        "schema": ORDER_EVENTS.schema,
        "key": "order_id",
        "steps": steps,
        "fields": "tx_id",
    }
    rig = Rig(spark, tmp_path, risk.pattern_evidence, ORDER_EVENTS, **options)
    rig.land(
        [
            (1, "pay", "a", 1),
            (1, "modify", "", 2),
            (1, "pay", "b", 3),
            (1, "refund", "a", 4),
        ]
    )
    rig.job().finish()
    assert rig.written(risk.build_evidence_table(Table("orders", "tx_id string"))) == [
        (1, 1, "paid", "a"),
        (1, 2, "paid", "b"),
        (1, 3, "back", "a"),
    ]


def test_function_is_applied_once_per_sliding_window_on_close(spark, tmp_path):
    options = {"window_s": 20, "slide_s": 10, "delay_s": 0}
    rig = Rig(spark, tmp_path, marketing.marketing_pauses, MARKETING_EVENTS, **options)
    rig.feed([("u", "CLICK", "c", epoch_ms) for epoch_ms in (1000, 1000, 9000, 12_000)])
    assert rig.written(marketing.PAUSE_REPORT) == [(10, "c", "CLICK", 3, 4000.0, 8000)]
    rig.feed([("u", "CLICK", "other", 30_000)])
    assert rig.written(
        marketing.PAUSE_REPORT, "window_end", "cnt", "median_gap_ms"
    ) == [
        (10, 3, 4000.0),
        (20, 4, 3000.0),
        (30, 1, None),
    ]


def test_purchases_are_flagged_within_inclusive_window_after_login_alert(
    spark, tmp_path
):
    rig = Rig(
        spark, tmp_path, risk.purchases_after_login_alert, LOGIN_EVENTS, BEHAVIOR_EVENTS
    )
    purchases = [(1, 7, None, "buy", ts) for ts in (101, 102, DAY + 103, DAY + 104)]
    rig.feed([(1, "ip", "fail", ts) for ts in (100, 102, 103, 900)], purchases[:2])
    rig.land([], purchases[2:]).job().finish()
    assert rig.written(risk.REVIEWS, "buy_s", "alerts", "last_alert_s") == [
        (102, 1, 102),
        (DAY + 103, 1, 103),
    ]
