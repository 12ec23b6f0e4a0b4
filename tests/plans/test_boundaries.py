"""Hand-computed boundary cases, covering bounds that are inclusive in some jobs but not others."""

from clicktide.plans import (
    ads,
    baskets,
    journeys,
    logins,
    marketing,
    orders,
    payments,
    trending,
    urls,
)
from clicktide.sources.tables import (
    ACCESS_LOG,
    AD_CLICKS,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    MARKETING_EVENTS,
    ORDER_EVENTS,
    PAY_RECEIPTS,
)
from tests.support import collect_sorted_rows, write_table


def write_login_tables(tables_dir, histories: dict[int, str]) -> str:
    """Write login events from per-user histories: ``F0 S1`` fails at second 0 and succeeds at 1."""
    rows = [
        (user_id, "ip", "fail" if attempt[0] == "F" else "success", int(attempt[1:]))
        for user_id, history in histories.items()
        for attempt in history.split()
    ]
    return write_table(tables_dir, LOGIN_EVENTS, rows)


def test_burst_deadline_is_fixed_and_inclusive(spark, tmp_path):
    tables = write_login_tables(
        tmp_path, {1: "F0 F1 F2 F3 F4", 2: "F0 F1 S2", 3: "F0 F1 S3", 4: "F0 S0 F0 F2"}
    )
    assert collect_sorted_rows(logins.login_fail_bursts(spark, tables)) == [
        (1, 0, 2, 3, "login fail in 2 seconds for 3 times."),
        (1, 3, 4, 2, "login fail in 2 seconds for 2 times."),
        (3, 0, 1, 2, "login fail in 2 seconds for 2 times."),
        (4, 0, 2, 2, "login fail in 2 seconds for 2 times."),
    ]


def test_time_limit_is_inclusive_for_pairs_and_exclusive_for_patterns(spark, tmp_path):
    tables = write_login_tables(
        tmp_path, {1: "F0 F2 F4", 2: "F0 S1 F2", 3: "F0 F4", 4: "F0 F5"}
    )
    columns = ("user_id", "first_fail_s", "last_fail_s")
    assert collect_sorted_rows(logins.login_fail_pairs(spark, tables), *columns) == [
        (1, 0, 2),
        (1, 2, 4),
    ]
    matches_df = logins.login_fail_pattern(spark, tables)
    assert collect_sorted_rows(matches_df, *columns) == [
        (1, 0, 2),
        (1, 2, 4),
        (3, 0, 4),
    ]
    assert collect_sorted_rows(
        logins.login_fail_repeats_strict(spark, tables, times=3), *columns
    ) == [(1, 0, 4)]


def test_payment_at_fifteen_minute_timeout_boundary(spark, tmp_path):
    timestamps_by_order = {
        1: (0, 899),
        2: (0, 900),
        3: (0, 901),
        4: (5, 4),
        5: (0, None),
        6: (None, 0),
    }
    rows = [
        (order_id, event_type, None, epoch_s)
        for order_id, timestamps in timestamps_by_order.items()
        for event_type, epoch_s in zip(("create", "pay"), timestamps)
    ]
    tables = write_table(tmp_path, ORDER_EVENTS, rows)
    assert dict(
        collect_sorted_rows(orders.order_timeout(spark, tables), "order_id", "status")
    ) == {
        1: "payed",
        2: "timeout",
        3: "timeout",
        4: "timeout",
        5: "timeout",
    }
    assert dict(
        collect_sorted_rows(orders.order_status(spark, tables), "order_id", "status")
    ) == {
        1: "payed",
        2: "payed",
        3: "payed but already timeout",
        4: "payed",
        5: "timeout",
        6: "payed but not created",
    }


def test_receipt_matching_at_interval_bounds(spark, tmp_path):
    lags = [-6, -5, -4, -3, 5, 6]
    write_table(tmp_path, ORDER_EVENTS, [(lag, "pay", f"t{lag}", 100) for lag in lags])
    tables = write_table(
        tmp_path, PAY_RECEIPTS, [(f"t{lag}", "card", 100 + lag) for lag in lags]
    )
    assert collect_sorted_rows(payments.match_payments(spark, tables), "order_id") == [
        (-3,),
        (5,),
    ]
    matched_df = payments.reconcile_payments(spark, tables).where("status = 'matched'")
    assert collect_sorted_rows(matched_df, "order_id") == [(-5,), (-4,), (-3,), (5,)]


def test_click_cap_resets_at_midnight(spark, tmp_path):
    click_times = {1: range(100), 2: range(102), 3: range(86_300, 86_500)}
    rows = [
        (user_id, 9, "p", "c", epoch_s)
        for user_id in click_times
        for epoch_s in click_times[user_id]
    ]
    warnings_df = ads.ad_blacklist(spark, write_table(tmp_path, AD_CLICKS, rows)).drop(
        "utc_day"
    )
    assert collect_sorted_rows(warnings_df) == [
        (2, 9, 100, 86_400, "Click over 100 times today.")
    ]


def test_gap_of_exactly_thirty_minutes_continues_session(spark, tmp_path):
    rows = [(1, 5, 1, "pv", 0), (1, 5, 1, "buy", 1800), (1, None, 1, None, 3601)]
    sessions_df = journeys.user_sessions(
        spark, write_table(tmp_path, BEHAVIOR_EVENTS, rows)
    )
    assert collect_sorted_rows(sessions_df) == [
        (1, 0, 1800, 2, 1, 1, 1),
        (1, 3601, 3601, 1, 0, 0, 0),
    ]


def test_request_is_late_only_after_its_last_window_is_finalized(spark, tmp_path):
    # Synthetic log lines. The last window containing 00:04 ends at 10:00 and is finalized at 11:01.
    arrivals = [
        ("11:00", "/clock"),
        ("00:04", "/just-in"),
        ("11:01", "/clock"),
        ("00:04", "/late"),
    ]
    lines = [
        (f"ip - - 01/01/1970:00:{time} +0000 GET {url}",) for time, url in arrivals
    ]
    late_df = urls.late_requests(spark, write_table(tmp_path, ACCESS_LOG, lines))
    assert collect_sorted_rows(late_df) == [(4, "/late", 4, 657)]


def test_purchase_is_attributed_to_click_within_cap_and_one_hour_lookback(
    spark, tmp_path
):
    clicks = [
        *[(1, 7, "p", "c", 0)] * 100,
        (1, 7, "p", "c", 50),
        (2, 7, "p", "c", 86_399),
    ]
    write_table(tmp_path, AD_CLICKS, clicks)
    purchases = [
        (1, 7, 3600),
        (1, 7, 3601),
        (1, 8, 10),
        (2, 7, 86_398),
        (2, 7, 86_399),
        (2, 7, 86_500),
    ]
    events = [
        (user_id, item_id, None, "buy", epoch_s)
        for user_id, item_id, epoch_s in purchases
    ]
    conversions_df = ads.ad_click_conversions(
        spark, write_table(tmp_path, BEHAVIOR_EVENTS, events)
    )
    assert collect_sorted_rows(conversions_df.drop("utc_day")) == [(7, 101, 1, 3)]


def test_install_is_attributed_to_last_click_within_one_day_lookback(spark, tmp_path):
    day_ms = 86_400_000
    events = [
        ("a", "CLICK", "old", 0),
        ("a", "CLICK", "new", 5),
        ("a", "INSTALL", "own", 5 + day_ms),
        ("a", "INSTALL", "own", 6 + day_ms),
        ("b", "INSTALL", "own", 9),
        ("b", "CLICK", "after", 9),
        (marketing.OPTED_OUT_USER_ID, "INSTALL", "own", 9),
    ]
    installs_df = marketing.install_attribution(
        spark, write_table(tmp_path, MARKETING_EVENTS, events)
    )
    assert collect_sorted_rows(
        installs_df, "seq", "attributed", "click_ms", "click_channel"
    ) == [
        (3, True, 5, "new"),
        (4, False, None, None),
        (5, False, None, None),
    ]


def test_order_is_settled_only_if_paid_in_time_and_confirmed(spark, tmp_path):
    order_events = [(order_id, "create", "", 0) for order_id in (1, 2, 3, 4)]
    order_events += [
        (1, "pay", "a", 900),
        (1, "pay", "x", 950),
        (2, "pay", "b", 901),
        (3, "pay", "c", 10),
    ]
    write_table(tmp_path, ORDER_EVENTS, order_events)
    receipts = [
        ("a", "card", 895),
        ("a", "card", 905),
        ("b", "card", 901),
        ("c", "card", 16),
    ]
    tables = write_table(tmp_path, PAY_RECEIPTS, receipts)
    assert collect_sorted_rows(payments.order_settlement(spark, tables)) == [
        (1, "payed", 2, 1, True),
        (2, "payed but already timeout", 1, 1, False),
        (3, "payed", 1, 0, False),
        (4, "timeout", 0, 0, False),
    ]


def test_request_revises_window_within_one_minute_allowed_lateness(spark, tmp_path):
    # Synthetic log lines: repeat the same early request after each watermark advance.
    times = [
        time
        for max_event_time in ("10:00", "10:01", "11:00", "11:01")
        for time in (max_event_time, "00:07")
    ]
    lines = [(f"ip - - 01/01/1970:00:{time} +0000 GET /",) for time in times]
    revisions_df = urls.url_window_revisions(
        spark, write_table(tmp_path, ACCESS_LOG, lines)
    )
    assert collect_sorted_rows(revisions_df.where("window_end = 600")) == [
        (600, 1, 2, 1)
    ]


def test_brute_force_login_alert_requires_five_failures_then_success_within_time_limit(
    spark, tmp_path
):
    histories = {
        1: "F0 F100 F200 F300 F400 S459",
        2: "F0 F1 F2 F3 F4 S64",
        3: "F0 S1 F2 F3 F4 F5 S6",
        4: "F0 F0 F0 F0 F0 F0 S0 S1",
    }
    flagged_df = logins.login_success_after_failures(
        spark, write_login_tables(tmp_path, histories)
    )
    assert collect_sorted_rows(
        flagged_df, "user_id", "success_s", "fails", "first_fail_s", "fail_ips"
    ) == [
        (1, 459, 5, 0, 1),
        (4, 0, 6, 0, 1),
    ]


def test_streak_ends_when_item_drops_out_of_top_n(spark, tmp_path):
    views = [(9, 0), (1, 300), (2, 300), (3, 300), (9, 600)]
    events = [(None, item_id, None, "pv", epoch_s) for item_id, epoch_s in views]
    streaks_df = trending.hot_item_streaks(
        spark, write_table(tmp_path, BEHAVIOR_EVENTS, events)
    )
    assert collect_sorted_rows(streaks_df.where("item_id IN (3, 9)")) == [
        (3, 600, 600, 1, 3, 1),
        (3, 3900, 3900, 1, 3, 1),
        (9, 300, 300, 1, 1, 1),
        (9, 900, 3600, 10, 1, 2),
        (9, 4200, 4200, 1, 1, 1),
    ]


def test_microsecond_scale_timestamp_is_assigned_to_correct_windows(spark, tmp_path):
    tables = write_table(tmp_path, BEHAVIOR_EVENTS, [(1, 1, 1, "pv", 17 * 10**14)])
    assert collect_sorted_rows(trending.hot_items_sql(spark, tables), "window_end") == [
        (17 * 10**14 + offset_s,) for offset_s in range(100, 3600, 300)
    ]


def test_oversized_basket_is_counted_without_pair_explosion(spark, tmp_path):
    # Generating all item pairs for the first user's basket would produce five billion rows.
    purchases = [
        *((1, item_id) for item_id in range(100_000)),
        (2, 5),
        (2, 6),
        (2, 6),
        (3, 5),
        (4, -1),
    ]
    events = [(user_id, item_id, None, "buy", None) for user_id, item_id in purchases]
    pairs_df = baskets.items_bought_together(
        spark, write_table(tmp_path, BEHAVIOR_EVENTS, events)
    )
    assert collect_sorted_rows(pairs_df) == [
        (5, 6, 2, 2 / 3, 4 / 3),
        (6, 5, 2, 1.0, 4 / 3),
    ]
