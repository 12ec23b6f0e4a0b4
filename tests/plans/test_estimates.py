"""Check that approximate jobs stay within their error bounds of the exact results."""

import pytest

from clicktide.plans import orders, traffic, trending
from clicktide.streaming.jobs.traffic import replay_unique_visitors_approx
from tests.support import query_duckdb, collect_sorted_rows, sample_tables

VIEWS_SQL = """(
    SELECT *, DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS utc_day,
           (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end
    FROM behavior_events WHERE behavior = 'pv' AND epoch_s IS NOT NULL
)"""


@pytest.fixture(params=["awkward", "sample"])
def tables(request, awkward_tables):
    return awkward_tables if request.param == "awkward" else sample_tables("sf0.1")


def query_exact_results(tables: str, sql: str, num_key_cols: int) -> dict[tuple, tuple]:
    return keyed(
        (tuple(row.values()) for row in query_duckdb(tables, sql).to_pylist()),
        num_key_cols,
    )


def keyed(rows, num_key_cols: int) -> dict[tuple, tuple]:
    rows = list(rows)
    values_by_key = {row[:num_key_cols]: row[num_key_cols:] for row in rows}
    assert len(values_by_key) == len(rows) > 0
    return values_by_key


def assert_close_visitor_counts(estimates: dict, expected: dict) -> None:
    assert estimates.keys() == expected.keys()
    for key, (views, visitors) in expected.items():
        assert estimates[key] == (
            views,
            pytest.approx(visitors, abs=max(2, 0.05 * visitors)),
        )


def test_hot_items_approx_includes_heavy_hitters_and_excludes_rare_items(spark, tables):
    expected = query_exact_results(
        tables,
        f"""SELECT utc_day, item_id, count(*), (sum(count(*)) OVER (PARTITION BY utc_day))::BIGINT
            FROM {VIEWS_SQL} WHERE item_id IS NOT NULL GROUP BY utc_day, item_id""",
        2,
    )
    actual = keyed(collect_sorted_rows(trending.hot_items_approx(spark, tables)), 2)
    assert actual.keys() >= {
        key for key, (views, total) in expected.items() if views >= 0.002 * total
    }
    for key, (estimate, day_views) in actual.items():
        views, total = expected[key]
        assert day_views == total
        assert abs(estimate - views) <= 0.001 * total <= views


def test_rollup_visitor_estimates_are_within_five_percent(spark, tables):
    expected = query_exact_results(
        tables,
        f"""SELECT category_id, utc_day, count(*), count(DISTINCT user_id) FROM {VIEWS_SQL}
            WHERE user_id IS NOT NULL AND category_id IS NOT NULL
            GROUP BY category_id, ROLLUP (utc_day)""",
        2,
    )
    assert_close_visitor_counts(
        keyed(collect_sorted_rows(traffic.visitor_summary_rollup(spark, tables)), 2),
        expected,
    )


def test_streaming_visitor_estimates_are_within_five_percent(spark, tables):
    expected = query_exact_results(
        tables,
        f"""SELECT window_end, count(*), count(DISTINCT user_id) FROM {VIEWS_SQL}
            WHERE user_id IS NOT NULL GROUP BY window_end""",
        1,
    )
    assert_close_visitor_counts(
        keyed(collect_sorted_rows(replay_unique_visitors_approx(spark, tables)), 1),
        expected,
    )


def test_returning_visitors_have_no_false_negatives_and_few_false_positives(
    spark, tables
):
    expected = query_exact_results(
        tables,
        f"""SELECT utc_day, user_id, count(*), utc_day > min(utc_day) OVER (PARTITION BY user_id)
            FROM {VIEWS_SQL} WHERE user_id IS NOT NULL GROUP BY utc_day, user_id""",
        2,
    )
    actual = keyed(
        collect_sorted_rows(traffic.returning_visitors_approx(spark, tables)), 2
    )
    assert {key: views for key, (views, _) in actual.items()} == {
        key: views for key, (views, _) in expected.items()
    }
    assert all(
        actual[key][1] for key, (_, is_returning) in expected.items() if is_returning
    )
    days = sorted({day for day, _ in expected})
    for day in days:
        false_positive_flags = [
            actual[key][1] for key in expected if key[0] == day and not expected[key][1]
        ]
        assert sum(false_positive_flags) <= (
            0 if day == days[0] else 0.005 * len(false_positive_flags) + 1
        )


def test_delay_quantiles_are_observed_values_within_rank_error(spark, tables):
    delays_by_window = {}
    for _, create_s, pay_s, _ in collect_sorted_rows(
        orders.order_status(spark, tables).dropna()
    ):
        delays_by_window.setdefault((create_s // 3600 + 1) * 3600, []).append(
            pay_s - create_s
        )
    actual = collect_sorted_rows(orders.payment_delay_quantiles(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (end, len(delays)) for end, delays in delays_by_window.items()
    )
    for end, num_delays, *quantiles in actual:
        for probability, quantile in zip(orders.DELAY_QUANTILES.values(), quantiles):
            ranks = [
                rank
                for rank, delay in enumerate(sorted(delays_by_window[end]), 1)
                if delay == quantile
            ]
            assert (
                min(abs(rank - probability * num_delays) for rank in ranks)
                <= 0.005 * num_delays + 1
            )
