"""Check each batch job with an exact result against an independent DuckDB reference query."""

import pytest

from clicktide.expected import load_expected_sql
from clicktide.plans import (
    ads,
    baskets,
    journeys,
    loading,
    logins,
    marketing,
    orders,
    payments,
    risk,
    traffic,
    traffic_merge,
    trending,
    urls,
)
from tests.support import assert_matches_sql

SQL_NAMES = {
    trending.hot_items: "top_three_items",
    trending.hot_items_sql: "top_five_items",
    trending.hot_items_view: "top_five_items",
    traffic_merge.traffic_incremental_merge: "hourly_traffic",
}

JOBS = [
    *SQL_NAMES,
    trending.hot_items_from_events,
    trending.hot_items_by_category,
    trending.hot_item_streaks,
    trending.rising_items,
    trending.mean_view_time,
    trending.item_spread,
    traffic.page_views,
    traffic.unique_visitors,
    traffic.unique_visitors_bitmap,
    traffic.sliding_unique_visitors,
    traffic.running_unique_visitors,
    traffic.traffic_overview,
    traffic.visitor_retention,
    urls.hot_urls,
    urls.late_requests,
    urls.url_window_revisions,
    marketing.marketing_counts,
    marketing.marketing_pauses,
    marketing.marketing_funnel,
    marketing.install_attribution,
    ads.ad_click_cap,
    ads.ad_blacklist,
    ads.ad_clicks_by_province,
    ads.top_ads_by_province,
    ads.ad_click_conversions,
    logins.login_fail_bursts,
    logins.login_fail_pairs,
    logins.login_fail_pattern,
    logins.login_fail_repeats_strict,
    logins.login_fail_repeats_relaxed,
    logins.login_success_after_failures,
    risk.risky_users,
    risk.login_fraud_rings,
    orders.order_timeout,
    orders.order_status,
    payments.match_payments,
    payments.reconcile_payments,
    payments.reconciliation_breaks,
    payments.payment_channel_health,
    payments.order_settlement,
    journeys.user_sessions,
    journeys.behavior_transitions,
    journeys.next_viewed_items,
    journeys.category_funnel,
    journeys.purchase_pattern,
    journeys.cart_abandonment,
    baskets.items_bought_together,
    loading.feed_disorder_profile,
]
# These jobs apply a caller-supplied Python function.
PYTHON_UDF_JOBS = [trending.item_spread, marketing.marketing_pauses]


def test_quarantine_reports_invalid_field(spark, awkward_tables):
    rejected_df = loading.feed_quarantine(spark, awkward_tables)
    assert assert_matches_sql(
        rejected_df.drop("reason"), awkward_tables, load_expected_sql("feed_faults")
    )
    assert all(row.reason for row in rejected_df.collect())
