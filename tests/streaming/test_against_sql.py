"""Map streaming replays of batched, out-of-order input to the SQL for their exact final results."""

import inspect
import sys

import numpy as np
import pyarrow.parquet as pq
import pytest

from clicktide import catalog
from clicktide.expected import load_expected_sql
from clicktide.session import settings
from clicktide.streaming.jobs import (
    ads,
    journeys,
    loading,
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

LOADS = 3

SQL_NAMES = {
    trending.replay_hot_items: "top_three_items",
    trending.replay_hot_items_sql: "top_five_items",
    trending.replay_custom_ranking_sql: "best_selling_categories",
    trending.replay_hot_items_changelog: "top_five_items",
    traffic.replay_page_views: "page_views",
    traffic.replay_page_views_on_time: "page_views_on_time",
    traffic.replay_unique_visitors: "unique_visitors",
    traffic.replay_unique_visitors_bitmap: "unique_visitors_bitmap",
    urls.replay_hot_urls: "revised_hot_urls",
    urls.replay_hot_urls_revision_feed: "url_leaderboard_versions",
    marketing.replay_marketing_total: "marketing_total",
    marketing.replay_marketing_by_channel: "marketing_by_channel",
    marketing.replay_marketing_dedup: "distinct_marketing_events",
    marketing.replay_marketing_pauses: "marketing_pauses",
    ads.replay_ad_blacklist: "ad_blacklist",
    ads.replay_ad_clicks_by_province: "ad_clicks_by_province",
    logins.replay_login_fail_bursts: "login_fail_bursts",
    logins.replay_login_fail_pairs: "login_fail_pairs",
    logins.replay_login_fail_pattern: "on_time_login_fail_pattern",
    logins.replay_login_fail_repeats: "login_fail_repeats_relaxed",
    logins.replay_login_fail_repeats_strict: "login_fail_repeats_strict",
    logins.replay_login_attack_sources: "login_attack_sources",
    risk.replay_pattern_evidence: "fails_then_entry",
    risk.replay_purchases_after_login_alert: "purchases_after_login_alert",
    order_history.replay_order_status_revisions: "order_status_revisions",
    orders.replay_order_timeout: "order_timeout",
    orders.replay_order_status: "order_status",
    payments.replay_match_payments: "match_payments",
    payments.replay_reconcile_payments: "reconcile_payments",
    journeys.replay_user_sessions: "ended_sessions",
    journeys.replay_cart_abandonment: "cart_abandonment",
    journeys.replay_custom_pattern: "browse_then_buy",
    loading.replay_feed_ingest: "feed_ingest_account",
}


def largest_lag_s(rows, column: str) -> int:
    event_times_s = rows[column].drop_null().to_numpy() // (
        1000 if column == "epoch_ms" else 1
    )
    return int((np.maximum.accumulate(event_times_s) - event_times_s).max())


def test_every_replay_except_approx_visitors_has_reference_sql():
    assert set(catalog.REPLAYS) - set(SQL_NAMES) == {
        traffic.replay_unique_visitors_approx
    }
