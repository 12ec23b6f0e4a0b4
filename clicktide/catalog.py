"""Registry of the jobs available from the command line."""

from clicktide.plans import (
    ads,
    baskets,
    journeys,
    loading,
    logins,
    marketing,
    models,
    orders,
    payments,
    recommendations,
    risk,
    traffic,
    traffic_merge,
    trending,
    urls,
)
from clicktide.streaming.jobs import ads as live_ads
from clicktide.streaming.jobs import journeys as live_journeys
from clicktide.streaming.jobs import landing_pages as live_landing_pages
from clicktide.streaming.jobs import loading as live_loading
from clicktide.streaming.jobs import logins as live_logins
from clicktide.streaming.jobs import marketing as live_marketing
from clicktide.streaming.jobs import order_history as live_order_history
from clicktide.streaming.jobs import orders as live_orders
from clicktide.streaming.jobs import payments as live_payments
from clicktide.streaming.jobs import risk as live_risk
from clicktide.streaming.jobs import traffic as live_traffic
from clicktide.streaming.jobs import trending as live_trending
from clicktide.streaming.jobs import urls as live_urls

BATCH_JOBS = (
    trending.hot_items,
    trending.hot_items_sql,
    trending.hot_items_view,
    trending.hot_items_from_events,
    trending.hot_items_from_files,
    trending.hot_items_by_category,
    trending.hot_items_approx,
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
    traffic.visitor_summary_rollup,
    traffic.returning_visitors_approx,
    traffic_merge.merge_traffic_load,
    traffic_merge.traffic_incremental_merge,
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
    risk.blacklist_proximity,
    risk.click_anomaly_scores,
    orders.order_timeout,
    orders.order_status,
    orders.payment_delay_quantiles,
    payments.match_payments,
    payments.reconcile_payments,
    payments.reconcile_from_files,
    payments.reconciliation_breaks,
    payments.payment_channel_health,
    payments.order_settlement,
    journeys.user_sessions,
    journeys.behavior_transitions,
    journeys.next_viewed_items,
    journeys.item_navigation_rank,
    journeys.category_funnel,
    journeys.purchase_pattern,
    journeys.cart_abandonment,
    models.purchase_propensity,
    models.user_segments,
    models.category_view_forecast,
    recommendations.item_recommendations,
    baskets.items_bought_together,
    loading.load_feed,
    loading.load_access_log,
    loading.store_access_log,
    loading.feed_quarantine,
    loading.feed_disorder_profile,
)

STREAM_JOBS = (
    live_trending.hot_items,
    live_trending.hot_items_sql,
    live_trending.hot_items_changelog,
    live_trending.custom_ranking_sql,
    live_traffic.page_views,
    live_traffic.page_views_on_time,
    live_traffic.unique_visitors,
    live_traffic.unique_visitors_bitmap,
    live_traffic.unique_visitors_approx,
    live_urls.hot_urls,
    live_urls.hot_urls_revision_feed,
    live_landing_pages.landing_pages,
    live_marketing.marketing_total,
    live_marketing.marketing_by_channel,
    live_marketing.marketing_dedup,
    live_marketing.marketing_pauses,
    live_ads.ad_blacklist,
    live_ads.ad_clicks_by_province,
    live_logins.login_fail_bursts,
    live_logins.login_fail_pairs,
    live_logins.login_fail_pattern,
    live_logins.login_fail_repeats,
    live_logins.login_attack_sources,
    live_risk.pattern_evidence,
    live_risk.purchases_after_login_alert,
    live_orders.order_timeout,
    live_orders.order_status,
    live_order_history.order_status_revisions,
    live_payments.match_payments,
    live_payments.reconcile_payments,
    live_payments.reconcile_from_files,
    live_journeys.user_sessions,
    live_journeys.cart_abandonment,
    live_journeys.custom_pattern,
    live_loading.feed_ingest,
)

REPLAYS = (
    live_trending.replay_hot_items,
    live_trending.replay_hot_items_sql,
    live_trending.replay_hot_items_changelog,
    live_trending.replay_custom_ranking_sql,
    live_traffic.replay_page_views,
    live_traffic.replay_page_views_on_time,
    live_traffic.replay_unique_visitors,
    live_traffic.replay_unique_visitors_bitmap,
    live_traffic.replay_unique_visitors_approx,
    live_urls.replay_hot_urls,
    live_urls.replay_hot_urls_revision_feed,
    live_marketing.replay_marketing_total,
    live_marketing.replay_marketing_by_channel,
    live_marketing.replay_marketing_dedup,
    live_marketing.replay_marketing_pauses,
    live_ads.replay_ad_blacklist,
    live_ads.replay_ad_clicks_by_province,
    live_logins.replay_login_fail_bursts,
    live_logins.replay_login_fail_pairs,
    live_logins.replay_login_fail_pattern,
    live_logins.replay_login_fail_repeats,
    live_logins.replay_login_fail_repeats_strict,
    live_logins.replay_login_attack_sources,
    live_risk.replay_pattern_evidence,
    live_risk.replay_purchases_after_login_alert,
    live_orders.replay_order_timeout,
    live_orders.replay_order_status,
    live_order_history.replay_order_status_revisions,
    live_payments.replay_match_payments,
    live_payments.replay_reconcile_payments,
    live_journeys.replay_user_sessions,
    live_journeys.replay_cart_abandonment,
    live_journeys.replay_custom_pattern,
    live_loading.replay_feed_ingest,
)
