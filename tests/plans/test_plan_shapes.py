"""Check the physical plans of the main jobs for unnecessary reads and shuffles."""

import re

import pytest

from clicktide.plans import (
    ads,
    journeys,
    logins,
    marketing,
    orders,
    payments,
    traffic,
    trending,
    urls,
)
from clicktide.session import settings
from tests.support import sample_tables


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job) -> str:
        job(spark, sample_tables("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (traffic.page_views, 1),
        (trending.hot_items_view, 3),
        (marketing.marketing_counts, 2),
        (ads.ad_clicks_by_province, 3),
        (orders.order_timeout, 1),
        (orders.order_status, 1),
        (payments.reconcile_payments, 2),
    ],
)
def test_number_of_shuffles(plan_of, job, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(job), re.MULTILINE)) == shuffles


def test_trending_uses_column_pruning_filter_pushdown_and_partial_top_n(plan_of):
    plan = plan_of(trending.hot_items)
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan
    assert "EqualTo(behavior,pv)" in plan
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        trending.hot_items,
        urls.hot_urls,
        urls.late_requests,
        journeys.user_sessions,
        journeys.behavior_transitions,
        logins.login_fail_pairs,
        logins.login_fail_bursts,
    ],
)
def test_thresholds_and_slice_summaries_reuse_a_single_scan(spark, sliced, capsys, job):
    # With this many partitions, the crawler and the service account are treated as skewed keys.
    with settings(spark, {"spark.sql.shuffle.partitions": 64}):
        result_df = job(spark, sample_tables("sf0.01"))
        result_df.toArrow()
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan
    assert final_plan.count("FileScan") == 1
