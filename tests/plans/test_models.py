"""Test that the models outperform their baselines on the holdout day and handle small datasets."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors

from clicktide.plans import journeys, models, recommendations, risk
from clicktide.sources.tables import AD_CLICKS, BEHAVIOR_EVENTS, LOGIN_EVENTS
from tests.support import query_duckdb, collect_sorted_rows, sample_tables, write_table

DAY = 86_400


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_propensity_auc_exceeds_past_purchases_baseline(spark):
    users = models.purchase_propensity(spark, sample_tables("sf0.01")).toPandas()
    assert users.score.between(0, 1).all()
    assert area_under_curve(users.score, users.bought) > area_under_curve(
        users.past_buys, users.bought
    )


@pytest.mark.parametrize("history_days", [1, 3])
def test_propensity_has_no_leakage_from_holdout_day(spark, tmp_path, history_days):
    rng = random.Random(1)
    behaviors = ["pv", "pv", "pv", "cart", "buy", None]
    history = [
        (
            rng.choice([None, *range(40)]),
            1,
            1,
            rng.choice(behaviors),
            rng.randrange(-history_days * DAY, 0),
        )
        for _ in range(400)
    ]
    results = {}
    for behavior in ("buy", "pv"):
        rows = history + [(user, 1, 1, behavior, 5) for user in (1, 2, 99)]
        rows.append((3, 1, 1, "buy", None))
        tables_dir = write_table(tmp_path / behavior, BEHAVIOR_EVENTS, rows)
        results[behavior] = collect_sorted_rows(
            models.purchase_propensity(spark, tables_dir)
        )
    assert [user for user, _, bought, _ in results["buy"] if bought] == [1, 2]
    assert [
        (user, buys, False, score) for user, buys, _, score in results["buy"]
    ] == results["pv"]


def test_segments_have_lower_inertia_than_view_count_quartiles(spark):
    users = models.user_segments(spark, sample_tables("sf0.01")).toPandas()
    users = users.sort_values(["views", "user_id"])
    features = np.log1p(users[["views", "carts", "favs", "buys"]])

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert sorted(users.segment.unique()) == [0, 1, 2, 3]
    assert compute_inertia(users.segment) <= 0.85 * compute_inertia(
        np.arange(len(users)) * 4 // len(users)
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    rows = [
        (1, 1, 1, "pv", None),
        (2, 1, 1, "pv", 0),
        (3, 1, 1, None, 0),
        (None, 1, 1, "buy", 0),
    ]
    segments_df = models.user_segments(
        spark, write_table(tmp_path, BEHAVIOR_EVENTS, rows)
    )
    assert collect_sorted_rows(segments_df) == [
        (1, 1, 0, 0, 0, 1),
        (2, 1, 0, 0, 0, 1),
        (3, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_day_baseline(spark, scale):
    hourly = models.category_view_forecast(spark, sample_tables(scale)).toPandas()
    assert (hourly.forecast >= 0).all()
    abs_error = (
        hourly[["forecast", "day_before"]].sub(hourly.actual, axis=0).abs().sum()
    )
    assert abs_error.forecast < 0.9 * abs_error.day_before


def test_forecast_covers_every_hour_for_known_categories_only(spark, tmp_path):
    rows = [(1, 1, 5, "pv", day * DAY + 3600) for day in (0, 0, 1, 1, 3)]
    rows.append((1, 1, 6, "pv", 3 * DAY))
    hourly = collect_sorted_rows(
        models.category_view_forecast(
            spark, write_table(tmp_path, BEHAVIOR_EVENTS, rows)
        )
    )
    assert [row[:2] for row in hourly] == [
        (5, 3 * DAY + 3600 * hour) for hour in range(1, 25)
    ]
    assert [row for row in hourly if any(row[2:])] == [(5, 3 * DAY + 7200, 1, 0, 2.0)]


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark):
    tables_dir = sample_tables("sf0.01")
    views = query_duckdb(
        tables_dir,
        """SELECT DISTINCT user_id, item_id,
                  epoch_s // 86400 = max(epoch_s // 86400) OVER () AS held
           FROM behavior_events
           WHERE behavior = 'pv' AND user_id + item_id + epoch_s IS NOT NULL""",
    ).to_pylist()
    history, holdout = (
        {
            (view["user_id"], view["item_id"])
            for view in views
            if view["held"] == is_holdout
        }
        for is_holdout in (False, True)
    )
    viewer_counts = Counter(item for _, item in history)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    baseline = {
        pair
        for user in {user for user, _ in history}
        for pair in [
            (user, item) for item in popular_items if (user, item) not in history
        ][:10]
    }
    recommended = set(
        collect_sorted_rows(
            recommendations.item_recommendations(spark, tables_dir),
            "user_id",
            "item_id",
        )
    )
    assert len(recommended) == len(baseline)
    assert not recommended & history
    assert len(recommended & holdout) > len(baseline & holdout)


def test_recommendation_scores_match_brute_force_top_k(spark, sliced, tmp_path):
    rng = random.Random(2)
    category_by_item = {item: rng.choice([1, 1, 1, 2, 3, None]) for item in range(30)}
    interactions = {
        (rng.randrange(25), min(29, int(rng.expovariate(0.12)))) for _ in range(200)
    }
    interactions |= {(100, item) for item in range(30)} | {
        (101, item) for item in range(28)
    }
    rows = [
        (user, item, category_by_item[item], "pv", 0) for user, item in interactions
    ] + [(1, 77, 1, "pv", DAY)]
    tables_dir = write_table(tmp_path, BEHAVIOR_EVENTS, rows)

    viewer_counts = Counter(item for _, item in interactions)
    category_counts = Counter(category_by_item[item] for _, item in interactions)
    user_category_counts = Counter(
        (user, category_by_item[item]) for user, item in interactions
    )
    expected = []
    for user in sorted({user for user, _ in interactions}):
        scores = [
            viewer_counts[item]
            * (
                user_category_counts[user, category] / category_counts[category]
                + 3 / len(interactions)
            )
            for item, category in category_by_item.items()
            if (user, item) not in interactions
        ]
        top_scores = sorted(scores, reverse=True)[:5]
        expected += [
            (user, rank, pytest.approx(score))
            for rank, score in enumerate(top_scores, 1)
        ]
    recommended_df = recommendations.item_recommendations(
        spark, tables_dir, top=5, smoothing=3.0
    )
    assert collect_sorted_rows(recommended_df, "user_id", "rnk", "score") == expected


def test_anomaly_scores_flag_bots_under_the_cap_but_not_active_users(spark, tmp_path):
    # Synthetic users: many casual, one highly active, three bots under the cap and one over it.
    rng = random.Random(3)
    rows = [
        (user, rng.randrange(4), "home", None, rng.randrange(DAY))
        for user in range(100, 500)
        for _ in range(1 + int(rng.expovariate(0.6)))
    ]
    rows += [(9, ad % 5, "home", None, ad * 5000) for ad in range(10)]
    rows += [(None, 1, "home", None, 0)]
    rows += [(1, 1, "home", None, click * 600) for click in range(95)]
    rows += [(2, click % 3, "home", None, click) for click in range(20)]
    rows += [
        (3, click % 3, f"province {click}", None, click * 600) for click in range(12)
    ]
    rows += [(4, 1, None, None, click) for click in range(300)]
    scores = risk.click_anomaly_scores(
        spark, write_table(tmp_path, AD_CLICKS, rows)
    ).collect()
    assert len(scores) == 405
    assert sorted(row.user_id for row in scores if row.suspect) == [1, 2, 3]
    assert [row.user_id for row in scores if row.over_cap] == [4]


def test_proximity_is_seeded_from_blacklisted_users_with_or_without_logins(
    spark, tmp_path
):
    write_table(
        tmp_path, AD_CLICKS, [(user, 1, None, None, 0) for user in (5, 5, 9, 9, 2)]
    )
    user_ips = [(5, "a"), (2, "a"), (2, "b"), (3, "b"), (5, ""), (4, ""), (None, "a")]
    tables_dir = write_table(
        tmp_path, LOGIN_EVENTS, [(*login, None, None) for login in user_ips]
    )
    assert collect_sorted_rows(risk.blacklist_proximity(spark, tables_dir, cap=1)) == [
        (2, 1, 5),
        (3, 2, 5),
        (5, 0, 5),
        (9, 0, 9),
    ]


def test_navigation_rank_counts_only_transitions_within_a_session(spark, tmp_path):
    rows = [
        (1, item, None, "pv", ts) for item, ts in [(1, 0), (1, 1), (2, 1801), (3, 3602)]
    ]
    scores = dict(
        collect_sorted_rows(
            journeys.item_navigation_rank(
                spark, write_table(tmp_path, BEHAVIOR_EVENTS, rows)
            )
        )
    )
    assert scores == pytest.approx(
        {1: 1 / 3.85, 2: 1.85 / 3.85, 3: 1 / 3.85}, rel=0.001
    )


def test_empty_clusters_are_reseeded_at_farthest_points(spark):
    points_df = spark.createDataFrame(
        [(Vectors.dense(x),) for x in (0.0, 1.0, 9.0)], ["features"]
    )
    centroids = models._reseed_empty_clusters(points_df, [[0.4], [100.0], [200.0]], 3)
    assert [centroid[0] for centroid in centroids] == [0.4, 9.0, 1.0]
