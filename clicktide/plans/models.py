"""Models trained on user behaviour.

The predictive jobs hold out the latest UTC day as the *test day*. They train only on earlier
days and report actuals alongside predictions, so each run doubles as a backtest.
"""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    exp,
    floor,
    lit,
    log,
    log1p,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
)

from clicktide.functions.columns import null_to_zero, all_not_null
from clicktide.functions.times import DAY, HOUR, floor_div
from clicktide.plans.behavior import (
    BUY,
    CART,
    FAVORITE,
    VIEW,
    has_behavior,
    read_behavior,
    read_views,
)
from clicktide.session import materialize
from clicktide.sources.tables import BEHAVIOR_EVENTS

BEHAVIOR_COUNT_COLUMNS = {"views": VIEW, "carts": CART, "favs": FAVORITE, "buys": BUY}

# Pseudo-count of events used to smooth each user's rates toward the global rates.
PRIOR_EVENTS = 20
# Floating-point sums across tasks vary slightly between runs. Rounding keeps scores reproducible.
COEFFICIENT_DIGITS = 5


def purchase_propensity(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each user's next-day purchase probability from their history.

    A logistic regression is trained with labels from the last day of history and features from
    the days before it, then applied one day later. If there is too little history to train, the
    score falls back to the purchase probability implied by the user's smoothed rate.
    """
    daily_counts = materialize(
        read_behavior(spark, tables, "user_id")
        .groupBy("user_id", floor_div("epoch_s", DAY).alias("day"))
        .agg(count("*").alias("events"), *_behavior_count_aggregates())
    )
    sums = [F.sum(name).alias(name) for name in ("events", *BEHAVIOR_COUNT_COLUMNS)]
    daily_totals = sorted(daily_counts.groupBy("day").agg(*sums).collect())

    users, features = _build_user_features(daily_counts, daily_totals)
    score = _fit_purchase_probability(daily_counts, daily_totals[:-1], features)
    if score is None:
        score = 1 - exp(-exp(features["activity"] + features["buys"]))
    return users.select(
        "user_id", col("buys").alias("past_buys"), "bought", score.alias("score")
    )


def _fit_purchase_probability(
    daily_counts: DataFrame, history: list[Row], features: dict[str, Column]
) -> Column | None:
    """Fit a logistic regression and return the purchase probability given ``features``.

    Return None if ``history`` has fewer than two days or the labels contain only one class.
    """
    if len(history) < 2:
        return None
    users, train_features = _build_user_features(daily_counts, history)
    train_df = materialize(
        users.select(
            _feature_vector(train_features.values()),
            col("bought").cast("double").alias("label"),
        )
    )
    if not 0 < train_df.agg(avg("label")).first()[0] < 1:
        return None
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(train_df)
    weights = model.coefficients.toArray().round(COEFFICIENT_DIGITS).tolist()
    terms = (feature * weight for feature, weight in zip(features.values(), weights))
    return 1 / (1 + exp(-sum(terms, round(model.intercept, COEFFICIENT_DIGITS))))


def _build_user_features(
    daily_counts: DataFrame, daily_totals: list[Row]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return per-user totals with a ``bought`` label, and the feature expressions over them.

    The label comes from the last day in ``daily_totals`` and the totals from the days before it.
    The features are log rates, so they are comparable across history lengths.
    """
    history = daily_totals[:-1]
    label_day = daily_totals[-1].day if daily_totals else 0
    day = col("day")
    users = (
        daily_counts.groupBy("user_id")
        .agg(
            *(
                F.sum(when(day < label_day, col(name))).alias(name)
                for name in ("events", *BEHAVIOR_COUNT_COLUMNS)
            ),
            bool_or((day == label_day) & (col("buys") > 0)).alias("bought"),
        )
        .where(all_not_null("events"))
    )
    total_events = sum(totals.events for totals in history)
    features = {"activity": log1p(col("events") / max(len(history), 1))}
    for name in ("carts", "favs", "buys"):
        global_rate = (sum(totals[name] for totals in history) + 1) / (total_events + 2)
        user_rate = (col(name) + PRIOR_EVENTS * global_rate) / (
            col("events") + PRIOR_EVENTS
        )
        features[name] = log(user_rate)
    return users, features


def user_segments(spark: SparkSession, tables: str, *, segments: int = 4) -> DataFrame:
    """Cluster users with k-means on their log-scaled view, cart, favourite and purchase counts.

    Segments are numbered from the least active to the most active.
    """
    events = BEHAVIOR_EVENTS.read(spark, tables).where(all_not_null("user_id"))
    users = materialize(events.groupBy("user_id").agg(*_behavior_count_aggregates()))
    features = [log1p(name) for name in BEHAVIOR_COUNT_COLUMNS]
    # Many users have identical counts, so cluster the distinct points, weighted by frequency.
    points = materialize(
        users.groupBy(*BEHAVIOR_COUNT_COLUMNS)
        .count()
        .select(_feature_vector(features), "count")
    )
    centroids = sorted(_fit_centroids(points, segments), key=sum)
    return users.withColumn(
        "segment",
        _nearest_centroid(features, centroids).segment if centroids else lit(0),
    )


def _fit_centroids(points: DataFrame, k: int) -> list:
    """Return the centroids of ``k`` non-empty clusters, or all points if there are at most ``k``."""
    if points.count() <= k:
        return [row.features.toArray() for row in points.collect()]
    model = KMeans(k=k, seed=0, weightCol="count", tol=1e-2).fit(points)
    return _reseed_empty_clusters(points, model.clusterCenters(), k)


def _reseed_empty_clusters(points: DataFrame, centroids: list, k: int) -> list:
    """Drop empty clusters and reseed up to ``k`` with the points farthest from any centroid.

    A cluster seeded at a data point never becomes empty, so at most ``k`` centroids are added.
    """
    features = [vector_to_array("features")[dim] for dim in range(len(centroids[0]))]
    while True:
        assignments = points.select(
            "features", _nearest_centroid(features, centroids).alias("nearest")
        )
        non_empty_segments, farthest_point = assignments.agg(
            collect_set("nearest.segment"), max_by("features", "nearest.distance")
        ).first()
        centroids = [centroids[segment] for segment in sorted(non_empty_segments)]
        if len(centroids) == k:
            return centroids
        centroids.append(farthest_point.toArray())


def _nearest_centroid(features: list[Column], centroids: list) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""
    distances = (
        struct(
            sum(
                (feature - float(coord)) ** 2
                for feature, coord in zip(features, centroid)
            ).alias("distance"),
            lit(index).alias("segment"),
        )
        for index, centroid in enumerate(centroids)
    )
    return array_min(array(*distances))


def category_view_forecast(
    spark: SparkSession,
    tables: str,
    *,
    half_life_days: float = 7.0,
    prior_views: float = 30.0
) -> DataFrame:
    """Forecast the test day's hourly page views per category from the preceding days.

    Hourly counts for small categories are noisy, so each category is smoothed toward the global
    hour-of-day profile. Its own history for an hour dominates as it grows beyond ``prior_views``.
    Older days are down-weighted by exponential decay. The forecast is the median of a Poisson
    distribution with the resulting mean, which minimises the expected absolute error.
    """
    hourly_views = materialize(
        read_views(spark, tables, "category_id")
        .groupBy(
            "category_id",
            floor_div("epoch_s", DAY).alias("day"),
            floor_div(pmod("epoch_s", lit(DAY)), HOUR).alias("hour"),
        )
        .agg(count("*").alias("views"))
    )
    *history_days, test_day = sorted(
        hourly_views.agg(collect_set("day")).first()[0]
    ) or [0]
    last_train_day = max(history_days, default=0)
    total_weight = sum(
        0.5 ** ((last_train_day - day) / half_life_days) for day in history_days
    )

    day, views = col("day"), col("views")
    weighted_views = F.sum(
        when(
            day < test_day, views * F.pow(0.5, (last_train_day - day) / half_life_days)
        )
    )
    history = hourly_views.where(day < test_day)
    views_by_hour = dict(history.groupBy("hour").agg(weighted_views).collect())
    hourly_profile = [
        views_by_hour.get(hour, 0.0) / (sum(views_by_hour.values()) or 1.0)
        for hour in range(24)
    ]
    category_hour_grid = (
        history.groupBy("category_id")
        .agg(weighted_views.alias("all_hours"))
        .select("*", posexplode(lit(hourly_profile)).alias("hour", "part_of_day"))
    )
    observed = hourly_views.groupBy("category_id", "hour").agg(
        weighted_views.alias("this_hour"),
        F.sum(when(day == test_day, views)).alias("actual"),
        F.sum(when(day == test_day - 1, views)).alias("day_before"),
    )
    baseline_views = col("all_hours") * col("part_of_day")
    category_factor = (null_to_zero("this_hour") + prior_views) / (
        baseline_views + prior_views
    )
    mean = baseline_views * category_factor / total_weight
    return category_hour_grid.join(observed, ["category_id", "hour"], "left").select(
        "category_id",
        (test_day * DAY + (col("hour").cast("bigint") + 1) * HOUR).alias("window_end"),
        null_to_zero("actual").alias("actual"),
        null_to_zero("day_before").alias("day_before"),
        floor(mean + 1 / 3).cast("double").alias("forecast"),
    )


def _feature_vector(values: Iterable[Column]) -> Column:
    return array_to_vector(array(*values)).alias("features")


def _behavior_count_aggregates() -> list[Column]:
    return [
        count_if(has_behavior(behavior)).alias(name)
        for name, behavior in BEHAVIOR_COUNT_COLUMNS.items()
    ]
