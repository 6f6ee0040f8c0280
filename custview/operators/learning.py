"""Spark ML models for customer segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custview.feeds import PURCHASES
from custview.operators.curation import Feeds
from custview.workspace import StagingArea, run_concurrently, stage

NUM_SEGMENTS = 5
KMEANS_RESTARTS = 3
# Width, in standard deviations, of the grid cells that points are binned into before k-means.
CELL_WIDTH = 0.02

REPEAT_HORIZON = timedelta(days=90)


def cluster_profiles(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers with both purchases and ratings by log spend, log purchase count and mean rating.

    Features are standardised so they have equal weight. ``cluster_id`` starts at 1 and is ordered
    by centroid spend.
    """
    active = profiles.where(
        F.col("total_spend").isNotNull() & F.col("avg_rating").isNotNull()
    )
    customers = stage(
        active.select("customer_id", "total_spend", "purchase_count", "avg_rating")
    )
    features = _standardise_features(
        customers,
        [F.log1p("total_spend"), F.log1p("purchase_count"), F.col("avg_rating")],
    )
    centroids = _fit_centroids(
        customers.select(F.array(*features).alias("point")), num_segments
    )
    squared_distances = [
        sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
        for centroid in centroids
    ]
    distances = F.array(*squared_distances).cast("array<double>")
    return customers.withColumn(
        "cluster_id", F.array_position(distances, F.array_min(distances)).cast("int")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = df.agg(
        *[
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features
        ]
    ).first()
    return [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run.

    Training uses weighted grid cells, whose number levels off as the customer count grows.
    """
    cell = F.transform("point", lambda value: F.floor(value / CELL_WIDTH))
    mean = F.array(*[F.avg(F.col("point")[dim]) for dim in range(3)])
    with StagingArea(points.sparkSession) as staging:
        weighted_points = staging.stage(
            points.groupBy(cell.alias("cell")).agg(
                mean.alias("point"), F.count("*").alias("count")
            )
        )
        if weighted_points.count() <= k:
            weighted_points = staging.stage(points.groupBy("point").count())
            if len(distinct_points := weighted_points.take(k + 1)) <= k:
                return sorted(row.point for row in distinct_points)
        train_df = weighted_points.select(
            array_to_vector(F.col("point")).alias("features"), "count"
        )
        estimators = [
            KMeans(k=k, seed=seed, weightCol="count", tol=0.01, maxIter=50)
            for seed in range(KMEANS_RESTARTS)
        ]
        models = run_concurrently(
            points.sparkSession,
            *[partial(estimator.fit, train_df) for estimator in estimators],
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def predict_repeat_purchases(
    feeds: Feeds, cutoff: date, horizon: timedelta = REPEAT_HORIZON
) -> DataFrame:
    """Predict the probability of a purchase within ``horizon`` for each customer who bought before ``cutoff``.

    A logistic regression is trained on an earlier snapshot whose labels were all known at the
    cutoff: one horizon earlier or, if the history is too short, at the median purchase date.
    Probabilities are then rescaled from that label window to the horizon. If the training set is
    empty or has only one class, as with a single day of history, each customer's own purchase rate
    is used instead. Purchases on or after the cutoff only populate ``bought_again``, the actual
    outcome used for backtesting.
    """
    purchase_date = F.col("purchase_date")
    as_of = F.col("as_of")
    purchases = stage(feeds.unique(PURCHASES).select("customer_id", purchase_date))
    # The median keeps one count per distinct day, so its memory use is bounded by the date range.
    median_age = (
        purchases.where(purchase_date < cutoff)
        .agg(F.median(F.datediff(F.lit(cutoff), purchase_date)))
        .first()[0]
    )
    label_window = min(horizon, timedelta(days=int(median_age or 1)))
    label_days = F.when(as_of < cutoff, label_window.days).otherwise(horizon.days)
    age = F.when(purchase_date < as_of, F.datediff(as_of, purchase_date))
    snapshots = stage(
        purchases.withColumn("as_of", F.explode(F.lit([cutoff - label_window, cutoff])))
        .groupBy("customer_id", "as_of")
        .agg(
            F.count(age).alias("past_purchases"),
            F.min(age).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            F.count_if(age <= label_window.days).alias("recent_purchases"),
            F.bool_or(
                F.datediff(purchase_date, as_of).between(0, label_days - 1)
            ).alias("bought_again"),
        )
        .where(F.col("past_purchases") > 0)
        .join(feeds.known_ids(), "customer_id")
    )
    feature_cols = [
        "past_purchases",
        "recent_purchases",
        "days_since_last",
        "days_since_first",
    ]
    examples = snapshots.withColumns(
        {
            "features": array_to_vector(F.array(*map(F.log1p, feature_cols))),
            "label": F.col("bought_again").cast("double"),
        }
    )
    train_df = examples.where(as_of < cutoff)
    scoring_df = examples.where(as_of == cutoff)

    if train_df.agg(F.avg("label")).first()[0] in (None, 0, 1):
        daily_rate = F.col("past_purchases") / (
            F.col("days_since_first") + horizon.days
        )
        probability = 1 - F.exp(-daily_rate * horizon.days)
    else:
        scoring_df = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        probability = 1 - vector_to_array(F.col("probability"))[0] ** (
            horizon / label_window
        )
    return scoring_df.select(
        "customer_id",
        "past_purchases",
        "days_since_last",
        "bought_again",
        probability.alias("probability"),
    )
