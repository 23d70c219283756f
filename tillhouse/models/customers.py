"""Repeat-purchase prediction and customer segmentation."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    get,
    lit,
    log1p,
    size,
    sqrt,
    struct,
    when,
)

from tillhouse.plans.star import Source, open_star
from tillhouse.session import checkpointed, run_concurrently

# Lookback windows for the visit-count features, in days before the cutoff.
RECENT_PERIODS = (30, 60, 90)

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
KMEANS_SEEDS = (1, 2, 3)

_CLUSTER_FEATURES = ["recency_days", "invoices", "line_count"]


def predict_repeat_purchase(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2024, 2, 1),
    horizon_days: int = 60,
) -> DataFrame:
    """Return each existing customer's purchase probability and actual outcome for the horizon.

    The horizon starts at ``cutoff``. A logistic regression is trained with the cutoff shifted back
    one horizon, so its features and labels both precede ``cutoff``. If the training set lacks
    either class, every customer gets the same smoothed base rate.
    """
    horizon = timedelta(days=horizon_days)
    visits = checkpointed(
        open_star(spark, source)
        .sales("cstmr_id", "sale_day")
        .dropna()
        .groupBy("cstmr_id")
        .agg(collect_set("sale_day").alias("days"))
    )
    training = _build_features_as_of(visits, cutoff - horizon, horizon)
    customers = _build_features_as_of(visits, cutoff, horizon)

    num_examples, num_positives = training.agg(
        count("*"), count_if("bought_again")
    ).first()
    probability = lit((num_positives + 1) / (num_examples + 2))
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-5).fit(
            training.select(
                array_to_vector(col("signals")).alias("features"),
                col("bought_again").cast("double").alias("label"),
            )
        )
        weights = enumerate(model.coefficients.toArray().tolist())
        log_odds = (
            sum(col("signals")[i] * weight for i, weight in weights) + model.intercept
        )
        probability = 1 / (1 + exp(-log_odds))
    return customers.select(
        "cstmr_id",
        "last_sale_day",
        "bought_again",
        F.round(probability, 6).alias("probability"),
    )


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster customers by recency, invoice count and line count, log-scaled and standardized.

    Segments are numbered by centroid invoice count, so the highest holds the most frequent buyers.
    The three features are small integers that many customers share, so k-means runs on the much
    smaller set of distinct points, weighted by customer count.
    """
    activity = checkpointed(
        open_star(spark, source)
        .sales("cstmr_id", "trn_invc_id", "sale_day")
        .dropna()
        .groupBy("cstmr_id")
        .agg(
            F.max("sale_day").alias("last_day"),
            count_distinct("trn_invc_id").alias("invoices"),
            count("*").alias("line_count"),
        )
    )
    latest_day = lit(activity.agg(F.max("last_day")).first()[0]).cast("date")
    customers = activity.withColumn(
        "recency_days", datediff(latest_day, "last_day")
    ).select("cstmr_id", *_CLUSTER_FEATURES)
    points = checkpointed(
        customers.groupBy(*_CLUSTER_FEATURES)
        .count()
        .sortWithinPartitions(*_CLUSTER_FEATURES)
    )
    if points.isEmpty():
        return customers.withColumn("segment", lit(1))

    features = _standardize_features(points)
    weighted_points = points.select(features.alias("features"), "count")
    estimators = [
        KMeans(k=segments, weightCol="count", seed=seed, maxIter=100, tol=0.01)
        for seed in KMEANS_SEEDS
    ]
    models = run_concurrently(
        spark, lambda estimator: estimator.fit(weighted_points), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = [
        (invoices, lines, -recency)
        for recency, invoices, lines in best_model.clusterCenters()
    ]
    segment_ids = lit([sorted(centers).index(center) + 1 for center in centers])
    return best_model.transform(customers.withColumn("features", features)).select(
        *customers.columns, get(segment_ids, "prediction").alias("segment")
    )


def _build_features_as_of(
    visits: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build features from before ``cutoff`` and labels from the horizon, for existing customers."""

    def count_visits_between(start: date, end: date) -> Column:
        return size(
            F.filter("days", lambda day: (day >= lit(start)) & (day < lit(end)))
        )

    history = col("history")
    tenure_days = datediff(lit(cutoff), array_min(history))
    features = [
        datediff(lit(cutoff), array_max(history)),
        # Visits per quarter, smoothed for new customers; a raw count would grow with tenure.
        size(history) * 90 / (tenure_days + 30),
        *[
            count_visits_between(cutoff - timedelta(days=days), cutoff)
            for days in RECENT_PERIODS
        ],
    ]
    return (
        visits.withColumn("history", F.filter("days", lambda day: day < lit(cutoff)))
        .filter(size(history) > 0)
        .select(
            "cstmr_id",
            array_max(history).alias("last_sale_day"),
            (count_visits_between(cutoff, cutoff + horizon) > 0).alias("bought_again"),
            array(*map(log1p, features)).alias("signals"),
        )
    )


def _standardize_features(points: DataFrame) -> Column:
    """Return the vector of log features, z-scored over all customers; constant features are 0."""
    weight = col("count")

    def mean_and_std(feature: str) -> Column:
        mean = F.sum(weight * log1p(feature)) / F.sum(weight)
        variance = F.sum(weight * log1p(feature) ** 2) / F.sum(weight) - mean**2
        return struct(mean, when(F.min(feature) < F.max(feature), sqrt(variance)))

    scaled = [
        (log1p(feature) - mean) / std if std else lit(0.0)
        for feature, (mean, std) in zip(
            _CLUSTER_FEATURES, points.agg(*map(mean_and_std, _CLUSTER_FEATURES)).first()
        )
    ]
    return array_to_vector(array(*scaled))
