"""Pricing segments: stations clustered by relative price and reporting frequency."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count_distinct, get, lit, stddev_pop

from pumpledger.folders import materialize
from pumpledger.models.regression import to_feature_vector
from pumpledger.plans import records
from pumpledger.session import run_concurrently

_FEATURE_COLUMNS = ("price_index", "report_days")

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_SPREAD_EPSILON = 1e-12


def pricing_profiles(reports: DataFrame) -> DataFrame:
    """Return each station's number of ``report_days`` and mean market-relative ``price_index``."""
    price_points = records.get_price_points(reports)
    return (
        records.with_market_index(price_points, price_points)
        .groupBy("forecourt_id")
        .agg(
            count_distinct("price_date").alias("report_days"),
            avg("price_index").alias("price_index"),
        )
    )


def pricing_segments(
    reports: DataFrame, num_segments: int = 4, num_runs: int = 4
) -> DataFrame:
    """Assign each pricing profile a k-means ``segment``, numbered by ascending price index.

    A single initialisation can waste centroids on a few outliers, so the lowest-cost model of
    ``num_runs`` runs is used.
    """
    profiles = materialize(pricing_profiles(reports), "pricing-profiles")
    moments = profiles.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    if moments[0][0] is None:
        return profiles.withColumn("segment", lit(0))
    scaled_features = [
        (col(name) - mean) / stddev if stddev > _SPREAD_EPSILON else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, moments)
    ]
    features_df = profiles.withColumn("features", to_feature_vector(scaled_features))
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        reports.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda candidate: candidate.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(ranks, col("prediction")).alias("segment")
    return best_model.transform(features_df).select(*profiles.columns, segment)
