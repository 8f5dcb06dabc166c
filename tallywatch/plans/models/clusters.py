"""Cluster orders into peer groups with similar activity using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.functions.times import iso_weekday
from tallywatch.functions.values import sum_or_zero
from tallywatch.operators.detect import summarize_orders
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.storage.folders import materialize

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_activity_profiles(daily_counts: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute each order's volume, variation, active-day share and weekend share.

    Null order IDs and orders observed on fewer than ``min_days`` days are excluded.
    """
    weekend_txns = sum_or_zero(
        F.when(iso_weekday(DATE_COL) >= 6, F.col(COUNT_COL))
    ).alias("weekend_txns")
    return (
        summarize_orders(
            daily_counts.filter(F.col(ORDER_COL).isNotNull()), weekend_txns
        )
        .filter(F.col("days_observed") >= min_days)
        .select(
            ORDER_COL,
            "mean_count",
            (F.col("std_count") / F.col("mean_count")).alias("variation"),
            (
                F.col("days_observed") / (F.datediff("last_date", "first_date") + 1)
            ).alias("active_share"),
            (F.col("weekend_txns") / F.col("total_txns")).alias("weekend_share"),
        )
    )


def _standardize(feature: Column, mean: float, std: float) -> Column:
    return (feature - mean) / std if std > _MIN_STDDEV else F.lit(0.0)


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``cluster_id`` using k-means on standardized features, with log volume."""
    profiles = materialize(profiles, "profiles")
    features = [
        F.log("mean_count"),
        F.col("variation"),
        F.col("active_share"),
        F.col("weekend_share"),
    ]
    order_count, means, stds = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if order_count < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectorized = profiles.withColumn(
        "features", array_to_vector(F.array(*map(_standardize, features, means, stds)))
    )
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster_id",
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
    )
    return kmeans.fit(vectorized).transform(vectorized).drop("features")


def order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders with enough history into six peer groups, keeping their profile features."""
    return cluster_profiles(build_activity_profiles(read_order_days(spark, data_dir)))
