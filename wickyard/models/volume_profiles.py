"""Clustering and PCA of intraday volume profiles (each hour's share of daily volume)."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    lit,
    xxhash64,
    zip_with,
)

from wickyard.analytics.series import OPEN_TIME
from wickyard.functions.times import is_hour_aligned, utc_date, utc_hour
from wickyard.operators.vectors import (
    divide_vectors,
    norm,
    collect_ordered_values,
    total,
)
from wickyard.schemas import DOUBLE, HOURLY_SERIES, INT, schema
from wickyard.scratch import materialize
from wickyard.session import run_concurrently
from wickyard.sources.store import publish_table
from wickyard.sources.tables import create_local_dataframe
from wickyard.warehouse.star import read_hourly_facts

_HOURS = 24
LOADINGS = schema(component=INT, hour=INT, loading=DOUBLE, explained_share=DOUBLE)


def volume_profiles(hourly_df: DataFrame) -> DataFrame:
    """Return a `vector` of hourly volume shares for each series and complete day with non-zero volume."""
    daily_df = (
        hourly_df.filter(is_hour_aligned(OPEN_TIME) & (col("volume") >= 0))
        .groupBy(*HOURLY_SERIES, utc_date(OPEN_TIME).alias("day"))
        .agg(
            collect_ordered_values(
                utc_hour(OPEN_TIME), col("volume").cast("double")
            ).alias("vector")
        )
    )
    return materialize(
        divide_vectors(daily_df.filter(array_size("vector") == _HOURS), total("vector"))
    )


def assign_clusters(
    profiles_df: DataFrame, num_clusters: int = 4, num_inits: int = 4
) -> DataFrame:
    """Add each profile's k-means `cluster`, using the lowest-cost model of `num_inits` runs.

    Days with a large one-hour spike tend to be chosen as initial centroids, so a single run can
    assign clusters to a few outliers and merge two common patterns.
    """
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("vector"))
    estimators = (
        KMeans(k=num_clusters, predictionCol="cluster", maxIter=40, tol=1e-4, seed=seed)
        for seed in range(num_inits)
    )
    models = run_concurrently(
        profiles_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def cluster_centres(clustered_df: DataFrame) -> DataFrame:
    """Return the size and centroid of each cluster."""
    centroid = array(*(avg(col("vector")[hour]) for hour in range(_HOURS)))
    return clustered_df.groupBy("cluster").agg(
        count("*").alias("profiles"), centroid.alias("centre")
    )


def compute_principal_components(
    profiles_df: DataFrame, num_components: int = 3
) -> DataFrame:
    """Return the leading principal components, each signed so its largest-magnitude loading is positive.

    The result is empty unless there are more distinct profiles than components, as the components
    would be underdetermined.
    """
    spark = profiles_df.sparkSession
    if (
        len(profiles_df.select(xxhash64("vector")).distinct().take(num_components + 1))
        <= num_components
    ):
        return create_local_dataframe(spark, LOADINGS)
    model = PCA(k=num_components, inputCol="features").fit(
        profiles_df.select(array_to_vector("vector").alias("features"))
    )
    eigenvectors = (
        eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        for eigenvector in model.pc.toArray().T
    )
    loadings = (
        (component, hour, loading, variance_ratio)
        for component, (eigenvector, variance_ratio) in enumerate(
            zip(eigenvectors, model.explainedVariance), 1
        )
        for hour, loading in enumerate(eigenvector)
    )
    return create_local_dataframe(spark, LOADINGS, loadings)


def cluster_trading_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group trading days into four clusters by volume profile and publish the centroids."""
    clustered_df = assign_clusters(volume_profiles(read_hourly_facts(spark, data_dir)))
    centroids_df = publish_table(
        cluster_centres(clustered_df), "cluster_centres", output_dir
    )
    distance = norm(
        zip_with("vector", "centre", lambda share, mean_share: share - mean_share)
    )
    return clustered_df.join(centroids_df, "cluster").select(
        *HOURLY_SERIES, "day", "cluster", distance.alias("distance")
    )


def intraday_volume_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the intraday volume profiles."""
    return compute_principal_components(
        volume_profiles(read_hourly_facts(spark, data_dir))
    )
