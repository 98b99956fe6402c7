"""Station clustering based on hourly departure profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    lit,
    transform,
)

from spokelake.operators.rides import departures
from spokelake.session import materialize_with_metrics, run_concurrently
from spokelake.sources.tables import read_trips

# k-means converges to a local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 4
_MAX_ITERATIONS = 100


def station_usage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 3, min_departures: int = 50
) -> DataFrame:
    """Cluster stations with at least ``min_departures`` departures by their share of departures per hour of day.

    With three clusters, these correspond to residential (morning), workplace (evening) and leisure stations.
    """
    hourly_counts = col("by_hour")
    shares = col("shares")
    profiles, metrics = materialize_with_metrics(
        departures(read_trips(spark, data_dir))
        .withColumn("hour", F.hour("started_at"))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("departures"),
            array(*(expr(f"count_if(hour = {hour})") for hour in range(24))).alias(
                "by_hour"
            ),
        )
        .filter(col("departures") >= min_departures)
        .withColumn(
            "peak_hour",
            (array_position(hourly_counts, array_max(hourly_counts)) - 1).cast("int"),
        )
        .withColumn(
            "shares", transform(hourly_counts, lambda count: count / col("departures"))
        ),
        "station-profiles",
        differ=F.min(shares) != F.max(shares),
    )
    clustered = (
        _cluster_with_kmeans(profiles, shares, clusters)
        if metrics["differ"]
        else profiles.withColumn("cluster", lit(0))
    )
    return clustered.select("station_id", "departures", "peak_hour", "cluster")


def _cluster_with_kmeans(df: DataFrame, features: Column, k: int) -> DataFrame:
    vectors = df.withColumn("features", array_to_vector(features))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-6, predictionCol="cluster"
        ).fit(vectors)

    models = run_concurrently(df.sparkSession, fit, range(_NUM_INITIALIZATIONS))
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
