"""Cluster roads by the shape of their weekday speed curve, such as a morning or an evening dip."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt, when

from roadflow.functions.times import day_type
from roadflow.scratch import ScratchDir

BLOCK_HOURS = 4
BLOCKS = {f"from_{start:02}": start for start in range(0, 24, BLOCK_HOURS)}


class ClusteringResult(NamedTuple):
    """Each road's cluster and distance to its centroid (``roads``), and each cluster's centroid (``clusters``)."""

    roads: DataFrame
    clusters: DataFrame


def build_weekday_profiles(hourly: DataFrame) -> DataFrame:
    """Return each road's mean weekday speed per block, normalized by ``base_speed``, the mean across ``BLOCKS``.

    Normalizing keeps only the curve's shape, so a minor road and a motorway with the same rush hour get similar
    profiles. Roads with a missing block are dropped.
    """
    hour = F.hour("hour_ts")
    block_means = (
        avg(when(hour.between(start, start + BLOCK_HOURS - 1), col("avg_speed"))).alias(
            name
        )
        for name, start in BLOCKS.items()
    )
    return (
        hourly.filter(day_type(col("hour_ts")) == "weekday")
        .groupBy("road_id")
        .agg(*block_means)
        .withColumn("base_speed", sum(map(col, BLOCKS)) / len(BLOCKS))
        .filter(col("base_speed") > 0)
        .withColumns({name: col(name) / col("base_speed") for name in BLOCKS})
    )


def cluster_profiles(
    hourly: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> ClusteringResult:
    """Cluster the output of ``build_weekday_profiles`` with k-means, keeping the run with the lowest cost."""
    scratch = ScratchDir(hourly.sparkSession)
    profiles = scratch.keep(build_weekday_profiles(hourly))
    # Spark's k-means fails unless initialization finds k distinct points. Each init step finds at least one.
    k = profiles.select(*BLOCKS).distinct().limit(num_clusters).count()
    if k < 2:
        labelled = profiles.withColumn("cluster", lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector(array(*BLOCKS)))
        estimators = (
            KMeans(k=k, initSteps=num_clusters, seed=seed, predictionCol="cluster")
            for seed in range(num_runs)
        )
        models = (estimator.fit(vectors) for estimator in estimators)
        labelled = min(models, key=lambda model: model.summary.trainingCost).transform(
            vectors
        )
    centroids = scratch.keep(
        labelled.groupBy("cluster").agg(
            count("*").alias("roads"), array(*map(avg, BLOCKS)).alias("profile")
        )
    )
    distance = sqrt(
        sum(
            (col(name) - col("profile")[index]) ** 2
            for index, name in enumerate(BLOCKS)
        )
    )
    roads = labelled.join(centroids, "cluster").select(
        "road_id", "base_speed", "cluster", distance.alias("distance")
    )
    return ClusteringResult(roads, centroids)
