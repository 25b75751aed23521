"""Speed interpolation for roads without measurements."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, explode, hour, lit, sequence, when

from roadflow.operators.frames import union_all
from roadflow.operators.network import NEIGHBOR_RADIUS_M, RoadNetwork
from roadflow.schemas import INT, schema_of
from roadflow.scratch import ScratchDir

_ROADS_PER_BUCKET = 20_000


def interpolate_speeds(
    roads: DataFrame, hourly: DataFrame, radius_m: float = NEIGHBOR_RADIUS_M
) -> DataFrame:
    """Return the average speed for every road and hour of day, falling back to the average of its neighbors.

    Speeds propagate breadth-first from the measured roads, and ``hops`` records the distance.
    Roads that are unreachable from any measured road stay null.
    """
    scratch = ScratchDir(roads.sparkSession)
    buckets = max(
        math.ceil(roads.count() / _ROADS_PER_BUCKET),
        scratch.spark.sparkContext.defaultParallelism,
    )
    network = RoadNetwork(roads, scratch, radius_m, buckets)
    means = hourly.groupBy("road_id", hour("hour_ts").alias("hour")).agg(
        avg("avg_speed").alias("own")
    )
    hour_of_day = explode(sequence(lit(0), lit(23))).alias("hour")
    grid = scratch.keep(
        network.sites.select("road_id", "site", hour_of_day).join(
            means.hint("merge"), ["road_id", "hour"], "left"
        )
    )
    is_measured = col("own").isNotNull()
    return grid.join(
        _propagate_speeds(grid, network, buckets, scratch).hint("merge"),
        ["site", "hour"],
        "left",
    ).select(
        "road_id",
        "hour",
        coalesce("own", "speed").alias("speed"),
        when(is_measured, 0).otherwise(col("hops")).alias("hops"),
    )


def _propagate_speeds(
    grid: DataFrame, network: RoadNetwork, buckets: int, scratch: ScratchDir
) -> DataFrame:
    """Compute ``speed`` and ``hops`` for the unmeasured roads of each site and hour by breadth-first search.

    Only the current frontier propagates speeds, and its neighbors are in the previous, current or next frontier.
    Each iteration therefore shuffles three frontiers and appends one to a table. The edges and unmeasured sites,
    which every iteration needs, are bucketed to avoid reshuffling. Broadcast joins are avoided because Spark would
    re-collect any table it estimates to be small on every iteration.
    """
    keys = ["site", "hour"]
    frontier = (
        grid.dropna(subset="own")
        .groupBy(*keys)
        .agg(avg("own").alias("speed"), F.count("*").alias("roads"))
    )
    unmeasured_counts = (
        grid.filter(col("own").isNull()).groupBy(*keys).agg(F.count("*").alias("roads"))
    )
    unmeasured = scratch.keep_bucketed(unmeasured_counts, keys, buckets)
    sums = [F.sum(name).alias(name) for name in ("speed_sum", "roads")]
    path, recent_frontiers = scratch.path("rings"), []
    for hops in count(1):
        totals = network.gather(
            frontier.withColumn("speed_sum", col("speed") * col("roads")),
            ["hour"],
            sums,
        )
        neighbor_speeds = totals.select(
            *keys, (col("speed_sum") / col("roads")).alias("speed")
        )
        next_frontier = (
            neighbor_speeds.repartition(buckets, *keys)
            .hint("shuffle_hash")
            .join(unmeasured, keys)
        )
        if recent_frontiers:
            next_frontier = next_frontier.join(
                union_all(recent_frontiers).hint("shuffle_hash"), keys, "left_anti"
            )
        next_frontier.write.parquet(f"{path}/hops={hops}")
        frontier = scratch.spark.read.schema(next_frontier.schema).parquet(
            f"{path}/hops={hops}"
        )
        if frontier.isEmpty():
            return (
                scratch.spark.read.schema(schema_of(next_frontier.schema, hops=INT))
                .parquet(path)
                .drop("roads")
            )
        recent_frontiers = [*recent_frontiers[-1:], frontier]
