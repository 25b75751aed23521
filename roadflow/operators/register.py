"""Operators that join the road register with hourly statistics and events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from roadflow.functions.geo import has_valid_position
from roadflow.functions.times import HOUR, duration
from roadflow.functions.traffic import normalized
from roadflow.operators.busy_keys import SkewedKeys
from roadflow.operators.quantiles import interpolated_percentiles
from roadflow.schemas import HOURLY, HOURLY_KEY, HOURLY_MEASURES
from roadflow.scratch import ScratchDir

LOOKBACK_HOURS = 72


def road_histories(roads: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return one row per road, with its hourly statistics in a time-ordered ``stats`` array.

    A road has at most one row per hour, so each array grows by at most 8,760 small elements a year.
    """
    stats = sort_array(collect_list(struct("hour_ts", *HOURLY_MEASURES)))
    histories = hourly.groupBy("road_id").agg(stats.alias("stats"))
    return roads.join(histories, "road_id", "left").withColumn(
        "stats", coalesce("stats", array())
    )


def explode_histories(histories: DataFrame) -> DataFrame:
    """Flatten ``road_histories`` output with a 1-based ``position``; an empty array yields one row at 0."""
    with_counts = histories.withColumn("stat_count", size("stats"))
    exploded = with_counts.select(
        "road_id",
        "name",
        "stat_count",
        posexplode_outer("stats").alias("index", "stat"),
    )
    position = coalesce(col("index") + 1, lit(0)).alias("position")
    return exploded.select("road_id", position, "name", "stat_count", "stat.*")


def road_hour_grid(
    roads: DataFrame, hourly: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Build a dense road-by-hour grid covering the latest hour with statistics and the ``lookback_hours`` before it."""
    latest_hour = hourly.agg(F.max("hour_ts")).scalar()
    grid = (
        roads.filter(latest_hour.isNotNull())
        .select("road_id", explode(sequence(lit(0), lit(lookback_hours))).alias("age"))
        .select("road_id", (latest_hour - duration(HOUR) * col("age")).alias("hour_ts"))
    )
    recent = hourly.filter(
        col("hour_ts") >= latest_hour - duration(lookback_hours * HOUR)
    )
    measured = recent.select(*HOURLY.names, lit(True).alias("measured"))
    return grid.join(measured, list(HOURLY_KEY), "left").fillna({"measured": False})


def discover_roads(events: DataFrame, roads: DataFrame) -> DataFrame:
    """Propose register entries for roads that appear in events but are not registered.

    The position is the median of the reported coordinates, which is robust to outliers. ``same_as`` identifies
    a likely match: a registered road whose id differs only in case or padding.
    """
    axes = ["latitude", "longitude"]
    scratch = ScratchDir(events.sparkSession)
    road_events = events.filter(col("road_id") != "")
    event_counts = scratch.keep(
        road_events.groupBy("road_id").agg(count("*").alias("events"))
    )
    skewed_keys = SkewedKeys.find(event_counts, "road_id", "events")
    unregistered = scratch.keep(
        event_counts.join(roads, "road_id", "left_anti"), replacing=event_counts
    )
    points = skewed_keys.join(
        road_events.filter(has_valid_position()),
        unregistered,
        ["road_id"],
        struct("ts", *axes),
        "left_semi",
    )
    coordinates = points.unpivot("road_id", axes, "axis", "degrees")
    positions = (
        interpolated_percentiles(
            coordinates, ["road_id", "axis"], "degrees", {"median": 50}
        )
        .groupBy("road_id")
        .agg(
            *(
                F.max(when(col("axis") == axis, col("median"))).alias(axis)
                for axis in axes
            )
        )
    )
    normalized_id = normalized(col("road_id"))
    id_lookup = roads.groupBy(normalized_id.alias("spelling")).agg(
        F.min("road_id").alias("same_as")
    )
    return (
        unregistered.join(positions, "road_id", "left")
        .withColumn("spelling", normalized_id)
        .join(id_lookup, "spelling", "left")
        .select("road_id", "events", *axes, "same_as")
    )
