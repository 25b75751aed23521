"""Reports on hourly statistics, in which every road-hour has equal weight regardless of traffic volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, lit, row_number, struct

from roadflow.functions.numeric import round_for_ranking
from roadflow.functions.times import day_type
from roadflow.functions.traffic import TIME_SLOT, time_slot
from roadflow.operators.frames import union_all
from roadflow.scratch import ScratchDir

TOP_ROADS = 10


def speed_by_hour(hourly: DataFrame) -> DataFrame:
    """Return the average hourly speed per UTC hour of day, ordered by hour."""
    hour = F.hour("hour_ts").alias("hour")
    return hourly.groupBy(hour).agg(avg("avg_speed").alias("avg_speed")).orderBy("hour")


def top_congested(hourly: DataFrame, top: int = TOP_ROADS) -> DataFrame:
    """Return the ``top`` roads by average congestion index, breaking ties by ascending road ID."""
    return (
        hourly.groupBy("road_id")
        .agg(avg("congestion_index").alias("avg_congestion"))
        .orderBy(round_for_ranking("avg_congestion").desc(), "road_id")
        .limit(top)
    )


def day_type_comparison(hourly: DataFrame) -> DataFrame:
    """Return the average hourly speed and vehicle count for weekdays and weekends."""
    return hourly.groupBy(day_type(col("hour_ts")).alias("day_type")).agg(
        avg("avg_speed").alias("avg_speed"),
        avg("vehicle_count").alias("avg_vehicle_count"),
    )


def standard_reports(hourly: DataFrame) -> DataFrame:
    """Union the three reports above into one DataFrame with ``report``, ``label`` and measure columns."""
    reports = {
        "speed_by_hour": speed_by_hour(hourly).withColumn(
            "label", col("hour").cast("string")
        ),
        "top_congested": top_congested(hourly).withColumnRenamed("road_id", "label"),
        "day_type": day_type_comparison(hourly).withColumnRenamed("day_type", "label"),
    }
    tagged_reports = (
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    return union_all(tagged_reports).select(
        "report", "label", "avg_speed", "avg_vehicle_count", "avg_congestion"
    )


def daily_top_congested(
    hourly: DataFrame, roads: DataFrame, top: int = TOP_ROADS
) -> DataFrame:
    """Return each day's ``top`` congested roads with their names and previous-day rank among all roads.

    Avoids a full ranking per day: each task emits only its local top roads, and a top road's previous rank is
    computed by counting the roads that ranked at or above it.
    """
    scratch = ScratchDir(hourly.sparkSession)
    daily = scratch.keep(
        hourly.groupBy(col("hour_ts").cast("date").alias("day"), "road_id")
        .agg(avg("congestion_index").alias("avg_congestion"))
        .withColumn(
            "standing",
            struct((-round_for_ranking("avg_congestion")).alias("lead"), "road_id"),
        )
    )
    day_rank = row_number().over(Window.partitionBy("day").orderBy("standing"))
    top_roads = scratch.keep(
        daily.withColumn("day_rank", day_rank).filter(col("day_rank") <= top)
    )

    previous_day = daily.select(date_add("day", 1).alias("day"), "road_id", "standing")
    # At most ``top`` rows per day, which limits the join fan-out to ``top`` per previous-day road.
    top_roads_previous_day = scratch.keep(
        previous_day.join(top_roads, ["day", "road_id"], "left_semi")
    )
    previous_ranks = (
        previous_day.select("day", col("standing").alias("rival"))
        .join(top_roads_previous_day, "day")
        .filter(col("rival") <= col("standing"))
        .groupBy("day", "road_id")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return (
        top_roads.join(previous_ranks, ["day", "road_id"], "left")
        .join(roads, "road_id", "left")
        .select("day", "road_id", "name", "avg_congestion", "day_rank", "previous_rank")
    )


def peak_hours(hourly: DataFrame) -> DataFrame:
    """Return each road's busiest and slowest hour of day per day type, breaking ties by earliest hour."""
    profile = (
        hourly.withColumns(time_slot(col("hour_ts")))
        .groupBy("road_id", *TIME_SLOT)
        .agg(avg("vehicle_count").alias("vehicles"), avg("avg_speed").alias("speed"))
    )
    busiest = F.min(struct(-round_for_ranking("vehicles"), "hour", "vehicles"))
    slowest = F.min(struct(round_for_ranking("speed"), "hour", "speed"))
    return profile.groupBy("road_id", "day_type").agg(
        count("*").cast("int").alias("hours_seen"),
        busiest["hour"].alias("busiest_hour"),
        busiest["vehicles"].alias("peak_vehicles"),
        slowest["hour"].alias("slowest_hour"),
        slowest["speed"].alias("lowest_speed"),
    )
