"""Event-level reports, in which every reading has equal weight.

``hourly_reports`` computes some of the same metrics from hourly averages, so its results differ;
``grain_comparison`` quantifies the difference.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    hour,
    try_divide,
    when,
)

from roadflow.functions.numeric import (
    THRESHOLD_DECIMALS,
    finite,
    round_for_threshold,
    total,
)
from roadflow.functions.times import DayRange, day_type, hour_start, written_date
from roadflow.functions.traffic import CONGESTED_BELOW_KMH, is_congested
from roadflow.operators.events import filter_valid_event_time
from roadflow.operators.quantiles import interpolated_percentiles
from roadflow.operators.rollup import reading_sums

# Use one grouping set per report so the raw store's JSON is parsed only once for all three.
RAW_STORE_REPORTS = f"""
WITH readings AS (
    SELECT road_id, dt, hour, vehicle_count,
           IF(abs(speed_kmh) < double('infinity'), speed_kmh, NULL) AS speed,
           IF(ts RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' AND weekday(try_cast(left(ts, 10) AS date)) >= 5,
              'weekend', 'weekday') AS day_type
    FROM IDENTIFIER(:events)
    WHERE :first IS NULL OR (dt BETWEEN :first AND :last AND string(try_cast(dt AS date)) = dt)
),
means AS (
    SELECT CASE WHEN grouping(day_type) = 0 THEN 'day_type'
                WHEN grouping(road_id) = 0 THEN 'congested_hours'
                ELSE 'speed_by_hour' END AS report,
           CASE WHEN grouping(day_type) = 0 THEN day_type
                WHEN grouping(road_id) = 0 THEN road_id
                ELSE hour END AS label,
           avg(speed) AS speed,
           avg(vehicle_count) AS vehicles
    FROM readings
    GROUP BY GROUPING SETS ((hour), (road_id, dt, hour), (day_type))
)
SELECT report, label,
       max(speed) FILTER (WHERE report <> 'congested_hours') AS avg_speed,
       max(vehicles) FILTER (WHERE report = 'day_type') AS avg_vehicle_count,
       sum(1) FILTER (WHERE report = 'congested_hours') AS congested_hours
FROM means
WHERE report <> 'congested_hours' OR round(speed, {THRESHOLD_DECIMALS}) < :threshold
GROUP BY report, label
"""


def speed_by_hour(events: DataFrame) -> DataFrame:
    """Return the average speed per hour partition, ordered by hour."""
    return events.groupBy("hour").agg(_mean_speed()).orderBy("hour")


def road_hour_speed(events: DataFrame) -> DataFrame:
    """Return the average speed and event count per road and date/hour partition."""
    return events.groupBy("road_id", "dt", "hour").agg(
        _mean_speed(), count("*").alias("events")
    )


def congested_hours(
    events: DataFrame, threshold: float = CONGESTED_BELOW_KMH
) -> DataFrame:
    """Count each road's hours with an average speed below ``threshold``, ordered by descending count."""
    return (
        road_hour_speed(events)
        .filter(is_congested(round_for_threshold("avg_speed"), threshold))
        .groupBy("road_id")
        .agg(count("*").alias("congested_hours"))
        .orderBy(desc("congested_hours"), "road_id")
    )


def day_type_comparison(events: DataFrame) -> DataFrame:
    """Compare weekdays and weekends by the local date in ``ts``. Null counts are ignored, not treated as 0."""
    day_type_col = day_type(written_date(col("ts"))).alias("day_type")
    return events.groupBy(day_type_col).agg(
        _mean_speed(), avg("vehicle_count").alias("avg_vehicle_count")
    )


def raw_store_reports(
    spark: SparkSession,
    table: str,
    days: DayRange | None = None,
    threshold: float = CONGESTED_BELOW_KMH,
) -> DataFrame:
    """Run the speed-by-hour, congested-hours and day-type SQL reports on a catalog table, for ``days`` if given."""
    start, end = days.texts() if days else (None, None)
    return spark.sql(
        RAW_STORE_REPORTS,
        args={"events": table, "first": start, "last": end, "threshold": threshold},
    )


def grain_comparison(readings: DataFrame) -> DataFrame:
    """Return the average speed by hour of day under three weightings: per event, per road-hour and per vehicle."""
    road_hours = (
        filter_valid_event_time(readings)
        .groupBy("road_id", hour_start(col("event_ts")).alias("hour_ts"))
        .agg(
            *reading_sums(),
            total(col("speed_kmh") * col("vehicle_count")).alias("weighted_sum"),
        )
    )
    return road_hours.groupBy(hour("hour_ts").alias("hour")).agg(
        F.sum("events").alias("events"),
        count("*").alias("road_hours"),
        try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("event_speed"),
        avg(try_divide("speed_sum", "speeds")).alias("hourly_speed"),
        try_divide(F.sum("weighted_sum"), F.sum("vehicle_count")).alias(
            "vehicle_speed"
        ),
    )


def region_summary(events: DataFrame) -> DataFrame:
    """Roll up traffic by city, region and date. ``level`` identifies the subtotal and grand total rows.

    Events are pre-aggregated per road and day, so only the aggregated rows are expanded for each rollup level.
    """
    rollup_keys = ("city", "region", "dt")
    level = (
        when(grouping("city") == 1, "total")
        .when(grouping("region") == 1, "city")
        .when(grouping("dt") == 1, "region")
        .otherwise("day")
    )
    return (
        events.groupBy(*rollup_keys, "road_id")
        .agg(*reading_sums())
        .rollup(*rollup_keys)
        .agg(
            level.alias("level"),
            F.sum("events").alias("events"),
            count_distinct("road_id").alias("roads"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
            F.sum("vehicle_count").alias("vehicle_count"),
        )
        .select("level", *rollup_keys, "events", "roads", "avg_speed", "vehicle_count")
    )


def travel_time_reliability(readings: DataFrame) -> DataFrame:
    """Return each road's p05, median and p85 (free-flow) speeds and its planning time index (p85 / p05)."""
    percentiles = {"speed_p05": 5, "speed_p50": 50, "speed_p85": 85}
    return (
        interpolated_percentiles(readings, ["road_id"], "speed_kmh", percentiles)
        .withColumnRenamed("count", "readings")
        .withColumn("planning_index", try_divide("speed_p85", "speed_p05"))
    )


def _mean_speed() -> Column:
    return avg(finite(col("speed_kmh"))).alias("avg_speed")
