"""Source quality checks: ingestion delays, reporting gaps, stuck detectors and cross-source agreement."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, last, struct, try_divide, when

from roadflow.functions.numeric import is_non_negative, total
from roadflow.functions.times import (
    HOUR,
    MINUTE,
    duration,
    period_number,
    seconds_between,
    whole_seconds,
)
from roadflow.operators.events import filter_valid_event_time, with_arrival_time
from roadflow.operators.quantiles import lowest_covering, ranked_values
from roadflow.operators.rules import all_not_null
from roadflow.operators.sequences import with_lookback_columns, find_constant_runs


def delay_profile(events: DataFrame) -> DataFrame:
    """Summarize the delay in seconds from event time to arrival, per source and event date."""
    delays = with_arrival_time(filter_valid_event_time(events)).select(
        "source",
        col("event_ts").cast("date").alias("day"),
        (whole_seconds(col("arrival_ts")) - whole_seconds(col("event_ts"))).alias(
            "delay"
        ),
    )
    delay = col("delay")
    event_count = col("copies")
    return (
        ranked_values(delays, ["source", "day"], "delay")
        .groupBy("source", "day")
        .agg(
            F.sum(event_count).alias("events"),
            total(when(delay < 0, event_count)).alias("early"),
            total(when(delay > HOUR, event_count)).alias("over_hour"),
            lowest_covering("delay", 50).alias("delay_p50"),
            lowest_covering("delay", 99).alias("delay_p99"),
            F.max(delay).alias("delay_max"),
        )
    )


def find_reporting_gaps(events: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive readings, per road and source.

    Such a gap cannot fit inside a time slice of that length, so only each slice's first and last timestamps
    are shuffled. The window then holds one row per slice, regardless of a road's event volume.
    """
    series_keys = ("road_id", "source")
    slices = (
        filter_valid_event_time(events.filter(all_not_null(series_keys)))
        .groupBy(
            *series_keys,
            period_number(col("event_ts"), threshold_seconds).alias("slice")
        )
        .agg(F.min("event_ts").alias("gap_end"), F.max("event_ts").alias("last_ts"))
    )
    gap_start = lag("last_ts").over(Window.partitionBy(*series_keys).orderBy("slice"))
    return (
        slices.select(*series_keys, gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between(col("gap_start"), col("gap_end")))
        .filter(col("gap_seconds") > threshold_seconds)
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find runs of identical speeds per road. Repeated zeros indicate stopped traffic, not a fault."""
    runs = find_constant_runs(
        filter_valid_event_time(readings),
        ["road_id"],
        ["event_ts", "id"],
        "speed_kmh",
        min_readings,
    )
    return runs.filter(col("first.speed_kmh") > 0).select(
        col("first.id").alias("first_id"),
        "road_id",
        col("first.speed_kmh").alias("speed_kmh"),
        col("first.event_ts").alias("start_ts"),
        col("last.event_ts").alias("end_ts"),
        col("length").alias("readings"),
    )


def gps_sensor_agreement(events: DataFrame, max_age: int = 10 * MINUTE) -> DataFrame:
    """Compare each road's public-transport speeds with the latest fixed-detector reading within ``max_age`` seconds.

    This as-of join avoids generating row pairs by forward-filling the detector reading over a shared timeline.
    No task needs more than ``max_age`` seconds of one road's GPS readings.
    """
    speed = col("speed_kmh")
    is_gps = col("source") == "gps"
    is_valid = (
        col("source").isin("gps", "sensor")
        & col("road_id").isNotNull()
        & is_non_negative(speed)
    )
    timeline = (
        filter_valid_event_time(events.filter(is_valid))
        .groupBy("road_id", "event_ts", when(is_gps, speed).alias("gps_speed"))
        .agg(count("*").alias("copies"), avg(speed).alias("speed"))
    )
    is_detector = col("gps_speed").isNull()

    def forward_fill_detector(window: WindowSpec) -> dict[str, Column]:
        reading = when(is_detector, struct("event_ts", "speed"))
        return {
            "detector": last(reading, ignorenulls=True).over(window.orderBy("event_ts"))
        }

    matched_count = when(
        col("event_ts") - col("detector.event_ts") <= duration(max_age), col("copies")
    )

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(value * matched_count), F.sum(matched_count))

    gps_speed = col("gps_speed")
    detector_speed = col("detector.speed")
    return (
        with_lookback_columns(
            timeline,
            ["road_id"],
            "event_ts",
            max_age,
            max_age,
            forward_fill_detector,
            is_detector,
        )
        .filter(~is_detector)
        .groupBy("road_id")
        .agg(
            F.sum("copies").alias("gps_events"),
            total(matched_count).alias("matched"),
            weighted_mean(gps_speed).alias("gps_speed"),
            weighted_mean(detector_speed).alias("sensor_speed"),
            weighted_mean(F.abs(gps_speed - detector_speed)).alias("mean_abs_diff"),
        )
    )
