"""Time-series analysis of each road's hourly statistics."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    median,
    sequence,
    struct,
    try_divide,
    when,
)

from roadflow.functions.times import (
    DAY,
    HOUR,
    WEEK,
    duration,
    microseconds,
    period_number,
    seconds_between,
)
from roadflow.functions.traffic import (
    CONGESTED_BELOW_KMH,
    TIME_SLOT,
    congestion_index,
    is_congested,
    time_slot,
)
from roadflow.operators.sequences import collapse_runs, with_lookback_columns
from roadflow.schemas import HOURLY_KEY

SLICE_SECONDS = 14 * DAY

# Scales the median absolute deviation to the standard deviation for normally distributed values.
MAD_TO_STDDEV = 1.4826
MIN_SPREAD_KMH = 1.0


def find_congestion_episodes(
    hourly: DataFrame, threshold: float = CONGESTED_BELOW_KMH
) -> DataFrame:
    """Find runs of consecutive congested hours per road. An hour without statistics ends a run."""
    congested = hourly.filter(
        is_congested(col("avg_speed"), threshold)
    ).withColumnsRenamed(
        {"avg_speed": "min_speed", "congestion_index": "max_congestion"}
    )
    episodes = collapse_runs(
        congested,
        keys=["road_id"],
        slice_number=period_number(col("hour_ts"), SLICE_SECONDS),
        element=struct("hour_ts"),
        continues=lambda previous, current: current["hour_ts"] - previous["hour_ts"]
        == duration(HOUR),
        measures=[
            F.min("min_speed").alias("min_speed"),
            F.sum("vehicle_count").alias("vehicle_count"),
            F.max("max_congestion").alias("max_congestion"),
        ],
    )
    return episodes.select(
        "road_id",
        col("first.hour_ts").alias("start_hour"),
        col("last.hour_ts").alias("end_hour"),
        col("length").alias("hours"),
        "min_speed",
        "vehicle_count",
        "max_congestion",
    )


def rolling_congestion(hourly: DataFrame) -> DataFrame:
    """Compute speed, volume and congestion index over a trailing 24-hour window for each road and hour."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        window_24h = window.orderBy("clock").rangeBetween(
            1 - DAY * 1_000_000, Window.currentRow
        )
        return {
            "hours_seen": count("*").over(window_24h),
            "speed_24h": avg("avg_speed").over(window_24h),
            "vehicles_24h": F.sum("vehicle_count").over(window_24h),
        }

    with_micros = hourly.withColumn("clock", microseconds(col("hour_ts")))
    congestion = congestion_index(col("vehicles_24h"), col("speed_24h"))
    return with_lookback_columns(
        with_micros, ["road_id"], "hour_ts", DAY, SLICE_SECONDS, build_rolling_columns
    ).select(
        *HOURLY_KEY,
        "hours_seen",
        "speed_24h",
        "vehicles_24h",
        congestion.alias("congestion_24h"),
    )


def week_over_week(hourly: DataFrame) -> DataFrame:
    """Compare each road's daily metrics with the previous week's, using only hours present in both weeks."""
    previous_week = hourly.select(
        "road_id",
        (col("hour_ts") + duration(WEEK)).alias("hour_ts"),
        col("avg_speed").alias("previous_speed"),
        col("vehicle_count").alias("previous_vehicles"),
    )
    return (
        hourly.join(previous_week, list(HOURLY_KEY))
        .groupBy("road_id", col("hour_ts").cast("date").alias("day"))
        .agg(
            count("*").alias("paired_hours"),
            avg("avg_speed").alias("avg_speed"),
            avg("previous_speed").alias("previous_speed"),
            F.sum("vehicle_count").alias("vehicle_count"),
            F.sum("previous_vehicles").alias("previous_vehicles"),
        )
        .withColumn("volume_ratio", try_divide("vehicle_count", "previous_vehicles"))
    )


def fill_gaps(hourly: DataFrame, max_hours_apart: int = 6) -> DataFrame:
    """Add linearly interpolated hours, flagged as ``filled``, between rows at most ``max_hours_apart`` hours apart."""
    lookback_seconds = max_hours_apart * HOUR

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        row_struct = struct("hour_ts", "avg_speed", "vehicle_count")
        return {"earlier": lag(row_struct).over(window.orderBy("hour_ts"))}

    # Step 0 is the original row; step n is the n-th hour after the previous row.
    hours_apart = col("hours_apart")
    step = col("step")
    hours_to_fill = when(
        hours_apart <= max_hours_apart, ceil(hours_apart) - 1
    ).otherwise(0)
    is_filled = step > 0

    def interpolate(name: str) -> Column:
        start = col("earlier")[name]
        end = col(name).cast("double")
        return (
            when(is_filled, start + (end - start) * (step / hours_apart))
            .otherwise(end)
            .alias(name)
        )

    hour = when(is_filled, col("earlier.hour_ts") + duration(HOUR) * step).otherwise(
        col("hour_ts")
    )
    return (
        with_lookback_columns(
            hourly,
            ["road_id"],
            "hour_ts",
            lookback_seconds,
            SLICE_SECONDS,
            build_lag_columns,
        )
        .withColumn(
            "hours_apart",
            seconds_between(col("earlier.hour_ts"), col("hour_ts")) / HOUR,
        )
        .withColumn("step", explode(sequence(lit(0), hours_to_fill)))
        .select(
            "road_id",
            hour.alias("hour_ts"),
            interpolate("avg_speed"),
            interpolate("vehicle_count"),
            is_filled.alias("filled"),
        )
    )


def detect_speed_anomalies(
    hourly: DataFrame, min_hours: int = 8, z_threshold: float = 3.5
) -> DataFrame:
    """Detect hourly speed outliers using a robust z-score against the road's median for that time slot.

    Medians keep outliers from shifting the baseline. A road has one row per day in a time slot, so window
    partitions stay small regardless of traffic volume.
    """
    slot_window = Window.partitionBy("road_id", *TIME_SLOT)
    deviation = col("avg_speed") - col("usual_speed")
    scale = MAD_TO_STDDEV * greatest("spread", lit(MIN_SPREAD_KMH))
    return (
        hourly.withColumns(time_slot(col("hour_ts")))
        .withColumn("hours", count("*").over(slot_window))
        .filter(col("hours") >= min_hours)
        .withColumn("usual_speed", median("avg_speed").over(slot_window))
        .withColumn("spread", median(F.abs(deviation)).over(slot_window))
        .withColumn("score", deviation / scale)
        .filter(F.abs("score") > z_threshold)
        .select(*HOURLY_KEY, "avg_speed", "usual_speed", "spread", "score")
    )
