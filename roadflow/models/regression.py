"""Per-group linear regression using only aggregates, so no group has to be collected into a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from roadflow.functions.numeric import correlation, is_non_negative, has_multiple_values
from roadflow.functions.times import HOUR, period_number
from roadflow.operators.events import filter_valid_event_time
from roadflow.operators.rules import all_not_null
from roadflow.schemas import SOURCES


def least_squares(x: str, y: str) -> list[Column]:
    """Return ``intercept``, ``slope``, ``rmse`` and ``r2`` aggregates for ``y`` on ``x``; null if ``x`` is constant."""
    covariance = when(has_multiple_values(y), covar_pop(x, y)).otherwise(0.0)
    slope = when(has_multiple_values(x), try_divide(covariance, var_pop(x)))
    residual_variance = var_pop(y) - slope * covariance
    return [
        (avg(y) - slope * avg(x)).alias("intercept"),
        slope.alias("slope"),
        sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
        (correlation(x, y) ** 2).alias("r2"),
    ]


def fit_speed_flow(hourly: DataFrame, min_hours: int = 24) -> DataFrame:
    """Estimate each road's free-flow speed and the change in speed for each additional vehicle per hour."""
    return (
        hourly.groupBy("road_id")
        .agg(count("*").alias("hours"), *least_squares("vehicle_count", "avg_speed"))
        .filter((col("hours") >= min_hours) & col("slope").isNotNull())
        .select("road_id", "hours", col("intercept").alias("free_speed"), "slope", "r2")
    )


def fit_source_calibration(events: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit a per-region linear calibration of each other source's hourly mean speed against the fixed detector's."""
    speed = col("speed_kmh")
    source = col("source")
    is_valid = (
        all_not_null(["road_id", "region"])
        & source.isin(*SOURCES)
        & is_non_negative(speed)
    )
    return (
        filter_valid_event_time(events.filter(is_valid))
        .groupBy("region", "road_id", period_number(col("event_ts"), HOUR))
        .agg(*(avg(when(source == name, speed)).alias(name) for name in SOURCES))
        .unpivot(
            ["region", "sensor"],
            [name for name in SOURCES if name != "sensor"],
            "source",
            "speed",
        )
        .filter(all_not_null(["sensor", "speed"]))
        .groupBy("region", "source")
        .agg(count("*").alias("pairs"), *least_squares("speed", "sensor"))
        .filter(col("pairs") >= min_pairs)
        .drop("r2")
    )
