"""Detect likely incidents: connected roads and periods where speed was far below the baseline.

Rush hours are not flagged, because each road is compared with its own baseline speed for the time of week.
Detector faults are also excluded: error codes and stuck values are filtered out, and a slowdown is ignored if
another source contradicts it or if it consists of a single source repeating a single value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lag,
    sequence,
    struct,
    when,
)

from roadflow.functions.times import HOUR, MINUTE, duration, period_number, period_start
from roadflow.functions.traffic import MAX_PLAUSIBLE_KMH, normalized
from roadflow.models.baseline import Baseline
from roadflow.operators.events import filter_valid_event_time
from roadflow.operators.frames import union_all
from roadflow.operators.jams import connect_road_periods
from roadflow.operators.network import RoadNetwork
from roadflow.operators.rules import all_not_null
from roadflow.operators.sequences import find_constant_runs
from roadflow.scratch import ScratchDir

PERIOD = 30 * MINUTE
# Roads report in bursts, so an incident can span a gap of up to two periods without readings.
LAGS = (PERIOD, 2 * PERIOD, 3 * PERIOD)
MIN_STUCK_READINGS = 4
# A source whose mean is above this fraction of the baseline speed contradicts a slowdown.
CONTRADICTING_SHARE = 0.75


def detect_incidents(
    events: DataFrame,
    hourly: DataFrame,
    roads: DataFrame,
    slow_speed_ratio: float = 0.5,
    min_readings: int = 4,
) -> DataFrame:
    """Return one row per incident and affected road, with incident-level and road-level statistics.

    A road is slow in a period if its mean speed is below ``slow_speed_ratio`` times its baseline. Adjacent slow
    periods on the same or neighboring roads form an incident if they total at least ``min_readings`` readings.
    An unregistered road has no name or known neighbors, so its incidents never include other roads.
    """
    scratch = ScratchDir(events.sparkSession)
    periods = scratch.keep(_aggregate_road_periods(_clean_readings(events, scratch)))
    # Include the events in the history so that roads without statistics also get a baseline. Each period
    # is then compared with a leave-one-out baseline.
    history = hourly.select(
        "road_id", col("hour_ts").alias("period"), "avg_speed"
    ).unionByName(periods.select("road_id", "period", "avg_speed"))
    speed = col("avg_speed")
    baseline_speed = col("usual")
    slow_periods = scratch.keep(
        Baseline.fit(history, "period", speed, scratch.path("baseline"))
        .with_usual(periods, "period", own=speed)
        .filter(
            (speed < slow_speed_ratio * baseline_speed)
            & (col("fastest_source") < CONTRADICTING_SHARE * baseline_speed)
        )
    )
    connected_periods = connect_road_periods(
        slow_periods, "period", RoadNetwork(roads, scratch), scratch, LAGS
    )
    unregistered_periods = _with_slow_episode(
        slow_periods.join(roads, "road_id", "left_anti")
    )
    incident_periods = union_all([connected_periods, unregistered_periods]).withColumn(
        "component", struct("component", "spell")
    )
    return _summarize_incidents(scratch.keep(incident_periods), roads, min_readings)


def _with_slow_episode(slow_periods: DataFrame) -> DataFrame:
    """Sessionize each road's slow periods, adding ``spell``: a struct of the road ID and the episode's first period."""
    road_window = Window.partitionBy("road_id").orderBy("period")
    period = col("period")
    continues_episode = period <= lag(period).over(road_window) + duration(max(LAGS))
    episode_starts = slow_periods.withColumn(
        "spell", when(continues_episode, None).otherwise(period)
    )
    return episode_starts.withColumn(
        "spell", struct("road_id", F.max("spell").over(road_window).alias("start"))
    )


def _clean_readings(events: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Deduplicate readings, dropping error codes and runs where a source was stuck at one nonzero speed."""
    series_keys = ["road_id", "source"]
    is_plausible = all_not_null(series_keys) & col("speed_kmh").between(
        0, MAX_PLAUSIBLE_KMH
    )
    readings = scratch.keep(
        filter_valid_event_time(events.filter(is_plausible))
        .select(
            "road_id",
            normalized(col("source")).alias("source"),
            "event_ts",
            "speed_kmh",
        )
        .distinct()
    )
    runs = find_constant_runs(
        readings,
        series_keys,
        ["event_ts", "speed_kmh"],
        "speed_kmh",
        MIN_STUCK_READINGS,
    )
    # Add the hour as a join key so that each reading is compared only with the few runs overlapping its hour.
    hours = sequence(
        *(period_number(col(f"{bound}.event_ts"), HOUR) for bound in ("first", "last"))
    )
    stuck_runs = runs.filter(col("first.speed_kmh") > 0).select(
        struct("*").alias("run"), explode(hours)
    )
    join_conditions = [
        *(col(name) == col("run")[name] for name in series_keys),
        period_number(col("event_ts"), HOUR) == col("hour"),
        col("speed_kmh") == col("run.first.speed_kmh"),
        col("event_ts").between(col("run.first.event_ts"), col("run.last.event_ts")),
    ]
    return readings.join(stuck_runs.toDF("run", "hour"), join_conditions, "left_anti")


def _aggregate_road_periods(readings: DataFrame) -> DataFrame:
    by_source = readings.groupBy(
        "road_id", period_start(col("event_ts"), PERIOD).alias("period"), "source"
    ).agg(
        count("*").alias("readings"),
        avg("speed_kmh").alias("avg_speed"),
        F.min("speed_kmh").alias("min_speed"),
        F.max("speed_kmh").alias("max_speed"),
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
    )
    return by_source.groupBy("road_id", "period").agg(
        count("*").alias("sources"),
        F.sum("readings").alias("readings"),
        _reading_weighted_mean("avg_speed").alias("avg_speed"),
        F.max("avg_speed").alias("fastest_source"),
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
    )


def _summarize_incidents(
    incident_periods: DataFrame, roads: DataFrame, min_readings: int
) -> DataFrame:
    onset = F.min(struct("start_ts", "road_id"))
    is_corroborated = (F.max("sources") > 1) | (F.min("min_speed") < F.max("max_speed"))
    incidents = incident_periods.groupBy("component").agg(
        concat_ws(" @ ", onset["road_id"], onset["start_ts"].cast("string")).alias(
            "incident_id"
        ),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        count_distinct("road_id").alias("affected_roads"),
        (is_corroborated & (F.sum("readings") >= min_readings)).alias("is_likely"),
    )
    road_stats = incident_periods.groupBy("component", "road_id").agg(
        F.min("start_ts").alias("road_start_ts"),
        F.max("end_ts").alias("road_end_ts"),
        F.sum("readings").alias("readings"),
        _reading_weighted_mean("avg_speed").alias("avg_speed"),
        _reading_weighted_mean("usual").alias("usual_speed"),
    )
    named_road_stats = roads.select("road_id", "name").join(
        road_stats, "road_id", "right"
    )
    return (
        incidents.filter("is_likely")
        .join(named_road_stats, "component")
        .drop("component", "is_likely")
    )


def _reading_weighted_mean(column: str) -> Column:
    """Return an aggregate expression for the mean of a column, weighted by each row's reading count."""
    return F.sum(col(column) * col("readings")) / F.sum("readings")
