"""Hourly rollup: aggregate readings to one row per road and hour.

The rollup uses mergeable partial sums, so the batch, incremental and streaming jobs share one definition.
Map-side partial aggregation keeps high-volume roads from skewing the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from roadflow.functions.numeric import finite, total
from roadflow.functions.times import hour_start
from roadflow.functions.traffic import congestion_index
from roadflow.operators.events import filter_valid_event_time
from roadflow.schemas import DOUBLE, HOURLY, HOURLY_KEY, LONG, schema_of

HOURLY_WITH_EVENTS = schema_of(HOURLY, events=LONG)
HOURLY_WITH_SUMS = schema_of(HOURLY_WITH_EVENTS, speeds=LONG, speed_sum=DOUBLE)

_SUM_COLUMNS = ("vehicle_count", "events", "speeds", "speed_sum")


def hourly_rollup(events: DataFrame) -> DataFrame:
    """Compute mean speed, total vehicle count and congestion index per road and UTC hour.

    Events without a parseable timestamp are dropped. Null counts are treated as 0; null speeds are ignored.
    """
    return hourly_sums(filter_valid_event_time(events)).select(*HOURLY.names)


def hourly_sums(timed_events: DataFrame, *extra: Column) -> DataFrame:
    """Roll up events that have an ``event_ts``, including the partial sums and any ``extra`` aggregates."""
    grouped = timed_events.groupBy(
        "road_id", hour_start(col("event_ts")).alias("hour_ts")
    )
    return with_measures(grouped.agg(*reading_sums(), *extra))


def add_up(partial_sums: DataFrame, *extra: Column) -> DataFrame:
    """Merge the ``hourly_sums`` of disjoint sets of events and compute any ``extra`` aggregates."""
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return with_measures(partial_sums.groupBy(*HOURLY_KEY).agg(*sums, *extra))


def reading_sums() -> list[Column]:
    """Return the aggregate expressions required by ``with_measures``, plus the ``events`` count."""
    speed = finite(col("speed_kmh"))
    return [
        total("vehicle_count").alias("vehicle_count"),
        count("*").alias("events"),
        count(speed).alias("speeds"),
        F.sum(speed).alias("speed_sum"),
    ]


def with_measures(sums: DataFrame) -> DataFrame:
    """Add ``avg_speed`` and ``congestion_index``, derived from the ``reading_sums`` columns."""
    avg_speed = try_divide("speed_sum", "speeds")
    congestion = congestion_index(col("vehicle_count"), avg_speed)
    return sums.withColumns({"avg_speed": avg_speed, "congestion_index": congestion})
