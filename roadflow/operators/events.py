"""Timestamp parsing, partitioning and deduplication for canonical events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from roadflow.functions.numeric import has_multiple_values
from roadflow.functions.times import (
    DayRange,
    format_date,
    hour_start,
    format_hour,
    parse_instant,
)
from roadflow.functions.traffic import normalized
from roadflow.operators.frames import with_column_evaluated_once
from roadflow.schemas import EVENT_COLUMNS

# Tiebreaker columns, in priority order, for deliveries of the same event with the same arrival time.
_DELIVERY_TIEBREAKERS = (
    "ts",
    "speed_kmh",
    "vehicle_count",
    "road_id",
    "source",
    "city",
    "region",
    "latitude",
    "longitude",
    "ingest_ts",
)


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts`` by parsing ``ts`` as a UTC timestamp; null if parsing fails."""
    return with_column_evaluated_once(events, "event_ts", parse_instant(col("ts")))


def with_arrival_time(events: DataFrame) -> DataFrame:
    """Add ``arrival_ts`` by parsing ``ingest_ts`` as a UTC timestamp; null if parsing fails."""
    return with_column_evaluated_once(
        events, "arrival_ts", parse_instant(col("ingest_ts"))
    )


def filter_valid_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts`` and drop events whose timestamp cannot be parsed."""
    return with_event_time(events).filter(col("event_ts").isNotNull())


def with_partition_columns(events: DataFrame) -> DataFrame:
    """Derive the partition columns from the UTC event time (not the arrival time) and the normalized region."""
    event_ts = parse_instant(col("ts"))
    return events.withColumns(
        {
            "dt": format_date(event_ts),
            "hour": format_hour(event_ts),
            "region": normalized(col("region")),
        }
    )


def filter_date_partitions(events: DataFrame, days: DayRange | None) -> DataFrame:
    """Filter events to the date partitions in ``days``, if given. Spark prunes all other partitions."""
    return events.filter(days.names(col("dt"))) if days else events


def feed_version() -> Column:
    """Return the sort key for versions of a feed event: arrival time, then message ID."""
    return struct(parse_instant(col("ingest_ts")).alias("arrival_ts"), "message_id")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest delivery and the ``deliveries`` count for each non-empty ``event_id``.

    Uses a max aggregate instead of a ranking window so each task deduplicates its rows before the shuffle.
    """
    delivery = struct(
        parse_instant(col("ingest_ts")).alias("arrival_ts"), *_DELIVERY_TIEBREAKERS
    )
    return (
        events.filter(col("event_id") != "")
        .groupBy("event_id")
        .agg(F.max(delivery).alias("latest"), count("*").alias("deliveries"))
        .select("event_id", "latest.*", "deliveries")
        .select(*EVENT_COLUMNS, "deliveries")
    )


def count_field_corrections(events: DataFrame) -> DataFrame:
    """For each field, count the ``resent`` events and those in which the field ``changed`` between deliveries.

    Null is treated as a distinct value. Comparing each field's min and max avoids a self-join of the deliveries.
    """
    fields = [name for name in EVENT_COLUMNS if name != "event_id"]
    delivery_count = count("*")

    def has_changed(name: str) -> Column:
        return (
            has_multiple_values(name) | count(name).between(1, delivery_count - 1)
        ).alias(name)

    return (
        events.filter(col("event_id") != "")
        .groupBy("event_id")
        .agg(delivery_count.alias("deliveries"), *map(has_changed, fields))
        .filter(col("deliveries") > 1)
        .unpivot([], fields, "field", "differs")
        .groupBy("field")
        .agg(count("*").alias("resent"), count_if("differs").alias("changed"))
    )


def count_mispartitioned_events(events: DataFrame) -> DataFrame:
    """Count events whose date or hour partition does not match their event time."""
    event_hour = col("hour_ts")
    partition_matches = col("dt").eqNullSafe(col("true_dt")) & col("hour").eqNullSafe(
        col("true_hour")
    )
    return (
        with_event_time(events)
        .groupBy("dt", "hour", hour_start(col("event_ts")).alias("hour_ts"))
        .agg(count("*").alias("events"))
        .withColumns(
            {"true_dt": format_date(event_hour), "true_hour": format_hour(event_hour)}
        )
        .filter(~partition_matches)
        .select("dt", "hour", "true_dt", "true_hour", "events")
    )
