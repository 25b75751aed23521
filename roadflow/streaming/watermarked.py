"""Streaming transformations backed by Spark's state store, for feeds with bounded lateness.

They rewrite no files, so they have lower latency than the table-backed jobs. The trade-off is that Spark evicts
state older than the watermark; use ``sensors.delay_profile`` to choose a watermark delay for a feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from roadflow.functions.times import to_timestamp_ltz, to_timestamp_ntz, parse_instant
from roadflow.operators import rollup
from roadflow.operators.events import filter_valid_event_time
from roadflow.operators.rules import all_not_null


def deduplicate_events(events_df: DataFrame, watermark_delay: str) -> DataFrame:
    """Deduplicate events by id, dropping redeliveries that arrive within ``watermark_delay``.

    An append-only stream cannot retract rows, so the first record seen is kept, whereas the raw store keeps the
    latest. Events without an id or a delivery time cannot be deduplicated and pass through unchanged.
    """
    timestamped_df = events_df.withColumn(
        "delivered_at", to_timestamp_ltz(parse_instant(col("ingest_ts")))
    )
    can_deduplicate = all_not_null(["event_id", "delivered_at"]) & (
        col("event_id") != ""
    )
    return (
        timestamped_df.filter(can_deduplicate)
        .withWatermark("delivered_at", watermark_delay)
        .dropDuplicatesWithinWatermark(["event_id"])
        .unionByName(timestamped_df.filter(~can_deduplicate))
        .drop("delivered_at")
    )


def aggregate_hourly(readings_df: DataFrame, watermark_delay: str) -> DataFrame:
    """Compute the hourly rollup with a watermark that trails the latest event time by ``watermark_delay``.

    In append mode, each hour is emitted once, after the watermark passes the end of its window.
    """
    hourly_df = (
        filter_valid_event_time(readings_df)
        .withColumn("read_at", to_timestamp_ltz(col("event_ts")))
        .withWatermark("read_at", watermark_delay)
        .groupBy("road_id", window("read_at", "1 hour"))
        .agg(*rollup.reading_sums())
        .withColumn("hour_ts", to_timestamp_ntz(col("window.start")))
    )
    return rollup.with_measures(hourly_df).select(*rollup.HOURLY_WITH_EVENTS.names)
