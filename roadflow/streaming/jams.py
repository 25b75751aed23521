"""Traffic jam detection on the event stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, sequence, when
from pyspark.sql.streaming import DataStreamWriter

from roadflow.functions.times import DAY, HOUR, MINUTE, duration, period_number
from roadflow.functions.traffic import is_congested
from roadflow.operators.events import filter_valid_event_time
from roadflow.operators.sequences import merge_intervals
from roadflow.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from roadflow.scratch import ScratchDir
from roadflow.sources.folder_table import (
    DEFAULT_BUCKETS,
    FolderTable,
    TimePartitionSpec,
    resolve_bucket_count,
    by_day,
    partition_by_hash,
)
from roadflow.streaming.runner import is_applied

SLOW_SESSION = schema_of(
    road_id=STRING,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    readings=LONG,
    speed_sum=DOUBLE,
)
SLOW_READING = schema_of(road_id=STRING, event_ts=TIMESTAMP, is_gps=BOOLEAN)
CONFIRMED_READING = schema_of(road_id=STRING, gps_ts=TIMESTAMP)

_LONG_SESSION_SECONDS = 12 * HOUR
_LONG_SESSIONS_FOLDER = "long"


def sessions_table(
    spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS
) -> FolderTable:
    """Return the target table for ``track_jams``, partitioned by session start day and road hash bucket.

    Very long sessions are rare and go to a dedicated partition. A new reading can therefore only affect sessions
    in that partition or in those of adjacent days.
    """
    is_long = col("end_ts") - col("start_ts") > duration(_LONG_SESSION_SECONDS)
    start_day = when(is_long, _LONG_SESSIONS_FOLDER).otherwise(
        col("start_ts").cast("date").cast("string")
    )
    road_partition_spec = partition_by_hash(
        "road_id", resolve_bucket_count(spark, root, buckets)
    )
    return FolderTable(
        spark, root, SLOW_SESSION, {"start_day": start_day, **road_partition_spec}
    )


def track_jams(
    readings_df: DataFrame, target: FolderTable, gap: int = 15 * MINUTE
) -> DataStreamWriter:
    """Sessionize each road's slow readings, allowing at most ``gap`` seconds between consecutive readings.

    A late reading may extend an existing session or merge two; the table then keeps only the merged session.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("readings", "speed_sum")]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(target, batch_id):
            return
        with ScratchDir(target.spark) as scratch:
            # Pre-aggregate: readings in the same ``gap``-second period always belong to the same session.
            new_sessions_df = scratch.keep(
                batch_df.groupBy("road_id", period_number(col("event_ts"), gap))
                .agg(
                    F.min("event_ts").alias("start_ts"),
                    F.max("event_ts").alias("end_ts"),
                    count("*").alias("readings"),
                    F.sum("speed_kmh").alias("speed_sum"),
                )
                .select(*SLOW_SESSION.names)
            )
            starts = _explode_time_range(
                col("start_ts"),
                before=_LONG_SESSION_SECONDS + gap,
                after=2 * gap,
                step=DAY,
            )
            ends = explode(
                array("start_ts", col("start_ts") + duration(_LONG_SESSION_SECONDS + 1))
            )
            existing_df = target.read_beside(
                new_sessions_df.select("road_id", starts.alias("start_ts")).withColumn(
                    "end_ts", ends
                )
            )
            road_ids_df = new_sessions_df.select("road_id").distinct()
            affected_df, unaffected_df = (
                existing_df.join(road_ids_df, "road_id", how)
                for how in ("left_semi", "left_anti")
            )
            merged_df = merge_intervals(
                affected_df.unionByName(new_sessions_df), ["road_id"], gap, sum_exprs
            )
            target.replace(
                merged_df.unionByName(unaffected_df),
                clear=existing_df,
                progress={"batch": batch_id},
            )

    return filter_valid_event_time(
        readings_df.filter(is_congested(col("speed_kmh")))
    ).writeStream.foreachBatch(process_batch)


def current_jams(sessions: FolderTable, min_readings: int = 3) -> DataFrame:
    """Return the stored sessions that qualify as jams by having at least ``min_readings`` readings."""
    avg_speed = (col("speed_sum") / col("readings")).alias("avg_speed")
    jams_df = sessions.read().filter(col("readings") >= min_readings)
    return jams_df.select("road_id", "start_ts", "end_ts", "readings", avg_speed)


def slow_readings_table(
    spark: SparkSession, root: str, partition_spec: TimePartitionSpec = by_day
) -> FolderTable:
    return FolderTable(spark, root, SLOW_READING, partition_spec("event_ts"))


def confirmed_table(
    spark: SparkSession, root: str, partition_spec: TimePartitionSpec = by_day
) -> FolderTable:
    return FolderTable(spark, root, CONFIRMED_READING, partition_spec("gps_ts"))


def confirm_jams(
    gps_df: DataFrame,
    sensors_df: DataFrame,
    state_table: FolderTable,
    target: FolderTable,
    tolerance: int = 5 * MINUTE,
) -> DataStreamWriter:
    """Append slow GPS readings to ``target`` once a slow detector reading on the same road confirms them.

    The two readings must be at most ``tolerance`` seconds apart. ``state_table`` stores the ``SLOW_READING`` rows
    of both streams, so either side may arrive late.
    """

    def select_slow_readings(events_df: DataFrame, is_gps: bool) -> DataFrame:
        speed = col("speed_kmh")
        readings_df = filter_valid_event_time(
            events_df.filter(
                col("road_id").isNotNull() & (speed >= 0) & is_congested(speed)
            )
        )
        return readings_df.select("road_id", "event_ts", lit(is_gps).alias("is_gps"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchDir(state_table.spark) as scratch:
            incoming_df = scratch.keep(batch_df.distinct())
            lookup_ts = _explode_time_range(
                col("event_ts"), before=tolerance, after=tolerance, step=HOUR
            )
            existing_df = state_table.read_beside(
                incoming_df.select(lookup_ts.alias("event_ts"))
            )
            road_ids_df = incoming_df.select("road_id").distinct()
            candidates_df = existing_df.join(
                road_ids_df, "road_id", "left_semi"
            ).unionByName(incoming_df)
            target.append_new(
                find_confirmed_readings(candidates_df, tolerance),
                CONFIRMED_READING.names,
            )
            state_table.append(
                incoming_df.join(existing_df, SLOW_READING.names, "left_anti")
            )

    return (
        select_slow_readings(gps_df, True)
        .unionByName(select_slow_readings(sensors_df, False))
        .writeStream.foreachBatch(process_batch)
    )


def find_confirmed_readings(slow_readings_df: DataFrame, tolerance: int) -> DataFrame:
    """Return the distinct GPS readings within ``tolerance`` seconds of a detector reading on the same road.

    The detector readings in one period cover a contiguous time interval. Each GPS reading is joined to the
    intervals of three periods rather than to individual readings, which bounds the join fan-out on busy roads.
    """
    period = period_number(col("event_ts"), tolerance).alias("period")
    intervals_df = (
        slow_readings_df.filter(~col("is_gps"))
        .groupBy("road_id", period)
        .agg(
            (F.min("event_ts") - duration(tolerance)).alias("covered_from"),
            (F.max("event_ts") + duration(tolerance)).alias("covered_until"),
        )
        .withColumn("period", explode(sequence(col("period") - 1, col("period") + 1)))
    )
    return (
        slow_readings_df.filter("is_gps")
        .select("road_id", period, col("event_ts").alias("gps_ts"))
        .join(intervals_df, ["road_id", "period"])
        .filter(col("gps_ts").between(col("covered_from"), col("covered_until")))
        .select(*CONFIRMED_READING.names)
        .distinct()
    )


def _explode_time_range(
    timestamp: Column, before: int, after: int, step: int
) -> Column:
    """Explode ``[timestamp - before, timestamp + after]`` into timestamps at most ``step`` apart (all in seconds)."""
    return explode(
        array(
            *(
                timestamp + duration(offset)
                for offset in [*range(-before, after, step), after]
            )
        )
    )
