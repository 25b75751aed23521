"""Hourly and sliding-window aggregations of the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from roadflow.functions.numeric import is_non_negative
from roadflow.functions.times import (
    HOUR,
    MINUTE,
    duration,
    hour_start,
    period_start,
    whole_seconds,
)
from roadflow.functions.traffic import is_congested
from roadflow.operators import rollup
from roadflow.operators.events import (
    filter_valid_event_time,
    with_arrival_time,
    with_event_time,
)
from roadflow.operators.frames import union_all
from roadflow.operators.rules import all_not_null, split_by_rules
from roadflow.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from roadflow.scratch import ScratchDir
from roadflow.sources.folder_table import (
    FolderTable,
    TimePartitionSpec,
    by_day,
    by_hour,
)
from roadflow.streaming.runner import is_applied, merge_into, write_batch

DISTRICT_WINDOW = schema_of(
    city=STRING,
    region=STRING,
    window_start=TIMESTAMP,
    events=LONG,
    avg_speed=DOUBLE,
    slow_events=LONG,
)


def hourly_stats_table(
    spark: SparkSession, root: str, partition_spec: TimePartitionSpec = by_hour
) -> FolderTable:
    return FolderTable(spark, root, rollup.HOURLY_WITH_SUMS, partition_spec("hour_ts"))


def upsert_hourly_stats(
    readings_df: DataFrame, target: FolderTable
) -> DataStreamWriter:
    """Incrementally update an ``hourly_stats_table`` to match the batch rollup of all readings so far."""
    return merge_into(
        filter_valid_event_time(readings_df), target, rollup.hourly_sums, rollup.add_up
    )


def windows_table(
    spark: SparkSession, root: str, partition_spec: TimePartitionSpec = by_day
) -> FolderTable:
    return FolderTable(
        spark,
        root,
        schema_of(DISTRICT_WINDOW, speed_sum=DOUBLE),
        partition_spec("window_start"),
    )


def upsert_sliding_speeds(
    events_df: DataFrame,
    target: FolderTable,
    window_seconds: int = 15 * MINUTE,
    slide_seconds: int = 5 * MINUTE,
) -> DataStreamWriter:
    """Upsert sliding-window speed statistics for each district into a ``windows_table``.

    Events are pre-aggregated per slide interval, so only the partial sums are exploded into overlapping windows.
    """
    if window_seconds % slide_seconds:
        raise ValueError("A window's length must be a whole number of slides")
    speed = col("speed_kmh")
    sum_columns = ("events", "slow_events", "speed_sum")

    def aggregate_windows(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("city", "region", "window_start").agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
        return totals_df.withColumn("avg_speed", col("speed_sum") / col("events"))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        slides_df = batch_df.groupBy(
            "city",
            "region",
            period_start(col("event_ts"), slide_seconds).alias("slide"),
        ).agg(
            count("*").alias("events"),
            count_if(is_congested(speed)).alias("slow_events"),
            F.sum(speed).alias("speed_sum"),
        )
        starts = array(
            *(
                col("slide") - duration(offset)
                for offset in range(0, window_seconds, slide_seconds)
            )
        )
        return aggregate_windows(slides_df.withColumn("window_start", explode(starts)))

    return merge_into(
        filter_valid_event_time(events_df.filter(is_non_negative(speed))),
        target,
        aggregate_batch,
        aggregate_windows,
    )


class FinalizedHourPublisher:
    """Publishes each road-hour exactly once, for consumers that cannot handle updates.

    An hour is finalized when the stream's clock (the latest arrival time seen) is ``allowed_lateness`` seconds past
    its end. Spark's watermark is unsuitable because it tracks event time: one detector with a clock set in the
    future would finalize every hour early. Events must be delivered in arrival-time order.

    ``root`` contains ``hours`` (the output), ``set_aside`` (rejected events with their rejection reasons) and
    ``open`` (partial aggregates for hours that are not yet finalized).
    """

    def __init__(self, spark: SparkSession, root: str, allowed_lateness: int = HOUR):
        self._spark = spark
        self._root = root
        self._open_for = HOUR + allowed_lateness
        self._open = FolderTable(
            spark, f"{root}/open", rollup.HOURLY_WITH_SUMS, {"state": lit("open")}
        )

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        return with_arrival_time(with_event_time(events_df)).writeStream.foreachBatch(
            self._apply
        )

    def close(self) -> None:
        """Publish the hours that are still open. Call this only after the stream has stopped permanently."""
        progress = self._open.progress()
        self._open.record({**progress, "closed": 1})
        self._publish(self._open.read(), progress.get("batch", -1) + 1)

    def published(self) -> DataFrame:
        schema = rollup.HOURLY_WITH_EVENTS
        return (
            self._spark.read.schema(schema)
            .parquet(f"{self._root}/hours")
            .select(*schema.names)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        progress = self._open.progress()
        if "closed" in progress:
            raise RuntimeError(
                f"All hours in {self._root} have been closed; it takes no more events."
            )
        if is_applied(self._open, batch_id):
            return
        clock = progress.get("clock", 0)
        cutoff_time = whole_seconds(hour_start(col("event_ts"))) + self._open_for
        is_on_time = whole_seconds(col("arrival_ts")) < cutoff_time
        valid_df, rejected_df = split_by_rules(
            batch_df,
            {
                "readable_times": all_not_null(["event_ts", "arrival_ts"]),
                "on_time": is_on_time,
                "in_order": when(is_on_time, cutoff_time > clock),
            },
        )
        write_batch(rejected_df, f"{self._root}/set_aside", batch_id)

        latest_arrival = F.max("arrival_ts").alias("arrival_ts")
        partial_sums_df = union_all(
            [self._open.read(), rollup.hourly_sums(valid_df, latest_arrival)]
        )
        with ScratchDir(self._spark) as scratch:
            hourly_df = scratch.keep(rollup.add_up(partial_sums_df, latest_arrival))
            # Only on-time events advance the clock, so a far-future arrival time cannot finalize hours early.
            clock = max(
                clock, hourly_df.agg(whole_seconds(F.max("arrival_ts"))).first()[0] or 0
            )
            is_finalized = whole_seconds(col("hour_ts")) + self._open_for <= clock
            self._publish(hourly_df.filter(is_finalized), batch_id)
            self._open.replace(
                hourly_df.filter(~is_finalized),
                self._open.read(),
                {"batch": batch_id, "clock": clock},
            )

    def _publish(self, hourly_df: DataFrame, batch_id: int) -> None:
        write_batch(
            hourly_df.select(*rollup.HOURLY_WITH_EVENTS.names),
            f"{self._root}/hours",
            batch_id,
        )
