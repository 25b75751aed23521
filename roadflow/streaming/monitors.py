"""Live operational monitoring: feed outages, the current traffic map and slowdown alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from roadflow.functions.numeric import round_for_threshold
from roadflow.functions.times import MINUTE, period_start
from roadflow.functions.traffic import TIME_SLOT, is_congested, time_slot
from roadflow.operators.busy_keys import SkewedKeys
from roadflow.operators.events import filter_valid_event_time
from roadflow.operators.feeds import is_malformed
from roadflow.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    ROAD,
    STRING,
    TIMESTAMP,
    schema_of,
)
from roadflow.scratch import ScratchDir
from roadflow.sources.folder_table import (
    DEFAULT_BUCKETS,
    FolderTable,
    resolve_bucket_count,
    by_day,
    partition_by_hash,
)
from roadflow.streaming.runner import merge_into

FEED_HEALTH = schema_of(
    feed=STRING, window_start=TIMESTAMP, messages=LONG, junk=LONG, failing=BOOLEAN
)
LIVE_ROAD = schema_of(
    ROAD, event_ts=TIMESTAMP, speed_kmh=DOUBLE, vehicle_count=INT, congested=BOOLEAN
)
ALERT = schema_of(
    id=LONG,
    road_id=STRING,
    name=STRING,
    event_ts=TIMESTAMP,
    speed_kmh=DOUBLE,
    usual_speed=DOUBLE,
)


def health_table(spark: SparkSession, root: str) -> FolderTable:
    return FolderTable(spark, root, FEED_HEALTH, by_day("window_start"))


def monitor_feed_health(
    messages_df: DataFrame, target: FolderTable, window_seconds: int = 15 * MINUTE
) -> DataStreamWriter:
    """Maintain a ``health_table``. A feed is failing in a window if more than half of its messages are malformed."""

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("feed", "window_start")
            .agg(F.sum("messages").alias("messages"), F.sum("junk").alias("junk"))
            .withColumn("failing", col("junk") * 2 > col("messages"))
        )

    counts_df = messages_df.select(
        "feed",
        period_start(col("received_at"), window_seconds).alias("window_start"),
        lit(1).alias("messages"),
        is_malformed(col("payload")).cast("int").alias("junk"),
    )
    return merge_into(counts_df, target, aggregate_counts, aggregate_counts)


def live_table(
    spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS
) -> FolderTable:
    """Return the target table for ``update_live_map``. The bucket count is fixed when it is first opened."""
    return FolderTable(
        spark,
        root,
        LIVE_ROAD,
        partition_by_hash("road_id", resolve_bucket_count(spark, root, buckets)),
    )


def update_live_map(
    readings_df: DataFrame, roads_df: DataFrame, target: FolderTable
) -> DataStreamWriter:
    """Upsert each registered road's latest reading into a ``live_table``; older readings never overwrite it.

    The state store holds one reading per road id, so it stays small without a watermark. The road registry is
    joined after the aggregation, when each road is a single row, to avoid skew from busy roads.
    """
    latest_reading = F.max(
        struct("event_ts", "id", "speed_kmh", "vehicle_count")
    ).alias("newest")
    latest_df = (
        filter_valid_event_time(readings_df).groupBy("road_id").agg(latest_reading)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchDir(target.spark) as scratch:
            updates_df = scratch.keep(
                batch_df.select("road_id", "newest.*")
                .join(roads_df, "road_id")
                .withColumn("congested", is_congested(col("speed_kmh")))
                .select(*LIVE_ROAD.names)
            )
            target.upsert(updates_df, ["road_id"])

    return latest_df.writeStream.outputMode("update").foreachBatch(process_batch)


def compute_baseline_speeds(
    hourly_df: DataFrame, roads_df: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Return each road's name, ``usual_speed`` and mean ``vehicles`` per time slot with ``min_hours`` of history."""
    avg_exprs = (
        avg("avg_speed").alias("usual_speed"),
        avg("vehicle_count").alias("vehicles"),
    )
    return (
        hourly_df.withColumns(time_slot(col("hour_ts")))
        .groupBy("road_id", *TIME_SLOT)
        .agg(*avg_exprs, count("*").alias("hours"))
        .filter(col("hours") >= min_hours)
        .join(roads_df, "road_id", "left")
        .select("road_id", *TIME_SLOT, "name", "usual_speed", "vehicles")
    )


def write_slowdown_alerts(
    readings_df: DataFrame,
    baseline_df: DataFrame,
    path: str,
    threshold_ratio: float = 0.5,
) -> DataStreamWriter:
    """Append an ``ALERT`` to ``path`` for every reading below ``threshold_ratio`` times the road's baseline speed.

    ``baseline_df`` is the output of ``compute_baseline_speeds``. It is read for every batch, so pass a materialized
    table. Spark's file sink writes each alert exactly once. A live batch falls in a single time slot, so the join
    is salted to spread the roads with the highest historical vehicle counts across all tasks.
    """
    readings_with_slot_df = filter_valid_event_time(readings_df).withColumns(
        time_slot(col("event_ts"))
    )
    return (
        SkewedKeys.find(baseline_df, "road_id", "vehicles")
        .join(
            readings_with_slot_df, baseline_df, ["road_id", *TIME_SLOT], salt=col("id")
        )
        .filter(col("speed_kmh") < round_for_threshold("usual_speed") * threshold_ratio)
        .select(*ALERT.names)
        .writeStream.format("parquet")
        .option("path", path)
    )
