"""Queries that replay a full table through a streaming job, stopping and restarting it halfway.

Each query returns the final contents of the job's sink.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from roadflow.functions.times import parse_instant, whole_seconds
from roadflow.operators.rollup import HOURLY_WITH_EVENTS
from roadflow.plans.sandbox import keep, create_sandbox
from roadflow.schemas import EVENT_COLUMNS
from roadflow.scratch import ScratchDir
from roadflow.sources.dataset import read_table, read_tables
from roadflow.sources.raw_store import open_raw_store
from roadflow.streaming import ingest, jams, monitors, rollups
from roadflow.streaming.replay import (
    split_into_batches,
    replay,
    replay_feeds,
    replay_together,
)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three feeds as streams and return the contents of the raw store."""
    settings = create_sandbox(spark, data_dir)
    replay_feeds(
        _message_batches(spark, data_dir),
        lambda stream: ingest.ingest_feeds(stream, settings),
    )
    return (
        open_raw_store(spark, settings.raw_path)
        .read()
        .select(*EVENT_COLUMNS, "dt", "hour")
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings from the raw events."""
    sink = ingest.readings_table(spark, _new_scratch_path(spark))
    quarantine_path = _new_scratch_path(spark)
    replay(
        _event_batches(spark, data_dir),
        lambda stream: ingest.deduplicate_readings(stream, sink, quarantine_path),
    )
    return sink.read()


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statistics, upserted whenever a late reading arrives."""
    sink = rollups.hourly_stats_table(spark, _new_scratch_path(spark))
    replay(
        _reading_batches(spark, data_dir),
        lambda stream: rollups.upsert_hourly_stats(stream, sink),
    )
    return sink.read().select(*HOURLY_WITH_EVENTS.names)


def stream_hourly_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized hourly statistics, each published once, an hour after its window ends."""
    publisher = rollups.FinalizedHourPublisher(spark, _new_scratch_path(spark))
    replay(_event_batches(spark, data_dir), publisher.writer)
    publisher.close()
    return publisher.published()


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed per district over 15-minute windows that slide every five minutes."""
    sink = rollups.windows_table(spark, _new_scratch_path(spark))
    batches = [
        df.select("city", "region", "ts", "speed_kmh")
        for df in _event_batches(spark, data_dir)
    ]
    replay(batches, lambda stream: rollups.upsert_sliding_speeds(stream, sink))
    return sink.read().select(*rollups.DISTRICT_WINDOW.names)


def stream_slowdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for readings below half of their road's baseline speed."""
    baseline_df = keep(
        monitors.compute_baseline_speeds(
            *read_tables(spark, data_dir, "traffic_hourly_stats", "roads")
        )
    )
    path = _new_scratch_path(spark)
    replay(
        _reading_batches(spark, data_dir),
        lambda stream: monitors.write_slowdown_alerts(stream, baseline_df, path),
    )
    return spark.read.schema(monitors.ALERT).parquet(path)


def stream_jam_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each road's slow readings into jams, with a maximum gap of 15 minutes."""
    sink = jams.sessions_table(spark, _new_scratch_path(spark))
    replay(
        _reading_batches(spark, data_dir), lambda stream: jams.track_jams(stream, sink)
    )
    return jams.current_jams(sink)


def stream_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each registered road."""
    roads_df = read_table(spark, data_dir, "roads")
    sink = monitors.live_table(spark, _new_scratch_path(spark))
    replay(
        _reading_batches(spark, data_dir),
        lambda stream: monitors.update_live_map(stream, roads_df, sink),
    )
    return sink.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of responses and invalid data per feed and 15-minute window."""
    sink = monitors.health_table(spark, _new_scratch_path(spark))
    replay(
        _message_batches(spark, data_dir),
        lambda stream: monitors.monitor_feed_health(stream, sink),
    )
    return sink.read()


def stream_confirmed_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slow public-transport GPS readings confirmed by a fixed sensor."""
    state_table = jams.slow_readings_table(spark, _new_scratch_path(spark))
    sink = jams.confirmed_table(spark, _new_scratch_path(spark))

    def job(gps_df: DataFrame, sensor_df: DataFrame) -> DataStreamWriter:
        return jams.confirm_jams(gps_df, sensor_df, state_table, sink)

    def by_source(source: str, events_df: DataFrame) -> DataFrame:
        return events_df.filter(col("source") == source).select(
            "road_id", "ts", "speed_kmh"
        )

    replay_together(
        [
            [by_source("gps", df), by_source("sensor", df)]
            for df in _event_batches(spark, data_dir)
        ],
        job,
    )
    return sink.read()


def _message_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_batches(
        read_table(spark, data_dir, "feed_messages"), col("message_id")
    )


def _reading_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_batches(read_table(spark, data_dir, "traffic_events"), col("id"))


def _event_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    ingest_seconds = whole_seconds(parse_instant(col("ingest_ts")))
    return split_into_batches(read_table(spark, data_dir, "raw_events"), ingest_seconds)


def _new_scratch_path(spark: SparkSession) -> str:
    return ScratchDir(spark).path("table")
