"""Streaming job definitions, with their sources and sinks.

Feed streams read from the landing area. The other streams read Parquet files as they arrive in the inbox, under
``raw_events`` or ``traffic_events``. Each job stores its checkpoint and tables in its own subdirectory of
``live_path``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow.scratch import ScratchDir
from roadflow.settings import Settings
from roadflow.sources import landing
from roadflow.sources.database import ROADS, STATISTICS
from roadflow.sources.dataset import TABLES
from roadflow.sources.folder_table import by_hour
from roadflow.streaming import ingest, jams, monitors, rollups, runner, watermarked


def start_stream(
    spark: SparkSession,
    settings: Settings,
    name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start one of the ``STREAMS``, resuming from its checkpoint. See ``runner.start`` for the trigger interval."""
    home = f"{settings.live_path}/{name}"
    return runner.start(
        STREAMS[name](spark, settings, home), f"{home}/checkpoint", trigger_interval
    )


def _build_ingest_writer(
    spark: SparkSession, settings: Settings, _: str
) -> DataStreamWriter:
    return ingest.ingest_feeds(_read_feed_stream(spark, settings), settings)


def _build_feed_health_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    return monitors.monitor_feed_health(
        _read_feed_stream(spark, settings),
        monitors.health_table(spark, f"{home}/health"),
    )


def _build_dedup_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    readings_table = ingest.readings_table(spark, f"{home}/readings", by_hour)
    events_df = _read_inbox_stream(spark, settings, "raw_events")
    return ingest.deduplicate_readings(
        events_df, readings_table, settings.quarantine("events")
    )


def _build_hourly_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    hourly_table = rollups.hourly_stats_table(spark, f"{home}/hours")
    return rollups.upsert_hourly_stats(
        _read_inbox_stream(spark, settings, "traffic_events"), hourly_table
    )


def _build_hourly_final_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    return rollups.FinalizedHourPublisher(spark, home).writer(
        _read_inbox_stream(spark, settings, "raw_events")
    )


def _build_hourly_watermarked_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    hourly_df = watermarked.aggregate_hourly(
        _read_inbox_stream(spark, settings, "traffic_events"), settings.watermark
    )
    return hourly_df.writeStream.format("parquet").option("path", f"{home}/hours")


def _build_dedup_watermarked_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    events_df = watermarked.deduplicate_events(
        _read_inbox_stream(spark, settings, "raw_events"), settings.watermark
    )
    return events_df.writeStream.format("parquet").option("path", f"{home}/events")


def _build_sliding_speed_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    windows_table = rollups.windows_table(spark, f"{home}/windows", by_hour)
    return rollups.upsert_sliding_speeds(
        _read_inbox_stream(spark, settings, "raw_events"), windows_table
    )


def _build_alerts_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    database = settings.database(spark)
    baseline_df = ScratchDir(spark).keep(
        monitors.compute_baseline_speeds(
            database.read(STATISTICS), database.read(ROADS)
        )
    )
    return monitors.write_slowdown_alerts(
        _read_inbox_stream(spark, settings, "traffic_events"),
        baseline_df,
        f"{home}/alerts",
    )


def _build_jams_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    sessions_table = jams.sessions_table(spark, f"{home}/spells", settings.buckets)
    return jams.track_jams(
        _read_inbox_stream(spark, settings, "traffic_events"), sessions_table
    )


def _build_confirmed_jams_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    gps_df, sensor_df = (
        _read_inbox_stream(spark, settings, "raw_events").filter(
            col("source") == source
        )
        for source in ("gps", "sensor")
    )
    slow_readings_table = jams.slow_readings_table(spark, f"{home}/seen", by_hour)
    return jams.confirm_jams(
        gps_df,
        sensor_df,
        slow_readings_table,
        jams.confirmed_table(spark, f"{home}/confirmed", by_hour),
    )


def _build_live_map_writer(
    spark: SparkSession, settings: Settings, home: str
) -> DataStreamWriter:
    # Snapshot the roads table so it can be modified while the stream runs. Changes take effect on restart.
    roads_df = ScratchDir(spark).keep(settings.database(spark).read(ROADS))
    live_table = monitors.live_table(spark, f"{home}/roads", settings.buckets)
    return monitors.update_live_map(
        _read_inbox_stream(spark, settings, "traffic_events"), roads_df, live_table
    )


def _read_feed_stream(spark: SparkSession, settings: Settings) -> DataFrame:
    landing.create_feed_directories(spark, settings.landing_path)
    return landing.stream_feeds(spark, settings.landing_path, settings.landing_format)


def _read_inbox_stream(
    spark: SparkSession, settings: Settings, table_name: str
) -> DataFrame:
    return landing.read_file_stream(
        spark, f"{settings.inbox_path}/{table_name}", TABLES[table_name]
    )


STREAMS: dict[str, Callable[[SparkSession, Settings, str], DataStreamWriter]] = {
    "ingest": _build_ingest_writer,
    "feed-health": _build_feed_health_writer,
    "dedup": _build_dedup_writer,
    "dedup-watermarked": _build_dedup_watermarked_writer,
    "hourly": _build_hourly_writer,
    "hourly-final": _build_hourly_final_writer,
    "hourly-watermarked": _build_hourly_watermarked_writer,
    "sliding-speed": _build_sliding_speed_writer,
    "alerts": _build_alerts_writer,
    "jams": _build_jams_writer,
    "confirmed-jams": _build_confirmed_jams_writer,
    "live-map": _build_live_map_writer,
}
