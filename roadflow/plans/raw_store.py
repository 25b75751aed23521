"""Queries that manage and audit the raw store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from roadflow.functions.numeric import finite
from roadflow.jobs.ingest import archive_expired, compact_raw_store, ingest_feeds
from roadflow.operators import audits, event_reports, events
from roadflow.operators.frames import union_all
from roadflow.plans.sandbox import (
    external_table_name,
    keep,
    land_messages,
    raw_table_sandbox,
    create_sandbox,
    read_stored_events,
)
from roadflow.schemas import PARTITION_COLUMNS
from roadflow.sources.dataset import read_table
from roadflow.sources.raw_store import event_archive, open_raw_store, register_table


def raw_store_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the external table before and after appending the latest day, then count rows per partition."""
    store = open_raw_store(spark, create_sandbox(spark, data_dir).raw_path)
    events_df = read_stored_events(spark, data_dir)
    is_latest_day = col("dt").eqNullSafe(events_df.agg(F.max("dt")).first()[0])
    with external_table_name(spark) as table_name:
        for batch_df in (
            events_df.filter(~is_latest_day),
            events_df.filter(is_latest_day),
        ):
            store.append(batch_df)
            register_table(spark, table_name, store.root)
        by_partition = spark.table(table_name).groupBy(*PARTITION_COLUMNS)
        return keep(
            by_partition.agg(
                count("*").alias("events"),
                count_distinct("road_id").alias("roads"),
                count("speed_kmh").alias("speeds"),
            )
        )


def raw_store_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three event-level SQL reports against the external table over the raw store's JSON partitions."""
    with raw_table_sandbox(spark, data_dir) as settings:
        return keep(event_reports.raw_store_reports(spark, settings.raw_table))


def raw_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed messages into a store seeded with the raw events and summarize each partition."""
    settings = create_sandbox(spark, data_dir)
    store = open_raw_store(spark, settings.raw_path)
    store.append(read_stored_events(spark, data_dir))
    land_messages(spark, data_dir, settings)
    ingest_feeds(spark, settings)
    by_partition = store.read().groupBy(*PARTITION_COLUMNS)
    return by_partition.agg(
        count("*").alias("events"),
        count("message_id").alias("from_feed"),
        avg(finite(col("speed_kmh"))).alias("avg_speed"),
    )


def raw_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an uncompressed store and return each partition's before/after row counts and file count."""
    settings = create_sandbox(spark, data_dir)
    open_raw_store(spark, settings.raw_path).append(read_stored_events(spark, data_dir))
    return compact_raw_store(spark, settings)


def raw_store_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 3)
) -> DataFrame:
    """Archive partitions dated before ``cutoff`` and count the live and archived rows per partition."""
    with raw_table_sandbox(spark, data_dir) as settings:
        archive_expired(spark, settings, cutoff)
        combined_df = union_all(
            [
                spark.table(settings.raw_table),
                event_archive(spark, settings.archive_path).read(),
            ]
        )
        return keep(
            combined_df.groupBy(*PARTITION_COLUMNS).agg(
                count_if(col("source_file").isNull()).alias("live_rows"),
                count("source_file").alias("archived_rows"),
                avg(finite(col("speed_kmh"))).alias("avg_speed"),
            )
        )


def raw_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events that violate each validation rule, per source."""
    return audits.event_rule_report(read_table(spark, data_dir, "raw_events"))


def latest_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each event."""
    return events.get_latest_events(read_table(spark, data_dir, "raw_events"))


def event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes to each field across redelivered events."""
    return events.count_field_corrections(read_table(spark, data_dir, "raw_events"))


def misfiled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitions that contain events from a different UTC date or hour."""
    return events.count_mispartitioned_events(read_table(spark, data_dir, "raw_events"))
