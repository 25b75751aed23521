"""Queries that load the serving tables, plus pre-load and post-load data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from roadflow.jobs import load
from roadflow.operators import audits
from roadflow.operators.frames import union_all
from roadflow.operators.rollup import hourly_rollup
from roadflow.plans.sandbox import create_sandbox
from roadflow.schemas import HOURLY, HOURLY_MEASURES
from roadflow.sources.curated import curated_table
from roadflow.sources.database import READINGS, ROADS, STATISTICS
from roadflow.sources.dataset import read_table, read_tables, table_path


def hourly_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new curated rows to the statistics table and return the table with an ``inserted`` flag."""
    settings = create_sandbox(
        spark, data_dir, ROADS, STATISTICS, **_build_load_options(data_dir, "append")
    )
    is_new = col("id") >= load.load_curated(spark, settings).first_new_id
    return (
        settings.database(spark)
        .read(STATISTICS)
        .select(*HOURLY.names, is_new.alias("inserted"))
    )


def hourly_overwrite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the statistics table with the curated rows and return it."""
    settings = create_sandbox(
        spark, data_dir, ROADS, STATISTICS, **_build_load_options(data_dir, "overwrite")
    )
    load.load_curated(spark, settings)
    return settings.database(spark).read(STATISTICS).select(*HOURLY.names)


def hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the curated rows into the statistics table and return it with the ``action`` taken on each row."""
    settings = create_sandbox(
        spark, data_dir, ROADS, STATISTICS, **_build_load_options(data_dir, "upsert")
    )
    load.load_curated(spark, settings)
    measures = struct(*HOURLY_MEASURES)
    before_df = read_table(spark, data_dir, STATISTICS.name).select(
        "id", measures.alias("before")
    )
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == measures, "unchanged")
        .otherwise("updated")
    )
    after_df = settings.database(spark).read(STATISTICS)
    return after_df.join(before_df, "id", "left").select(
        *HOURLY.names, action.alias("action")
    )


def event_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid raw events to the narrow events table and return the inserted rows."""
    settings = create_sandbox(spark, data_dir, READINGS)
    result = load.load_readings(
        spark, settings, read_table(spark, data_dir, "raw_events")
    )
    return (
        settings.database(spark).read(READINGS).filter(col("id") >= result.first_new_id)
    )


def serving_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unvalidated rows into the three serving tables and return outcome counts and final row counts."""
    settings = create_sandbox(spark, data_dir, ROADS, READINGS, STATISTICS)
    load_specs = [
        ("roads", ROADS, "road_imports"),
        ("events", READINGS, "raw_events"),
        ("stats", STATISTICS, "curated_hourly"),
    ]
    reports = []
    for target, table, source in load_specs:
        outcomes_df = load.load_or_quarantine_rows(
            spark, settings, table, read_table(spark, data_dir, source)
        )
        row_count = lit(settings.database(spark).read(table).count()).cast("long")
        reports.append(
            outcomes_df.select(
                lit(target).alias("target"), "*", row_count.alias("table_rows")
            )
        )
    return union_all(reports)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rollup, import roads and replay the quarantined rows, returning them with a ``released`` flag."""
    settings = create_sandbox(spark, data_dir, ROADS)
    curated_table(spark, settings.curated_path).overwrite(
        hourly_rollup(read_table(spark, data_dir, READINGS.name))
    )
    load.load_curated(spark, settings)
    load.import_roads(spark, settings, read_table(spark, data_dir, "road_imports"))
    is_replayed = col("id") >= load.replay_quarantine(spark, settings).first_new_id
    released_df = (
        settings.database(spark)
        .read(STATISTICS)
        .filter(is_replayed)
        .withColumn("released", lit(True))
    )
    quarantined_df = (
        load.statistics_quarantine_table(spark, settings)
        .read()
        .withColumn("released", lit(False))
    )
    return union_all([released_df, quarantined_df]).select(*HOURLY.names, "released")


def hourly_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the curated rows that violate each constraint of the statistics table."""
    tables = read_tables(
        spark, data_dir, "curated_hourly", "roads", "traffic_hourly_stats"
    )
    return audits.constraint_report(*tables)


def hourly_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (road, hour) keys in the curated data."""
    return audits.find_duplicate_keys(read_table(spark, data_dir, "curated_hourly"))


def hourly_orphan_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads found in either the curated data or the road register, but not both."""
    return audits.find_orphan_roads(
        *read_tables(spark, data_dir, "curated_hourly", "roads")
    )


def hourly_sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the curated data with the statistics table by road and hour."""
    return audits.reconcile(
        *read_tables(spark, data_dir, "curated_hourly", "traffic_hourly_stats")
    )


def _build_load_options(data_dir: str, write_mode: str) -> dict[str, str]:
    return {
        "curated_path": table_path(data_dir, "curated_hourly"),
        "write_mode": write_mode,
    }
