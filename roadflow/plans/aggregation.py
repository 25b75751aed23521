"""Queries that compute hourly statistics from events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from roadflow.functions.numeric import finite, total
from roadflow.functions.times import DayRange
from roadflow.jobs import aggregate, chains
from roadflow.jobs.load import statistics_quarantine_table
from roadflow.operators import rollup
from roadflow.operators.quantiles import upper_median
from roadflow.plans.sandbox import raw_table_sandbox, create_sandbox
from roadflow.schemas import HOURLY, HOURLY_KEY
from roadflow.sources.curated import curated_table
from roadflow.sources.database import READINGS, ROADS, STATISTICS
from roadflow.sources.dataset import read_table


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed, vehicle count and congestion index per road and hour, without writing any output."""
    return rollup.hourly_rollup(read_table(spark, data_dir, "traffic_events"))


def hourly_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly aggregation job; return the curated rows, flagged ``loaded`` if in the statistics table."""
    settings = create_sandbox(spark, data_dir, ROADS, READINGS)
    aggregate.aggregate_hourly(spark, settings)
    loaded = (
        settings.database(spark)
        .read(STATISTICS)
        .select(*HOURLY_KEY, lit(True).alias("loaded"))
    )
    curated = curated_table(spark, settings.curated_path).read()
    return curated.join(loaded, list(HOURLY_KEY), "left").fillna({"loaded": False})


def hourly_aggregation_from_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the external table over the raw store's JSON partitions; return the curated table."""
    with raw_table_sandbox(spark, data_dir) as settings:
        aggregate.aggregate_raw_table(spark, settings)
    return curated_table(spark, settings.curated_path).read()


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tables, aggregate the events into the statistics table and return the standard reports."""
    return chains.aggregate_and_report(
        spark, create_sandbox(spark, data_dir, ROADS, READINGS, STATISTICS)
    )


def raw_store_to_database(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = DayRange(date(2025, 3, 30), date(2025, 4, 5)),
) -> DataFrame:
    """Aggregate ``days`` of raw data into the statistics table; return the curated rows with their ``outcome``."""
    with raw_table_sandbox(spark, data_dir, ROADS, STATISTICS) as settings:
        result = chains.raw_store_to_database(spark, settings, days)
    quarantined = (
        statistics_quarantine_table(spark, settings).read().select(*HOURLY.names)
    )
    accepted = curated_table(spark, settings.curated_path).read().exceptAll(quarantined)
    stored = settings.database(spark).read(STATISTICS).select("id", *HOURLY_KEY)
    outcome = when(col("id") >= result.first_new_id, "inserted").otherwise("present")
    loaded = accepted.join(stored, list(HOURLY_KEY)).select(
        *HOURLY.names, outcome.alias("outcome")
    )
    return loaded.union(quarantined.withColumn("outcome", lit("refused")))


def hourly_range_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the most recent statistics; return the full table with newly written rows flagged as ``fresh``."""
    settings = create_sandbox(spark, data_dir, ROADS, STATISTICS)
    result = aggregate.replace_recent_hours(
        spark, settings, read_table(spark, data_dir, "traffic_events")
    )
    is_new = col("id") >= result.first_new_id
    return (
        settings.database(spark)
        .read(STATISTICS)
        .select(*HOURLY.names, is_new.alias("fresh"))
    )


def curated_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 31),
    last: date = date(2025, 4, 2),
) -> DataFrame:
    """Backfill a date range of the curated table from raw events; summarize the full table by day and road."""
    settings = create_sandbox(spark, data_dir)
    curated = curated_table(spark, settings.curated_path)
    curated.overwrite(read_table(spark, data_dir, "curated_hourly"))
    aggregate.backfill_curated(
        spark, settings, read_table(spark, data_dir, "raw_events"), first, last
    )
    road_days = curated.read().groupBy(
        col("hour_ts").cast("date").alias("day"), "road_id"
    )
    return road_days.agg(
        count("*").alias("stat_rows"),
        total("vehicle_count").alias("vehicle_count"),
        avg(finite(col("avg_speed"))).alias("avg_speed"),
    )


def hourly_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the statistics incrementally: first from half of the events table, then from the full table."""
    readings = read_table(spark, data_dir, "traffic_events")
    statistics = aggregate.running_statistics(
        spark, create_sandbox(spark, data_dir).path("running_statistics")
    )
    first_half = readings.filter(col("id") < upper_median(readings, "id"))
    for snapshot in (first_half, readings):
        aggregate.refresh_statistics(snapshot, statistics)
    return statistics.read().select(*HOURLY.names, "last_run")
