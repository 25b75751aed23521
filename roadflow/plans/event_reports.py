"""Reports and estimates over event-level data."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import estimates, event_reports, sensors
from roadflow.plans.sandbox import keep, create_sandbox
from roadflow.schemas import RAW_EVENT
from roadflow.sources.dataset import read_table
from roadflow.sources.folder_table import FolderTable, partition_by_columns


def avg_speed_by_hour_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed per hour of day from raw events."""
    return event_reports.speed_by_hour(read_table(spark, data_dir, "raw_events"))


def road_hour_speed(
    spark: SparkSession,
    data_dir: str,
    first: str = "2025-03-31",
    last: str = "2025-04-04",
) -> DataFrame:
    """Compute mean speed per road and hour, reading only the date partitions from ``first`` to ``last``."""
    raw_table = FolderTable(
        spark,
        create_sandbox(spark, data_dir).raw_path,
        RAW_EVENT,
        partition_by_columns("dt"),
    )
    raw_table.append(read_table(spark, data_dir, "raw_events"))
    return event_reports.road_hour_speed(raw_table.read_range(first, last))


def congested_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count congested hours per road from raw events."""
    return event_reports.congested_hours(read_table(spark, data_dir, "raw_events"))


def day_type_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speed and vehicle count between weekdays and weekends using raw events."""
    return event_reports.day_type_comparison(read_table(spark, data_dir, "raw_events"))


def grain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean speed per hour of day under three weighting schemes."""
    return event_reports.grain_comparison(read_table(spark, data_dir, "traffic_events"))


def region_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic by city, region and date, with subtotals."""
    return event_reports.region_summary(read_table(spark, data_dir, "raw_events"))


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles and the planning index for each road."""
    return event_reports.travel_time_reliability(
        read_table(spark, data_dir, "traffic_events")
    )


def ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion delay per source and day."""
    return sensors.delay_profile(read_table(spark, data_dir, "raw_events"))


def road_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than one hour per road and source."""
    return sensors.find_reporting_gaps(read_table(spark, data_dir, "raw_events"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical speed readings per road."""
    return sensors.find_stuck_runs(read_table(spark, data_dir, "traffic_events"))


def gps_sensor_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare public-transport GPS speeds with fixed-detector speeds per road."""
    return sensors.gps_sensor_agreement(read_table(spark, data_dir, "raw_events"))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per region and hour of day."""
    return estimates.speed_percentiles(read_table(spark, data_dir, "raw_events"))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct roads and events at three grouping levels from sketches materialized per region and date."""
    return estimates.estimate_coverage(
        keep(
            estimates.build_coverage_sketches(read_table(spark, data_dir, "raw_events"))
        )
    )


def approx_busiest_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent roads (heavy hitters) in each region's events."""
    return estimates.busiest_roads(read_table(spark, data_dir, "raw_events"))


def sampled_speed_by_hour(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 1
) -> DataFrame:
    """Materialize a random sample of ``size`` events per hour of day and estimate mean speeds from it."""
    events = read_table(spark, data_dir, "raw_events")
    return estimates.estimate_speed_by_hour(
        events, keep(estimates.sample_speeds(events, size, seed))
    )
