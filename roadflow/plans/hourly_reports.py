"""Reports over the hourly statistics."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import hourly_reports, trends
from roadflow.sources.dataset import read_table


def avg_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the hourly speeds by hour of day."""
    return hourly_reports.speed_by_hour(_read_statistics(spark, data_dir))


def top_congested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten roads with the highest mean congestion index."""
    return hourly_reports.top_congested(_read_statistics(spark, data_dir))


def day_type_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly speed and volume between weekdays and weekends."""
    return hourly_reports.day_type_comparison(_read_statistics(spark, data_dir))


def daily_top_congested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most congested roads with their previous-day rank."""
    roads = read_table(spark, data_dir, "roads")
    return hourly_reports.daily_top_congested(_read_statistics(spark, data_dir), roads)


def road_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's busiest and slowest hour of day."""
    return hourly_reports.peak_hours(_read_statistics(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive congested hours per road."""
    return trends.find_congestion_episodes(_read_statistics(spark, data_dir))


def rolling_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour metrics for each road and hour."""
    return trends.rolling_congestion(_read_statistics(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each road's daily metrics with the same hours of the previous week."""
    return trends.week_over_week(_read_statistics(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in the hourly series by linear interpolation."""
    return trends.fill_gaps(_read_statistics(spark, data_dir))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with anomalously low or high speed for each road."""
    return trends.detect_speed_anomalies(_read_statistics(spark, data_dir))


def _read_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_hourly_stats")
