"""Queries that train a model on the dataset and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.learn import predict_and_evaluate_outlook
from roadflow.models import forecasts, imputation, incidents, profiles, regression
from roadflow.scratch import ScratchDir
from roadflow.sources.dataset import read_table, read_tables


def speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-hour-ahead speed forecasts on the last three days, training on the preceding days."""
    hourly = read_table(spark, data_dir, "traffic_hourly_stats")
    return forecasts.backtest_speed(hourly, ScratchDir(spark).path("model"))


def congestion_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest day-ahead congestion probabilities on the last three days."""
    hourly = read_table(spark, data_dir, "traffic_hourly_stats")
    return forecasts.backtest_congestion(hourly, ScratchDir(spark).path("model"))


def next_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each road's speed and congestion risk for the 24 hours after the latest statistic, alongside actuals."""
    tables = read_tables(
        spark, data_dir, "roads", "traffic_hourly_stats", "traffic_events"
    )
    return predict_and_evaluate_outlook(*tables, ScratchDir(spark).path("models"))


def vehicle_count_imputation(
    spark: SparkSession, data_dir: str, held_out_from: datetime = datetime(2025, 4, 6)
) -> DataFrame:
    """Predict a vehicle count for every reading and use it to impute missing counts."""
    scratch = ScratchDir(spark)
    readings = read_table(spark, data_dir, "traffic_events")
    imputed = imputation.impute_vehicle_counts(
        readings, held_out_from, scratch.path("model"), scratch.path("filled")
    )
    return imputed.select(
        "id", "vehicle_count", "held_out", "predicted_count", "filled_count"
    )


def road_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roads by weekday speed profile; write the four cluster profiles and return each road's assignment."""
    clustering = profiles.cluster_profiles(
        read_table(spark, data_dir, "traffic_hourly_stats")
    )
    clustering.clusters.write.parquet(ScratchDir(spark).path("cluster_profiles"))
    return clustering.roads


def speed_flow_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of speed on traffic volume for each road."""
    return regression.fit_speed_flow(
        read_table(spark, data_dir, "traffic_hourly_stats")
    )


def source_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-region calibration that maps other sources' speeds to fixed-detector speeds."""
    return regression.fit_source_calibration(read_table(spark, data_dir, "raw_events"))


def incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely incidents and return their start, end and affected roads."""
    tables = read_tables(spark, data_dir, "raw_events", "traffic_hourly_stats", "roads")
    return incidents.detect_incidents(*tables)
