"""Jobs that train models on the serving tables and run inference with the saved models."""

import json
import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from roadflow.models import forecasts, imputation, incidents
from roadflow.schemas import HOURLY_KEY
from roadflow.scratch import ScratchDir
from roadflow.settings import Settings
from roadflow.sources import files
from roadflow.sources.database import READINGS, ROADS, STATISTICS
from roadflow.sources.raw_store import open_raw_store

logger = logging.getLogger(__name__)


def train_forecasts(spark: SparkSession, settings: Settings) -> None:
    """Train and save the speed and congestion models, along with their backtest errors for the last three days."""
    hourly_df = settings.database(spark).read(STATISTICS)
    forecasts.backtest_speed(hourly_df, f"{settings.models_path}/speed")
    forecasts.backtest_congestion(hourly_df, f"{settings.models_path}/congestion")


def forecast(spark: SparkSession, settings: Settings) -> DataFrame:
    """Forecast the next 24 hours for every registered road and evaluate against the events received since."""
    database = settings.database(spark)
    return predict_and_evaluate_outlook(
        *map(database.read, (ROADS, STATISTICS, READINGS)), settings.models_path
    )


def predict_and_evaluate_outlook(
    roads_df: DataFrame, hourly_df: DataFrame, readings_df: DataFrame, models_path: str
) -> DataFrame:
    """Return the next-day forecast from the saved models, training any missing model first.

    ``readings_df`` is used only for evaluation and is never passed to the models. Accuracy metrics are logged and
    saved alongside the models as ``outlook.json``.
    """
    spark = roads_df.sparkSession
    models = (
        forecasts.SpeedForecaster(spark, f"{models_path}/speed"),
        forecasts.CongestionForecaster(spark, f"{models_path}/congestion"),
    )
    for model in models:
        if not model.is_trained():
            model.train(hourly_df.select(*HOURLY_KEY, "avg_speed"))
    forecast_df = ScratchDir(spark).keep(
        forecasts.with_observed_speed(
            forecasts.forecast_next_day(roads_df, hourly_df, *models), readings_df
        )
    )
    metrics = forecasts.evaluate_forecast(forecast_df, hourly_df)
    logger.info("Outlook: %s", metrics)
    files.write_text(spark, f"{models_path}/outlook.json", json.dumps(metrics))
    return forecast_df


def fill_counts(spark: SparkSession, settings: Settings, held_out_from: date) -> None:
    """Write a copy of the events table with missing vehicle counts imputed."""
    imputation.impute_vehicle_counts(
        settings.database(spark).read(READINGS),
        datetime.combine(held_out_from, time.min),
        f"{settings.models_path}/counts",
        settings.path("filled_events"),
    )


def find_incidents(
    spark: SparkSession, settings: Settings, first: date, last: date
) -> DataFrame:
    """Detect likely incidents in the raw store for the given date range."""
    database = settings.database(spark)
    events_df = open_raw_store(spark, settings.raw_path).read_range(
        first.isoformat(), last.isoformat()
    )
    return incidents.detect_incidents(
        events_df, database.read(STATISTICS), database.read(ROADS)
    )
