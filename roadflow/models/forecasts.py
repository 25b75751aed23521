"""Speed and congestion forecasts from hourly statistics, with backtests on the most recent days."""

import math
from datetime import datetime, timedelta

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    explode,
    least,
    lit,
    log1p,
    max_by,
    sequence,
)

from roadflow.functions.numeric import clamp
from roadflow.functions.times import (
    HOUR,
    duration,
    timestamp_ntz_literal,
    seconds_between,
)
from roadflow.functions.traffic import CONGESTED_BELOW_KMH, is_congested
from roadflow.models.predictor import Predictor
from roadflow.operators.frames import union_all
from roadflow.operators.rollup import hourly_rollup
from roadflow.operators.sequences import with_previous
from roadflow.schemas import HOURLY_KEY
from roadflow.scratch import ScratchDir

TEST_HOURS = 72
CONGESTION_HORIZON = timedelta(hours=24)


class SpeedForecaster(Predictor):
    """Forecast a road's next-hour speed as its baseline plus a fraction of its last deviation from the baseline.

    ``predict`` takes a road's history together with the rows to forecast. Each forecast uses only earlier rows.
    """

    time = "hour_ts"
    measure = "avg_speed"

    def _with_features(self, df: DataFrame) -> DataFrame:
        baseline = col("usual")
        elapsed_hours = seconds_between(col("previous.hour_ts"), col("hour_ts")) / HOUR
        deviation = clamp(
            (col("previous.avg_speed") + 1) / (col("previous.usual") + 1) - 1, -1.0, 1.0
        )
        # A large speed drop indicates an incident and tends to persist, whereas a small deviation is mostly noise.
        severe_drop = least(deviation + 0.25, lit(0.0))
        decayed_features = [
            coalesce(baseline * signal * exp(-elapsed_hours / decay_hours), lit(0.0))
            for signal in (deviation, severe_drop)
            for decay_hours in (1, 6)
        ]
        return with_previous(
            df, ["road_id"], "hour_ts", ["avg_speed", "usual"]
        ).withColumns(
            {
                "features": array(baseline, *decayed_features),
                "last_speed": col("previous.avg_speed"),
            }
        )

    def _without_training(self) -> Column:
        return coalesce("last_speed", "usual")


class CongestionForecaster(Predictor):
    """Predict a road's hourly congestion probability from the margin between its baseline speed and the threshold."""

    time = "hour_ts"
    measure = "avg_speed"
    model_class = LogisticRegressionModel

    def _with_features(self, df: DataFrame) -> DataFrame:
        margin = log1p("usual") - math.log1p(CONGESTED_BELOW_KMH)
        # The odds fall steeply around the threshold and then level off at the incident rate.
        return df.withColumn(
            "features",
            array(*(clamp(margin, -width, width) for width in (0.3, 1.0, 3.0))),
        )

    def _estimator(self) -> Estimator:
        return LogisticRegression(
            family="binomial", regParam=1e-4, maxIter=25, tol=1e-4
        )

    def _label(self) -> Column:
        return is_congested(col("avg_speed")).cast("double")

    def _output(self) -> Column:
        return vector_to_array(col("probability"))[1]

    def _without_training(self) -> Column:
        return lit(0.5)


def backtest_speed(
    hourly: DataFrame, model_path: str, test_hours: int = TEST_HOURS
) -> DataFrame:
    """Train on all but the last ``test_hours``, forecast those hours and compare with a naive last-value forecast."""
    is_train = col("hour_ts") <= timestamp_ntz_literal(
        _get_training_cutoff(hourly, test_hours)
    )
    speeds = hourly.select(*HOURLY_KEY, "avg_speed")
    model = SpeedForecaster(hourly.sparkSession, model_path)
    model.train(speeds.filter(is_train))
    forecasts = ScratchDir(hourly.sparkSession).keep(
        model.predict(
            _get_latest_speeds(speeds.filter(is_train)).unionByName(
                speeds.filter(~is_train)
            )
        )
        .filter(~is_train)
        .select(
            *HOURLY_KEY,
            "avg_speed",
            "last_speed",
            col("estimate").alias("predicted_speed")
        )
    )
    errors = forecasts.filter(col("last_speed").isNotNull()).agg(
        avg(F.abs(col("predicted_speed") - col("avg_speed"))).alias("model_error"),
        avg(F.abs(col("last_speed") - col("avg_speed"))).alias("last_speed_error"),
    )
    model.report(**errors.first().asDict())
    return forecasts


def backtest_congestion(
    hourly: DataFrame, model_path: str, test_hours: int = TEST_HOURS
) -> DataFrame:
    """Predict congestion a day ahead for the last ``test_hours``.

    Training ends a day before the test period to avoid leakage, so even the first test hour is a day-ahead forecast.
    """
    cutoff = _get_training_cutoff(hourly, test_hours)
    hour = col("hour_ts")
    model = CongestionForecaster(hourly.sparkSession, model_path)
    model.train(
        hourly.filter(hour <= timestamp_ntz_literal(cutoff - CONGESTION_HORIZON))
    )
    congested = is_congested(col("avg_speed")).alias("congested")
    predictions = ScratchDir(hourly.sparkSession).keep(
        model.predict(hourly.filter(hour > timestamp_ntz_literal(cutoff))).select(
            *HOURLY_KEY, congested, col("estimate").alias("probability")
        )
    )
    labelled = predictions.withColumn("label", col("congested").cast("double"))
    model.report(
        area_under_roc=BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(labelled)
    )
    return predictions


def forecast_next_day(
    roads: DataFrame,
    hourly: DataFrame,
    speed_model: SpeedForecaster,
    congestion_model: CongestionForecaster,
) -> DataFrame:
    """Apply trained models to every registered road for the 24 hours after the latest hourly record.

    Each hour gets a ``predicted_speed`` and a congestion ``probability``. A road's last deviation from its baseline
    affects only the first forecast hour, because the speed model predicts one hour ahead.
    """
    latest_hour = hourly.agg(F.max("hour_ts")).scalar()
    hours_ahead = explode(
        sequence(lit(1), lit(CONGESTION_HORIZON // timedelta(hours=1)))
    ).alias("ahead")
    future = (
        roads.filter(latest_hour.isNotNull())
        .select("road_id", hours_ahead)
        .withColumn("hour_ts", latest_hour + duration(HOUR) * col("ahead"))
    )
    speeds = speed_model.predict(
        union_all([_get_latest_speeds(hourly), future])
    ).filter(col("ahead").isNotNull())
    predictions = congestion_model.predict(
        speeds.select(*HOURLY_KEY, col("estimate").alias("predicted_speed"))
    )
    return predictions.select(
        *HOURLY_KEY, "predicted_speed", col("estimate").alias("probability")
    )


def with_observed_speed(forecast: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the hourly mean ``observed_speed`` to a ``forecast_next_day`` result. Hours without readings get null."""
    observed = hourly_rollup(readings).select(
        *HOURLY_KEY, col("avg_speed").alias("observed_speed")
    )
    return forecast.join(observed, list(HOURLY_KEY), "left")


def evaluate_forecast(
    forecast: DataFrame, hourly: DataFrame
) -> dict[str, float | None]:
    """Return model MAE, road-mean MAE and ROC AUC for a ``with_observed_speed`` result, on roads with history."""
    road_means = hourly.groupBy("road_id").agg(avg("avg_speed").alias("road_mean"))
    actual = col("observed_speed")
    scored = forecast.filter(actual.isNotNull()).join(road_means, "road_id")
    errors = scored.agg(
        avg(F.abs(col("predicted_speed") - actual)).alias("model_error"),
        avg(F.abs(col("road_mean") - actual)).alias("road_mean_error"),
    )
    labelled = scored.withColumn("label", is_congested(actual).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return {**errors.first().asDict(), "area_under_roc": auc}


def _get_latest_speeds(hourly: DataFrame) -> DataFrame:
    """Return the latest record for each road, which is the only history a speed forecast needs."""
    last_speed = max_by("avg_speed", "hour_ts").alias("avg_speed")
    return hourly.groupBy("road_id").agg(F.max("hour_ts").alias("hour_ts"), last_speed)


def _get_training_cutoff(hourly: DataFrame, test_hours: int) -> datetime:
    """Return the last timestamp before the test period, which ends at the latest hourly record."""
    latest_hour = hourly.agg(F.max("hour_ts")).first()[0]
    return latest_hour - timedelta(hours=test_hours) if latest_hour else datetime.max
