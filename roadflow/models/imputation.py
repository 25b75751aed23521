"""Impute missing vehicle counts, which the rollup would otherwise treat as zero."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit

from roadflow.functions.numeric import clamp
from roadflow.functions.times import timestamp_ntz_literal
from roadflow.functions.traffic import MAX_PLAUSIBLE_KMH, is_congested
from roadflow.models.predictor import Predictor
from roadflow.operators.events import filter_valid_event_time
from roadflow.schemas import READING
from roadflow.scratch import ScratchDir


class CountEstimator(Predictor):
    """Predict a reading's vehicle count from the road's baseline count for that time, adjusted for speed."""

    time = "event_ts"
    measure = "vehicle_count"

    def _with_features(self, df: DataFrame) -> DataFrame:
        baseline_count = col("usual")
        speed = col("speed_kmh")
        scaled_speed = clamp(speed / MAX_PLAUSIBLE_KMH, 0.0, 1.0)
        return df.withColumn(
            "features",
            array(
                baseline_count,
                baseline_count * scaled_speed,
                baseline_count * is_congested(speed).cast("int"),
            ),
        )


def impute_vehicle_counts(
    readings: DataFrame, holdout_start: datetime, model_path: str, output_path: str
) -> DataFrame:
    """Write the readings with a ``filled_count`` column, flagging imputed values as ``estimated``.

    Readings from ``holdout_start`` onward are excluded from training and used to report the model's error.
    """
    spark = readings.sparkSession
    count = col("vehicle_count")
    is_holdout = col("held_out")
    model = CountEstimator(spark, model_path)
    with ScratchDir(spark) as scratch:
        valid_readings = scratch.keep(
            filter_valid_event_time(readings).withColumn(
                "held_out", col("event_ts") >= timestamp_ntz_literal(holdout_start)
            )
        )
        model.train(valid_readings.filter(~is_holdout))
        imputed = model.predict(valid_readings).select(
            *READING.names,
            is_holdout,
            col("estimate").alias("predicted_count"),
            coalesce(count.cast("double"), "estimate").alias("filled_count"),
            count.isNull().alias("estimated"),
        )
        imputed.write.mode("overwrite").parquet(output_path)
    imputed = spark.read.schema(imputed.schema).parquet(output_path)

    training_mean = imputed.filter(~is_holdout).agg(avg(count)).first()[0]
    errors = imputed.filter(is_holdout).agg(
        avg(F.abs(col("predicted_count") - count)).alias("model_error"),
        avg(F.abs(lit(training_mean).cast("double") - count)).alias(
            "training_mean_error"
        ),
    )
    model.report(**errors.first().asDict())
    return imputed
