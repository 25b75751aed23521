"""Base class for predictive models that fit a regression on top of a per-road ``Baseline``."""

import json
import logging
from abc import ABC, abstractmethod

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit

from roadflow.functions.numeric import finite
from roadflow.models.baseline import Baseline
from roadflow.scratch import ScratchDir
from roadflow.sources import files

logger = logging.getLogger(__name__)


class Predictor(ABC):
    """A model that ``train`` saves under ``path`` and ``predict`` loads, in the same or a later application.

    Subclasses define the ``time`` column, the ``measure`` column that the baseline is fitted on, and the features.
    """

    time: str
    measure: str
    model_class: type = LinearRegressionModel

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def is_trained(self) -> bool:
        return files.exists(self._spark, f"{self._path}/model.json")

    def train(self, history: DataFrame) -> None:
        """Fit and save the model using the rows of ``history`` with a non-null measure."""
        measure = col(self.measure)
        examples = history.filter(measure.isNotNull())
        baseline = Baseline.fit(examples, self.time, measure, f"{self._path}/baseline")
        has_examples = not baseline.roads.isEmpty()
        if has_examples:
            # A leave-one-out baseline avoids target leakage: it is as uncertain as the baseline of a future row.
            features_df = self._with_features(
                baseline.with_usual(examples, self.time, own=measure)
            )
            with ScratchDir(self._spark) as scratch:
                training_set = scratch.keep(
                    features_df.select("features", self._label().alias("label"))
                )
                model = self._estimator().fit(_vectorize_features(training_set))
            model.write().overwrite().save(f"{self._path}/regression")
        files.write_text(
            self._spark,
            f"{self._path}/model.json",
            json.dumps({"regression": has_examples}),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column, which is always finite and non-negative."""
        baseline = Baseline.load(self._spark, f"{self._path}/baseline")
        df = _vectorize_features(
            self._with_features(baseline.with_usual(df, self.time))
        )
        estimate = self._without_training()
        if json.loads(files.read_text(self._spark, f"{self._path}/model.json"))[
            "regression"
        ]:
            df = self.model_class.load(f"{self._path}/regression").transform(df)
            estimate = coalesce(finite(self._output()), estimate)
        return df.withColumn("estimate", greatest(estimate, lit(0.0)))

    def report(self, **metrics: float | None) -> None:
        """Log the evaluation metrics and save them alongside the model."""
        logger.info("%s: %s", type(self).__name__, metrics)
        files.write_text(self._spark, f"{self._path}/metrics.json", json.dumps(metrics))

    @abstractmethod
    def _with_features(self, df: DataFrame) -> DataFrame:
        """Add ``features``, an array of doubles. The input must have the baseline column ``usual``."""

    def _estimator(self) -> Estimator:
        # The normal equations need only one pass over the data; light regularization keeps them solvable.
        return LinearRegression(solver="normal", regParam=1e-6)

    def _label(self) -> Column:
        return col(self.measure).cast("double")

    def _output(self) -> Column:
        return col("prediction")

    def _without_training(self) -> Column:
        return col("usual")


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))
