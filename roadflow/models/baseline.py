"""Seasonal baseline per road, by hour and day type. All predictive models build on it."""

import json
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    hour,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from roadflow.functions.times import day_type
from roadflow.scratch import ScratchDir
from roadflow.sources import files

HOURS_PER_DAY = 24
SLOTS = 2 * HOURS_PER_DAY

# Weight of the coarser estimate, in pseudo-observations, at each level: road, adjacent hours and slot.
_ROAD_PRIOR = 0.2
_NEARBY_PRIOR = 1.0
_SLOT_PRIOR = 2.0

_ROADS_SCHEMA = """
    road_id string, observed array<double>, expected array<double>, all_observed double, all_expected double
"""


def time_slot_index(timestamp: Column) -> Column:
    """Return the time slot: 0 to 23 for weekday hours and 24 to 47 for weekend hours."""
    return when(day_type(timestamp) == "weekend", HOURS_PER_DAY).otherwise(0) + hour(
        timestamp
    )


@dataclass(frozen=True)
class Baseline:
    """Baseline for a non-negative measure: the time slot's mean across all roads times a per-road factor.

    The factor is the ratio of the road's observed sum to the expected sum for an average road. It uses hierarchical
    shrinkage over the full history, the adjacent hours and the slot itself, with each estimate as the prior for the
    next. Roads with enough data get their own profile, sparse roads get a scaled global profile, and unseen roads
    get the global profile.
    """

    slot_means: list[float]
    roads: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, time_col: str, value: Column, path: str) -> Self:
        """Fit the baseline on rows where ``value`` is not null and save it under ``path``."""
        spark = df.sparkSession
        with ScratchDir(spark) as scratch:
            slot_stats = scratch.keep(
                df.filter(value.isNotNull())
                .groupBy("road_id", time_slot_index(col(time_col)).alias("slot"))
                .agg(
                    F.sum(value.cast("double")).alias("observed"),
                    F.count("*").alias("size"),
                )
            )
            slot_means = _slot_means(slot_stats)
            _aggregate_road_sums(slot_stats, slot_means).write.mode(
                "overwrite"
            ).parquet(f"{path}/roads")
        files.write_text(spark, f"{path}/slot_means.json", json.dumps(slot_means))
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        text = files.read_text(spark, f"{path}/slot_means.json")
        if text is None:
            raise FileNotFoundError(f"No trained baseline in {path}")
        return cls(
            json.loads(text), spark.read.schema(_ROADS_SCHEMA).parquet(f"{path}/roads")
        )

    def with_usual(
        self, df: DataFrame, time_col: str, own: Column | None = None
    ) -> DataFrame:
        """Add the baseline as ``usual``. A non-null ``own`` is the row's training value, excluded for leave-one-out."""
        own = lit(None).cast("double") if own is None else own
        slot = col("_slot")
        slot_mean = col("_slot_mean")
        own_observed = coalesce(own, lit(0.0))
        own_expected = when(own.isNull(), 0.0).otherwise(slot_mean)
        day_start = slot - slot % HOURS_PER_DAY
        prev_slot, next_slot = (
            day_start + pmod(slot + step, lit(HOURS_PER_DAY)) for step in (-1, 1)
        )
        observed = col("observed")
        expected = col("expected")
        levels = [
            (
                col("all_observed") - own_observed,
                col("all_expected") - own_expected,
                _ROAD_PRIOR,
            ),
            (
                observed[prev_slot] + observed[next_slot],
                expected[prev_slot] + expected[next_slot],
                _NEARBY_PRIOR,
            ),
            (observed[slot] - own_observed, expected[slot] - own_expected, _SLOT_PRIOR),
        ]
        factor = lit(1.0)
        for level_observed, level_expected, prior in levels:
            weight = prior * slot_mean
            factor = try_divide(
                level_observed + weight * factor, level_expected + weight
            )
        baseline = greatest(slot_mean * coalesce(factor, lit(1.0)), lit(0.0))
        return (
            df.join(self.roads, "road_id", "left")
            .withColumn("_slot", time_slot_index(col(time_col)))
            .withColumn("_slot_mean", lit(np.array(self.slot_means))[slot])
            .select(*df.columns, baseline.alias("usual"))
        )


def _slot_means(slot_stats: DataFrame) -> list[float]:
    """Return each slot's mean across all roads, smoothed toward the global mean so that empty slots have a value."""
    sums, counts = np.zeros(SLOTS), np.zeros(SLOTS)
    for slot, observed, count in (
        slot_stats.groupBy("slot").agg(F.sum("observed"), F.sum("size")).collect()
    ):
        sums[slot], counts[slot] = observed, count
    global_mean = sums.sum() / max(counts.sum(), 1)
    return ((sums + global_mean) / (counts + 1)).tolist()


def _aggregate_road_sums(slot_stats: DataFrame, slot_means: list[float]) -> DataFrame:
    """Return one row per road with its observed and expected sums, as totals and as arrays indexed by slot."""

    def collect_by_slot(name: str) -> Column:
        slot_values = map_from_entries(collect_list(struct("slot", name)))
        slots = sequence(lit(0), lit(SLOTS - 1))
        return transform(
            slots, lambda slot: coalesce(slot_values[slot], lit(0.0))
        ).alias(name)

    sum_cols = ("observed", "expected")
    return (
        slot_stats.withColumn(
            "expected", col("size") * lit(np.array(slot_means))[col("slot")]
        )
        .groupBy("road_id")
        .agg(
            *map(collect_by_slot, sum_cols),
            *(F.sum(name).alias(f"all_{name}") for name in sum_cols),
        )
    )
