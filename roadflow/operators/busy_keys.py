"""Salted joins for skewed data, where a few keys (such as a busy ring road) account for many of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when


@dataclass(frozen=True)
class SkewedKeys:
    """The skewed ``values`` of ``column`` that would each overload a task. There are always fewer than ``tasks``."""

    column: str
    values: tuple
    tasks: int

    @classmethod
    def find(cls, df: DataFrame, key_column: str, weight_column: str) -> Self:
        """Find keys exceeding one shuffle partition's share of the total weight. Weights must be non-negative."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        totals = df.groupBy(key_column).agg(F.sum(weight_column).alias(weight_column))
        skewed_keys = totals.filter(
            col(weight_column)
            > totals.agg(F.sum(weight_column)).scalar() / num_partitions
        ).dropna()
        return cls(
            key_column,
            tuple(sorted(row[key_column] for row in skewed_keys.collect())),
            num_partitions,
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        join_keys: Sequence[str],
        salt: Column,
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join on ``join_keys``, using ``salt`` to spread each skewed key's rows across all tasks.

        Only the ``lookup`` rows of skewed keys are replicated. The result equals that of an unsalted join regardless
        of which keys are treated as skewed. ``df`` may be a streaming DataFrame.
        """
        is_skewed = col(self.column).isin(*self.values)
        salt_bucket = when(is_skewed, pmod(F.hash(salt), lit(self.tasks))).otherwise(0)
        salt_buckets = sequence(lit(0), when(is_skewed, self.tasks - 1).otherwise(0))
        salted_lookup = lookup.withColumn("_lane", explode(salt_buckets))
        return (
            df.withColumn("_lane", salt_bucket)
            .join(salted_lookup, [*join_keys, "_lane"], how)
            .drop("_lane")
        )
