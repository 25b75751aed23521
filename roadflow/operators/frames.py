"""Small general-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import StructType

from roadflow.scratch import ScratchDir


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select().to(schema).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema`` exactly."""
    return df.select(*schema.names).to(schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter on it, which would parse the same
    string several times. Generator output is not inlined.
    """
    return df.withColumn(name, explode(array(expr)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_sequential_ids(
    df: DataFrame, first_id: int, scratch: ScratchDir
) -> tuple[DataFrame, int]:
    """Return ``df`` with a gapless ``id`` starting at ``first_id``, and its row count, without sorting or shuffling it.

    Rows are materialized with their positions first, so a retried task assigns the same IDs.
    """
    # A position holds the partition ID in its upper bits and the row index within the partition in its lower bits.
    row_bits = 33
    indexed = scratch.keep(df.withColumn("_position", monotonically_increasing_id()))
    partition_id = shiftright("_position", row_bits).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [first_id, *(row_counts.get(i, 0) for i in range(max(row_counts, default=0)))]
    )
    sequential_id = lit(offsets)[partition_id] + col("_position").bitwiseAND(
        (1 << row_bits) - 1
    )
    return indexed.select(sequential_id.alias("id"), *df.columns), sum(
        row_counts.values()
    )
