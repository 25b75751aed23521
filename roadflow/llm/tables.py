"""Shared DataFrame helpers for the corpus operators: collision-free column names, running sums and skew handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from roadflow.operators.frames import with_column_evaluated_once
from roadflow.scratch import ScratchDir

_FAN_OUT_BITS = 16
_SLICES_PER_PARTITION = 16


def with_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same name."""
    name = _unused_name(rows.columns)
    return _flatten_struct(with_column_evaluated_once(rows, name, fields), name)


def pack_rows(rows: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by ``pack_rows`` and add ``result_cols``, replacing any with the same name."""
    name = _unused_name(rows.schema["row"].dataType.names)
    return _flatten_struct(rows.select("row.*", struct(*result_cols).alias(name)), name)


def _unused_name(existing_names: Sequence[str]) -> str:
    return "_" * (max(map(len, existing_names), default=0) + 1)


def _flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def hint_build_side(rows: DataFrame) -> DataFrame:
    """Mark the narrow, one-row-per-key side as the shuffle hash join build side, so the wide side is not sorted."""
    return rows.hint("shuffle_hash")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_bits(spark: SparkSession) -> int:
    """Return the number of leading hash bits needed to spread one key's rows evenly across all partitions."""
    return (shuffle_partitions(spark) * _SLICES_PER_PARTITION).bit_length()


def exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, excluding the current row."""
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def slice_offsets(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], bits: int
) -> DataFrame:
    """For each key and ``slice``, return each measure's total over all lower slices as ``NAME_before``.

    Slice IDs are ``bits`` bits wide. Adding ``exclusive_running_sum`` within a slice gives a running sum over any
    number of rows. Slices are aggregated recursively by ID prefix, so no window partition exceeds 65,536 slices.
    """
    parent = shiftright("slice", _FAN_OUT_BITS)
    totals = rows.groupBy(*keys, "slice").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    sibling_window = Window.partitionBy(*keys, "parent").orderBy("slice")
    offsets = {name: exclusive_running_sum(name, sibling_window) for name in measures}
    children = totals.withColumn("parent", parent)
    if bits > _FAN_OUT_BITS:
        parent_offsets = slice_offsets(
            totals.withColumn("slice", parent), keys, measures, bits - _FAN_OUT_BITS
        )
        children = children.join(
            parent_offsets.withColumnRenamed("slice", "parent"), [*keys, "parent"]
        )
        offsets = {
            name: offset + col(f"{name}_before") for name, offset in offsets.items()
        }
    return children.select(
        *keys,
        "slice",
        *(offset.alias(f"{name}_before") for name, offset in offsets.items()),
    )


def salt_skewed_keys(
    lookup_df: DataFrame,
    skewed_df: DataFrame,
    key: str,
    load: Column,
    salt: Column,
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt bucket column, ``lane``, to both DataFrames so that skewed keys are split across tasks.

    Each key gets one bucket per unit of ``load``, summed over its rows in ``skewed_df``. Those rows are bucketed
    by a hash of ``salt``. Rows of ``lookup_df`` are replicated to every bucket of their key, or dropped if unmatched.
    """
    bucket_counts = scratch.keep(
        skewed_df.groupBy(key).agg(greatest(ceil(F.sum(load)), lit(1)).alias("lanes"))
    )
    replicated = lookup_df.join(bucket_counts, key).withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted = skewed_df.join(bucket_counts, key).withColumn(
        "lane", pmod(xxhash64(salt), "lanes")
    )
    return replicated.drop("lanes"), salted.drop("lanes")
