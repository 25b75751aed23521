"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task. This module counts the values and splits
large groups into slices; a value's rank is its rank within its slice plus the total size of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from roadflow.operators.frames import null_safe_join
from roadflow.operators.sequences import with_balanced_slices
from roadflow.scratch import ScratchDir

_SEARCH_BITS = 10


def ranked_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one ranked row per group and distinct non-null value.

    ``copies`` is the value's frequency, and ``last_rank`` is its highest 1-based rank out of ``group_size``.
    """
    value_counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("copies"))
    )
    sliced_counts = with_balanced_slices(
        ScratchDir(df.sparkSession).keep(value_counts), keys, [value]
    )
    group_window = Window.partitionBy(*keys)
    size = col("size")
    slice_offsets = (
        sliced_counts.groupBy(*keys, "slice")
        .agg(F.sum("copies").alias("size"))
        .withColumn("below", F.sum(size).over(group_window.orderBy("slice")) - size)
        .withColumn("group_size", F.sum(size).over(group_window))
    )
    rank_in_slice = F.sum("copies").over(
        Window.partitionBy(*keys, "slice").orderBy(value)
    )
    last_rank = (col("below") + rank_in_slice).alias("last_rank")
    with_offsets = null_safe_join(sliced_counts, slice_offsets, [*keys, "slice"])
    return with_offsets.select(*keys, value, "copies", last_rank, "group_size")


def lowest_covering(value: str, percent: int) -> Column:
    """Aggregate ``ranked_values`` to the nearest-rank percentile: the smallest value >= ``percent``% of the group."""
    return F.min(
        when(col("last_rank") * 100 >= col("group_size") * percent, col(value))
    )


def interpolated(value: str, percent: int) -> Column:
    """Aggregate ``ranked_values`` to a percentile, interpolating linearly between the two adjacent values."""
    # Positions are 0-based and scaled by 100 to keep the arithmetic exact.
    position = (col("group_size") - 1) * percent
    last_position = (col("last_rank") - 1) * 100
    lower = F.min(when(last_position + 100 > position, col(value)))
    upper = F.min(when(last_position >= position, col(value)))
    return lower + (upper - lower) * (F.max(position % 100) / 100)


def interpolated_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's value ``count`` and one column per named entry in ``percentiles``."""
    percentile_cols = (
        interpolated(value, percent).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        ranked_values(df, keys, value)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("count"), *percentile_cols)
    )


def upper_median(df: DataFrame, value: str) -> int | None:
    """Return the value at index ``n // 2`` of an integer column's ``n`` sorted values, or ``None`` if it has none.

    Avoids a sort: each scan builds a histogram of about a thousand bins and narrows the search to one bin.
    """
    value_col = col(value)
    stats = (count(value_col), F.min(value_col), F.max(value_col))
    size, low, high = df.agg(*stats).first()
    position = size // 2
    while size and low < high:
        bin_index = shiftright(
            value_col, max((high - low).bit_length() - _SEARCH_BITS, 0)
        )
        bins = (
            df.filter(value_col.between(low, high))
            .groupBy(bin_index)
            .agg(*stats)
            .collect()
        )
        for _, size, low, high in sorted(bins):
            if position < size:
                break
            position -= size
    return low
