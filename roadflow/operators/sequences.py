"""Skew-resistant window operations over per-key time series.

A window partitioned only by road sends all rows of a hot key to a single task. These helpers split each series
into slices, process the slices in parallel, and reconcile results across slice boundaries. Use fixed time slices
when they bound the row count, as in hourly data; otherwise use ``with_balanced_slices``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from roadflow.functions.times import WEEK, duration, period_number
from roadflow.scratch import ScratchDir

MAX_UNSLICED_ROWS = 200_000
_MAX_LISTED_KEYS = 1000


def with_balanced_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``slice`` column that splits hot keys into similarly sized ranges of ``order_by``.

    This requires a range shuffle. Other keys skip it unless there are too many hot keys for an ``isin`` filter.
    """
    key_hash = xxhash64(*keys)
    hot_keys = (
        rows.groupBy(key_hash)
        .count()
        .filter(col("count") > MAX_UNSLICED_ROWS)
        .take(_MAX_LISTED_KEYS + 1)
    )
    unsliced = rows.withColumn("slice", lit(0))
    if not hot_keys:
        return unsliced
    is_hot = (
        key_hash.isin([row[0] for row in hot_keys])
        if len(hot_keys) <= _MAX_LISTED_KEYS
        else lit(True)
    )
    sliced = (
        rows.filter(is_hot)
        .repartitionByRange(*keys, *order_by)
        .withColumn("slice", spark_partition_id())
    )
    # Spark resamples the range boundaries on every execution. Materialize the rows to keep slice ids stable.
    return ScratchDir(rows.sparkSession).keep(sliced).union(unsliced.filter(~is_hot))


def with_lookback_columns(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_seconds: int,
    slice_seconds: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    overlap_filter: Column | None = None,
) -> DataFrame:
    """Add window ``columns`` that look back at most ``lookback_seconds`` from the current row.

    Slices overlap: the trailing rows of each slice, optionally restricted by ``overlap_filter``, are replicated
    into the next one. ``columns`` receives the unordered window spec.
    """
    slice_width = max(slice_seconds, lookback_seconds)
    source_slice = period_number(col(time_col), slice_width)
    target_slice = period_number(
        col(time_col) + duration(lookback_seconds), slice_width
    )
    if overlap_filter is not None:
        target_slice = when(overlap_filter, target_slice).otherwise(source_slice)
    return (
        rows.select(
            "*",
            posexplode(sequence(source_slice, target_slice)).alias("_lent", "_slice"),
        )
        .withColumns(columns(Window.partitionBy(*keys, "_slice")))
        .filter(col("_lent") == 0)
        .drop("_lent", "_slice")
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    slice_seconds: int = WEEK,
) -> DataFrame:
    """Add ``previous``, a struct of ``time_col`` and ``value_cols`` from the key's preceding row, regardless of age.

    Keys must be non-null, and timestamps must be unique within a key.
    """
    row_struct = struct(time_col, *value_cols)
    sliced = rows.withColumn("_slice", period_number(col(time_col), slice_seconds))
    boundary_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max(row_struct).alias("_handover"))
        .withColumn(
            "_handover",
            lag("_handover").over(Window.partitionBy(*keys).orderBy("_slice")),
        )
    )
    previous_in_slice = lag(row_struct).over(
        Window.partitionBy(*keys, "_slice").orderBy(time_col)
    )
    return (
        sliced.join(boundary_rows, [*keys, "_slice"])
        .withColumn("previous", coalesce(previous_in_slice, col("_handover")))
        .drop("_slice", "_handover")
    )


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    slice_number: Column,
    element: Column,
    continues: Callable[[Column, Column], Column],
    measures: Sequence[Column] = (),
    min_length: int = 1,
) -> DataFrame:
    """Collapse each key's ordered rows into maximal runs of at least ``min_length`` rows (gaps and islands).

    ``element`` is a struct that defines the sort order, and ``slice_number`` must be non-decreasing in that order.
    A run continues while ``continues(previous element, next element)`` is true. The result contains the keys, the
    run's ``first`` and ``last`` elements, its ``length``, and the ``measures``. Measures must support
    re-aggregation over their own output, such as ``sum(x).alias(x)``.
    """
    run_aggregates = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("length").alias("length"),
        *measures,
    ]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("first")
    previous = lag("first").over(slice_window)
    following = lead("first").over(slice_window)
    partial_runs = (
        rows.withColumns({"_slice": slice_number, "first": element})
        .withColumns({"_previous": previous, "_following": following})
        .withColumns(
            {
                "_goes_on": continues(col("_previous"), col("first")),
                "_is_continued": continues(col("first"), col("_following")),
                "_at_border": col("_previous").isNull() | col("_following").isNull(),
            }
        )
        # Most rows form single-row runs. Drop them before aggregating when they cannot reach min_length.
        .filter(
            col("_goes_on")
            | col("_is_continued")
            | col("_at_border")
            | (min_length <= 1)
        )
        .withColumns({"last": col("first"), "length": lit(1)})
        .withColumn("_run", _run_number(slice_window))
        .groupBy(*keys, "_slice", "_run")
        .agg(*run_aggregates, F.max("_at_border").alias("_at_border"))
        .filter(col("_at_border") | (col("length") >= min_length))
    )

    # Only a slice's first and last runs can cross a boundary. Merge them per key; keep the rest partitioned by slice.
    merge_window = Window.partitionBy(*keys, "_inside").orderBy("first")
    is_new_slice = lag("_slice").over(merge_window) != col("_slice")
    return (
        partial_runs.withColumn("_inside", when(~col("_at_border"), col("_slice")))
        .withColumn(
            "_goes_on",
            is_new_slice & continues(lag("last").over(merge_window), col("first")),
        )
        .withColumn("_run", _run_number(merge_window))
        .groupBy(*keys, "_inside", "_run")
        .agg(*run_aggregates)
        .filter(col("length") >= min_length)
        .drop("_inside", "_run")
    )


def find_constant_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    min_length: int,
) -> DataFrame:
    """Find runs of constant ``value`` with ``collapse_runs``, using balanced slices to handle dense time series."""
    return collapse_runs(
        with_balanced_slices(rows, keys, order_by),
        keys,
        slice_number=col("slice"),
        element=struct(*dict.fromkeys([*order_by, value])),
        continues=lambda previous, current: previous[value] == current[value],
        min_length=min_length,
    )


def merge_intervals(
    spans: DataFrame, keys: Sequence[str], max_gap: int, measures: Sequence[Column]
) -> DataFrame:
    """Merge each key's intervals (``start_ts``, ``end_ts``) that overlap or are at most ``max_gap`` seconds apart.

    A single task processes all intervals of a key, so pre-aggregate to one interval per time slice first.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    previous_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_goes_on", col("start_ts") <= previous_max_end + duration(max_gap)
        )
        .withColumn("_run", _run_number(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *measures,
        )
        .drop("_run")
    )


def _run_number(in_order: WindowSpec) -> Column:
    return F.sum(when(col("_goes_on"), 0).otherwise(1)).over(in_order)
