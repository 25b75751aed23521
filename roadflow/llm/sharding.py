"""Hilbert curve sharding, so that a filter on any of several columns can skip most files.

Each dimension is bucketed into equal-frequency levels. This preserves value order, so Parquet min/max statistics
remain useful. Rows are sorted by their cell's Hilbert index and split into contiguous ranges of equal size.
The implementation uses only column expressions, windows and joins.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    count,
    floor,
    from_json,
    getbit,
    greatest,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from roadflow.llm.tables import (
    pack_rows,
    slice_offsets,
    salt_bits,
    exclusive_running_sum,
    unpack_rows,
)
from roadflow.operators.quantiles import ranked_values
from roadflow.scratch import ScratchDir

LEVEL_BITS = 6

_MAX_DIMENSIONS = 6
_MAX_LEVEL_BITS = 10
_MAX_CURVE_BITS = 36


def with_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column,
    bits: int = LEVEL_BITS,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a consecutive ``slot`` within it, overwriting existing columns.

    A shard's total ``size`` differs from the mean by at most the largest row size; with a constant size, row
    counts differ by at most one. Rows within a cell are ordered by a hash of ``doc_id``, so even a skewed cell is
    spread across tasks and, if needed, shards. The result does not depend on the input partitioning.

    Nulls sort first in each dimension, and a size that is null or below 1 counts as 1. Duplicate rows each get a
    slot. With fewer rows than shards, or a row larger than a shard, some shards are empty.
    """
    if not (0 < len(dimensions) <= _MAX_DIMENSIONS and num_shards > 0):
        raise ValueError(
            f"Give 1 to {_MAX_DIMENSIONS} dimensions and at least one shard."
        )
    if not 0 < bits <= min(_MAX_LEVEL_BITS, _MAX_CURVE_BITS // len(dimensions)):
        raise ValueError(
            f"Give 1 to {_MAX_LEVEL_BITS} bits per dimension, and at most {_MAX_CURVE_BITS} in all."
        )
    spark = documents.sparkSession
    axes = {f"axis_{i}": col(name) for i, name in enumerate(dimensions)}
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    packed_df = pack_rows(
        documents,
        size=greatest(size.cast("long"), lit(1)),
        rows=lit(1),
        draw=id_hash,
        **axes,
    )
    num_salt_bits = salt_bits(spark)
    result_scratch = ScratchDir(spark)

    # Compute the layout on a narrow projection so that the full rows are shuffled only once.
    with ScratchDir(spark) as scratch:
        narrow_df, [total_size] = scratch.keep_measured(
            packed_df.drop("row"), F.sum("size")
        )
        levels = {
            axis: _find_level(col(axis), _level_lower_bounds(narrow_df, axis, bits))
            for axis in axes
        }

        def with_curve_index(df: DataFrame) -> DataFrame:
            index = hilbert_index([col(axis) for axis in axes], bits)
            salted_index = shiftleft("curve_index", num_salt_bits) + shiftright(
                "draw", 63 - num_salt_bits
            )
            return (
                df.withColumns(levels)
                .withColumn("curve_index", index)
                .withColumn("slice", salted_index)
            )

        cells_df = scratch.keep(with_curve_index(narrow_df).drop(*axes))
        offsets_df = result_scratch.keep(
            slice_offsets(
                cells_df, [], ["size", "rows"], len(axes) * bits + num_salt_bits
            )
        )
        ranked_df = _with_rank_and_shard(
            cells_df, offsets_df, num_shards, total_size or 1
        )
        first_ranks_df = result_scratch.keep(
            ranked_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
        )

    # The broadcast side has only one row per shard.
    sharded_df = _with_rank_and_shard(
        with_curve_index(packed_df), offsets_df, num_shards, total_size or 1
    ).join(broadcast(first_ranks_df), "shard")
    return unpack_rows(
        sharded_df.withColumn("slot", col("rank") - col("first_rank")),
        "curve_index",
        "shard",
        "slot",
    )


def in_curve_order(sharded_df: DataFrame) -> DataFrame:
    """Range-partition and sort ``with_shards`` output so that each task and file holds a contiguous curve range."""
    return sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``with_shards`` output to the new directory ``path`` as Parquet, partitioned by shard."""
    in_curve_order(sharded_df).write.partitionBy("shard").parquet(path)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return data-skipping statistics per shard: the count of ``rows`` and each dimension's ``min`` and ``max``."""
    bounds = (
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell in a grid with ``2 ** bits`` cells per side."""
    num_corners = 1 << len(coordinates)
    transitions = from_json(
        lit(json.dumps(_hilbert_transitions(len(coordinates)))), "array<int>"
    )

    def make_state(index: Column, orientation: Column) -> Column:
        return struct(
            index.cast("long").alias("index"), orientation.alias("orientation")
        )

    def advance_state(state: Column, bit: Column) -> Column:
        corner = sum(
            getbit(value, bit) * (1 << axis) for axis, value in enumerate(coordinates)
        )
        transition = transitions[state["orientation"] * num_corners + corner]
        return make_state(
            state["index"] * num_corners + transition % num_corners,
            shiftright(transition, len(coordinates)),
        )

    return aggregate(
        sequence(lit(bits - 1), lit(0)), make_state(lit(0), lit(0)), advance_state
    )["index"]


def _hilbert_transitions(num_axes: int) -> list[int]:
    """Build the curve's state transition table, following Hamilton's "Compact Hilbert Indices".

    A cube's orientation is the corner at which the curve enters it and the axis along which it leaves. Entry
    ``orientation * num_corners + corner`` is ``that sub-cube's orientation * num_corners + its traversal position``.
    """
    num_corners = 1 << num_axes

    def gray_code(position: int) -> int:
        return position ^ position >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (
            corner << shift % num_axes | corner >> num_axes - shift % num_axes
        ) % num_corners

    transitions = [0] * (num_corners * num_axes * num_corners)
    for orientation in range(num_corners * num_axes):
        entry, axis = divmod(orientation, num_axes)
        for position in range(num_corners):
            even_position = (position + 1) // 2 * 2
            child_entry = gray_code((position - 1) // 2 * 2) if position else 0
            child_axis = (
                (even_position & -even_position).bit_length() - 1 if position else 0
            )
            next_orientation = (
                entry ^ rotate_left(child_entry, axis + 1)
            ) * num_axes + (axis + child_axis + 1) % num_axes
            transitions[
                orientation * num_corners
                + (entry ^ rotate_left(gray_code(position), axis + 1))
            ] = (next_orientation * num_corners + position)
    return transitions


def _level_lower_bounds(df: DataFrame, axis: str, bits: int) -> list[Row]:
    """Collect each non-empty ``level`` of an axis with its lower bound, sorted. Returns at most ``2 ** bits`` rows."""
    ranked_df = ranked_values(df.withColumn("all", lit(True)), ["all"], axis)
    level = floor(
        (col("last_rank") - col("copies") / 2) / col("group_size") * (1 << bits)
    )
    return sorted(
        ranked_df.groupBy(level.alias("level"))
        .agg(F.min(axis).alias("floor"))
        .collect()
    )


def _find_level(value: Column, lower_bounds: Sequence[Row]) -> Column:
    """Build a binary search expression that maps a value to its level."""
    if len(lower_bounds) <= 1:
        return lit(lower_bounds[0].level if lower_bounds else 0)
    middle = len(lower_bounds) // 2
    upper = _find_level(value, lower_bounds[middle:])
    lower = _find_level(value, lower_bounds[:middle])
    return when(value >= lower_bounds[middle].floor, upper).otherwise(lower)


def _with_rank_and_shard(
    cells_df: DataFrame, offsets_df: DataFrame, num_shards: int, total_size: int
) -> DataFrame:
    """Add each row's ``rank`` along the curve and the ``shard`` that contains its midpoint by cumulative size."""
    slice_window = Window.partitionBy("slice").orderBy("draw", "size")
    twice_midpoint = 2 * (
        col("size_before") + exclusive_running_sum("size", slice_window)
    ) + col("size")
    shard = call_function(
        "div", twice_midpoint.cast("decimal(20,0)") * num_shards, lit(2 * total_size)
    ).cast("int")
    rank = col("rows_before") + row_number().over(slice_window) - 1
    # Every row has a matching slice, but an inner join would recompute the Hilbert index to null-check the join key.
    return cells_df.join(offsets_df, "slice", "left").withColumns(
        {"rank": rank, "shard": shard}
    )
