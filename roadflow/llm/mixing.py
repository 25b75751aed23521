"""Curriculum-based data mixing, with source weights that change over the course of training.

Training progress is a position from 0 to 1. The integral of a source's weight schedule determines its share of all
tokens, and the integral up to a position gives its cumulative token demand. Each source's documents are sampled in
a fixed random order that repeats every epoch. Inverting the cumulative demand at a copy's token offset in that
order gives its training position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    first,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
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
from roadflow.scratch import ScratchDir

MAX_EPOCHS = 3


def with_training_positions(
    documents_df: DataFrame,
    schedules_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add the training ``positions`` at which each document (``doc_id``, ``source``, ``size`` in tokens) is sampled.

    ``schedules_df`` has one row per ``source``, with two or more non-negative ``weights`` at evenly spaced
    positions, linearly interpolated in between. The token budget is ``budget_share`` times the corpus size. Each
    source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed to
    the other sources by weight. Documents are never split, so a source misses its target by at most half a document.

    Adds or replaces ``source_size``, ``target`` and ``positions``. The result depends on ``seed`` but not on
    partitioning, and no source is collected into a single task.

    A null source is treated like any other source. Sources without a schedule and documents with a null or zero
    size are never sampled. Duplicate rows count as separate documents, and a null id affects only the ordering.
    """
    spark = documents_df.sparkSession
    num_salt_bits = salt_bits(spark)
    shuffle_key = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 1)
    packed_df = pack_rows(
        documents_df,
        stream=_null_safe_source_key(),
        size=greatest(col("size").cast("long"), lit(0)),
        draw=shuffle_key,
        slice=shiftright(shuffle_key, 63 - num_salt_bits),
    )
    with ScratchDir(spark) as scratch:
        slice_sizes_df = scratch.keep(
            packed_df.groupBy("stream", "slice").agg(F.sum("size").alias("size"))
        )
        targets_df = _compute_source_targets(
            slice_sizes_df, schedules_df, budget_share, max_epochs, scratch
        )
        offsets_df = ScratchDir(spark).keep(
            slice_offsets(slice_sizes_df, ["stream"], ["size"], num_salt_bits).join(
                targets_df, "stream"
            )
        )

    slice_window = Window.partitionBy("stream", "slice").orderBy(
        "draw", "row.doc_id", "size"
    )
    midpoints_df = packed_df.join(offsets_df, ["stream", "slice"]).withColumn(
        "middle",
        col("size_before")
        + exclusive_running_sum("size", slice_window)
        + col("size") / 2,
    )
    epoch_midpoints = array(
        *(col("middle") + epoch * col("source_size") for epoch in range(max_epochs))
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_midpoints,
        lambda midpoint: _position_for_share(midpoint / col("target")),
    )
    return unpack_rows(
        midpoints_df.withColumn("positions", positions),
        "source_size",
        "target",
        "positions",
    )


def to_training_order(positions_df: DataFrame) -> DataFrame:
    """Explode ``with_training_positions`` output to one row per copy, with ``epoch``, range-sorted by ``position``."""
    exploded_df = pack_rows(positions_df.drop("position", "epoch")).select(
        col("row").dropFields("positions").alias("row"),
        posexplode("row.positions").alias("epoch", "position"),
    )
    return unpack_rows(exploded_df, "epoch", "position").orderBy(
        "position", "source", "doc_id"
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").alias("source"))


def _compute_source_targets(
    slice_sizes_df: DataFrame,
    schedules_df: DataFrame,
    budget_share: float,
    max_epochs: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``source_size``, ``target``, ``weights`` and cumulative ``integrals`` per source key (``stream``)."""
    raw_weights = first("weights").cast("array<double>")
    has_valid_weights = forall(
        raw_weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    validated_weights = when(
        (count("*") == 1) & (size(raw_weights) > 1) & has_valid_weights, raw_weights
    ).otherwise(
        raise_error(
            "A source needs one schedule of two or more finite weights, none below 0."
        )
    )
    source_sizes_df = slice_sizes_df.groupBy("stream").agg(
        F.sum("size").alias("source_size")
    )
    weights_df = schedules_df.groupBy(_null_safe_source_key().alias("stream")).agg(
        validated_weights.alias("weights")
    )
    sources_df, [corpus_size] = scratch.keep_measured(
        source_sizes_df.join(weights_df, "stream", "left").withColumn(
            "integrals", _cumulative_integrals(col("weights"))
        ),
        F.sum("source_size"),
    )

    # Water-filling: increase the tokens per unit of weight until no additional source reaches its cap.
    weight = coalesce(element_at("integrals", -1), lit(0.0))
    token_cap = max_epochs * col("source_size")
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight > token_cap
        agg_exprs = (
            count_if(is_capped),
            F.sum(when(is_capped, token_cap)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_tokens, uncapped_weight = sources_df.agg(*agg_exprs).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(weight * tokens_per_weight, token_cap)
            )
        tokens_per_weight = (
            budget_share * corpus_size - (capped_tokens or 0)
        ) / uncapped_weight
        prev_num_capped = num_capped


def _cumulative_integrals(weights: Column) -> Column:
    """Integrate the schedule from position 0 to each of its points using the trapezoidal rule."""

    def integrate_to(weight: Column, idx: Column) -> Column:
        prefix_sum = aggregate(
            F.slice(weights, 1, idx + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (prefix_sum - (weights[0] + weight) / 2) / (size(weights) - 1)

    return transform(weights, integrate_to)


def _position_for_share(share: Column) -> Column:
    """Return the position at which the row's source reaches ``share`` of its target, for 0 < ``share`` < 1."""
    weights = col("weights")
    integrals = col("integrals")
    num_segments = size(weights) - 1
    target_area = share * integrals[num_segments]
    segment_idx = size(F.filter(integrals, lambda integral: integral < target_area)) - 1
    remaining_area = (target_area - integrals[segment_idx]) * num_segments
    start_weight = weights[segment_idx]
    # Solve start_weight * x + slope * x**2 / 2 = remaining_area, in a form that is also valid when the slope is 0.
    weight_at_position = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (weights[segment_idx + 1] - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    return (
        segment_idx + 2 * remaining_area / (start_weight + weight_at_position)
    ) / num_segments
