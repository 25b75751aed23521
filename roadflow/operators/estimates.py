"""Fast approximate queries over the whole raw store, using sketches and samples of bounded size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from roadflow.functions.numeric import is_finite, is_non_negative
from roadflow.operators.frames import null_safe_join
from roadflow.scratch import ScratchDir
from roadflow.session import session_option

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14


def speed_percentiles(events: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the 15th, 50th and 85th speed percentiles per region and hour partition, within ``rank_error``."""
    quantiles = {"speed_p15": 0.15, "speed_p50": 0.5, "speed_p85": 0.85}
    estimates = percentile_approx(
        "speed_kmh", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        events.filter(is_non_negative(col("speed_kmh")))
        .groupBy("region", "hour")
        .agg(
            count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def build_coverage_sketches(events: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of road IDs and event IDs per region and date."""

    def build_sketch(column: str) -> Column:
        # Hash first so that the empty string counts as a value; the sketch would otherwise skip it.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS
        )

    return events.groupBy("region", "dt").agg(
        count("*").alias("deliveries"),
        build_sketch("road_id").alias("roads"),
        build_sketch("event_id").alias("events"),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct roads and events per day, per region and in total from ``build_coverage_sketches`` output."""
    level = (
        when(grouping("region") == 1, "total")
        .when(grouping("dt") == 1, "region")
        .otherwise("day")
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("roads", "events")
    )
    return (
        sketches.rollup("region", "dt")
        .agg(level.alias("level"), F.sum("deliveries").alias("deliveries"), *estimates)
        .select("level", "region", "dt", "deliveries", "roads", "events")
    )


def busiest_roads(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all roads with at least ``min_share`` of a region's events, and none with less than half that share.

    The frequent-items sketch is sized to keep the count error below a fifth of ``min_share``, so a threshold of
    three quarters of ``min_share`` satisfies both guarantees.
    """
    top_roads = call_function(
        "approx_top_k",
        col("road_id"),
        lit(int(2 / min_share)),
        lit(int(20 / min_share)),
    )
    return (
        events.filter(col("road_id").isNotNull())
        .groupBy("region")
        .agg(count("*").alias("region_events"), top_roads.alias("frequent"))
        .select(
            "region", "region_events", inline("frequent").alias("road_id", "events")
        )
        .filter(col("events") >= 0.75 * min_share * col("region_events"))
        .select("region", "road_id", "region_events", "events")
    )


def sample_per_group(
    df: DataFrame, group_column: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per group, uniformly and without replacement. Smaller groups are kept in full.

    Each row gets an exponentially distributed sort key, and the rows with the smallest keys are selected. Keys
    depend only on row content and the seed, so file layout and task retries do not change the sample. Ranking
    shuffles only row hashes, and each task emits at most its top ``sample_size`` per group.
    """
    hashed_df = df.withColumn(
        "_print", xxhash64(lit(seed), *_columns_with_null_flags(df.columns))
    )
    num_copies = col("_copies")
    row_hash = col("_print")

    def add_exponential_gap(acc: Column, copy_index: Column) -> Column:
        # The minimum of n exponential keys has n times the rate, so the keys of n identical rows can be
        # generated in ascending order and only the first few are needed.
        uniform = (shiftrightunsigned(xxhash64(row_hash, copy_index), 11) + 1) / float(
            2**53
        )
        return acc - log(uniform) / (num_copies - copy_index)

    sort_key = aggregate(sequence(lit(0), "_copy"), lit(0.0), add_exponential_gap)
    rank = row_number().over(
        Window.partitionBy(group_column).orderBy("_wait", row_hash)
    )
    draw_counts = (
        hashed_df.groupBy(group_column, row_hash)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_copy", explode(sequence(lit(0), least(num_copies, lit(sample_size)) - 1))
        )
        .withColumn("_wait", sort_key)
        .withColumn("_place", rank)
        .filter(col("_place") <= sample_size)
        .groupBy(group_column, row_hash)
        .agg(count("*").alias("_draws"))
    )
    # Spark applies the per-task top-k optimization only for limits up to this threshold.
    with session_option(
        df.sparkSession,
        "spark.sql.optimizer.windowGroupLimitThreshold",
        str(sample_size),
    ):
        sampled_hashes = ScratchDir(df.sparkSession).keep(draw_counts)
    # Deduplicate on the full row rather than the join key so that Spark can still split the join for a skewed hash.
    return (
        null_safe_join(hashed_df, sampled_hashes, [group_column, "_print"])
        .select(struct(*df.columns).alias("_row"), "_draws")
        .distinct()
        .withColumn("_draw", explode(sequence(lit(1), "_draws")))
        .select("_row.*")
    )


def sample_speeds(events: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` events with a finite speed from each hour partition."""
    return sample_per_group(_filter_finite_speeds(events), "hour", sample_size, seed)


def estimate_speed_by_hour(events: DataFrame, sample: DataFrame) -> DataFrame:
    """Estimate mean speed per hour partition from ``sample_speeds`` output, with sampled and total reading counts."""
    reading_counts = (
        _filter_finite_speeds(events).groupBy("hour").agg(count("*").alias("readings"))
    )
    sample_means = sample.groupBy("hour").agg(
        count("*").alias("sampled"), avg("speed_kmh").alias("avg_speed")
    )
    return null_safe_join(reading_counts, sample_means, ["hour"])


def _filter_finite_speeds(events: DataFrame) -> DataFrame:
    return events.filter(is_finite(col("speed_kmh")))


def _columns_with_null_flags(columns: list[str]) -> list[Column]:
    # Spark's hash functions skip nulls, so (null, x) and (x, null) would otherwise collide.
    return [expr for name in columns for expr in (col(name), isnull(name))]
