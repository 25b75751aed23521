"""Constraints of the three database tables, validated in Spark so that one bad row cannot abort a load."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct, when

from roadflow.functions.numeric import is_finite, is_non_negative
from roadflow.operators.rules import (
    Rules,
    ValidationResult,
    all_of,
    all_not_null,
    split_by_rules,
)
from roadflow.schemas import (
    HOURLY,
    HOURLY_KEY,
    ROAD,
    ROAD_ID_LENGTH,
    ROAD_NAME_LENGTH,
    TIME_TEXT_LENGTH,
)


class TableConstraints(NamedTuple):
    """A table's keys and check constraints as plain data, so that they can be stored with the table."""

    primary_key: str
    max_lengths: Mapping[str, int]
    natural_key: Sequence[str] = ()
    nullable: Sequence[str] = ()
    finite: Sequence[str] = ()
    non_negative: Sequence[str] = ()
    needs_road: bool = False


def with_constraint_violation(
    df: DataFrame, constraints: TableConstraints, roads: DataFrame
) -> DataFrame:
    """Add ``outcome``: the first constraint type the row violates, or null. Unique keys are not checked."""
    range_checks = [
        *(is_finite(col(name)) for name in constraints.finite),
        *(is_non_negative(col(name)) for name in constraints.non_negative),
    ]
    violation = (
        when(
            ~all_not_null(
                name for name in df.columns if name not in constraints.nullable
            ),
            "not_null",
        )
        .when(
            ~all_of(
                length(name) <= max_length
                for name, max_length in constraints.max_lengths.items()
            ),
            "length",
        )
        .when(~all_of(range_checks), "check")
    )
    if not constraints.needs_road:
        return df.withColumn("outcome", violation)
    violation = violation.when(~col("known_road"), "foreign_key")
    return with_known_road(df, roads).select(*df.columns, violation.alias("outcome"))


def validate_inserts(
    df: DataFrame,
    constraints: TableConstraints,
    existing_df: DataFrame,
    roads: DataFrame,
) -> ValidationResult:
    """Split rows that have no IDs yet into accepted and rejected inserts, with the rejection reason in ``outcome``.

    The smallest valid row per natural key not in ``existing_df`` is accepted; other valid rows fail as ``unique``.
    """
    checked_df = with_constraint_violation(df, constraints, roads)
    key_columns = list(constraints.natural_key)
    valid_df = checked_df.filter(col("outcome").isNull()).drop("outcome")
    rejected_df = checked_df.dropna(subset="outcome")
    if not key_columns:
        return ValidationResult(valid_df, rejected_df)
    deduplicated_df = valid_df.groupBy(*key_columns).agg(
        F.min(struct(*df.columns)).alias("row")
    )
    accepted_df = deduplicated_df.join(existing_df, key_columns, "left_anti").select(
        "row.*"
    )
    return ValidationResult(
        accepted_df,
        rejected_df.union(
            valid_df.exceptAll(accepted_df).withColumn("outcome", lit("unique"))
        ),
    )


def road_rules() -> Rules:
    return {
        "not_null": all_not_null(ROAD.names),
        "road_id_length": length("road_id") <= ROAD_ID_LENGTH,
        "name_length": length("name") <= ROAD_NAME_LENGTH,
        "finite_position": is_finite(col("latitude")) & is_finite(col("longitude")),
    }


def reading_rules() -> Rules:
    return {
        "not_null": all_not_null(["road_id", "ts", "speed_kmh"]),
        "road_id_length": length("road_id") <= ROAD_ID_LENGTH,
        "ts_length": length("ts") <= TIME_TEXT_LENGTH,
        "speed_range": is_non_negative(col("speed_kmh")),
        "count_range": col("vehicle_count") >= 0,
    }


def statistic_rules() -> Rules:
    """Return the row-level constraints of the statistics table."""
    return {
        "not_null": all_not_null(HOURLY.names),
        "speed_range": is_non_negative(col("avg_speed")),
        "count_range": col("vehicle_count") >= 0,
        "index_range": is_non_negative(col("congestion_index")),
    }


def with_known_road(df: DataFrame, roads: DataFrame) -> DataFrame:
    """Add ``known_road``: whether the row's ``road_id`` exists in ``roads``, or null if ``road_id`` is null."""
    registered_roads = roads.select("road_id", lit(True).alias("known_road"))
    is_known = when(col("road_id").isNotNull(), col("known_road").isNotNull())
    return df.join(registered_roads, "road_id", "left").withColumn(
        "known_road", is_known
    )


def validate_statistics(hourly: DataFrame, roads: DataFrame) -> ValidationResult:
    """Split hourly rows by whether they satisfy the statistics table's constraints. Null counts are filled with 0."""
    has_required_fields = all_not_null(
        name for name in HOURLY.names if name != "vehicle_count"
    )
    rules = {
        **statistic_rules(),
        "not_null": has_required_fields,
        "known_road": col("known_road"),
    }
    accepted_df, rejected_df = split_by_rules(with_known_road(hourly, roads), rules)
    return ValidationResult(
        accepted_df.select(*HOURLY.names).fillna({"vehicle_count": 0}),
        rejected_df.drop("known_road"),
    )


def deduplicate_road_hours(hourly: DataFrame) -> DataFrame:
    """Deduplicate road-hours, keeping the row with the highest vehicle count, assumed to be the most complete."""
    max_row = F.max(struct("vehicle_count", "avg_speed", "congestion_index")).alias(
        "best"
    )
    return (
        hourly.groupBy(*HOURLY_KEY)
        .agg(max_row)
        .select(*HOURLY_KEY, "best.*")
        .select(*HOURLY.names)
    )


def deduplicate_roads(roads: DataFrame) -> DataFrame:
    """Deduplicate by road ID deterministically, regardless of row order."""
    min_row = F.min(struct("name", "latitude", "longitude")).alias("first")
    return roads.groupBy("road_id").agg(min_row).select("road_id", "first.*")
