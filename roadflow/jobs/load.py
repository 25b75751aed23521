"""Jobs that load rows into the serving tables.

Each job validates its rows in Spark and quarantines the rejected ones with their rejection reasons before it
modifies the target table. A quarantine holds the rows rejected by the job's latest run.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import ArrayType

from roadflow.functions.times import DayRange
from roadflow.operators.constraints import (
    deduplicate_road_hours,
    deduplicate_roads,
    reading_rules,
    road_rules,
    validate_inserts,
    validate_statistics,
)
from roadflow.operators.frames import empty_dataframe, with_sequential_ids
from roadflow.operators.rules import ValidationResult, split_by_rules
from roadflow.schemas import (
    HOURLY,
    HOURLY_KEY,
    HOURLY_MEASURES,
    READING,
    STATISTIC,
    STRING,
    schema_of,
)
from roadflow.scratch import ScratchDir
from roadflow.settings import Settings
from roadflow.sources.curated import read_curated, overwrite_date_partitions
from roadflow.sources.database import (
    READINGS,
    ROADS,
    STATISTICS,
    Database,
    HourRange,
    Table,
)
from roadflow.sources.folder_table import FolderTable, by_day

logger = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Row counts for a load. Inserted rows have sequential ids starting at ``first_new_id``."""

    first_new_id: int
    inserted: int
    updated: int = 0


def load_curated(
    spark: SparkSession, settings: Settings, days: DayRange | None = None
) -> LoadResult:
    """Load the curated data, optionally limited to ``days``, into the statistics table. The load is idempotent.

    The write mode determines how existing rows are handled: ``append`` leaves them unchanged, ``upsert`` updates
    those that match a curated row, and ``overwrite`` replaces the whole table.
    """
    database = settings.database(spark)
    validation = validate_statistics(
        read_curated(spark, settings.curated_path, days), database.read(ROADS)
    )
    load_fn = {"append": _append, "upsert": _upsert, "overwrite": _overwrite}[
        settings.write_mode
    ]
    overwrite_date_partitions(
        statistics_quarantine_table(spark, settings), validation.refused, days
    )
    with ScratchDir(spark) as scratch:
        result = load_fn(
            database, scratch.keep(deduplicate_road_hours(validation.accepted)), scratch
        )
    logger.info("Statistics: %d inserted, %d updated", result.inserted, result.updated)
    return result


def statistics_quarantine_table(spark: SparkSession, settings: Settings) -> FolderTable:
    """Return the quarantine table for rejected hourly rows and their ``reasons``."""
    schema = schema_of(HOURLY, reasons=ArrayType(STRING))
    return FolderTable(
        spark, settings.quarantine("statistics"), schema, by_day("hour_ts")
    )


def replay_quarantine(spark: SparkSession, settings: Settings) -> LoadResult:
    """Load quarantined statistics whose roads have since been registered, without recomputing them.

    Rows are removed from the quarantine only after they are inserted, so an interrupted replay is safe to retry.
    """
    database = settings.database(spark)
    quarantine = statistics_quarantine_table(spark, settings)
    quarantine.complete_change()
    roads_df = database.read(ROADS)
    with ScratchDir(spark) as scratch:
        valid_df = scratch.keep(
            deduplicate_road_hours(
                validate_statistics(quarantine.read(), roads_df).accepted
            )
        )
        result = _append(database, valid_df, scratch)
        affected_df = quarantine.read_beside(valid_df)
        quarantine.replace(
            validate_statistics(affected_df, roads_df).refused, clear=affected_df
        )
    logger.info("Statistics: %d released from the quarantine", result.inserted)
    return result


def load_or_quarantine_rows(
    spark: SparkSession, settings: Settings, table: Table, df: DataFrame
) -> DataFrame:
    """Insert valid rows into ``table`` unchanged and quarantine the rest with their ``outcome``.

    Returns the row count (``offered``) for each outcome, including ``stored``.
    """
    database = settings.database(spark)
    quarantine_path = settings.quarantine(f"offered/{table.name}")
    incoming_df = df.select(*(name for name in table.schema.names if name != "id"))
    validation = validate_inserts(
        incoming_df, table.definition, database.read(table), database.read(ROADS)
    )
    with ScratchDir(spark) as scratch:
        has_surrogate_key = table.primary_key == "id"
        first_id = database.next_id(table) if has_surrogate_key else 0
        valid_df, inserted = with_sequential_ids(
            quarantine_rejected_rows(validation, quarantine_path), first_id, scratch
        )
        database.append(table, valid_df.select(*table.schema.names))
    rejected_counts_df = (
        spark.read.schema(validation.refused.schema)
        .parquet(quarantine_path)
        .groupBy("outcome")
        .count()
    )
    inserted_count_df = spark.range(1 if inserted else 0).select(
        lit("stored"), lit(inserted)
    )
    return rejected_counts_df.union(inserted_count_df).toDF("outcome", "offered")


def load_readings(
    spark: SparkSession, settings: Settings, events_df: DataFrame
) -> LoadResult:
    """Append events to the narrow events table with new ids.

    Not idempotent: the table has no natural key and allows duplicate readings, so load each batch exactly once.
    """
    database = settings.database(spark)
    valid_df = quarantine_rejected_rows(
        split_by_rules(events_df, reading_rules()), settings.quarantine("readings")
    )
    first_id = database.next_id(READINGS)
    with ScratchDir(spark) as scratch:
        readings_df = valid_df.select(*(name for name in READING.names if name != "id"))
        inserts_df, inserted = with_sequential_ids(readings_df, first_id, scratch)
        database.append(READINGS, inserts_df)
    logger.info("Events: %d inserted", inserted)
    return LoadResult(first_id, inserted)


def import_roads(spark: SparkSession, settings: Settings, roads_df: DataFrame) -> int:
    """Insert new roads and return the number inserted. Existing roads are never updated."""
    database = settings.database(spark)
    valid_df = quarantine_rejected_rows(
        split_by_rules(roads_df, road_rules()), settings.quarantine("roads")
    )
    with ScratchDir(spark) as scratch:
        new_roads_df = scratch.keep(
            deduplicate_roads(valid_df).join(
                database.read(ROADS), "road_id", "left_anti"
            )
        )
        database.append(ROADS, new_roads_df)
        inserted = new_roads_df.count()
    logger.info("Roads: %d inserted", inserted)
    return inserted


def remove_roads(
    spark: SparkSession, settings: Settings, requests_df: DataFrame
) -> None:
    """Delete the requested roads and all their statistics. Unknown road ids and duplicate requests are ignored."""
    database = settings.database(spark)
    with ScratchDir(spark) as scratch:
        deletes_df = database.read(ROADS).join(
            requests_df.select("road_id").distinct(), "road_id", "left_semi"
        )
        database.delete_roads(scratch.keep(deletes_df.select("road_id")))


def quarantine_rejected_rows(
    validation: ValidationResult, quarantine_path: str
) -> DataFrame:
    """Overwrite the quarantine with the rejected rows and return the valid rows."""
    validation.refused.write.mode("overwrite").parquet(quarantine_path)
    return validation.accepted


def _append(database: Database, hourly: DataFrame, scratch: ScratchDir) -> LoadResult:
    first_id = database.next_id(STATISTICS)
    new_df = hourly.join(
        _read_overlapping_statistics(database, hourly), list(HOURLY_KEY), "left_anti"
    )
    inserts_df, inserted = with_sequential_ids(new_df, first_id, scratch)
    database.append(STATISTICS, inserts_df)
    return LoadResult(first_id, inserted)


def _upsert(database: Database, hourly: DataFrame, scratch: ScratchDir) -> LoadResult:
    first_id = database.next_id(STATISTICS)
    measures = struct(*HOURLY_MEASURES)
    existing_df = _read_overlapping_statistics(database, hourly).select(
        "id", *HOURLY_KEY, measures.alias("stored")
    )
    changes_df = scratch.keep(
        hourly.join(existing_df, list(HOURLY_KEY), "left")
        .filter(~measures.eqNullSafe(col("stored")))
        .select(*STATISTIC.names)
    )
    updates_df = changes_df.filter(col("id").isNotNull())
    inserts_df, inserted = with_sequential_ids(
        changes_df.filter(col("id").isNull()).select(*HOURLY.names), first_id, scratch
    )
    database.upsert_statistics(updates_df.unionByName(inserts_df))
    return LoadResult(first_id, inserted, updates_df.count())


def _overwrite(
    database: Database, hourly: DataFrame, scratch: ScratchDir
) -> LoadResult:
    inserts_df, inserted = with_sequential_ids(hourly, 1, scratch)
    database.overwrite_statistics(inserts_df)
    return LoadResult(1, inserted)


def _read_overlapping_statistics(database: Database, hourly: DataFrame) -> DataFrame:
    """Read only the existing statistics that fall within the time range of ``hourly``."""
    min_hour, max_hour = hourly.agg(F.min("hour_ts"), F.max("hour_ts")).first()
    if min_hour is None:
        return empty_dataframe(hourly.sparkSession, STATISTIC)
    return database.read_statistics(HourRange(min_hour, max_hour))
