"""Jobs that aggregate events into hourly statistics."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadflow.functions.times import DayRange, hour_start
from roadflow.jobs.load import LoadResult, load_curated, statistics_quarantine_table
from roadflow.operators import rollup
from roadflow.operators.constraints import validate_statistics
from roadflow.operators.events import filter_date_partitions, filter_valid_event_time
from roadflow.operators.frames import with_sequential_ids
from roadflow.schemas import HOURLY, INT, schema_of
from roadflow.scratch import ScratchDir
from roadflow.settings import Settings
from roadflow.sources import files
from roadflow.sources.curated import curated_table, overwrite_date_partitions
from roadflow.sources.database import READINGS, ROADS, STATISTICS, HourRange
from roadflow.sources.folder_table import FolderTable, by_day


class NoRoadsError(RuntimeError):
    """Raised when the roads table is empty, since a replace would delete statistics without inserting any."""


def aggregate_hourly(spark: SparkSession, settings: Settings) -> LoadResult:
    """Aggregate the database's events by hour, overwrite the curated table and load it into the statistics table.

    Loading from the curated table means the events are read only once and the two outputs stay consistent.
    """
    readings = settings.database(spark).read(READINGS)
    curated_table(spark, settings.curated_path).overwrite(
        rollup.hourly_rollup(readings)
    )
    return load_curated(spark, settings)


def aggregate_raw_table(
    spark: SparkSession, settings: Settings, days: DayRange | None = None
) -> None:
    """Aggregate the raw store's catalog table into the curated table, optionally limited to ``days``.

    With ``days``, no other partitions are read or written, and an event's partition and time must both be in range.
    """
    hourly_df = rollup.hourly_rollup(
        filter_date_partitions(spark.table(settings.raw_table), days)
    )
    in_range_df = hourly_df.filter(days.holds(col("hour_ts"))) if days else hourly_df
    overwrite_date_partitions(
        curated_table(spark, settings.curated_path), in_range_df, days
    )


def backfill_curated(
    spark: SparkSession, settings: Settings, events: DataFrame, first: date, last: date
) -> None:
    """Recompute the curated date partitions from ``first`` to ``last``, leaving all other partitions untouched."""
    hours = HourRange(
        datetime.combine(first, datetime.min.time()),
        datetime.combine(last, datetime.max.time()),
    )
    overwrite_date_partitions(
        curated_table(spark, settings.curated_path),
        _build_hourly_rollup(events, hours),
        DayRange(first, last),
    )


def replace_recent_hours(
    spark: SparkSession,
    settings: Settings,
    readings: DataFrame,
    until: datetime | None = None,
) -> LoadResult:
    """Recompute and atomically replace the statistics in the ``hours_back`` lookback window ending at ``until``.

    Existing rows in the window are deleted even if they have no replacement. ``until`` defaults to the latest hour
    seen in the table by any run of this job, so the window does not move backward on a rerun.
    """
    database = settings.database(spark)
    roads = database.read(ROADS)
    if roads.isEmpty():
        raise NoRoadsError("Import roads before replacing statistics.")
    first_id = database.next_id(STATISTICS)
    latest_hour = _checkpoint_latest_hour(spark, settings)
    until = until or latest_hour
    if until is None:
        return LoadResult(first_id, 0)
    hours = HourRange(until - timedelta(hours=settings.hours_back), until)
    with ScratchDir(spark) as scratch:
        hourly_df = scratch.keep(_build_hourly_rollup(readings, hours))
        valid_df, rejected_df = validate_statistics(hourly_df, roads)
        statistics_quarantine_table(spark, settings).overwrite(rejected_df)
        insert_df, inserted_count = with_sequential_ids(valid_df, first_id, scratch)
        database.replace_statistics(hours, insert_df)
    return LoadResult(first_id, inserted_count)


def _checkpoint_latest_hour(spark: SparkSession, settings: Settings) -> datetime | None:
    """Checkpoint and return the high-water mark of ``hour_ts``, before a replace can delete that hour."""
    path = settings.path("latest_statistics_hour")
    checkpoint = files.read_text(spark, path)
    max_stored_hour = (
        settings.database(spark).read(STATISTICS).agg(F.max("hour_ts")).first()[0]
    )
    latest_hour = max(
        filter(
            None, [max_stored_hour, checkpoint and datetime.fromisoformat(checkpoint)]
        ),
        default=None,
    )
    if latest_hour:
        files.write_text(spark, path, latest_hour.isoformat())
    return latest_hour


def running_statistics(spark: SparkSession, root: str) -> FolderTable:
    """Return the target table for ``refresh_statistics``. ``last_run`` is the run that last updated an hour."""
    return FolderTable(
        spark, root, schema_of(rollup.HOURLY_WITH_SUMS, last_run=INT), by_day("hour_ts")
    )


def refresh_statistics(readings: DataFrame, statistics_table: FolderTable) -> None:
    """Incrementally merge readings added since the last run into the hourly statistics, however late they arrive.

    Readings must become visible in id order. The highest id is committed atomically with the sums, so retrying
    an interrupted run does not double-count.
    """
    progress = statistics_table.progress()
    run_number = progress.get("run", 0) + 1
    last_id = progress.get("last_id")
    new_readings = readings if last_id is None else readings.filter(col("id") > last_id)
    # Fix the upper bound so that rows inserted during this run are deferred to the next one.
    max_id = new_readings.agg(F.max("id")).first()[0]
    sums_df = rollup.hourly_sums(
        filter_valid_event_time(new_readings.filter(col("id") <= max_id))
    )
    statistics_table.merge(
        sums_df.withColumn("last_run", lit(run_number)),
        lambda df: rollup.add_up(df, F.max("last_run").alias("last_run")),
        progress={"run": run_number, "last_id": last_id if max_id is None else max_id},
    )


def _build_hourly_rollup(events: DataFrame, hours: HourRange) -> DataFrame:
    # Pre-filter on the raw string to allow predicate pushdown. One day of padding covers any UTC offset.
    start_date = hours.first.date() - timedelta(days=1)
    end_date = hours.last.date() + timedelta(days=2)
    candidates_df = events.filter(
        (col("ts") >= start_date.isoformat()) & (col("ts") < end_date.isoformat())
    )
    in_range_df = filter_valid_event_time(candidates_df).filter(
        hours.holds(hour_start(col("event_ts")))
    )
    return rollup.hourly_sums(in_range_df).select(*HOURLY.names)
