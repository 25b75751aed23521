"""Pipelines that run several jobs in one Spark application. Each stops at the first failure and is safe to rerun."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.functions.numeric import is_non_negative
from roadflow.functions.times import DayRange
from roadflow.jobs.aggregate import aggregate_hourly, aggregate_raw_table
from roadflow.jobs.export import export_map
from roadflow.jobs.ingest import ingest_feeds
from roadflow.jobs.load import LoadResult, load_curated
from roadflow.operators.event_reports import raw_store_reports
from roadflow.operators.hourly_reports import standard_reports
from roadflow.operators.rollup import hourly_rollup
from roadflow.settings import Settings
from roadflow.sources.curated import curated_table
from roadflow.sources.database import ROADS, STATISTICS
from roadflow.sources.raw_store import open_raw_store, register_table

logger = logging.getLogger(__name__)


def aggregate_and_report(spark: SparkSession, settings: Settings) -> DataFrame:
    """Create missing tables, aggregate the events into the statistics table and write the standard reports."""
    database = settings.database(spark)
    with stage("create tables"):
        database.create_tables()
    with stage("aggregate"):
        aggregate_hourly(spark, settings)
    with stage("report"):
        reports = standard_reports(database.read(STATISTICS))
        reports.write.mode("overwrite").parquet(settings.reports_path)
    return spark.read.schema(reports.schema).parquet(settings.reports_path)


def raw_store_to_database(
    spark: SparkSession, settings: Settings, days: DayRange | None = None
) -> LoadResult:
    """Run the scheduled pipeline: report on and aggregate the raw store, then append new statistics.

    Processes all dates unless ``days`` is given.
    """
    with stage("create tables"):
        settings.database(spark).create_tables()
        register_table(spark, settings.raw_table, settings.raw_path)
    with stage("report"):
        raw_store_reports(spark, settings.raw_table, days).write.mode(
            "overwrite"
        ).parquet(settings.raw_reports_path)
    with stage("aggregate"):
        aggregate_raw_table(spark, settings, days)
    with stage("load"):
        return load_curated(spark, replace(settings, write_mode="append"), days)


def feeds_to_map(spark: SparkSession, settings: Settings) -> None:
    """Ingest landed feed messages into the raw store, rebuild the curated table and export the map."""
    roads = settings.database(spark).read(ROADS)
    curated = curated_table(spark, settings.curated_path)
    with stage("ingest"):
        ingest_feeds(spark, settings)
    with stage("aggregate"):
        events = (
            open_raw_store(spark, settings.raw_path)
            .read()
            .filter(is_non_negative(col("speed_kmh")))
        )
        curated.overwrite(hourly_rollup(events).join(roads, "road_id", "left_semi"))
    with stage("export map"):
        export_map(roads, curated.read(), settings)


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the start and outcome of a stage, re-raising any exception."""
    logger.info("Stage '%s' started", name)
    try:
        yield
    except Exception:
        logger.error("Stage '%s' failed", name)
        raise
    logger.info("Stage '%s' succeeded", name)
