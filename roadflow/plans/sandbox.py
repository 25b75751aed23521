"""Isolated copies of a dataset's tables for jobs to run against."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadflow.scratch import ScratchDir
from roadflow.session import session_option
from roadflow.settings import Settings
from roadflow.sources import landing
from roadflow.sources.database import Table
from roadflow.sources.dataset import read_table
from roadflow.sources.raw_store import (
    open_raw_store,
    register_table,
    with_null_receipts,
)
from roadflow.sources.warehouse import Warehouse


def create_sandbox(
    spark: SparkSession, data_dir: str, *tables: Table, **options: str
) -> Settings:
    """Return settings rooted in a new scratch directory, with the warehouse seeded from the dataset's ``tables``."""
    settings = Settings(ScratchDir(spark).root, **options)
    warehouse = Warehouse(spark, settings.database_url, settings.buckets)
    if tables:
        warehouse.create_tables()
    for table in tables:
        warehouse.restore(table, read_table(spark, data_dir, table.name))
    return settings


@contextmanager
def raw_table_sandbox(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Iterator[Settings]:
    """Yield a sandbox with the dataset's events in a JSON raw store, registered as an external table until exit."""
    with external_table_name(spark) as table_name:
        settings = create_sandbox(spark, data_dir, *tables, raw_table=table_name)
        open_raw_store(spark, settings.raw_path).append(
            read_stored_events(spark, data_dir)
        )
        register_table(spark, table_name, settings.raw_path)
        yield settings


@contextmanager
def external_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table from the catalog on exit."""
    name = f"raw_events_{uuid.uuid4().hex}"
    # Spark would otherwise launch one file listing task per partition directory.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    try:
        with session_option(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_parallelism,
        ):
            yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def land_messages(spark: SparkSession, data_dir: str, settings: Settings) -> None:
    landing.create_feed_directories(spark, settings.landing_path)
    landing.write_messages(
        read_table(spark, data_dir, "feed_messages"),
        settings.landing_path,
        settings.landing_format,
    )


def read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's raw events, conformed to the raw store schema."""
    return with_null_receipts(read_table(spark, data_dir, "raw_events"))


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` while its source tables still exist."""
    return ScratchDir(df.sparkSession).keep(df)
