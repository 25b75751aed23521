"""Readers for a dataset: a directory containing a snapshot of the traffic tables, one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas

TABLES = {
    "feed_messages": schemas.FEED_MESSAGE,
    "raw_events": schemas.RAW_EVENT,
    "traffic_events": schemas.READING,
    "roads": schemas.ROAD,
    "traffic_hourly_stats": schemas.STATISTIC,
    "curated_hourly": schemas.HOURLY,
    "road_imports": schemas.ROAD,
    "road_removals": schemas.ROAD_REMOVAL,
    "map_documents": schemas.MAP_DOCUMENT,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
