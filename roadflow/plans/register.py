"""Queries on the road register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from roadflow.jobs.export import export_histories
from roadflow.jobs.load import import_roads, remove_roads
from roadflow.operators import register
from roadflow.plans.sandbox import create_sandbox
from roadflow.sources.database import ROADS, STATISTICS
from roadflow.sources.dataset import read_table, read_tables


def road_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the manually maintained road list and return the register with an ``inserted`` flag."""
    settings = create_sandbox(spark, data_dir, ROADS)
    import_roads(spark, settings, read_table(spark, data_dir, "road_imports"))
    existing_df = read_table(spark, data_dir, "roads").select(
        "road_id", lit(False).alias("inserted")
    )
    return (
        settings.database(spark)
        .read(ROADS)
        .join(existing_df, "road_id", "left")
        .fillna({"inserted": True})
    )


def road_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the removal requests and return each original road's ``removed`` flag and before/after stats counts."""
    settings = create_sandbox(spark, data_dir, ROADS, STATISTICS)
    remove_roads(spark, settings, read_table(spark, data_dir, "road_removals"))

    def count_by_road(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("road_id").agg(count("*").alias(alias))

    database = settings.database(spark)
    roads_df, stats_df = read_tables(spark, data_dir, "roads", "traffic_hourly_stats")
    return (
        roads_df.select("road_id")
        .join(
            database.read(ROADS).select("road_id", lit(False).alias("removed")),
            "road_id",
            "left",
        )
        .join(count_by_road(stats_df, "stats_before"), "road_id", "left")
        .join(
            count_by_road(database.read(STATISTICS), "stats_after"), "road_id", "left"
        )
        .fillna({"removed": True, "stats_before": 0, "stats_after": 0})
    )


def road_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose register entries for unregistered roads found in the raw events."""
    return register.discover_roads(*read_tables(spark, data_dir, "raw_events", "roads"))


def road_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested history record per road and return the exploded entries."""
    settings = create_sandbox(spark, data_dir)
    export_histories(
        *read_tables(spark, data_dir, "roads", "traffic_hourly_stats"), settings
    )
    return register.explode_histories(spark.read.parquet(settings.histories_path))


def road_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per road for each of the most recent hours, including hours without statistics."""
    return register.road_hour_grid(
        *read_tables(spark, data_dir, "roads", "traffic_hourly_stats")
    )
