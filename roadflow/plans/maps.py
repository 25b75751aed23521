"""Queries that export, validate and import GeoJSON."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.chains import feeds_to_map
from roadflow.jobs.export import export_map, export_tiles
from roadflow.operators import audits, geojson
from roadflow.plans.sandbox import land_messages, create_sandbox
from roadflow.sources import map_files
from roadflow.sources.database import ROADS
from roadflow.sources.dataset import read_table, read_tables


def road_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measured road's coordinates, mean speed and mean congestion without writing a map file."""
    points_df = geojson.road_points(
        *read_tables(spark, data_dir, "roads", "traffic_hourly_stats")
    )
    return points_df.select(*geojson.POINT_COLUMNS)


def map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the map document and return the features read back from the file."""
    settings = create_sandbox(spark, data_dir)
    export_map(*read_tables(spark, data_dir, "roads", "traffic_hourly_stats"), settings)
    return map_files.read_document(spark, settings.map_path)


def map_tile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one document per day and tile, then read the features back with their day and tile."""
    settings = create_sandbox(spark, data_dir)
    export_tiles(
        *read_tables(spark, data_dir, "roads", "traffic_hourly_stats"), settings
    )
    features_df = map_files.read_tiles(spark, settings.tiles_path)
    return features_df.select(
        "day", "road_id", "tile_x", "tile_y", "longitude", "latitude", *geojson.MEASURES
    )


def feed_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from feed responses to the map document and return the exported features."""
    settings = create_sandbox(spark, data_dir, ROADS)
    land_messages(spark, data_dir, settings)
    feeds_to_map(spark, settings)
    return map_files.read_document(spark, settings.map_path)


def map_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all structural rule violations in the input documents and their features."""
    return geojson.find_document_violations(
        read_table(spark, data_dir, "map_documents")
    )


def map_document_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid road points from the input documents."""
    return geojson.parse_features(read_table(spark, data_dir, "map_documents"))


def map_misplaced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input road points that do not match the road register."""
    documents_df, roads_df = read_tables(spark, data_dir, "map_documents", "roads")
    return audits.find_misplaced_features(
        geojson.parse_features(documents_df), roads_df
    )
