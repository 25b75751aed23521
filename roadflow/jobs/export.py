"""Jobs that export roads and their hourly statistics for downstream applications."""

from pyspark.sql import DataFrame

from roadflow.operators.geojson import road_points, tiled_points
from roadflow.operators.register import road_histories
from roadflow.settings import Settings
from roadflow.sources import map_files


def export_map(roads: DataFrame, hourly_df: DataFrame, settings: Settings) -> None:
    """Write a single validated GeoJSON document with a point for each road that has measurements."""
    map_files.write_document(
        road_points(roads, hourly_df), settings.map_path, settings.quarantine("map")
    )


def export_tiles(roads: DataFrame, hourly_df: DataFrame, settings: Settings) -> None:
    """Write the map as one small validated document per day and tile."""
    map_files.write_tiles(
        tiled_points(roads, hourly_df),
        settings.tiles_path,
        settings.quarantine("tiles"),
    )


def export_histories(
    roads: DataFrame, hourly_df: DataFrame, settings: Settings
) -> None:
    """Write one nested Parquet record per road with its full hourly history."""
    road_histories(roads, hourly_df).write.mode("overwrite").parquet(
        settings.histories_path
    )
