"""Read and write the map's GeoJSON files.

Each feature is on its own line. The file is still a single JSON document, but Spark can write and read it line by
line instead of holding it in memory as one value.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, from_json, lag, lead, lit, ltrim, when
from pyspark.sql.types import StructType

from roadflow.operators.geojson import (
    COLLECTION_PREFIX,
    COLLECTION_SUFFIX,
    MEASURES,
    TILE_COLUMNS,
    find_document_violations,
    feature_json,
)
from roadflow.scratch import ScratchDir
from roadflow.sources import files, small_files

_MAX_REPORTED_VIOLATIONS = 20
_FEATURE_SCHEMA = """
    geometry struct<coordinates: array<double>>,
    properties struct<road_id: string, avg_speed: double, congestion_index: double>
"""


class InvalidMapError(ValueError):
    """Raised when features fail structural validation. No map output is written."""


def write_document(points: DataFrame, path: str, quarantine_path: str) -> None:
    """Write a FeatureCollection with one point per road, atomically replacing any existing file.

    Features are built and validated in parallel. They are also written in parallel if the file system supports
    concatenation; otherwise a single task writes them. Every feature line except the first starts with a comma.
    """
    spark = points.sparkSession

    def make_line_df(position: int, line: str) -> DataFrame:
        return (
            spark.range(position, position + 1, numPartitions=1)
            .toDF("place")
            .withColumn("line", lit(line))
        )

    with ScratchDir(spark) as scratch:
        features = _with_validated_features(points, quarantine_path, scratch)
        first_feature = features.agg(F.min("feature")).first()[0]
        body_df = features.filter(col("feature") != first_feature).select(
            lit(1), concat(lit(","), "feature")
        )
        header_df = make_line_df(
            0,
            (
                f"{COLLECTION_PREFIX}\n{first_feature}"
                if first_feature
                else COLLECTION_PREFIX
            ),
        )
        lines = header_df.union(body_df).union(make_line_df(2, COLLECTION_SUFFIX))
        if not files.can_concatenate(spark, path):
            lines = lines.coalesce(1).sortWithinPartitions("place")
        with files.assembled_file(spark, path) as parts_dir:
            lines.select("line").write.save(
                parts_dir, **small_files.SINGLE_FILE_OPTIONS
            )


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read road points written by ``write_document``. For other GeoJSON files, see ``geojson.parse_features``."""
    return _parse_points(spark.read.text(path))


def write_tiles(points: DataFrame, root: str, quarantine_path: str) -> None:
    """Write one FeatureCollection per ``day=/tile_x=/tile_y=`` partition, line by line in ``road_id`` order."""
    tile_window = Window.partitionBy(*TILE_COLUMNS).orderBy("road_id")
    prefix = when(
        lag("road_id").over(tile_window).isNull(), f"{COLLECTION_PREFIX}\n"
    ).otherwise(",")
    suffix = when(
        lead("road_id").over(tile_window).isNull(), f"\n{COLLECTION_SUFFIX}"
    ).otherwise("")
    with ScratchDir(points.sparkSession) as scratch:
        lines = (
            _with_validated_features(points, quarantine_path, scratch)
            .repartition(*TILE_COLUMNS)
            .withColumn("line", concat(prefix, "feature", suffix))
            .sortWithinPartitions(*TILE_COLUMNS, "road_id")
            .select(*TILE_COLUMNS, "line")
        )
        small_files.write_lines(lines, root, TILE_COLUMNS)


def read_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Read all road points written by ``write_tiles``, including the day and tile partition columns."""
    return _parse_points(
        small_files.read_lines(
            spark, root, StructType.fromDDL("day date, tile_x int, tile_y int")
        )
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read files from any source as one row each, with ``document_id`` (the file path) and ``body`` columns."""
    raw_df = spark.read.text(path, wholetext=True)
    return raw_df.select(
        col("_metadata.file_path").alias("document_id"), col("value").alias("body")
    )


def _with_validated_features(
    points: DataFrame, quarantine_path: str, scratch: ScratchDir
) -> DataFrame:
    """Add a ``feature`` JSON column and validate its exact text, wrapped in the collection prefix and suffix.

    If validation fails, quarantine all violations as ``road_id`` and ``rule`` and raise ``InvalidMapError``.
    """
    features = scratch.keep(points.withColumn("feature", feature_json()))
    body = concat(lit(COLLECTION_PREFIX), "feature", lit(COLLECTION_SUFFIX))
    document_violations = find_document_violations(
        features.select(col("road_id").alias("document_id"), body.alias("body"))
    )
    violations = document_violations.select(col("document_id").alias("road_id"), "rule")
    if examples := violations.orderBy("road_id", "rule").take(_MAX_REPORTED_VIOLATIONS):
        violations.write.mode("overwrite").parquet(quarantine_path)
        summary = f"The map has {violations.count()} violation(s), all listed in {quarantine_path}:"
        raise InvalidMapError(
            "\n".join(
                [
                    summary,
                    *(
                        f"road {road_id!r} breaks the rule {rule!r}"
                        for road_id, rule in examples
                    ),
                ]
            )
        )
    return features


def _parse_points(lines: DataFrame) -> DataFrame:
    feature = from_json(ltrim("value", lit(",")), _FEATURE_SCHEMA)
    coordinates = col("feature.geometry.coordinates")
    return (
        lines.filter(~col("value").isin(COLLECTION_PREFIX, COLLECTION_SUFFIX))
        .withColumn("feature", feature)
        .select(
            *(name for name in lines.columns if name != "value"),
            "feature.properties.road_id",
            coordinates[0].alias("longitude"),
            coordinates[1].alias("latitude"),
            *(f"feature.properties.{name}" for name in MEASURES),
        )
    )
