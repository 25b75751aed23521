"""Build, validate and parse the map's GeoJSON: a FeatureCollection with one Point per road."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
    to_json,
    when,
)

from roadflow.functions.geo import grid_index
from roadflow.functions.json_values import (
    as_list,
    as_number,
    as_object,
    as_string,
    parse_document,
    get_member,
)
from roadflow.operators.frames import with_column_evaluated_once
from roadflow.operators.rules import Rules, all_of, failed_rules

COLLECTION_PREFIX = '{"type":"FeatureCollection","features":['
COLLECTION_SUFFIX = "]}"

MEASURES = ("avg_speed", "congestion_index")
POINT_COLUMNS = ("road_id", "longitude", "latitude", *MEASURES)
TILE_COLUMNS = ("day", "tile_x", "tile_y")
TILES_PER_DEGREE = 10

_ASCII_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def road_points(roads: DataFrame, hourly: DataFrame, *extra_keys: Column) -> DataFrame:
    """Average speed and congestion by road and ``extra_keys``, with coordinates. Omits roads without statistics."""
    means = hourly.groupBy("road_id", *extra_keys).agg(
        *(avg(name).alias(name) for name in MEASURES)
    )
    return means.join(roads.select("road_id", "longitude", "latitude"), "road_id")


def tiled_points(
    roads: DataFrame, hourly: DataFrame, tiles_per_degree: int = TILES_PER_DEGREE
) -> DataFrame:
    """Return daily ``road_points`` with their map tile indices."""
    return road_points(
        roads, hourly, col("hour_ts").cast("date").alias("day")
    ).withColumns(
        {
            "tile_x": grid_index(col("longitude"), tiles_per_degree),
            "tile_y": grid_index(col("latitude"), tiles_per_degree),
        }
    )


def feature_json() -> Column:
    """Serialize a ``road_points`` row as a single-line, ASCII-only Feature. Missing measures stay ``null``."""
    geometry = struct(
        lit("Point").alias("type"), array("longitude", "latitude").alias("coordinates")
    )
    feature = struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        struct("road_id", *MEASURES).alias("properties"),
    )
    return to_json(feature, _ASCII_JSON_OPTIONS)


def find_document_violations(documents: DataFrame) -> DataFrame:
    """Return one row per rule violation in each ``body``. Document-level violations have feature index -1."""
    root, features = col("root"), col("features")
    document_rules = {
        "root": root.isNotNull(),
        "root_type": when(root.isNotNull(), _has_type(root, "FeatureCollection")),
        "features": when(root.isNotNull(), features.isNotNull()),
    }
    validated = _with_parsed_root(documents).select(
        "document_id", features, failed_rules(document_rules).alias("own")
    )
    index = col("feature_index")
    # Attach document-level violations to the first feature's row so the JSON is parsed only once.
    violations = array(
        when(coalesce(index, lit(0)) == 0, _violations_struct(lit(-1), col("own"))),
        when(
            index.isNotNull(), _violations_struct(index, failed_rules(_feature_rules()))
        ),
    )
    return (
        _explode_features(validated)
        .select("document_id", inline(violations))
        .select("document_id", "feature_index", explode("rules").alias("rule"))
    )


def parse_features(documents: DataFrame) -> DataFrame:
    """Extract valid road points from FeatureCollections. Invalid measures become null without dropping the point."""
    collections = _with_parsed_root(documents).filter(
        _has_type(col("root"), "FeatureCollection")
    )
    is_valid = all_of(
        rule for name, rule in _feature_rules().items() if name not in MEASURES
    )
    return (
        _explode_features(collections.select("document_id", "features"))
        .filter(is_valid)
        .select("document_id", "feature_index", *POINT_COLUMNS)
    )


def _with_parsed_root(documents: DataFrame) -> DataFrame:
    parsed = with_column_evaluated_once(
        documents, "root", parse_document(col("body"), "type", "features")
    )
    return with_column_evaluated_once(
        parsed, "features", as_list(get_member(col("root"), "features"))
    )


def _explode_features(documents: DataFrame) -> DataFrame:
    """Explode ``features`` and extract the correctly typed members. A document without features yields one row."""
    other_cols = [name for name in documents.columns if name != "features"]
    df = documents.select(
        *other_cols, posexplode_outer("features").alias("feature_index", "element")
    )
    nested_cols = {
        "feature": as_object(col("element"), "type", "geometry", "properties"),
        "geometry": as_object(
            get_member(col("feature"), "geometry"), "type", "coordinates"
        ),
        "properties": as_object(
            get_member(col("feature"), "properties"), "road_id", *MEASURES
        ),
        "coordinates": as_list(get_member(col("geometry"), "coordinates")),
    }
    for name, expr in nested_cols.items():
        df = with_column_evaluated_once(df, name, expr)
    return df.withColumns(
        {
            "road_id": as_string(get_member(col("properties"), "road_id")),
            "longitude": as_number(get("coordinates", 0)),
            "latitude": as_number(get("coordinates", 1)),
            **{
                name: as_number(get_member(col("properties"), name))
                for name in MEASURES
            },
        }
    )


def _feature_rules() -> Rules:
    """Return the feature validation rules. A nested field's rule is null, and so passes, if its parent failed."""
    feature = col("feature")
    properties = col("properties")
    is_point = _has_type(col("geometry"), "Point")
    is_pair = (
        col("longitude").isNotNull()
        & col("latitude").isNotNull()
        & (size("coordinates") == 2)
    )
    return {
        "feature": feature.isNotNull(),
        "feature_type": when(feature.isNotNull(), _has_type(feature, "Feature")),
        "geometry": when(feature.isNotNull(), is_point),
        "coordinates": when(is_point, is_pair),
        "properties": when(feature.isNotNull(), properties.isNotNull()),
        "road_id": when(properties.isNotNull(), col("road_id").isNotNull()),
        **{
            name: get_member(properties, name).isNull() | col(name).isNotNull()
            for name in MEASURES
        },
    }


def _has_type(json_object: Column, expected_type: str) -> Column:
    return as_string(get_member(json_object, "type")).eqNullSafe(expected_type)


def _violations_struct(feature_index: Column, rules: Column) -> Column:
    return struct(feature_index.alias("feature_index"), rules.alias("rules"))
