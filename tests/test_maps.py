import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from roadflow.operators import geojson
from roadflow.schemas import MAP_DOCUMENT
from roadflow.sources import files, map_files, small_files
from tests.building import NAN, at, make_df, make_hourly_df, roads
from tests.comparing import assert_rows
from tests.failing import crash_at

POINT = "road_id string, longitude double, latitude double, avg_speed double, congestion_index double"


def make_feature(coordinates=(11.5, 48.0), **properties) -> dict:
    geometry = {"type": "Point", "coordinates": list(coordinates)}
    return {
        "type": "Feature",
        "geometry": geometry,
        "properties": {"road_id": "A1"} | properties,
    }


def make_feature_collection(*features) -> dict:
    return {"type": "FeatureCollection", "features": list(features)}


def documents(*bodies):
    return make_df(MAP_DOCUMENT, enumerate(map(json.dumps, bodies)))


def read_ascii_json(path: Path) -> dict:
    return json.loads(path.read_text(encoding="ascii"))


@pytest.fixture
def path(tmp_path):
    return tmp_path / "map" / "roads.geojson"


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


@pytest.fixture(params=["plain", "concatenating"])
def any_file_system(request, monkeypatch):
    """Run with and without the checksum layer; the raw local file system supports concat like HDFS."""
    original_resolve = files.resolve

    def resolve_without_checksums(spark, path):
        file_system, hadoop_path = original_resolve(spark, path)
        return file_system.getRawFileSystem(), hadoop_path

    if request.param == "concatenating":
        monkeypatch.setattr(files, "resolve", resolve_without_checksums)


def test_document_is_ascii_with_longitude_first_and_preserves_null_metrics(
    spark, path, quarantine
):
    road_id = 'Köprü "\U0001f6e3"\n'
    points_df = make_df(POINT, [(road_id, 11.5, 48.0, 30.0, None)])
    map_files.write_document(points_df, str(path), quarantine)
    assert read_ascii_json(path) == make_feature_collection(
        make_feature(road_id=road_id, avg_speed=30.0, congestion_index=None)
    )
    assert_rows(map_files.read_document(spark, path.as_uri()), points_df)


@pytest.mark.usefixtures("any_file_system")
def test_write_document_merges_partitions_and_overwrites_previous_file(
    path, quarantine
):
    for num_points in (50, 0):
        points_df = make_df(
            POINT, [(f"R{number}", 1.0, 2.0, 3.0, 4.0) for number in range(num_points)]
        )
        map_files.write_document(points_df.repartition(7), str(path), quarantine)
        road_ids = [
            feature["properties"]["road_id"]
            for feature in read_ascii_json(path)["features"]
        ]
        assert len(road_ids) == len(set(road_ids)) == num_points
    assert list(path.parent.glob("[!.]*")) == [path]


def test_invalid_or_interrupted_export_preserves_previous_document(path, quarantine):
    map_files.write_document(make_df(POINT, []), str(path), quarantine)
    with pytest.raises(
        map_files.InvalidMapError, match="road 'B2' breaks the rule 'coordinates'"
    ):
        map_files.write_document(
            make_df(POINT, [("A1", 1, 2, 3, 4), ("B2", NAN, 2, 3, 4)]),
            str(path),
            quarantine,
        )
    with crash_at(files, "_concatenate"):
        map_files.write_document(
            make_df(POINT, [("A1", 1, 2, 3, 4)]), str(path), quarantine
        )
    assert read_ascii_json(path) == make_feature_collection()
    assert list(path.parent.glob("[!.]*")) == [path]


def test_writes_one_document_per_day_and_tile(tmp_path, quarantine):
    statistics_df = make_hourly_df(
        *((road_id, at(8), 30.0) for road_id in "ABCD"), ("A", at(32), 30.0)
    )
    map_files.write_tiles(
        geojson.tiled_points(roads(*"ABCD"), statistics_df),
        str(tmp_path / "tiles"),
        quarantine,
    )
    actual = [
        (
            str(file.parent.relative_to(tmp_path / "tiles")),
            len(read_ascii_json(file)["features"]),
        )
        for file in tmp_path.rglob("part-*")
    ]
    assert sorted(actual) == [
        ("day=2025-03-03/tile_x=115/tile_y=480", 3),
        ("day=2025-03-03/tile_x=115/tile_y=481", 1),
        ("day=2025-03-04/tile_x=115/tile_y=480", 1),
    ]


def test_export_without_statistics_clears_existing_tiles(spark, tmp_path, quarantine):
    for statistics_df, expected_count in (
        (make_hourly_df(("A", at(8), 30.0)), 1),
        (make_hourly_df(), 0),
    ):
        map_files.write_tiles(
            geojson.tiled_points(roads("A"), statistics_df),
            str(tmp_path / "tiles"),
            quarantine,
        )
        assert (
            map_files.read_tiles(spark, str(tmp_path / "tiles")).count()
            == expected_count
        )


def make_tiled_points_df(spark, num_points):
    return spark.range(num_points).selectExpr(
        "IF(id % 2 = 0, DATE '2025-03-03', NULL) AS day",
        "int(id % 3 - 1) AS tile_x",
        "int(id % 5) AS tile_y",
        "concat('Köprü ', id) AS road_id",
        *(f"double(id) AS {name}" for name in geojson.POINT_COLUMNS[1:]),
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_executors_list_and_read_tiles_when_path_is_mounted(
    spark, tmp_path, quarantine, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(files, "mounted_path", lambda spark, path: None)
    points_df = make_tiled_points_df(spark, 70)
    root = tmp_path / "map tiles"
    map_files.write_tiles(points_df, str(root), quarantine)
    assert {entry.name for entry in root.iterdir()} == {
        "_SUCCESS",
        "day=2025-03-03",
        "day=__HIVE_DEFAULT_PARTITION__",
    }
    actual_df = map_files.read_tiles(spark, str(root))
    assert len(actual_df.inputFiles()) == (0 if is_mounted else 30)
    assert_rows(actual_df, points_df)


def test_day_filter_prunes_other_partitions(spark, tmp_path, quarantine):
    points_df = make_tiled_points_df(spark, 10)
    root = tmp_path / "tiles"
    map_files.write_tiles(points_df, str(root), quarantine)
    # Deliberately corrupt a file in another partition with invalid UTF-8.
    next(root.glob("day=__*/*/*/part-*")).write_bytes(b"\xff")
    assert_rows(
        map_files.read_tiles(spark, str(root)).filter("day = '2025-03-03'"),
        points_df.dropna(),
    )


def test_read_lines_returns_each_line_once_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(small_files, "_SPLIT_BYTES", 4)
    lines_df = make_df(
        "part int, line string", [(1, "x" * length) for length in range(12)]
    ).coalesce(1)
    small_files.write_lines(lines_df, str(tmp_path / "lines"), ["part"])
    actual_df = small_files.read_lines(
        spark, str(tmp_path / "lines"), lines_df.select("part").schema
    )
    assert_rows(actual_df.toDF(*lines_df.columns), lines_df)


def test_interrupted_export_publishes_no_tiles(spark, tmp_path, quarantine):
    with crash_at(files, "move_contents"):
        map_files.write_tiles(
            make_tiled_points_df(spark, 10), str(tmp_path / "tiles"), quarantine
        )
    assert list((tmp_path / "tiles").iterdir()) == []


def test_schema_violations_are_reported_with_document_and_feature_index():
    cases = [
        (make_feature_collection(), []),
        (make_feature_collection(make_feature(avg_speed=None, extra="x")), []),
        ([make_feature_collection()], [(-1, "root")]),
        ({"type": "Other", "features": [7]}, [(-1, "root_type"), (0, "feature")]),
        ({"features": {}}, [(-1, "root_type"), (-1, "features")]),
        (
            make_feature_collection(make_feature(), {}),
            [(1, "feature_type"), (1, "geometry"), (1, "properties")],
        ),
        (
            make_feature_collection(make_feature([True, 2]), make_feature([1, 2, 3])),
            [(0, "coordinates"), (1, "coordinates")],
        ),
        (
            make_feature_collection(make_feature() | {"properties": []}),
            [(0, "properties")],
        ),
        (
            make_feature_collection(make_feature(road_id=5, avg_speed="1")),
            [(0, "road_id"), (0, "avg_speed")],
        ),
        (
            make_feature_collection(make_feature(congestion_index=False)),
            [(0, "congestion_index")],
        ),
    ]
    expected = [
        (doc_id, *violation)
        for doc_id, (_, violations) in enumerate(cases)
        for violation in violations
    ]
    assert_rows(
        geojson.find_document_violations(documents(*(body for body, _ in cases))),
        expected,
    )


def test_import_keeps_usable_features_from_invalid_document():
    invalid_doc = make_feature_collection(
        None,
        make_feature(avg_speed="fast", congestion_index=2),
        make_feature(road_id=None),
    )
    features_df = geojson.parse_features(
        documents(invalid_doc, invalid_doc | {"type": "Other"})
    )
    assert_rows(features_df, [(0, 1, "A1", 11.5, 48.0, None, 2.0)])


def test_rejected_export_quarantines_all_violations(spark, path, quarantine):
    with pytest.raises(map_files.InvalidMapError, match="30 violation"):
        map_files.write_document(
            make_df(POINT, [(f"R{n}", NAN, 2, 3, 4) for n in range(30)]),
            str(path),
            quarantine,
        )
    assert_rows(
        spark.read.parquet(quarantine), [(f"R{n}", "coordinates") for n in range(30)]
    )


def test_ignores_duplicate_unknown_keys_and_rejects_string_encoded_features():
    body = json.dumps(
        make_feature_collection(make_feature(note=1), json.dumps(make_feature()))
    ).replace('"note": 1', '"note": 1, "note": 2')
    documents_df = make_df(MAP_DOCUMENT, [(0, body)])
    assert_rows(geojson.find_document_violations(documents_df), [(0, 1, "feature")])
    assert_rows(
        geojson.parse_features(documents_df), [(0, 0, "A1", 11.5, 48.0, None, None)]
    )


def test_imports_document_larger_than_128_mib(spark):
    padded_feature = json.dumps(make_feature(note="x" * 2**20))
    features = repeat(lit(f"{padded_feature},"), "id")
    body = concat(
        lit(geojson.COLLECTION_PREFIX), features, lit(f"7{geojson.COLLECTION_SUFFIX}")
    )
    large_document_df = spark.range(129, 130).select(
        col("id").alias("document_id"), body.alias("body")
    )
    assert geojson.parse_features(large_document_df).count() == 129
