"""Tests for the jobs that modify the serving tables, in the Parquet warehouse and over JDBC."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from roadflow.jobs import aggregate, load
from roadflow.plans import loading
from roadflow.schemas import HOURLY, ROAD, STATISTIC
from roadflow.sources import ddl
from roadflow.sources.curated import curated_table
from roadflow.sources.database import READINGS, ROADS, STATISTICS, HourRange
from roadflow.sources.files import java_class
from roadflow.sources.folder_table import FolderTable
from roadflow.sources.warehouse import ConstraintViolation
from tests.building import (
    NAN,
    at,
    column,
    make_event,
    make_events_df,
    make_df,
    make_hourly_df,
    make_readings_df,
    roads,
    iso_at,
)
from tests.comparing import assert_rows, query_duckdb
from tests.failing import crash_at

STORED_ROWS = [
    (7, "A1", at(0), 30.0, 10, 1.0),
    (9, "A1", at(24), 30.0, 10, 1.0),
    (4, "A1 ", at(48), 30.0, 10, 1.0),
]


def seed_database(spark, settings):
    database = settings.database(spark)
    database.create_tables()
    database.append(ROADS, roads("A1", "A1 "))
    database.append(STATISTICS, make_df(STATISTIC, STORED_ROWS))
    return database


@pytest.fixture
def database(spark, any_settings):
    return seed_database(spark, any_settings)


def load_twice(spark, settings, mode, *rows):
    curated_table(spark, settings.curated_path).overwrite(make_hourly_df(*rows))
    return [
        load.load_curated(spark, replace(settings, write_mode=mode))[1:]
        for _ in range(2)
    ]


def test_append_deduplicates_new_keys_and_quarantines_invalid_rows(
    spark, any_settings, database
):
    duplicates = [("A1", at(1), 50.0, None, 2.0), ("A1", at(1), 40.0, 0, 2.0)]
    invalid_rows = [("Z9", at(1), 30.0), ("A1", at(2), NAN), ("A1", None, 30.0)]
    assert load_twice(
        spark, any_settings, "append", ("A1", at(0), 99.0), *duplicates, *invalid_rows
    ) == [(1, 0), (0, 0)]
    assert_rows(
        database.read(STATISTICS), [*STORED_ROWS, (10, "A1", at(1), 50.0, 0, 2.0)]
    )
    reasons = column(
        spark.read.parquet(any_settings.quarantine("statistics")), "reasons"
    )
    assert sorted(reasons) == [["known_road"], ["not_null"], ["speed_range"]]


def test_upsert_preserves_ids_and_is_idempotent(spark, any_settings, database):
    rows = [("A1", at(0), 30.5), ("A1", at(24), 30.0), ("A1", at(48), 5.0)]
    assert load_twice(spark, any_settings, "upsert", *rows) == [(1, 1), (0, 0)]
    upserted_rows = [(7, "A1", at(0), 30.5, 10, 1.0), (10, "A1", at(48), 5.0, 10, 1.0)]
    assert_rows(database.read(STATISTICS), STORED_ROWS[1:] + upserted_rows)


def test_overwrite_replaces_all_existing_rows(spark, any_settings, database):
    load_twice(spark, any_settings, "overwrite", ("A1", at(1), 5.0))
    assert_rows(database.read(STATISTICS), [(1, "A1", at(1), 5.0, 10, 1.0)])


def test_replace_recent_hours_includes_both_bounds_and_is_idempotent(
    spark, any_settings, database
):
    readings_df = make_readings_df(
        *(("A1", iso_at(hour, 30), 9.0, 5) for hour in (23, 24, 49)),
        ("Z9", iso_at(30), 9.0, 5)
    )
    for until in (None, None, at(48)):
        aggregate.replace_recent_hours(
            spark, replace(any_settings, hours_back=24), readings_df, until
        )
        actual_df = database.read(STATISTICS).select(*HOURLY.names)
        assert_rows(actual_df, [STORED_ROWS[0][1:], ("A1", at(24), 9.0, 5, 0.5)])


def test_replace_recent_hours_raises_without_roads(spark, any_settings):
    with pytest.raises(aggregate.NoRoadsError):
        aggregate.replace_recent_hours(spark, any_settings, make_readings_df())


def test_import_adds_only_missing_roads(spark, any_settings, database):
    roads_df = make_df(
        ROAD,
        [
            ("A1", "Other", 1, 1),
            ("a1", "Z", 1, 1),
            ("a1", "B", 2, 2),
            ("B2", None, 1, 1),
        ],
    )
    assert [load.import_roads(spark, any_settings, roads_df) for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows(
        database.read(ROADS), [*roads("A1", "A1 ").collect(), ("a1", "B", 2.0, 2.0)]
    )
    assert column(spark.read.parquet(any_settings.quarantine("roads")), "road_id") == [
        "B2"
    ]


def test_remove_roads_cascades_to_statistics_and_matches_ids_exactly(
    spark, any_settings, database
):
    for _ in range(2):
        load.remove_roads(
            spark,
            any_settings,
            make_df("road_id string", [("A1",), ("A1",), ("Z" * 300,), (None,)]),
        )
        assert column(database.read(ROADS), "road_id") == ["A1 "]
        assert_rows(database.read(STATISTICS), STORED_ROWS[2:])


def test_interrupted_road_removal_leaves_no_orphaned_statistics(spark, settings):
    database = seed_database(spark, settings)
    with crash_at(FolderTable, "replace", call=2):
        load.remove_roads(spark, settings, roads("A1"))
    assert (
        database.read(STATISTICS)
        .join(database.read(ROADS), "road_id", "left_anti")
        .isEmpty()
    )
    load.remove_roads(spark, settings, roads("A1"))
    assert column(database.read(ROADS), "road_id") == ["A1 "]


def test_load_readings_assigns_new_ids_and_keeps_duplicates(
    spark, any_settings, database
):
    database.append(READINGS, make_readings_df(("A1", "old", 1.0, 1), first_id=40))
    duplicate = make_event(ts="unreadable", vehicle_count=None)
    load.load_readings(
        spark,
        any_settings,
        make_events_df(duplicate, duplicate, make_event(speed_kmh=-1.0, ts="x" * 33)),
    )
    new_rows = [(row_id, "A1", "unreadable", 42.5, None) for row_id in (41, 42)]
    assert_rows(database.read(READINGS), [(40, "A1", "old", 1.0, 1), *new_rows])
    reasons = column(spark.read.parquet(any_settings.quarantine("readings")), "reasons")
    assert reasons == [["ts_length", "speed_range"]]


def test_full_dataset_load_assigns_unique_new_ids_to_valid_events(spark, data_dir):
    expected = query_duckdb(
        "SELECT road_id, ts, speed_kmh, vehicle_count FROM raw_events WHERE length(road_id) <= 64 "
        "AND length(ts) <= 32 AND isfinite(speed_kmh) AND speed_kmh >= 0 AND coalesce(vehicle_count, 0) >= 0",
        data_dir,
    )
    loaded_rows = loading.event_table_load(spark, data_dir).collect()
    assert_rows([row[1:] for row in loaded_rows], expected)
    new_ids = {row[:1] for row in loaded_rows} - set(
        query_duckdb("SELECT id FROM traffic_events", data_dir)
    )
    assert len(new_ids) == len(loaded_rows)


@pytest.mark.parametrize(
    ("row", "constraint"),
    [
        ((2, "A1", at(1), 5.0, 1, 1.0), "unique"),
        ((3, "A1", at(90), 5.0, 1, 1.0), "unique"),
        ((2, "Z9", at(2), 5.0, 1, 1.0), "foreign.key"),
        ((2, "A1", at(2), -5.0, 1, 1.0), "check"),
    ],
)
def test_constraints_persist_after_overwrite_and_failed_writes_roll_back(
    spark, any_settings, row, constraint
):
    settings = replace(any_settings, connections=1)
    existing_row = (1, "A1", at(1), 5.0, 1, 1.0)
    valid_row = (3, "A1", at(3), 5.0, 1, 1.0)
    seed_database(spark, settings).overwrite_statistics(
        make_df(STATISTIC, [existing_row])
    )
    reopened_db = settings.database(spark)
    with pytest.raises(Exception, match=constraint):
        reopened_db.append(STATISTICS, make_df(STATISTIC, [valid_row, row]))
    with pytest.raises(Exception, match=constraint):
        reopened_db.overwrite_statistics(
            make_df(STATISTIC, [existing_row, valid_row, row])
        )
    assert_rows(reopened_db.read(STATISTICS), [existing_row])


def test_warehouse_enforces_constraints_on_all_tables(spark, settings):
    database = seed_database(spark, settings)
    cases = [
        (ROADS, roads("A1"), "unique"),
        (ROADS, roads("x" * 65), "length"),
        (READINGS, make_readings_df(("A1", None, 1.0, 1)), "not_null"),
        (STATISTICS, make_df(STATISTIC, [(7, "A1", at(900), 5.0, 1, 1.0)]), "unique"),
    ]
    for table, df, constraint in cases:
        with pytest.raises(ConstraintViolation, match=constraint):
            database.append(table, df)
    with pytest.raises(ConstraintViolation, match="unique"):
        database.upsert_statistics(make_df(STATISTIC, [(7, "A1", at(24), 5.0, 1, 1.0)]))
    with pytest.raises(ValueError, match="empty table"):
        database.restore(ROADS, roads("A1"))


def test_replace_statistics_rolls_back_on_constraint_violation(database):
    with pytest.raises((Py4JJavaError, ConstraintViolation), match="foreign.key"):
        database.replace_statistics(
            HourRange(at(0), at(48)),
            make_df(STATISTIC, [(20, "Z9", at(1), 5.0, 1, 1.0)]),
        )
    assert_rows(database.read(STATISTICS), STORED_ROWS)


def test_load_or_quarantine_rows_assigns_first_matching_outcome(
    spark, any_settings, database
):
    invalid_rows = [
        ("x" * 65, None, -1.0),
        ("x" * 65, at(1), -1.0),
        ("Z9", at(1), NAN),
        ("Z9", at(1), 0.0),
    ]
    duplicates = [
        ("A1", at(0), 5.0),
        ("A1", at(1), 5.0),
        ("A1", at(1), 5.0),
        ("A1", at(1), 6.0),
    ]
    outcomes_df = load.load_or_quarantine_rows(
        spark, any_settings, STATISTICS, make_hourly_df(*invalid_rows, *duplicates)
    )
    expected = {
        "not_null": 1,
        "length": 1,
        "check": 1,
        "foreign_key": 1,
        "unique": 3,
        "stored": 1,
    }
    assert dict(outcomes_df.collect()) == expected
    assert_rows(
        database.read(STATISTICS), [*STORED_ROWS, (10, "A1", at(1), 5.0, 10, 1.0)]
    )


def test_interrupted_quarantine_replay_does_not_lose_or_duplicate_rows(spark, settings):
    database = seed_database(spark, settings)
    unknown_roads_df = make_hourly_df(
        ("B2", at(1), 5.0), ("B2", at(30), 6.0), ("Z9", at(1), 7.0)
    )
    curated_table(spark, settings.curated_path).overwrite(unknown_roads_df)
    load.load_curated(spark, settings)
    database.append(ROADS, roads("B2"))
    with crash_at(FolderTable, "replace"):
        load.replay_quarantine(spark, settings)
    for _ in range(2):
        assert load.replay_quarantine(spark, settings).inserted == 0
        assert column(
            load.statistics_quarantine_table(spark, settings).read(), "road_id"
        ) == ["Z9"]
    assert sorted(
        column(database.read(STATISTICS).filter("road_id = 'B2'"), "avg_speed")
    ) == [5.0, 6.0]


def test_retrying_partially_committed_insert_adds_remaining_rows(spark, jdbc_settings):
    database = seed_database(spark, jdbc_settings)
    rows = STORED_ROWS + [
        (row_id, "A1", at(row_id), 5.0, 1, 1.0) for row_id in range(100, 110)
    ]
    database.append(STATISTICS, make_df(STATISTIC, rows))
    assert_rows(database.read(STATISTICS), rows)


def test_tables_with_numeric_ids_use_partitioned_jdbc_reads(spark, jdbc_settings):
    statistics_df = seed_database(spark, jdbc_settings).read(STATISTICS)
    assert set(column(statistics_df.select(spark_partition_id()))) == {0, 1}


def test_jdbc_rejects_non_utc_jvm_time_zone(spark, jdbc_settings):
    time_zone = java_class(spark, "java.util.TimeZone")
    time_zone.setDefault(time_zone.getTimeZone("Europe/London"))
    try:
        with pytest.raises(RuntimeError, match="user.timezone"):
            jdbc_settings.database(spark)
    finally:
        time_zone.setDefault(time_zone.getTimeZone("UTC"))


def test_ddl_matches_sql_dialect():
    assert "utf8mb4_0900_bin" in ddl.create_table_sql(
        ROADS, ddl.get_dialect("jdbc:mysql://host/traffic")
    )
    assert "DOUBLE PRECISION" in ddl.create_table_sql(
        STATISTICS, ddl.get_dialect("jdbc:postgresql://host/traffic")
    )
    with pytest.raises(ValueError, match="Unsupported database"):
        ddl.get_dialect("jdbc:other:traffic")
