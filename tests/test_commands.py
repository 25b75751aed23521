"""Tests for settings and the CLI. All credentials are dummy values."""

import json
from pathlib import Path

import pytest

from roadflow import cli
from roadflow.jobs.streams import STREAMS
from roadflow.plans.sandbox import external_table_name
from roadflow.schemas import STATISTIC
from roadflow.settings import Settings
from roadflow.sources import landing
from roadflow.sources.database import ROADS, STATISTICS
from roadflow.sources.raw_store import open_raw_store, with_null_receipts
from tests.building import (
    at,
    list_data_files,
    make_event,
    make_events_df,
    make_df,
    messages,
    make_payload,
    make_readings_df,
    roads,
    iso_at,
)


@pytest.fixture
def run(settings, monkeypatch):
    monkeypatch.setenv("ROADFLOW_ROOT", settings.root)

    def run_and_assert_success(*arguments: object) -> None:
        assert cli.main(list(map(str, arguments))) == 0

    return run_and_assert_success


def test_options_override_environment_and_paths_default_under_root():
    environment = {
        "ROADFLOW_ROOT": "s3a://traffic/",
        "ROADFLOW_BATCH_SIZE": "10",
        "ROADFLOW_HOURS_BACK": "5",
    }
    settings = Settings.load(
        environment, {"hours_back": "0", "map_path": "/maps/now", "write_mode": None}
    )
    assert (settings.batch_size, settings.hours_back, settings.write_mode) == (
        10,
        0,
        "append",
    )
    assert (settings.raw_path, settings.map_path) == ("s3a://traffic/raw", "/maps/now")


@pytest.mark.parametrize(
    "values",
    [{}, {"root": "/x", "write_mode": "merge"}, {"root": "/x", "batch_size": "0"}],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings.load({}, values)


def test_settings_repr_omits_password():
    assert "made-up" not in repr(Settings("/data", database_password="made-up"))


def test_failed_command_returns_nonzero_exit_code(settings, caplog):
    assert cli.main(["replace-recent", "--root", settings.root]) == 1
    assert "Import roads" in caplog.text


def test_end_to_end_from_landing_zone_to_reports_and_map(
    spark, settings, run, tmp_path, capsys
):
    roads_csv = tmp_path / "roads.csv"
    roads_csv.write_text(
        'road_id,name,latitude,longitude\nA1,"Quay, ""East""",48.25,11.5\n'
    )
    landing.write_messages(messages(make_payload(speedKmh=13)), settings.landing_path)
    run("create-tables")
    run("import-roads", roads_csv)
    run("ingest")
    run("compact", "2025-03-03", "2025-03-03")
    run("load-events", "2025-03-03", "2025-03-03")
    run("run")
    assert "|top_congested|A1 " in capsys.readouterr().out
    run("export-map")
    [feature] = json.loads(Path(settings.map_path).read_text())["features"]
    assert feature["properties"] == {
        "road_id": "A1",
        "avg_speed": 13.0,
        "congestion_index": 0.5,
    }
    run("check-map", settings.map_path, "--output", tmp_path / "violations")
    assert spark.read.parquet(str(tmp_path / "violations")).isEmpty()


def test_maintenance_commands_on_populated_raw_store(
    spark, settings, run, tmp_path, monkeypatch, capsys
):
    database = settings.database(spark)
    date_range = ["2025-03-03"] * 2
    database.append(ROADS, roads("A1"))
    open_raw_store(spark, settings.raw_path).append(
        with_null_receipts(
            make_events_df(make_event(), make_event(2, vehicle_count=None))
        )
    )
    with external_table_name(spark) as table:
        monkeypatch.setenv("ROADFLOW_RAW_TABLE", table)
        run("report-raw")
        assert "|speed_by_hour|08 " in capsys.readouterr().out
        run("aggregate-raw")
        run("raw-to-database", "--days", "2025-03-04..")
    run("backfill", *date_range)
    run("load", "--write-mode", "upsert")
    run("report")
    assert "|weekday|42.5 " in capsys.readouterr().out

    run("load-events", *date_range)
    for command in (
        ["refresh"],
        ["export-tiles"],
        ["export-histories"],
        ["fill-counts", "2025-03-04"],
    ):
        files_before = list_data_files(settings.root)
        run(*command)
        assert list_data_files(settings.root) > files_before
    for command, *arguments in (["check-raw"], ["incidents", *date_range]):
        run(command, *arguments, "--output", tmp_path / command)
        assert spark.read.parquet(str(tmp_path / command)).isEmpty()

    (tmp_path / "gone.csv").write_text("road_id\nA1\n")
    run("remove-roads", tmp_path / "gone.csv")
    assert database.read(STATISTICS).isEmpty()


def test_query_command_writes_all_rows(spark, run, awkward_dir, tmp_path):
    run("query", "avg_speed_by_hour", awkward_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 24


def test_query_command_prints_all_rows(spark, run, awkward_dir, capsys):
    run("query", "rolling_congestion", awkward_dir)
    row_count = spark.read.parquet(
        f"{awkward_dir}/traffic_hourly_stats.parquet"
    ).count()
    assert len(capsys.readouterr().out.splitlines()) == 1 + row_count > 1000


def test_saved_models_forecast_next_day(spark, settings, run, tmp_path):
    database = settings.database(spark)
    database.append(ROADS, roads("A1", "NEW"))
    history = [
        (hour, "A1", at(hour), 10.0 if hour % 24 == 8 else 70.0, 1, 1.0)
        for hour in range(10 * 24)
    ]
    database.append(STATISTICS, make_df(STATISTIC, history))
    run("train")
    run("forecast", "--output", tmp_path / "outlook")
    rows = spark.read.parquet(str(tmp_path / "outlook")).collect()
    assert len(rows) == 2 * 24
    assert {row.hour_ts for row in rows if row.probability > 0.5} == {at(10 * 24 + 8)}
    assert all(row.predicted_speed < 20 for row in rows if row.hour_ts.hour == 8)
    assert [
        row.predicted_speed for row in rows if row.hour_ts.hour != 8
    ] == pytest.approx([70] * 46, abs=3)


@pytest.mark.parametrize("job", STREAMS)
def test_each_streaming_job_processes_available_input(spark, settings, run, job):
    low_speed_events = [
        make_event(source=source, speed_kmh=5.0) for source in ("gps", "sensor")
    ]
    make_events_df(*low_speed_events).write.parquet(f"{settings.inbox_path}/raw_events")
    sparse_readings_df = make_readings_df(
        *(("A1", iso_at(hour), 5.0, 1) for hour in (8, 12))
    )
    sparse_readings_df.write.parquet(f"{settings.inbox_path}/traffic_events")
    landing.write_messages(messages(make_payload()), settings.landing_path)
    settings.database(spark).append(ROADS, roads("A1"))
    files_before = list_data_files(settings.root)
    run("stream", job)
    assert list_data_files(settings.root) > files_before
