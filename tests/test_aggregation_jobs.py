import logging
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from roadflow.functions.times import DayRange
from roadflow.jobs import aggregate, chains
from roadflow.operators.event_reports import raw_store_reports
from roadflow.plans.sandbox import external_table_name
from roadflow.schemas import HOURLY
from roadflow.sources import landing, map_files
from roadflow.sources.curated import curated_table
from roadflow.sources.database import READINGS, ROADS, STATISTICS
from roadflow.sources.folder_table import FolderTable
from roadflow.sources.raw_store import open_raw_store, with_null_receipts
from tests.building import (
    at,
    column,
    list_data_files,
    make_event,
    make_events_df,
    make_hourly_df,
    messages,
    make_payload,
    make_readings_df,
    roads,
    iso_at,
)
from tests.comparing import assert_rows
from tests.failing import crash_at


def test_main_pipeline_stops_on_failure_and_reruns_idempotently(
    spark, any_settings, caplog
):
    database = any_settings.database(spark)
    database.append(ROADS, roads("A1"))
    database.append(
        READINGS,
        make_readings_df(("A1", iso_at(8), 9.0, 20), ("Z9", iso_at(8), 50.0, 1)),
    )
    with caplog.at_level(logging.INFO, chains.__name__), crash_at(
        aggregate, "load_curated"
    ):
        chains.aggregate_and_report(spark, any_settings)
    assert caplog.messages[1::2] == [
        "Stage 'create tables' succeeded",
        "Stage 'aggregate' failed",
    ]
    assert not Path(any_settings.reports_path).exists()

    expected_reports = [
        ("speed_by_hour", "8", 9.0, None, None),
        ("top_congested", "A1", None, None, 2.0),
        ("day_type", "weekday", 9.0, 20.0, None),
    ]
    for _ in range(2):
        assert_rows(chains.aggregate_and_report(spark, any_settings), expected_reports)
    assert_rows(database.read(STATISTICS), [(1, "A1", at(8), 9.0, 20, 2.0)])
    assert sorted(column(curated_table(spark, any_settings.curated_path).read())) == [
        "A1",
        "Z9",
    ]
    assert column(
        spark.read.parquet(any_settings.quarantine("statistics")), "road_id"
    ) == ["Z9"]


def test_feed_pipeline_writes_no_map_on_failure_and_recovers_on_rerun(spark, settings):
    settings.database(spark).append(ROADS, roads("A1"))
    input_messages = messages(
        make_payload(1, speedKmh=13),
        make_payload(2, speedKmh=-1),
        make_payload(3, roadId="Z9"),
    )
    landing.write_messages(input_messages, settings.landing_path)
    with crash_at(chains, "hourly_rollup"):
        chains.feeds_to_map(spark, settings)
    assert not Path(settings.map_path).exists()
    chains.feeds_to_map(spark, settings)
    assert_rows(
        map_files.read_document(spark, settings.map_path),
        [("A1", 11.5, 48.0, 13.0, 0.5)],
    )


def test_date_range_run_reads_and_writes_only_partitions_in_range(
    spark, settings, capsys
):
    database = settings.database(spark)
    tuesday = DayRange(date(2025, 3, 4), date(2025, 3, 4))
    database.append(ROADS, roads("A1"))
    curated = curated_table(spark, settings.curated_path)
    curated.overwrite(make_hourly_df(("A1", at(0), 30.0)))
    raw_events = [
        make_event(dt="2025-03-04", ts=iso_at(hour), speed_kmh=13.0)
        for hour in (23, 24, 48)
    ]
    open_raw_store(spark, settings.raw_path).append(
        with_null_receipts(make_events_df(*raw_events))
    )
    # Add a deliberately corrupt file so that any job reading Monday's partition fails.
    corrupt_file = Path(
        settings.raw_path, "dt=2025-03-03/hour=08/region=harbor/part-0.json.gz"
    )
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("not gzip")
    with external_table_name(spark) as table:
        runs = [
            chains.raw_store_to_database(
                spark, replace(settings, raw_table=table), tuesday
            )
            for _ in range(2)
        ]
        raw_store_reports(spark, table, tuesday).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*dt#\d+ >= 2025-03-04", capsys.readouterr().out
    )
    assert [run.inserted for run in runs] == [1, 0]
    assert_rows(database.read(STATISTICS), [(1, "A1", at(24), 13.0, 7, 0.5)])
    assert sorted(column(curated.read(), "hour_ts")) == [at(0), at(24)]
    report_names = column(spark.read.parquet(settings.raw_reports_path))
    assert sorted(report_names) == ["congested_hours", "day_type", "speed_by_hour"]


def test_backfill_overwrites_only_partitions_in_range(spark, settings):
    curated = curated_table(spark, settings.curated_path)
    curated.overwrite(
        make_hourly_df(*(("OLD", at(24 * day), 30.0) for day in range(3)))
    )
    monday_files = list_data_files(f"{curated.root}/day=2025-03-03")
    # The first reading is on Monday in local time but Tuesday in UTC; the second is the reverse.
    readings_df = make_readings_df(
        ("A1", "2025-03-03T23:30:00-05:00", 9.0, 5),
        ("A1", "2025-03-04T01:00:00+03:00", 9.0, 5),
    )
    for _ in range(2):
        aggregate.backfill_curated(
            spark, settings, readings_df, date(2025, 3, 4), date(2025, 3, 5)
        )
        assert_rows(
            curated.read(),
            make_hourly_df(("OLD", at(0), 30.0), ("A1", at(28), 9.0, 5, 0.5)),
        )
    assert list_data_files(f"{curated.root}/day=2025-03-03") == monday_files


def test_backfill_rejects_table_not_partitioned_by_day(spark, settings):
    make_hourly_df(("A1", at(0), 30.0)).write.parquet(settings.curated_path)
    with pytest.raises(ValueError, match="no folder per day"):
        aggregate.backfill_curated(
            spark, settings, make_readings_df(), date(2025, 3, 4), date(2025, 3, 5)
        )


@pytest.mark.parametrize(
    "step", ["_save_state", "_write"], ids=["before the commit", "after the commit"]
)
def test_refresh_retried_after_crash_counts_late_event_exactly_once(
    spark, settings, step
):
    statistics = aggregate.running_statistics(spark, settings.path("running"))
    initial_rows = [("A1", iso_at(8), 10.0, 1), ("A1", iso_at(32), 9.0, 1)]
    aggregate.refresh_statistics(make_readings_df(*initial_rows), statistics)
    tuesday_files = list_data_files(f"{statistics.root}/day=2025-03-04")

    all_readings_df = make_readings_df(*initial_rows, ("A1", iso_at(8, 5), 28.0, 3))
    with crash_at(FolderTable, step):
        aggregate.refresh_statistics(all_readings_df, statistics)
    aggregate.refresh_statistics(all_readings_df, statistics)
    expected = [("A1", at(8), 19.0, 4, 0.2, 2), ("A1", at(32), 9.0, 1, 0.1, 1)]
    assert_rows(statistics.read().select(*HOURLY.names, "last_run"), expected)
    assert list_data_files(f"{statistics.root}/day=2025-03-04") == tuesday_files
