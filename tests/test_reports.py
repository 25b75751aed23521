"""Tests for the hourly rollup and reports, using small inputs with hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from roadflow.operators import (
    audits,
    event_reports,
    hourly_reports,
    register,
    rollup,
    trends,
)
from roadflow.operators.constraints import validate_statistics
from roadflow.operators.events import filter_valid_event_time, with_partition_columns
from roadflow.schemas import HOURLY
from tests.building import (
    NAN,
    at,
    make_event,
    make_events_df,
    make_hourly_df,
    roads,
    iso_at,
)
from tests.comparing import assert_rows

FRIDAY, SATURDAY, SUNDAY = 4 * 24, 5 * 24, 6 * 24


@pytest.fixture(scope="module")
def edge_events():
    rows = [
        ("A1", iso_at(FRIDAY + 8, 15), 42.7, 18),
        ("A1", iso_at(FRIDAY + 8, 45), 17.3, None),
        ("A1", iso_at(FRIDAY + 9), 10.0, 50),
        ("B2", "unreadable", 55.0, 5),
        ("B2", None, 55.0, 5),
        ("B2", iso_at(SUNDAY, seconds=-1), 0.0, 7),
        ("C3", iso_at(SUNDAY), NAN, 3),
        ("D4", "2025-03-07T23:30:00-05:00", 30.0, 4),
        ("E5", iso_at(7, 10), -1.0, 9),
        (None, iso_at(7, 20), 20.0, 2),
    ]
    columns = ("road_id", "ts", "speed_kmh", "vehicle_count")
    return with_partition_columns(
        make_events_df(*(make_event(**dict(zip(columns, row))) for row in rows))
    )


@pytest.fixture(scope="module")
def screened(edge_events):
    return validate_statistics(
        rollup.hourly_rollup(edge_events), roads("A1", "B2", "C3", "D4", "E5")
    )


def test_hourly_rollup(edge_events):
    expected = [
        (None, at(7), 20.0, 2, 2 / 21),
        ("A1", at(FRIDAY + 8), 30.0, 18, 18 / 31),
        ("A1", at(FRIDAY + 9), 10.0, 50, 50 / 11),
        ("B2", at(SATURDAY + 23), 0.0, 7, 7.0),
        ("C3", at(SUNDAY), None, 3, None),
        ("D4", at(SATURDAY + 4), 30.0, 4, 4 / 31),
        ("E5", at(7), -1.0, 9, None),
    ]
    assert_rows(rollup.hourly_rollup(edge_events), expected)


def test_merged_partial_sums_match_full_rollup(edge_events):
    is_fast = col("speed_kmh") > 18
    fast_sums_df, slow_sums_df = (
        rollup.hourly_sums(filter_valid_event_time(edge_events.filter(condition)))
        for condition in (is_fast, ~is_fast)
    )
    assert_rows(
        rollup.add_up(fast_sums_df.union(slow_sums_df)).select(*HOURLY.names),
        rollup.hourly_rollup(edge_events),
    )


def test_summed_counts_do_not_overflow_int32():
    assert (
        rollup.hourly_rollup(make_events_df(*[make_event(vehicle_count=2**31 - 1)] * 2))
        .first()
        .vehicle_count
        == 2**32 - 2
    )


def test_event_speed_by_hour_is_ordered_with_null_first(edge_events):
    expected = [
        (None, 55.0),
        ("00", None),
        ("04", 30.0),
        ("07", 9.5),
        ("08", 30.0),
        ("09", 10.0),
        ("23", 0.0),
    ]
    assert event_reports.speed_by_hour(edge_events).collect() == expected


def test_congestion_threshold_is_exclusive(edge_events):
    assert event_reports.congested_hours(edge_events).collect() == [
        ("A1", 1),
        ("B2", 1),
        ("E5", 1),
    ]
    assert event_reports.congested_hours(edge_events, threshold=31).first() == ("A1", 2)


def test_event_day_types_use_source_date_and_skip_null_counts(edge_events):
    expected = [("weekday", 28.625, 93 / 7), ("weekend", 0.0, 5.0)]
    assert_rows(event_reports.day_type_comparison(edge_events), expected)


def test_rejected_statistics_include_rejection_reasons(screened):
    expected = [
        (None, ["not_null"]),
        ("C3", ["not_null"]),
        ("E5", ["not_null", "speed_range"]),
    ]
    assert_rows(screened.refused.select("road_id", "reasons"), expected)


def test_hourly_day_types_use_utc(screened):
    expected = [("weekday", 20.0, 34.0), ("weekend", 15.0, 5.5)]
    assert_rows(hourly_reports.day_type_comparison(screened.accepted), expected)


def test_top_congested_ordering_ignores_floating_point_noise():
    congestion_by_road = {"D4": 0.1, "B2": 0.1 + 0.2, "A1": 0.3, "C3": 7.0}
    stats_df = make_hourly_df(
        *(
            (road_id, at(0), 1.0, 1, index)
            for road_id, index in congestion_by_road.items()
        )
    )
    assert [
        row.road_id for row in hourly_reports.top_congested(stats_df, 3).collect()
    ] == ["C3", "A1", "B2"]


def test_previous_rank_includes_roads_outside_top_n():
    monday_rows = [(f"R{rank}", at(0), 1.0, 1, 10.0 - rank) for rank in range(1, 6)]
    stats_df = make_hourly_df(
        *monday_rows, ("R5", at(24), 1.0, 1, 3.0), ("R1", at(72), 1.0, 1, 3.0)
    )
    top_df = hourly_reports.daily_top_congested(stats_df, roads("R5"), top=1)
    expected = [
        (date(2025, 3, 3), "R1", None),
        (date(2025, 3, 4), "R5", 5),
        (date(2025, 3, 6), "R1", None),
    ]
    assert_rows(top_df.select("day", "road_id", "previous_rank"), expected)


def test_grid_includes_all_roads_and_both_period_boundaries():
    stats_df = make_hourly_df(*(("A1", at(hour), 30.0) for hour in (0, 1, 73)))
    grid = register.road_hour_grid(roads("A1", "B2"), stats_df).collect()
    assert len(grid) == 2 * 73
    assert {(row.road_id, row.hour_ts) for row in grid if row.measured} == {
        ("A1", at(1)),
        ("A1", at(73)),
    }
    assert register.road_hour_grid(roads("A1"), make_hourly_df()).isEmpty()


def test_histories_are_sorted_by_time_and_may_be_empty():
    histories_df = register.road_histories(
        roads("A1", "B2"), make_hourly_df(("A1", at(5), 1.0), ("A1", at(2), 9.0))
    )
    hours_by_road = {
        row.road_id: [stat.hour_ts for stat in row.stats]
        for row in histories_df.collect()
    }
    assert hours_by_road == {"A1": [at(2), at(5)], "B2": []}


def test_fills_only_short_gaps():
    stats_df = make_hourly_df(
        ("A1", at(0), 10.0, 0, 0.0),
        ("A1", at(3), 40.0, 1, 0.0),
        ("A1", at(10), 0.0, 0, 0.0),
    )
    expected = [("A1", at(1), 20.0, 1 / 3, True), ("A1", at(2), 30.0, 2 / 3, True)]
    assert_rows(trends.fill_gaps(stats_df).filter("filled"), expected)


def test_value_rules_ignore_nulls():
    events_df = make_events_df(
        make_event(),
        make_event(event_id=None, vehicle_count=None),
        make_event(event_id="x", speed_kmh=NAN),
    )
    failed_rules_df = (
        audits.event_rule_report(events_df)
        .filter("failed > 0")
        .select("rule", "checked", "failed")
    )
    assert_rows(
        failed_rules_df, [("required", 3, 1), ("uuid", 3, 1), ("speed_finite", 3, 1)]
    )


def test_reconciliation_is_limited_to_folder_time_range():
    database_df = make_hourly_df(*(("A1", at(hour), 30.0) for hour in range(5)))
    folder_speeds = [
        (1, 30.0),
        (1, 30.0000001),
        (2, 30.0),
        (2, 31.0),
        (3, NAN),
        (5, 30.0),
    ]
    reconciled_df = audits.reconcile(
        make_hourly_df(*(("A1", at(hour), speed) for hour, speed in folder_speeds)),
        database_df,
    )
    expected_statuses = [
        "equal",
        "different",
        "different",
        "only_database",
        "only_folder",
    ]
    assert [
        row.status for row in reconciled_df.orderBy("hour_ts").collect()
    ] == expected_statuses
