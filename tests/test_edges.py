"""Boundary tests with hand-computed results for values below, at and above each threshold."""

from datetime import date

from roadflow.models import regression
from roadflow.operators import (
    audits,
    event_reports,
    hourly_reports,
    register,
    sensors,
    trends,
)
from roadflow.operators.events import count_field_corrections
from tests.building import (
    INFINITY,
    NAN,
    at,
    make_event,
    make_events_df,
    make_df,
    make_hourly_df,
    make_readings_df,
    roads,
    iso_at,
)
from tests.comparing import assert_rows

SATURDAY = 5 * 24
WEEKDAYS = [day for day in range(14) if day % 7 < 5]


def test_constraint_report_counts_violations_per_rule_and_allows_zero():
    curated_df = make_hourly_df(
        ("A1", at(0), 0.0, 0, 0.0),
        ("A1", at(1), -0.1, -1, INFINITY),
        ("A1", at(1), NAN, None, -0.1),
        ("a1", at(2), 1.0),
        ("A1", at(3), 1.0),
        *[(None, at(0), 1.0)] * 2,
    )
    report_df = audits.constraint_report(
        curated_df,
        roads("A1"),
        make_hourly_df(*(("A1", at(hour), 9.0) for hour in (0, 2, 3))),
    )
    expected_violations = {
        "not_null": 3,
        "speed_range": 2,
        "count_range": 1,
        "index_range": 2,
    }
    expected_violations |= {"known_road": 1, "unique_key": 2, "new_key": 2}
    assert_rows(
        report_df, [(rule, 7, count) for rule, count in expected_violations.items()]
    )


def test_duplicate_keys_require_two_rows_and_use_null_and_nan_safe_equality():
    identical_rows = [("A1", at(0), NAN, None, 1.0)] * 2
    conflicting_rows = [("A1", at(1), 5.0), ("A1", at(1), 5.0), ("A1", at(1), None)]
    curated_df = make_hourly_df(
        *identical_rows,
        *conflicting_rows,
        ("A1 ", at(0), 5.0),
        *[("A1", None, 5.0)] * 2,
    )
    assert_rows(
        audits.find_duplicate_keys(curated_df),
        [("A1", at(0), 2, 1), ("A1", at(1), 3, 2)],
    )


def test_orphan_roads_include_unknown_roads_and_roads_without_statistics():
    curated_df = make_hourly_df(
        ("A1", at(0), 1.0),
        ("a1", at(5), 1.0),
        ("a1", at(2), 1.0),
        ("", None, 1.0),
        (None, at(0), 1.0),
    )
    expected = [
        ("a1", "unknown_road", 2, at(2), at(5)),
        ("", "unknown_road", 1, None, None),
    ]
    assert_rows(
        audits.find_orphan_roads(curated_df, roads("A1", "B2")),
        [*expected, ("B2", "no_statistics", 0, None, None)],
    )


def test_grain_comparison_weights_each_average_differently():
    readings_df = make_readings_df(
        ("A1", iso_at(8), 10.0, 1),
        ("A1", iso_at(8, 59, 59), 20.0, None),
        ("A1", iso_at(32), 60.0, 4),
        ("A1", iso_at(9), 50.0, 0),
        ("A1", "soon", 99.0, 9),
    )
    assert_rows(
        event_reports.grain_comparison(readings_df),
        [(8, 3, 2, 30.0, 37.5, 50.0), (9, 1, 1, 50.0, 50.0, None)],
    )


def test_region_summary_distinguishes_null_groups_from_subtotals():
    events_df = make_events_df(
        make_event(speed_kmh=-10.0),
        make_event(
            region=None, dt=None, road_id=None, speed_kmh=NAN, vehicle_count=None
        ),
    )
    harbor_metrics = (1, 1, -10.0, 7)
    null_group_metrics = (1, 0, None, 0)
    total_metrics = (2, 1, -10.0, 7)
    expected = [
        ("day", "Northport", "harbor", "2025-03-03", *harbor_metrics),
        ("day", "Northport", None, None, *null_group_metrics),
        ("region", "Northport", "harbor", None, *harbor_metrics),
        ("region", "Northport", None, None, *null_group_metrics),
        ("city", "Northport", None, None, *total_metrics),
        ("total", None, None, None, *total_metrics),
    ]
    assert_rows(event_reports.region_summary(events_df), expected)


def test_peak_hours_breaks_ties_by_earliest_hour():
    rows = [
        (7, 0.1, 10),
        (31, 0.2, 30),
        (17, 0.15, 20),
        (SATURDAY - 1, 50.0, 19),
        (SATURDAY, 80.0, 1),
    ]
    result_df = hourly_reports.peak_hours(
        make_hourly_df(
            *(("A1", at(hour), speed, count, 1.0) for hour, speed, count in rows)
        )
    )
    assert_rows(
        result_df,
        [("A1", "weekday", 3, 7, 20.0, 7, 0.15), ("A1", "weekend", 1, 0, 1.0, 0, 80.0)],
    )


def test_week_over_week_pairs_rows_exactly_168_hours_apart():
    rows = [
        (0, 10.0, 4),
        (168, 20.0, 6),
        (5, 30.0, 4),
        (173, 60.0, 6),
        (174, 99.0, 9),
        (24, 1.0, 0),
        (192, 2.0, 3),
    ]
    result_df = trends.week_over_week(
        make_hourly_df(
            *(("A1", at(hour), speed, count, 1.0) for hour, speed, count in rows)
        )
    )
    monday = date(2025, 3, 10)
    tuesday = date(2025, 3, 11)
    assert_rows(
        result_df,
        [
            ("A1", monday, 2, 40.0, 20.0, 12, 8, 1.5),
            ("A1", tuesday, 1, 2.0, 1.0, 3, 0, None),
        ],
    )


def test_anomalies_require_eight_rows_and_score_beyond_threshold():
    speeds_by_road = {
        "EIGHT": [10.0, 46.0, 48.0, 49.0, 51.0, 52.0, 54.0, 56.0],
        "SEVEN": [10.0, *[50.0] * 6],
        "LIMIT": [3.5 * 1.4826, 5.2, *[0.0] * 6],
    }
    hourly_df = make_hourly_df(
        *(
            (road_id, at(24 * day), speed)
            for road_id, speeds in speeds_by_road.items()
            for day, speed in zip(WEEKDAYS, speeds)
        )
    )
    expected = [
        ("EIGHT", at(0), 10.0, 50.0, 3.0, -40 / (3 * 1.4826)),
        ("LIMIT", at(24), 5.2, 0.0, 0.0, 5.2 / 1.4826),
    ]
    assert_rows(trends.detect_speed_anomalies(hourly_df), expected)


def test_calibration_requires_ten_pairs():
    def make_source_events(source: str, speeds: list[float]) -> list[dict]:
        return [
            make_event(source=source, ts=iso_at(hour), speed_kmh=speed)
            for hour, speed in enumerate(speeds)
        ]

    speeds = [float(speed) for speed in range(10)]
    sensor_events = make_source_events("sensor", [3 + 2 * speed for speed in speeds])
    events_df = make_events_df(
        *sensor_events,
        *make_source_events("api", speeds),
        *make_source_events("gps", speeds[:9]),
    )
    assert_rows(
        regression.fit_source_calibration(events_df),
        [("harbor", "api", 10, 3.0, 2.0, 0.0)],
    )


def test_discovered_road_location_is_median_of_even_number_of_coordinates():
    coordinates = [
        (1.0, 40.0),
        (2.0, 10.0),
        (4.0, 20.0),
        (80.0, 30.0),
        (0.0, 0.0),
        (91.0, 0.0),
    ]
    unknown_road_events = [
        make_event(road_id=" a1", latitude=latitude, longitude=longitude)
        for latitude, longitude in coordinates
    ]
    events_df = make_events_df(
        *unknown_road_events,
        make_event(road_id="Z9", latitude=None),
        make_event(road_id=""),
        make_event(),
    )
    expected = [(" a1", 6, 3.0, 25.0, "A1"), ("Z9", 1, None, None, None)]
    assert_rows(register.discover_roads(events_df, roads("a1", "A1")), expected)


def test_gps_events_match_sensor_readings_up_to_600_seconds_old():
    sensor_events = [
        make_event(ts=iso_at(23, 55), speed_kmh=speed) for speed in (40.0, 60.0)
    ]
    speed_by_offset = {-1: 1.0, 0: 45.0, 600: 65.0, 600.001: 1.0}
    gps_events = [
        make_event(source="gps", ts=iso_at(23, 55, offset), speed_kmh=speed)
        for offset, speed in speed_by_offset.items()
    ]
    result_df = sensors.gps_sensor_agreement(
        make_events_df(
            *sensor_events, *gps_events, make_event(source="gps", road_id="B2")
        )
    )
    assert_rows(
        result_df, [("A1", 4, 2, 55.0, 50.0, 10.0), ("B2", 1, 0, None, None, None)]
    )


def test_reporting_gap_must_exceed_one_hour():
    events_df = make_events_df(
        *(make_event(ts=iso_at(seconds=second)) for second in (0, 0, 3600, 7200.5)),
        make_event(source="gps"),
    )
    assert_rows(
        sensors.find_reporting_gaps(events_df),
        [("A1", "sensor", at(1), at(2, 0, 0.5), 3600.5)],
    )


def test_delay_profile_does_not_flag_delays_of_zero_or_exactly_one_hour():
    events_df = make_events_df(
        *(
            make_event(ts=iso_at(8, 0, 0.9), ingest_ts=iso_at(8, 0, delay))
            for delay in (-1, 0, 3600, 3601)
        )
    )
    assert_rows(
        sensors.delay_profile(events_df),
        [("sensor", date(2025, 3, 3), 4, 1, 1, 0, 3601, 3601)],
    )


def test_rolling_window_excludes_row_exactly_24_hours_earlier():
    result_df = trends.rolling_congestion(
        make_hourly_df(("A1", at(0), 9.0), ("A1", at(23), 29.0), ("A1", at(24), 49.0))
    )
    expected = [
        (at(0), 1, 9.0, 10, 1.0),
        (at(23), 2, 19.0, 20, 1.0),
        (at(24), 2, 39.0, 20, 0.5),
    ]
    assert_rows(result_df, [("A1", *row) for row in expected])


def test_congestion_episode_spans_midnight_and_ends_at_20_kmh_or_missing_hour():
    speed_by_hour = {23: 19.9, 24: 5.0, 25: 20.0, 26: 7.0, 28: 8.0}
    result_df = trends.find_congestion_episodes(
        make_hourly_df(
            *(
                ("A1", at(hour), speed, 10, hour)
                for hour, speed in speed_by_hour.items()
            )
        )
    )
    expected = [
        (at(23), at(24), 2, 5.0, 20, 24.0),
        (at(26), at(26), 1, 7.0, 10, 26.0),
        (at(28), at(28), 1, 8.0, 10, 28.0),
    ]
    assert_rows(result_df, [("A1", *row) for row in expected])


def test_percentiles_are_interpolated_and_index_is_null_for_zero_speed():
    readings_df = make_readings_df(
        *(("A1", "", speed, 1) for speed in (10.0, 20.0, 40.0, 80.0)),
        ("B2", "", 0.0, 1),
    )
    expected = [("A1", 4, 11.5, 30.0, 62.0, 62 / 11.5), ("B2", 1, 0.0, 0.0, 0.0, None)]
    assert_rows(event_reports.travel_time_reliability(readings_df), expected)


def test_stuck_run_requires_ten_identical_positive_speeds():
    speeds = [*[7.0] * 9, *[0.1] * 10, *[0.0] * 10]
    readings_df = make_readings_df(
        *(
            ("A1", iso_at(minutes=index // 2), speed, 1)
            for index, speed in enumerate(speeds)
        )
    )
    assert_rows(
        sensors.find_stuck_runs(readings_df), [(10, "A1", 0.1, at(0, 4), at(0, 9), 10)]
    )


def test_change_to_null_counts_as_correction():
    resent_events = [
        make_event(1),
        make_event(1, vehicle_count=None),
        make_event(2, city=None),
        make_event(2, city=None, speed_kmh=1.0),
    ]
    result_df = count_field_corrections(
        make_events_df(
            *resent_events,
            make_event(3),
            make_event(event_id=""),
            make_event(event_id="", city="Elsewhere"),
        )
    )
    assert_rows(
        result_df.filter("changed > 0"), [("vehicle_count", 2, 1), ("speed_kmh", 2, 1)]
    )
    assert result_df.count() == 10


def test_feature_is_misplaced_only_beyond_tolerance():
    road_offsets = [("A1", 0.0), ("A1", 99.9), ("A1", 100.1), ("a1", 0.0)]
    rows = [
        (0, index, road_id, 11.5, 48.0 + meters / 111_195)
        for index, (road_id, meters) in enumerate(road_offsets)
    ]
    features_df = make_df(
        "document_id long, feature_index int, road_id string, longitude double, latitude double",
        rows,
    )
    for tolerance, moved_indices in ((100.0, [2]), (0.0, [1, 2])):
        result_df = audits.find_misplaced_features(
            features_df, roads("A1"), tolerance
        ).select("feature_index", "problem")
        assert_rows(
            result_df,
            [*((index, "moved") for index in moved_indices), (3, "unknown_road")],
        )
