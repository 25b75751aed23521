from datetime import UTC, date, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql.functions import col, concat, length, lit

from roadflow.functions import folders, geo, json_values, numeric, times, traffic
from tests.building import INFINITY, NAN, at, evaluate, make_df


def assert_results(function, expected: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(expected, evaluate(function(col("value")), expected, data_type)))
        == expected
    )


def test_parse_instant_converts_iso_formats_to_utc():
    assert_results(
        times.parse_instant,
        {
            "2025-03-30T02:30:00Z": datetime(2025, 3, 30, 2, 30),
            "2025-03-30 02:30:00": datetime(2025, 3, 30, 2, 30),
            "2025-03-30T02:30:00.25Z": datetime(2025, 3, 30, 2, 30, 0, 250_000),
            "2025-01-10T23:30:00-05:00": datetime(2025, 1, 11, 4, 30),
            "2025-01-01T00:10:00+05:45": datetime(2024, 12, 31, 18, 25),
            "2024-02-29": datetime(2024, 2, 29),
        },
    )


def test_parse_instant_returns_null_for_invalid_timestamps():
    out_of_range = [
        "2025-02-29",
        "2025-13-01T00:00:00Z",
        "2025-03-30T24:00:00Z",
        "2025-03-30T10:00:00+25:00",
    ]
    malformed = [
        None,
        "",
        "now",
        "2025",
        "2025-3-1",
        " 2025-03-01",
        "2025-03-01\n",
        "1743400000",
    ]
    assert_results(times.parse_instant, dict.fromkeys(out_of_range + malformed))


def test_parse_instant_matches_standard_library():
    rng = Random(1)
    instants = [
        datetime(1960, 1, 1) + timedelta(microseconds=rng.randrange(4 * 10**15))
        for _ in range(500)
    ]
    zones = (timezone(timedelta(minutes=rng.randrange(-1439, 1440))) for _ in instants)
    iso_strings = [
        instant.replace(tzinfo=UTC).astimezone(zone).isoformat()
        for instant, zone in zip(instants, zones)
    ]
    parsed = times.parse_instant(col("value"))
    assert evaluate(parsed, iso_strings) == instants
    hours = [instant.replace(minute=0, second=0, microsecond=0) for instant in instants]
    assert evaluate(times.hour_start(parsed), iso_strings) == hours


def test_rfc_3339_requires_t_separator_and_offset():
    assert_results(
        times.is_rfc_3339,
        {
            "2025-03-01T10:00:00Z": True,
            "2025-03-01T10:00:00.5-03:00": True,
            "2025-03-01T10:00:00": False,
            "2025-03-01 10:00:00Z": False,
            "2025-02-30T10:00:00Z": False,
            "2025-03-01": False,
            None: None,
        },
    )


def test_written_date_ignores_utc_offset():
    expected = {
        "2025-01-10T23:30:00-05:00": date(2025, 1, 10),
        "2025-02-30T00:00:00Z": None,
        "2025": None,
    }
    assert_results(times.written_date, expected)


def test_only_saturday_and_sunday_are_weekend():
    expected = {
        at(24 * day + 23, 59): "weekend" if day >= 5 else "weekday" for day in range(7)
    }
    assert_results(times.day_type, expected | {None: "weekday"}, "timestamp_ntz")


def test_timestamp_ntz_round_trips_through_timestamp_ltz():
    instants = [
        datetime(2025, 3, 30, 2, 30, 0, 1),
        datetime(2025, 10, 26, 2, 30),
        datetime(1969, 12, 31),
    ]
    assert (
        evaluate(
            times.to_timestamp_ntz(times.to_timestamp_ltz(col("value"))),
            instants,
            "timestamp_ntz",
        )
        == instants
    )


def test_parse_number_accepts_only_finite_decimals():
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "5f", "0x10", "true", "", "1,5", None]
    )
    assert_results(
        numeric.parse_number, {"42.5": 42.5, "-1": -1.0, "1e2": 100.0} | invalid_cases
    )


def test_parse_integer_accepts_only_whole_numbers_in_int32_range():
    assert_results(
        numeric.parse_integer,
        {"-7": -7, "2147483647": 2**31 - 1, "2147483648": None, "18.9": None},
    )
    assert_results(
        numeric.parse_integer, {"7.0": 7, "1e2": 100, "1e999": None, "7f": None}
    )


def test_finite_and_non_negative():
    values = [0.0, -1.0, NAN, INFINITY, -INFINITY, None]
    assert evaluate(numeric.finite(col("value")), values, "double") == [
        0.0,
        -1.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(numeric.is_non_negative(col("value")), values, "double") == [
        True,
        *[False] * 4,
        None,
    ]


def test_correlation_with_a_constant_is_null():
    df = make_df(
        "x double, falling double, flat double", [(x, -2.0 * x, 0.1) for x in range(5)]
    )
    actual = df.agg(
        numeric.correlation("x", "falling"), numeric.correlation("x", "flat")
    ).first()
    assert actual == (pytest.approx(-1), None)


def test_congestion_index_handles_zero_speed_and_division_by_zero():
    expected = {29.0: 0.6, 0.0: 18.0, -1.0: None, None: None}
    assert_results(
        lambda speed: traffic.congestion_index(lit(18), speed), expected, "double"
    )


def test_json_parsers_accept_only_a_single_well_formed_object():
    # Synthetic malformed JSON.
    malformed = ['{"a": 1', '{"a": 1} x', '{"a": 1},{}', "{'a': 1}", '{"a": NaN}']
    malformed += [
        '{"a": 1},null]',
        '{"a": 1},{}] junk',
        '{"a": 1},{"a": 2}]',
        '{"a": 01}',
        "{1: 2}",
    ]
    non_objects = [None, "", "null", "5", '[{"a": 1}]', *malformed]
    expected = {'{"a": null, "\\u0062": {"c": 1}}': ["a", "b"], " {}\n": []}
    assert_results(json_values.object_keys, expected | dict.fromkeys(non_objects))
    is_object = dict.fromkeys(expected, True) | dict.fromkeys(non_objects, False)
    assert_results(
        lambda text: json_values.parse_object_fields(text, ["a"]).isNotNull(), is_object
    )
    assert_results(
        lambda text: json_values.parse_document(text, "a").isNotNull(), is_object
    )


def test_field_text_preserves_number_formatting():
    def extract_field_text(value):
        fields = json_values.parse_object_fields(
            concat(lit('{"a": '), value, lit("}")), ["a"]
        )
        return json_values.field_text(fields["a"])

    literals = [
        "1e3",
        "-0.10",
        "0.12345678901234567890123",
        '[1E+2,{"a":2.50},"3"]',
        "true",
    ]
    assert_results(
        extract_field_text,
        {text: text for text in literals}
        | {'"x\\": 1e3, "': 'x": 1e3, ', "null": None},
    )


def test_json_values_are_not_coerced_between_types():
    def parse_value(text):
        return json_values.get_member(
            json_values.parse_document(concat(lit('{"a":'), text, lit("}")), "a"), "a"
        )

    numbers = {
        "1": 1.0,
        "1.50": 1.5,
        "1e3": 1000.0,
        '"1"': None,
        "true": None,
        "null": None,
        "[1]": None,
    }
    assert_results(lambda text: json_values.as_number(parse_value(text)), numbers)
    strings = {'"a"': "a", '""': "", "1": None, "{}": None}
    assert_results(lambda text: json_values.as_string(parse_value(text)), strings)


def test_great_circle_distances():
    pairs_df = make_df(
        "a double, b double, c double, d double",
        [(0, 0, 1, 0), (0, 179.5, 0, -179.5), (90, 0, -90, 0)],
    )
    actual = [
        row[0] for row in pairs_df.select(geo.distance_m(*map(col, "abcd"))).collect()
    ]
    assert actual == pytest.approx([111_194.93, 111_194.93, 20_015_086.8])


def test_grid_index_rounds_toward_negative_infinity():
    assert_results(
        lambda degrees: geo.grid_index(degrees, 10),
        {0.05: 0, -0.05: -1, 11.5: 115},
        "double",
    )


def test_partition_directory_names_match_spark_output(tmp_path):
    values = [
        None,
        "08",
        "N/A",
        " a b ",
        "%41",
        "a=b*?",
        "x\ty",
        "[{^#'\"\\:}]",
        "Şehir",
    ]
    make_df("region string, n int", [(value, 1) for value in values]).write.partitionBy(
        "region"
    ).json(str(tmp_path / "store"))
    dir_names = [folders.folder_name("region", value) for value in values]
    assert {path.name for path in tmp_path.glob("store/region=*")} == set(dir_names)
    assert list(map(folders.folder_value, dir_names)) == values


def test_unsafe_partition_values_are_replaced_with_short_surrogates():
    expected = {
        "x" * 248: 248,
        "x" * 249: 71,
        "/" * 82: 82,
        "/" * 83: 71,
        "a\0": 71,
        "": 0,
        None: None,
    }
    assert_results(
        lambda value: length(folders.safe_partition_value("region", value)), expected
    )
