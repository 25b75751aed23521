"""Tests for helpers that split skewed groups across tasks, checked against sequential reference implementations."""

from datetime import timedelta
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from roadflow.functions.times import DAY, HOUR, MINUTE, period_number, whole_seconds
from roadflow.operators import quantiles, sequences
from roadflow.operators.frames import null_safe_join, with_sequential_ids
from roadflow.scratch import ScratchDir
from roadflow.session import session_option
from tests.building import at, column, make_df
from tests.comparing import assert_rows

TIMELINE = "road string, time timestamp_ntz, value int"
SLICES = [MINUTE, HOUR, 100 * DAY]


def expected_runs(timelines: dict[str, list], min_length: int) -> list[tuple]:
    """Return (road, start, end, length, sum) for each run of at least `min_length` equal values."""
    runs = [
        list(run)
        for timeline in timelines.values()
        for _, run in groupby(timeline, lambda row: row[2])
    ]
    return [
        (*run[0][:2], run[-1][1], len(run), len(run) * run[0][2])
        for run in runs
        if len(run) >= min_length
    ]


@pytest.fixture(scope="module")
def timelines():
    """Generate time-ordered rows per road, with runs of repeated values and a skew toward one road."""
    rng = Random(3)
    rows_by_road = {}
    for road, row_count in {"busy": 300, "quiet": 20, "single": 1}.items():
        values = [
            value
            for _ in range(row_count)
            for value in [rng.randrange(3)] * rng.choice([1, 1, 2, 15])
        ]
        minutes = sorted(rng.sample(range(2000), row_count))
        rows_by_road[road] = [
            (road, at(minutes=minute), value) for minute, value in zip(minutes, values)
        ]
    return rows_by_road


@pytest.fixture(scope="module")
def rows(timelines):
    return make_df(
        TIMELINE, [row for timeline in timelines.values() for row in reversed(timeline)]
    )


@pytest.fixture
def many_slices(spark, monkeypatch):
    """Lower the slicing threshold and disable partition coalescing so small groups use the large-group code path."""
    monkeypatch.setattr(sequences, "MAX_UNSLICED_ROWS", 50)
    with session_option(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("listed_keys", [0, 1])
def test_balanced_slices_split_rows_with_same_key_and_timestamp(
    spark, monkeypatch, listed_keys
):
    monkeypatch.setattr(sequences, "_MAX_LISTED_KEYS", listed_keys)
    skewed_df = spark.range(40_000).selectExpr("'A1' AS road", "0 AS time", "id")
    slices = sequences.with_balanced_slices(
        skewed_df, ["road"], ["time", "id"]
    ).groupBy("slice")
    _, starts, sizes = zip(*sorted(slices.agg(F.min("id"), count("*")).collect()))
    assert (
        list(starts) == sorted(starts)
        and max(sizes) < 40_000 / 4
        and sum(sizes) == 40_000
    )


@pytest.mark.parametrize("slice_seconds", SLICES)
def test_lookback_window_spans_slice_boundaries(timelines, rows, slice_seconds):
    lookback_seconds = 30 * MINUTE

    def build_rolling_sum(window):
        return {
            "total": F.sum("value").over(
                window.orderBy(whole_seconds(col("time"))).rangeBetween(
                    -lookback_seconds, 0
                )
            )
        }

    expected = [
        (
            road,
            time,
            value,
            sum(
                row[2]
                for row in timeline
                if time - timedelta(seconds=lookback_seconds) <= row[1] <= time
            ),
        )
        for timeline in timelines.values()
        for road, time, value in timeline
    ]
    assert_rows(
        sequences.with_lookback_columns(
            rows, ["road"], "time", lookback_seconds, slice_seconds, build_rolling_sum
        ),
        expected,
    )


@pytest.mark.parametrize("slice_seconds", SLICES)
def test_finds_previous_row_across_empty_slices(timelines, rows, slice_seconds):
    result_df = sequences.with_previous(
        rows, ["road"], "time", ["value"], slice_seconds
    )
    expected = [
        (*row[:2], *previous[1:])
        for timeline in timelines.values()
        for previous, row in pairwise([(None, None, None), *timeline])
    ]
    assert_rows(result_df.select("road", "time", "previous.*"), expected)


@pytest.mark.parametrize("min_length", [1, 4])
@pytest.mark.parametrize("slice_seconds", SLICES)
def test_collapsed_runs_are_independent_of_slice_size(
    timelines, rows, slice_seconds, min_length
):
    runs_df = sequences.collapse_runs(
        rows,
        keys=["road"],
        slice_number=period_number(col("time"), slice_seconds),
        element=struct("time", "value"),
        continues=lambda previous, current: previous["value"] == current["value"],
        measures=[F.sum("value").alias("value")],
        min_length=min_length,
    )
    assert_rows(
        runs_df.select("road", "first.time", "last.time", "length", "value"),
        expected_runs(timelines, min_length),
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("min_length", [2, 16])
def test_finds_constant_runs_across_balanced_slices(timelines, rows, min_length):
    runs_df = sequences.find_constant_runs(
        rows, ["road"], ["time"], "value", min_length
    )
    expected = [run[:4] for run in expected_runs(timelines, min_length)]
    assert_rows(runs_df.select("road", "first.time", "last.time", "length"), expected)


def test_merge_intervals_measures_gap_from_enclosing_interval():
    minute_ranges = [(0, 60), (5, 6), (70, 71), (82, 83)]
    intervals_df = make_df(
        "road string, start_ts timestamp_ntz, end_ts timestamp_ntz",
        [("A1", at(0, start), at(0, end)) for start, end in minute_ranges],
    )
    merged_df = sequences.merge_intervals(
        intervals_df, ["road"], 10 * MINUTE, [count("*")]
    )
    assert_rows(
        merged_df, [("A1", at(0), at(0, 71), 3), ("A1", at(0, 82), at(0, 83), 1)]
    )


@pytest.mark.usefixtures("many_slices")
def test_exact_percentiles_match_numpy():
    rng = Random(4)
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randrange(9) for _ in range(999)],
        "narrow": [48 + rng.random() / 1e6 for _ in range(200)],
        "repeated": [float(rng.randrange(3)) for _ in range(100)],
        None: [7.5],
    }
    percentiles = (0, 5, 50, 99, 100)
    values_df = make_df(
        "key string, value double",
        [(key, x) for key in groups for x in [*groups[key], None]],
    )
    ranked_by_key = quantiles.ranked_values(values_df, ["key"], "value").groupBy("key")
    for aggregate, method in (
        (quantiles.interpolated, "linear"),
        (quantiles.lowest_covering, "inverted_cdf"),
    ):
        expected = [
            (key, *np.percentile(groups[key], percentiles, method=method).tolist())
            for key in groups
        ]
        assert_rows(
            ranked_by_key.agg(
                *(aggregate("value", percentile) for percentile in percentiles)
            ),
            expected,
        )


@pytest.mark.parametrize(
    "values", [[], [5], [-3, 9], [1, 2, 2, 2, 10**15], [-(2**63), 0, 1, 2**63 - 1]]
)
def test_upper_median(values):
    expected = values[len(values) // 2] if values else None
    assert (
        quantiles.upper_median(make_df("id long", [(value,) for value in values]), "id")
        == expected
    )


def test_sequential_ids_are_contiguous_across_skewed_and_empty_partitions(spark):
    skewed_df = (
        spark.range(0, 1000, numPartitions=10)
        .toDF("value")
        .filter("value BETWEEN 150 AND 220 OR value > 990")
    )
    with ScratchDir(spark) as scratch:
        numbered_df, row_count = with_sequential_ids(skewed_df, 500, scratch)
        assert row_count == 80
        assert sorted(column(numbered_df, "id")) == list(range(500, 580))


def test_null_safe_join_matches_null_keys():
    left_df = make_df("key string, a int", [(None, 1), ("", 2)])
    right_df = make_df("key string, b int", [(None, 3)])
    assert_rows(null_safe_join(left_df, right_df, ["key"]), [(None, 1, 3)])
