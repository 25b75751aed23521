"""Check that sketch and sample estimates stay within their error bounds."""

from collections import Counter
from statistics import fmean, pstdev

import pytest

from roadflow.operators import estimates
from roadflow.plans import event_reports
from roadflow.scratch import ScratchDir
from tests.building import column, make_df
from tests.comparing import assert_rows, query_duckdb


def test_approx_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = query_duckdb(
        "SELECT region, hour, list(speed_kmh) FROM raw_events "
        "WHERE isfinite(speed_kmh) AND speed_kmh >= 0 GROUP BY ALL",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in event_reports.approx_speed_percentiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for region, hour, speeds in groups:
        size, *percentiles = actual[region, hour]
        assert size == len(speeds) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.15, 0.5, 0.85), percentiles):
            assert (
                sum(speed < estimate for speed in speeds)
                <= (quantile + 0.01) * size + 1
            )
            assert (
                sum(speed <= estimate for speed in speeds)
                >= (quantile - 0.01) * size - 1
            )


def test_distinct_counts_are_within_five_percent_at_every_rollup_level(spark, data_dir):
    groups = query_duckdb(
        "SELECT CASE grouping(region, dt) WHEN 0 THEN 'day' WHEN 1 THEN 'region' ELSE 'total' END, region, dt, "
        "count(*), count(DISTINCT road_id), count(DISTINCT event_id) FROM raw_events GROUP BY ROLLUP (region, dt)",
        data_dir,
    )
    actual = {
        row[:4]: row[4:]
        for row in event_reports.approx_distinct_coverage(spark, data_dir).collect()
    }
    assert actual == {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in groups
    }


def test_busiest_roads_include_heavy_hitters_and_exclude_infrequent_roads(
    spark, data_dir
):
    counts = query_duckdb(
        "SELECT region, road_id, count(*), sum(count(*)) OVER (PARTITION BY region) FROM raw_events "
        "WHERE road_id IS NOT NULL GROUP BY region, road_id",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in event_reports.approx_busiest_roads(spark, data_dir).collect()
    }
    for region, road_id, event_count, total in counts:
        if reported := actual.pop((region, road_id), None):
            assert event_count >= 0.005 * total and reported == (
                total,
                pytest.approx(event_count, abs=0.005 * total),
            )
        else:
            assert event_count < 0.01 * total
    assert not actual


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    road_id_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END AS road_id"
    actual_df = estimates.busiest_roads(
        spark.range(400_000).selectExpr("'harbor' AS region", road_id_expr)
    )
    assert actual_df.collect() == [
        ("harbor", "heavy", 400_000, pytest.approx(4000, abs=2000))
    ]


@pytest.mark.parametrize("size", [50, 100_000])
def test_sampled_means_are_within_five_standard_errors(spark, data_dir, size):
    sql = "SELECT hour, list(speed_kmh) FROM raw_events WHERE isfinite(speed_kmh) GROUP BY hour"
    expected = {}
    for hour, speeds in query_duckdb(sql, data_dir):
        tolerance = 5 * pstdev(speeds) / size**0.5 if len(speeds) > size else 1e-9
        expected[hour] = (
            len(speeds),
            min(size, len(speeds)),
            pytest.approx(fmean(speeds), abs=tolerance),
        )
    actual = event_reports.sampled_speed_by_hour(spark, data_dir, size).collect()
    assert {row.hour: row[1:] for row in actual} == expected


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000).selectExpr("id % 2 AS half", "id")
    baseline = estimates.sample_per_group(df, "half", 30, seed=1).collect()
    assert len(set(baseline)) == 60
    assert_rows(
        estimates.sample_per_group(df.repartition(5), "half", 30, seed=1), baseline
    )
    assert set(estimates.sample_per_group(df, "half", 30, seed=2).collect()) != set(
        baseline
    )


def test_duplicate_and_distinct_rows_are_sampled_with_equal_probability():
    values = [0] * 60 + list(range(1, 141))
    df = make_df(
        "trial int, value int",
        [(trial, value) for trial in range(100) for value in values],
    )
    sample_counts = Counter(
        column(estimates.sample_per_group(df, "trial", 20, seed=3), "value")
    )
    assert sample_counts.total() == 2000
    assert sample_counts[0] / 2000 == pytest.approx(0.3, abs=0.04)


def test_large_sample_uses_partial_window_group_limit(spark, monkeypatch, capsys):
    original_keep = ScratchDir.keep
    monkeypatch.setattr(
        ScratchDir,
        "keep",
        lambda scratch, df: df.explain() or original_keep(scratch, df),
    )
    df = spark.range(12_000).selectExpr("id % 2 AS half", "id")
    assert estimates.sample_per_group(df, "half", 5000, seed=1).count() == 10_000
    assert "5000, Partial" in capsys.readouterr().out
