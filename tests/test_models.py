"""Tests for model accuracy on held-out data and for data leakage."""

import json
from collections.abc import Iterable
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from roadflow.models import forecasts, imputation, incidents, profiles, regression
from roadflow.models.baseline import Baseline
from roadflow.plans import learning
from roadflow.sources.dataset import read_table
from tests.building import (
    at,
    make_event,
    make_events_df,
    make_hourly_df,
    make_readings_df,
    roads,
    iso_at,
)
from tests.comparing import assert_rows, query_duckdb

TEST_ROWS = """
    SELECT road_id, hour_ts, avg_speed, lag(avg_speed) OVER (PARTITION BY road_id ORDER BY hour_ts)
    FROM traffic_hourly_stats
    QUALIFY hour_ts > max(hour_ts) OVER () - INTERVAL 72 HOUR
"""


def make_rush_hour_rows(road_ids: Iterable[str], days: int = 4) -> list[tuple]:
    """Build hourly rows with a speed of 15 km/h from 08:00 to 09:00 and 70 km/h otherwise."""
    return [
        (road_id, at(hour), 15.0 if hour % 24 == 8 else 70.0)
        for road_id in road_ids
        for hour in range(24 * days)
    ]


def test_speed_forecast_beats_last_speed_baseline(spark, sample_dir, tmp_path):
    forecast_df = forecasts.backtest_speed(
        read_table(spark, sample_dir, "traffic_hourly_stats"), str(tmp_path)
    )
    forecast_pdf = forecast_df.toPandas().dropna()
    model_mae = (forecast_pdf.predicted_speed - forecast_pdf.avg_speed).abs().mean()
    baseline_mae = (forecast_pdf.last_speed - forecast_pdf.avg_speed).abs().mean()
    assert model_mae <= 0.9 * baseline_mae
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert metrics == pytest.approx(
        {"model_error": model_mae, "last_speed_error": baseline_mae}
    )


def test_congestion_probabilities_have_high_auc_and_are_calibrated(
    spark, sample_dir, tmp_path
):
    stats_df = read_table(spark, sample_dir, "traffic_hourly_stats")
    forecast_pdf = forecasts.backtest_congestion(stats_df, str(tmp_path)).toPandas()
    positive_scores, negative_scores = (
        forecast_pdf.probability[forecast_pdf.congested == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.8
    assert forecast_pdf.probability.mean() == pytest.approx(
        forecast_pdf.congested.mean(), abs=0.05
    )
    assert json.loads((tmp_path / "metrics.json").read_text()) == {
        "area_under_roc": pytest.approx(auc, abs=0.01)
    }


def test_next_day_outlook_beats_road_mean_baseline(spark, sample_dir):
    outlook_pdf = learning.next_day_outlook(spark, sample_dir).toPandas()
    assert [(len(outlook_pdf),)] == query_duckdb(
        "SELECT 24 * count(*) FROM roads", sample_dir
    )
    assert (outlook_pdf.predicted_speed >= 0).all() and outlook_pdf.probability.between(
        0, 1
    ).all()
    road_means = dict(
        query_duckdb(
            "SELECT road_id, avg(avg_speed) FROM traffic_hourly_stats GROUP BY ALL",
            sample_dir,
        )
    )
    scored_pdf = outlook_pdf.assign(
        road_mean=outlook_pdf.road_id.map(road_means)
    ).dropna()
    model_mae = (scored_pdf.predicted_speed - scored_pdf.observed_speed).abs().mean()
    baseline_mae = (scored_pdf.road_mean - scored_pdf.observed_speed).abs().mean()
    assert model_mae <= 0.8 * baseline_mae
    is_congested = scored_pdf.observed_speed < 20
    positive_scores = scored_pdf.probability[is_congested].to_numpy()
    negative_scores = scored_pdf.probability[~is_congested].to_numpy()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.8
    assert scored_pdf.probability.mean() == pytest.approx(is_congested.mean(), abs=0.05)


def test_imputed_counts_beat_training_mean_baseline(spark, sample_dir):
    imputed_pdf = learning.vehicle_count_imputation(spark, sample_dir).toPandas()
    held_out_pdf = imputed_pdf[imputed_pdf.held_out].dropna()
    training_mean = imputed_pdf.vehicle_count[~imputed_pdf.held_out].mean()
    model_mae = (held_out_pdf.predicted_count - held_out_pdf.vehicle_count).abs().mean()
    assert model_mae <= 0.85 * (training_mean - held_out_pdf.vehicle_count).abs().mean()
    assert imputed_pdf.filled_count.equals(
        imputed_pdf.vehicle_count.fillna(imputed_pdf.predicted_count)
    )


def test_edge_case_data_gets_valid_predictions_for_all_test_rows(spark, awkward_dir):
    test_rows = query_duckdb(TEST_ROWS, awkward_dir)
    speeds = learning.speed_forecast(spark, awkward_dir).collect()
    assert_rows([row[:4] for row in speeds], test_rows)
    assert all(0 <= row.predicted_speed < np.inf for row in speeds)

    congestion = learning.congestion_prediction(spark, awkward_dir).collect()
    assert_rows(
        [row[:3] for row in congestion], [(*row[:2], row[2] < 20) for row in test_rows]
    )
    assert all(0 <= row.probability <= 1 for row in congestion)

    counts = learning.vehicle_count_imputation(spark, awkward_dir).collect()
    assert all(0 <= row.predicted_count < np.inf for row in counts)


@pytest.mark.parametrize(
    ("backtest", "secret_from", "compared_until"),
    [(forecasts.backtest_speed, 100, 100), (forecasts.backtest_congestion, 48, 143)],
)
def test_forecasts_do_not_leak_future_data(
    tmp_path, backtest, secret_from, compared_until
):
    history = [*make_rush_hour_rows("AB", days=6), ("NEW", at(90), 50.0)]
    perturbed_history = [
        (road_id, hour, 3.0 if hour >= at(secret_from) else speed)
        for road_id, hour, speed in history
    ]
    original_predictions, perturbed_predictions = (
        [
            (*row[:2], row[-1])
            for row in backtest(make_hourly_df(*rows), str(tmp_path)).collect()
        ]
        for rows in (history, perturbed_history)
    )
    assert_rows(
        *(
            [row for row in rows if row[1] <= at(compared_until)]
            for rows in (original_predictions, perturbed_predictions)
        )
    )


def test_held_out_counts_do_not_affect_imputation(tmp_path):
    def run_imputation(held_out_count: int):
        training_rows = [
            ("A1", iso_at(hour), 30.0 + hour, hour % 7) for hour in range(24)
        ]
        readings_df = make_readings_df(
            *training_rows,
            ("A1", iso_at(24), 30.0, held_out_count),
            ("NEW", iso_at(25), 30.0, None),
        )
        imputed_df = imputation.impute_vehicle_counts(
            readings_df, at(24), str(tmp_path / "model"), str(tmp_path / "filled")
        )
        return imputed_df.select("id", "predicted_count", "estimated").collect()

    predictions = run_imputation(1)
    assert_rows(predictions, run_imputation(1000))
    assert [row.id for row in predictions if row.estimated] == [26]


def test_forecast_falls_back_to_last_speed_without_history(tmp_path):
    forecast_df = forecasts.backtest_speed(
        make_hourly_df(("A1", at(0), 30.0), ("A1", at(5), 50.0)), str(tmp_path)
    )
    assert_rows(
        forecast_df.select("last_speed", "predicted_speed"), [(None, 0.0), (30.0, 30.0)]
    )


def test_baseline_scales_global_profile_for_sparse_roads(tmp_path):
    history_df = make_hourly_df(
        *make_rush_hour_rows("ABCDEFGHIJ"),
        *(("HALF", at(hour), 35.0) for hour in range(12, 20)),
    )
    baseline = Baseline.fit(history_df, "hour_ts", col("avg_speed"), str(tmp_path))
    test_df = make_hourly_df(
        *((road_id, at(8), 0.0) for road_id in ("A", "HALF", "NEW"))
    )
    baseline_speeds = dict(
        baseline.with_usual(test_df, "hour_ts").select("road_id", "usual").collect()
    )
    assert baseline_speeds == pytest.approx({"A": 15, "HALF": 7.5, "NEW": 15}, rel=0.12)


def test_profile_clusters_explain_at_least_half_of_variance(spark, sample_dir):
    block_speeds = query_duckdb(
        """
        SELECT road_id, list(speed ORDER BY block)
        FROM (SELECT road_id, hour(hour_ts) // 4 AS block, avg(avg_speed) AS speed
              FROM traffic_hourly_stats WHERE isodow(hour_ts) <= 5 GROUP BY ALL)
        GROUP BY road_id HAVING count(*) = 6 AND sum(speed) > 0 ORDER BY road_id
        """,
        sample_dir,
    )
    clusters_pdf = (
        learning.road_profile_clusters(spark, sample_dir).orderBy("road_id").toPandas()
    )
    means = np.array([speeds for _, speeds in block_speeds])
    normalized_profiles = means / means.mean(axis=1, keepdims=True)
    centroids = np.array(
        [
            normalized_profiles[clusters_pdf.cluster == label].mean(axis=0)
            for label in clusters_pdf.cluster
        ]
    )
    assert list(clusters_pdf.road_id) == [road_id for road_id, _ in block_speeds]
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}
    assert np.allclose(clusters_pdf.base_speed, means.mean(axis=1))
    assert np.allclose(
        clusters_pdf.distance, np.linalg.norm(normalized_profiles - centroids, axis=1)
    )
    assert (clusters_pdf.distance**2).sum() <= 0.5 * (
        (normalized_profiles - normalized_profiles.mean(axis=0)) ** 2
    ).sum()


def test_profile_clustering_is_scale_invariant():
    doubled_rows = [
        ("FAST", hour, 2 * speed) for _, hour, speed in make_rush_hour_rows("A")
    ]
    constant_rows = [
        (road_id, at(hour), speed)
        for road_id, speed in (("FLAT", 50.0), ("STILL", 0.0))
        for hour in range(24)
    ]
    clustering = profiles.cluster_profiles(
        make_hourly_df(
            *make_rush_hour_rows("A"),
            *doubled_rows,
            *constant_rows,
            ("RARE", at(3), 9.0),
        )
    )
    labels = dict(clustering.roads.select("road_id", "cluster").collect())
    assert labels.keys() == {"A", "FAST", "FLAT"}
    assert labels["A"] == labels["FAST"] != labels["FLAT"]


def test_speed_flow_regression_skips_roads_with_constant_volume():
    decreasing_speed = [
        ("A1", at(count), 80.0 - count / 2, count, 0.0) for count in range(24)
    ]
    constant_speed = [("B2", at(count), 0.1, count, 0.0) for count in range(24)]
    constant_volume = [("C3", at(hour), float(hour)) for hour in range(24)]
    fits_df = regression.fit_speed_flow(
        make_hourly_df(*decreasing_speed, *constant_speed, *constant_volume)
    )
    assert_rows(fits_df, [("A1", 24, 80.0, -0.5, 1.0), ("B2", 24, 0.1, 0.0, None)])


def test_incident_detection_ignores_rush_hours_and_sensor_faults():
    rng, friday = Random(8), 4 * 24

    def simulate_speed(road_id: str, source: str, hour: int) -> float:
        faults = {
            ("C", 15): 7.7,
            ("C", 16): -1.0,
            ("D", 15): rng.uniform(3, 6),
            ("D", 16): 255.0,
        }
        if source == "sensor" and (road_id, hour) in faults:
            return faults[road_id, hour]
        is_slow = hour == 8 or (hour == 12 and road_id in "AB")
        return (15 if is_slow else 70) + rng.uniform(-2, 2)

    road_sources = [
        ("A", "sensor"),
        ("B", "sensor"),
        ("C", "sensor"),
        ("D", "sensor"),
        ("D", "sensor"),
        ("D", "gps"),
    ]
    events = [
        make_event(
            road_id=road_id,
            source=source,
            ts=iso_at(friday + hour, minute),
            speed_kmh=simulate_speed(road_id, source, hour),
        )
        for road_id, source in road_sources
        for hour in range(6, 18)
        for minute in range(0, 60, 5)
    ]
    history_df = make_hourly_df(*make_rush_hour_rows("ABCD"))
    roads_df = roads(*"ABCD", spacing_m=800)
    incidents_df = incidents.detect_incidents(
        make_events_df(*events), history_df, roads_df
    )
    expected = [
        (at(friday + 12), at(friday + 12, 55), 2, road_id, 12) for road_id in "AB"
    ]
    assert_rows(
        incidents_df.select(
            "start_ts", "end_ts", "affected_roads", "road_id", "readings"
        ),
        expected,
    )


def test_detects_incidents_on_sparse_and_unregistered_roads_without_false_positives():
    rng = Random(3)
    road_ids = [f"R{i}" for i in range(60)]
    # A third of the roads have hourly statistics, a third have only these sparse readings,
    # and the last third are also missing from the roads table.
    incident_hours = {road_id: rng.choice([10, 13, 16]) for road_id in road_ids[::2]}
    incident_speeds = dict.fromkeys(incident_hours.items(), 25)
    events = [
        make_event(
            road_id=road_id,
            ts=iso_at(96 + hour, minute),
            speed_kmh=rng.gauss(incident_speeds.get((road_id, hour), 70), 4),
        )
        for road_id in road_ids
        for hour in (10, 13, 16)
        for minute in range(0, 25, 5)
    ]
    incidents_df = incidents.detect_incidents(
        make_events_df(*events),
        make_hourly_df(*make_rush_hour_rows(road_ids[:20])),
        roads(*road_ids[:40]),
    )
    assert_rows(
        incidents_df.select("road_id", "start_ts"),
        [(road_id, at(96 + hour)) for road_id, hour in incident_hours.items()],
    )


def test_incidents_are_consistent_on_full_dataset(spark, sample_dir):
    incidents_pdf = learning.incident_detection(spark, sample_dir).toPandas()
    assert (
        len(incidents_pdf) > 0
        and not incidents_pdf.duplicated(["incident_id", "road_id"]).any()
    )
    assert (incidents_pdf.avg_speed < incidents_pdf.usual_speed / 2).all()
    assert (incidents_pdf.start_ts > datetime(2025, 1, 1)).all()
    for _, group in incidents_pdf.groupby("incident_id"):
        assert set(group.affected_roads) == {len(group)}
        assert set(zip(group.start_ts, group.end_ts)) == {
            (group.road_start_ts.min(), group.road_end_ts.max())
        }
