"""Tests for distance joins and connected components against brute-force pairwise comparison."""

import math
from itertools import product
from random import Random

import pytest

from roadflow.functions.geo import EARTH_RADIUS_M
from roadflow.operators import interpolation, jams
from roadflow.operators.components import with_connected_components
from roadflow.scratch import ScratchDir
from tests.building import (
    at,
    column,
    make_event,
    make_events_df,
    make_df,
    make_hourly_df,
    roads,
)
from tests.comparing import assert_rows


def meters_between(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    def to_unit_vector(position):
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.dist(to_unit_vector(point_a), to_unit_vector(point_b)) / 2)
    )


@pytest.fixture(scope="module")
def positions():
    """Generate points near the North Pole, prime meridian and antimeridian, plus near-duplicates in a city."""
    rng = Random(5)
    areas = [(0, 0, 0.015), (48, 11, 0.015), (48, 11, 0.00001), (-17, 180, 0.015)]
    near_pole_points = [
        (90 - rng.uniform(0, 0.015), rng.uniform(-180, 180)) for _ in range(40)
    ]
    area_points = [
        (
            latitude + rng.uniform(-max_offset, max_offset),
            (longitude + rng.uniform(-max_offset, max_offset) + 180) % 360 - 180,
        )
        for latitude, longitude, max_offset in areas
        for _ in range(60)
    ]
    pole_points = [(90.0, float(longitude)) for longitude in range(20)]
    return {
        f"R{i}": position
        for i, position in enumerate(near_pole_points + area_points + pole_points)
    }


def test_connected_components_are_independent_of_block_assignment(spark):
    rng = Random(6)
    nodes = rng.sample(range(-1000, 1000), 400)
    chains = [nodes[:300], nodes[300:397], nodes[397:399], nodes[399:]]
    edge_rows = [
        (*edge, rng.randrange(200), 0, 0)
        for chain in chains
        for edge in zip(chain, chain[1:])
    ]
    edges_df = make_df(
        "node long, other long, block_x int, block_y int, block_t int", edge_rows
    )
    with ScratchDir(spark) as scratch:
        components_df = with_connected_components(
            make_df("node long", [(node,) for node in nodes]), edges_df, scratch
        )
        assert_rows(
            components_df, [(node, min(chain)) for chain in chains for node in chain]
        )


def test_congestion_clusters_are_split_by_uncongested_roads_and_by_hour():
    speeds = {"A": 5.0, "B": 5.0, "C": 5.0, "D": 20.0, "E": 5.0}
    stats_df = make_hourly_df(
        *((road_id, at(8), speed) for road_id, speed in speeds.items()),
        ("D", at(9), 5.0),
    )
    clusters_df = jams.find_congestion_clusters(stats_df, roads(*speeds, spacing_m=800))
    cluster_a_rows = [(at(8), road_id, "A", 3, 30) for road_id in "ABC"]
    assert_rows(
        clusters_df,
        [*cluster_a_rows, (at(8), "E", "E", 1, 10), (at(9), "D", "D", 1, 10)],
    )


def test_moving_congestion_is_traced_to_its_origin():
    road_ids = [f"R{i:02}" for i in range(20, 0, -1)]
    # Congestion moves one road per hour across a week boundary, then clears for an hour and restarts.
    moving_jam_rows = [
        (road_id, at(160 + age), 5.0) for age, road_id in enumerate(road_ids)
    ]
    origins_df = jams.find_congestion_origins(
        make_hourly_df(*moving_jam_rows, ("R01", at(181), 5.0)),
        roads(*road_ids, spacing_m=800),
    )
    expected = [
        (road_id, at(160 + age), "R20", at(160), age)
        for age, road_id in enumerate(road_ids)
    ]
    assert_rows(origins_df, [*expected, ("R01", at(181), "R01", at(181), 0)])


def test_origins_of_long_overlapping_jams_match_sequential_reference():
    rng = Random(9)
    road_ids = rng.sample([f"R{i}" for i in range(12)], 12)
    origins = {}
    for hour, road_index in product(range(200), range(len(road_ids))):
        if rng.random() < 0.65:
            candidate_origins = (
                origins.get((hour - 1, road_index + offset)) for offset in (-1, 0, 1)
            )
            origins[hour, road_index] = min(
                filter(None, candidate_origins), default=(hour, road_ids[road_index])
            )
    congested_df = make_hourly_df(
        *((road_ids[road_index], at(hour), 5.0) for hour, road_index in origins)
    )
    expected = [
        (
            road_ids[road_index],
            at(hour),
            origin_road,
            at(origin_hour),
            hour - origin_hour,
        )
        for (hour, road_index), (origin_hour, origin_road) in origins.items()
    ]
    assert max(age for *_, age in expected) > 50
    assert_rows(
        jams.find_congestion_origins(congested_df, roads(*road_ids, spacing_m=800)),
        expected,
    )


def test_returns_no_origins_without_congestion():
    assert (
        jams.find_congestion_origins(
            make_hourly_df(("A", at(8), 20.0)), roads("A")
        ).collect()
        == []
    )


def test_interpolation_propagates_speeds_hop_by_hop():
    measured_df = make_hourly_df(
        ("A", at(8), 10.0), ("A", at(32), 30.0), ("E", at(8), 60.0)
    )
    interpolated_df = interpolation.interpolate_speeds(
        roads(*"ABCDE", spacing_m=800), measured_df
    )
    expected = [
        ("A", 8, 20.0, 0),
        ("B", 8, 20.0, 1),
        ("C", 8, 40.0, 2),
        ("D", 8, 60.0, 1),
        ("E", 8, 60.0, 0),
    ]
    null_rows = [
        (road_id, hour, None, None)
        for road_id in "ABCDE"
        for hour in range(24)
        if hour != 8
    ]
    assert_rows(interpolated_df, expected + null_rows)


def test_slow_cells_connect_diagonally_and_across_zero_coordinates():
    cells = [(-1, 0), (0, -1), (1, 0), (3, 0)]
    slow_events_df = make_events_df(
        *(
            make_event(longitude=x + 0.5, latitude=y + 0.5, speed_kmh=6.0)
            for x, y in cells
        )
    )
    assert_rows(
        jams.find_slow_spots(slow_events_df, cells_per_degree=1, min_events=1),
        [(-1, 0, 3, 3, 6.0), (3, 0, 1, 1, 6.0)],
    )
