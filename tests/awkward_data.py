"""A small synthetic dataset with a high density of edge cases that are rare in real data.

Its malformed strings, error pages and out-of-range values are intentional. It only satisfies the constraints that
the serving database enforces: unique keys, non-null required values and statistics that reference registered roads.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from roadflow.schemas import SOURCES
from roadflow.sources.dataset import TABLES, table_path
from tests.building import (
    INFINITY,
    NAN,
    make_arrow_table,
    make_event,
    event_id,
    make_payload,
)

MAX_INT = 2**31 - 1

# Covers a chain of roads 670 m apart that crosses the antimeridian, near-identical ids at the same location, ids that
# sort differently by code point and in UTF-16, and neighbors across the pole and the prime meridian.
POSITIONS = {
    **{
        f"C{index}": (0.5, (179.98 + 0.006 * index + 180) % 360 - 180)
        for index in range(8)
    },
    **dict.fromkeys(["A1", "a1", "A1 ", ""], (48.25, 11.5)),
    "\u00c9": (48.254, 11.5),
    "E\u0301": (48.258, 11.5),
    "\uffee": (89.997, 10.0),
    "\U0001f6e3": (89.997, -170.0),
    'say "hi"\\\n': (51.5, -0.002),
    "L" * 64: (51.5, 0.002),
    "LONELY": (-33.9, -70.6),
}
ROADS_WITHOUT_STATS = ("C4", "C5", "C6", "C7", "a1", "LONELY")
REPORTING_ROAD_IDS = ["A1"] * 8 + [*POSITIONS, " a1", "é", "UNKNOWN"]

# The last stored hour falls in the Central European daylight saving time gap.
LAST_STORED_HOUR = datetime(2025, 3, 30, 2)
BURSTS = [
    datetime(2025, 3, 27, 1, 30),
    datetime(2025, 3, 30, 1, 30),
    datetime(2025, 4, 2, 23),
]
LAST_BURST = datetime(2025, 4, 5, 23)

INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2025",
    "1743400000",
    "31/03/2025 17:45",
    "2025-02-30",
    "2025-03-29T24:00:00Z",
]
EDGE_CASE_REGIONS = [None, "", "N/A", " Old Town ", "%41", "a=b*", "Şehir"]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "17",
    '"text"',
    "{}",
    "<html>503</html>",
    '{"error": {"id": 5}}',
    '{"id": null, "RoadId": null}',
    "{'id': 'x'}",
    f"[{make_payload()}]",
    make_payload()[:60],
    make_payload() + " trailing",
    make_payload() + "," + make_payload(),
    json.dumps(json.loads(make_payload(9001)), indent=2),
    make_payload(9002, note="x" * 20_000, nested={"lat": 1}),
    make_payload(
        9003,
        id=event_id(0xABC).upper(),
        speedKmh="12.5",
        vehicleCount="3",
        lat="-90",
        lon=180,
    ),
    make_payload(9004, roadId=17, speedKmh=-1, vehicleCount=None),
    *(make_payload(id=value) for value in (..., None, "", "x", event_id(1) + "\n")),
    *(make_payload(source=value) for value in (..., "GPS", "radio")),
    *(make_payload(region=value, city=value) for value in (..., "", "  ")),
    *(
        make_payload(timestamp=value)
        for value in (..., "2025-03-31", "2025-03-31T08:00:00", *INVALID_TIMESTAMPS)
    ),
    *(
        make_payload(speedKmh=value)
        for value in (..., "NaN", "Infinity", "1e999", "5f", "", True, [1])
    ),
    *(
        make_payload(vehicleCount=value)
        for value in (-1, 7.5, MAX_INT + 1, "many", False)
    ),
    *(make_payload(lat=value, lon=value) for value in (..., 90.01, -180.5, "north")),
]


def generate_tables() -> dict[str, list]:
    rng = Random(7)
    hourly_stats = _generate_hourly_stats(rng)
    return {
        "roads": [
            (road_id, f"{road_id[:9]} Straße", *position)
            for road_id, position in POSITIONS.items()
        ],
        "traffic_hourly_stats": hourly_stats,
        "curated_hourly": _generate_curated_rows(rng, hourly_stats),
        "traffic_events": _generate_readings(rng),
        "raw_events": _generate_raw_events(rng),
        "feed_messages": _generate_feed_messages(rng),
        "road_imports": _generate_road_imports(),
        "road_removals": [
            (road_id, None)
            for road_id in ("A1 ", "A1 ", "c1", "É", "LONELY", "GONE", None)
        ],
        "map_documents": list(enumerate(_generate_map_documents())),
    }


def write_dataset(output_dir: Path, rows_by_table: Mapping[str, Sequence]) -> str:
    """Write each table as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def _generate_hourly_stats(rng: Random) -> list[tuple]:
    rows = []
    for road_id in (name for name in POSITIONS if name not in ROADS_WITHOUT_STATS):
        coverage = 0.95 if road_id in ("A1", "C0", "C1") else 0.4
        for hours_ago in (
            offset for offset in range(16 * 24) if rng.random() < coverage
        ):
            hour = LAST_STORED_HOUR - timedelta(
                hours=hours_ago, minutes=_maybe_replace(rng, 0, [30])
            )
            speed = _maybe_replace(
                rng, rng.gauss(50, 3), [0.0, 20.0, 19.99, rng.uniform(1, 19)], 0.35
            )
            speed = 15.1 if road_id == "É" else speed
            count = _maybe_replace(rng, rng.randrange(200), [0, MAX_INT])
            rows.append(
                (
                    3 * len(rows) - 50,
                    road_id,
                    hour,
                    speed,
                    count,
                    min(count, 200) / (speed + 1),
                )
            )
    return rows


def _generate_curated_rows(rng: Random, hourly_stats: list[tuple]) -> list[tuple]:
    recent_stats = [
        row[1:]
        for row in hourly_stats
        if row[2] > LAST_STORED_HOUR - timedelta(hours=12)
    ]
    rows = []
    for road_id, hour, speed, count, congestion_index in rng.choices(
        recent_stats, k=300
    ):
        rows.append(
            (
                _maybe_replace(rng, road_id, [None, "UNKNOWN", "c0"]),
                _maybe_replace(
                    rng, hour + timedelta(days=rng.choice([0, 0, 1, 4])), [None]
                ),
                _maybe_replace(
                    rng,
                    speed,
                    [None, NAN, INFINITY, -1.0, speed + 1e-9, speed + 1],
                    0.2,
                ),
                _maybe_replace(rng, count, [None, -1, 2**40], 0.1),
                _maybe_replace(
                    rng,
                    congestion_index,
                    [None, NAN, -INFINITY, congestion_index + 1],
                    0.1,
                ),
            )
        )
    return rows


def _generate_readings(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(1200):
        ts = _random_timestamp_string(
            rng, _random_timestamp(rng, [*BURSTS, LAST_BURST])
        )
        count = _maybe_replace(rng, rng.randrange(30), [None, MAX_INT], 0.1)
        rows.append((rng.choice(REPORTING_ROAD_IDS), ts, _random_speed(rng), count))
    for road_id, speed in (("C5", 33.0), ("C6", 0.0)):
        timestamps = (
            datetime(2025, 3, 31) + timedelta(hours=2 * step) for step in range(12)
        )
        rows += [
            (road_id, f"{timestamp.isoformat()}Z", speed, 1) for timestamp in timestamps
        ]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return [(index**3 - 1000, *row) for index, row in enumerate(rows)]


def _generate_raw_events(rng: Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        event_time, road_id = _random_timestamp(rng, BURSTS), rng.choice(
            REPORTING_ROAD_IDS
        )
        delay = timedelta(
            seconds=_maybe_replace(
                rng, rng.randrange(300), [-40, 3600, 5400, 300_000], 0.2
            )
        )
        latitude, longitude = (
            coord + rng.uniform(-0.004, 0.004)
            for coord in POSITIONS.get(road_id, (1, 1))
        )
        row = make_event(
            event_id=_maybe_replace(
                rng, event_id(rng.randrange(1000)), [None, "", "x"]
            ),
            source=_maybe_replace(rng, rng.choice(SOURCES), [None, "GPS"]),
            city=_maybe_replace(rng, "Northport", [None, ""]),
            road_id=_maybe_replace(rng, road_id, [None, "X" * 65]),
            ts=_maybe_replace(rng, _random_timestamp_string(rng, event_time), [None]),
            speed_kmh=_maybe_replace(
                rng, _random_speed(rng), [None, NAN, INFINITY, -INFINITY, -1.0], 0.1
            ),
            vehicle_count=_maybe_replace(
                rng, rng.randrange(30), [None, -3, MAX_INT], 0.2
            ),
            latitude=_maybe_replace(rng, latitude, [None, NAN, 0.0, 91.0]),
            longitude=_maybe_replace(rng, longitude, [None, INFINITY, 0.0]),
            ingest_ts=_maybe_replace(
                rng, _random_timestamp_string(rng, event_time + delay), [None]
            ),
            dt=f"{event_time:%Y-%m-%d}",
            hour=f"{event_time:%H}",
        )
        wrong_partition = {
            "dt": rng.choice([None, "", "2025-04-01"]),
            "hour": rng.choice([None, "8"]),
        }
        overrides = [
            wrong_partition | {"region": rng.choice(EDGE_CASE_REGIONS)},
            {"latitude": 0.0, "longitude": 0.0},
        ]
        rows.append(row | _maybe_replace(rng, {}, overrides))
    negative_speed_event = make_event(
        5000, road_id="FAULTY", ts="2025-04-01T10:00:00Z", speed_kmh=-1.0
    )
    return [*rows, *rng.sample(rows, 40), negative_speed_event]


def _generate_feed_messages(rng: Random) -> list[tuple]:
    payloads = list(EDGE_CASE_PAYLOADS)
    for _ in range(200):
        event_time = _random_timestamp(rng, BURSTS[1:])
        fields = {
            "roadId": rng.choice(REPORTING_ROAD_IDS),
            "region": _maybe_replace(
                rng, rng.choice(["harbor", " HARBOR "]), EDGE_CASE_REGIONS
            ),
            "timestamp": _random_timestamp_string(rng, event_time),
            "ingestTs": _random_timestamp_string(
                rng, LAST_BURST + timedelta(minutes=rng.randrange(3))
            ),
        }
        payloads.append(
            make_payload(
                rng.randrange(950, 1050), speedKmh=_random_speed(rng), **fields
            )
        )
    rng.shuffle(payloads)
    return [
        (index, rng.choice(SOURCES), _random_timestamp(rng, BURSTS[1:]), text)
        for index, text in enumerate(payloads)
    ]


def _generate_road_imports() -> list[tuple]:
    return [
        ("A1", "Renamed", 1.0, 1.0),
        ("c0", "Other case", 1.0, 1.0),
        ("NEW", "\U0001f6e3", 0.0, 0.0),
        ("NEW", "\uffee", 2.0, 2.0),
        ("NEW", "\uffee", 2.0, 1.0),
        ("NEW", "\uffee", 2.0, 1.0),
        ("NEW", "A", NAN, 1.0),
        ("\U0001f6e3" * 64, "n" * 255, 95.0, 200.0),
        ("X" * 65, "Long id", 1.0, 1.0),
        ("LONG NAME", "n" * 256, 1.0, 1.0),
        (None, "No id", 1.0, 1.0),
        ("NO PLACE", "No place", 1.0, None),
    ]


def _generate_map_documents() -> list[str | None]:
    def make_feature(coordinates: object = (11.5, 48), **properties: object) -> dict:
        geometry = {"type": "Point", "coordinates": coordinates}
        return {
            "type": "Feature",
            "geometry": geometry,
            "properties": {"road_id": 'É"', **properties},
        }

    mixed_types = [None, True, "1.5", 7, 1e300, [], [1, 2], {}]
    features = [
        make_feature(avg_speed=41.25, congestion_index=0, extra=[1]),
        *mixed_types,
        *(
            make_feature(coordinates)
            for coordinates in (
                [1],
                [1, 2, 3],
                [True, 2],
                [1, "2"],
                [1, None],
                *mixed_types,
            )
        ),
        *(make_feature(road_id=value) for value in mixed_types),
        *(
            make_feature(avg_speed=value, congestion_index=value)
            for value in mixed_types
        ),
        *(
            make_feature() | {name: value}
            for name in ("type", "geometry", "properties")
            for value in mixed_types
        ),
        make_feature()
        | {
            "type": "feature",
            "geometry": {"type": "LineString", "coordinates": [1, 2]},
        },
    ]
    collection = {"type": "FeatureCollection", "features": features}
    documents = [
        collection,
        collection | {"type": "featurecollection"},
        {"Type": "FeatureCollection", "Features": []},
        *(collection | {"features": value} for value in mixed_types),
        *mixed_types,
    ]
    valid_json = json.dumps(collection, indent=1)
    return [
        None,
        "",
        valid_json,
        valid_json[:-5],
        valid_json + "}",
        *map(json.dumps, documents),
    ]


def _maybe_replace(
    rng: Random, value: object, replacements: Sequence, probability: float = 0.05
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _random_speed(rng: Random) -> float:
    return _maybe_replace(rng, round(rng.uniform(2, 60), 1), [0.0, 20.0, 255.0])


def _random_timestamp(rng: Random, bursts: Sequence[datetime]) -> datetime:
    """Return a timestamp, usually on a five-minute boundary so that many intervals equal a threshold exactly."""
    jitter = _maybe_replace(rng, 0, [0.000001, -0.5, rng.uniform(0, 300)], 0.4)
    return rng.choice(bursts) + timedelta(minutes=5 * rng.randrange(24), seconds=jitter)


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str:
    variants = [
        f"{(timestamp + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
        f"{(timestamp - timedelta(hours=8)).isoformat()}-08:00",
        timestamp.isoformat(sep=" "),
        rng.choice(
            [timestamp.date().isoformat(), "2001-01-01T00:00:07Z", *INVALID_TIMESTAMPS]
        ),
    ]
    return _maybe_replace(rng, f"{timestamp.isoformat()}Z", variants, 0.3)
