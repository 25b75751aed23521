"""Helpers for building test rows and DataFrames. All roads, locations and events are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import UUID

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadflow import schemas

MONDAY = datetime(2025, 3, 3)
NAN = float("nan")
INFINITY = float("inf")


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def iso_at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> str:
    return f"{at(hours, minutes, seconds).isoformat()}Z"


def event_id(number: int) -> str:
    return str(UUID(int=number))


def make_arrow_table(
    schema: StructType, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(schema: StructType | str, rows: Iterable[Sequence | Mapping]) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate(expression: Column, values: Iterable, data_type: str = "string") -> list:
    """Evaluate ``expression`` for each of ``values``, supplied in a column named ``value``."""
    return column(
        make_df(f"value {data_type}", [(value,) for value in values]).select(expression)
    )


def column(df: DataFrame, name: str | int = 0) -> list:
    return [row[name] for row in df.collect()]


def make_payload(number: int = 1, **overrides: object) -> str:
    """Build a JSON feed payload from valid defaults and ``overrides``. Pass ``...`` to omit a field."""
    fields = {
        "id": event_id(number),
        "source": "sensor",
        "city": "Northport",
        "region": "Harbor",
        "roadId": "A1",
        "timestamp": iso_at(8, 15),
        "speedKmh": 42.5,
        "vehicleCount": 7,
        "lat": 48.25,
        "lon": 11.5,
        "ingestTs": iso_at(8, 16),
    }
    return json.dumps(
        {
            name: value
            for name, value in (fields | overrides).items()
            if value is not ...
        }
    )


def messages(*payloads: str | None, first_id: int = 1, feed: str = "api") -> DataFrame:
    rows = [
        (message_id, feed, at(9), payload)
        for message_id, payload in enumerate(payloads, first_id)
    ]
    return make_df(schemas.FEED_MESSAGE, rows)


def make_event(number: int = 1, **overrides: object) -> dict:
    """Build a raw event from valid defaults and ``overrides``."""
    return {
        "event_id": event_id(number),
        "source": "sensor",
        "city": "Northport",
        "road_id": "A1",
        "ts": iso_at(8, 15),
        "speed_kmh": 42.5,
        "vehicle_count": 7,
        "latitude": 48.25,
        "longitude": 11.5,
        "ingest_ts": iso_at(8, 16),
        "dt": "2025-03-03",
        "hour": "08",
        "region": "harbor",
    } | overrides


def make_events_df(*rows: Mapping) -> DataFrame:
    return make_df(schemas.RAW_EVENT, rows)


def make_readings_df(*rows: Sequence, first_id: int = 1) -> DataFrame:
    """Build readings with sequential ids from (road id, timestamp string, speed, count) rows."""
    return make_df(
        schemas.READING,
        [(reading_id, *row) for reading_id, row in enumerate(rows, first_id)],
    )


def make_hourly_df(*rows: Sequence) -> DataFrame:
    """Build hourly stats from (road id, hour, speed, count, congestion index) rows. The last two are optional."""
    return make_df(
        schemas.HOURLY, [row if len(row) == 5 else (*row, 10, 1.0) for row in rows]
    )


def roads(*road_ids: str, spacing_m: float = 5000.0) -> DataFrame:
    """Build a DataFrame of roads spaced ``spacing_m`` meters apart from south to north."""
    spacing_deg = spacing_m / 111_195
    rows = [
        (road_id, f"{road_id} Road", 48.0 + index * spacing_deg, 11.5)
        for index, road_id in enumerate(road_ids)
    ]
    return make_df(schemas.ROAD, rows)


def list_data_files(root: str) -> set[str]:
    """List the data files under ``root``. Spark never reuses a file name, so an unchanged set means no rewrites."""
    paths = (path.relative_to(root) for path in Path(root).rglob("part-*"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith("_") for part in path.parts)
    }
