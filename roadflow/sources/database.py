"""Definitions of the three serving tables and the storage interface used by the jobs."""

from abc import ABC, abstractmethod
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadflow.functions.times import timestamp_ntz_literal
from roadflow.operators.constraints import TableConstraints
from roadflow.schemas import (
    HOURLY_KEY,
    HOURLY_MEASURES,
    READING,
    ROAD,
    ROAD_ID_LENGTH,
    ROAD_NAME_LENGTH,
    STATISTIC,
    TIME_TEXT_LENGTH,
)


class Table(NamedTuple):
    name: str
    schema: StructType
    definition: TableConstraints

    @property
    def primary_key(self) -> str:
        return self.definition.primary_key


ROADS = Table(
    "roads",
    ROAD,
    TableConstraints(
        primary_key="road_id",
        natural_key=["road_id"],
        max_lengths={"road_id": ROAD_ID_LENGTH, "name": ROAD_NAME_LENGTH},
        finite=["latitude", "longitude"],
    ),
)
READINGS = Table(
    "traffic_events",
    READING,
    TableConstraints(
        primary_key="id",
        nullable=["vehicle_count"],
        max_lengths={"road_id": ROAD_ID_LENGTH, "ts": TIME_TEXT_LENGTH},
        non_negative=["speed_kmh", "vehicle_count"],
    ),
)
STATISTICS = Table(
    "traffic_hourly_stats",
    STATISTIC,
    TableConstraints(
        primary_key="id",
        natural_key=HOURLY_KEY,
        max_lengths={"road_id": ROAD_ID_LENGTH},
        non_negative=HOURLY_MEASURES,
        needs_road=True,
    ),
)
TABLES = (ROADS, READINGS, STATISTICS)


class HourRange(NamedTuple):
    """An inclusive range of hours from ``first`` to ``last``, as naive UTC datetimes."""

    first: datetime
    last: datetime

    def holds(self, hour: Column) -> Column:
        return hour.between(
            timestamp_ntz_literal(self.first), timestamp_ntz_literal(self.last)
        )


class Database(ABC):
    """Storage interface for the road register, the narrow events table and the hourly statistics.

    Writes that violate a key or check constraint raise, so jobs validate rows and assign IDs before writing.
    """

    @abstractmethod
    def create_tables(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table. Their keys must not already exist."""

    @abstractmethod
    def overwrite_statistics(self, df: DataFrame) -> None:
        """Atomically overwrite all statistics, preserving the table definition."""

    @abstractmethod
    def upsert_statistics(self, df: DataFrame) -> None:
        """Atomically upsert statistics by ID."""

    @abstractmethod
    def replace_statistics(self, hour_range: HourRange, df: DataFrame) -> None:
        """Atomically replace all statistics in ``hour_range`` with ``df``."""

    @abstractmethod
    def delete_roads(self, road_ids: DataFrame) -> None:
        """Delete registered roads and cascade to their statistics, never leaving orphaned rows."""

    def read_statistics(self, hour_range: HourRange) -> DataFrame:
        return self.read(STATISTICS).filter(hour_range.holds(col("hour_ts")))

    def next_id(self, table: Table) -> int:
        """Return an ID greater than every existing ID in the table."""
        return (self.read(table).agg(F.max("id")).first()[0] or 0) + 1
