"""Job configuration. There is no default data root and there are no default credentials."""

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Self

from pyspark.sql import SparkSession

from roadflow.operators.register import LOOKBACK_HOURS
from roadflow.sources.database import Database
from roadflow.sources.folder_table import DEFAULT_BUCKETS
from roadflow.sources.jdbc import BATCH_SIZE, CONNECTIONS, Connection, JdbcDatabase
from roadflow.sources.warehouse import Warehouse

ENVIRONMENT_PREFIX = "ROADFLOW_"
WRITE_MODES = ("append", "overwrite", "upsert")

# Paths relative to ``root``, used for locations that are not configured explicitly.
DEFAULT_LOCATIONS = {
    "landing_path": "landing",
    "raw_path": "raw",
    "archive_path": "archive",
    "curated_path": "curated",
    "quarantine_path": "quarantine",
    "map_path": "map/roads.geojson",
    "tiles_path": "map/tiles",
    "histories_path": "road_histories",
    "reports_path": "reports",
    "raw_reports_path": "raw_reports",
    "inbox_path": "inbox",
    "live_path": "live",
    "models_path": "models",
    "database_url": "warehouse",
}


@dataclass
class Settings:
    root: str
    landing_path: str = ""
    raw_path: str = ""
    archive_path: str = ""
    curated_path: str = ""
    quarantine_path: str = ""
    map_path: str = ""
    tiles_path: str = ""
    histories_path: str = ""
    reports_path: str = ""
    raw_reports_path: str = ""
    inbox_path: str = ""
    live_path: str = ""
    models_path: str = ""
    # A ``jdbc:`` URL or the path to a Parquet warehouse.
    database_url: str = ""
    database_user: str = ""
    database_password: str = field(default="", repr=False)
    connector_class: str = ""
    connections: int = CONNECTIONS
    batch_size: int = BATCH_SIZE
    # Number of hash buckets for tables keyed by road or event. Fixed once a table is created.
    buckets: int = DEFAULT_BUCKETS
    write_mode: str = "append"
    hours_back: int = LOOKBACK_HOURS
    landing_format: str = "parquet"
    raw_compression: str = "none"
    raw_table: str = "raw_events"
    # Watermark delay for late and redelivered events.
    watermark: str = "1 hour"

    def __post_init__(self) -> None:
        if self.write_mode not in WRITE_MODES:
            raise ValueError(
                f"write_mode must be one of {', '.join(WRITE_MODES)}, not {self.write_mode!r}"
            )
        if (
            min(self.batch_size, self.connections, self.buckets) < 1
            or self.hours_back < 0
        ):
            raise ValueError(
                "batch_size, connections and buckets must be positive, and hours_back at least 0"
            )
        for name, relative_path in DEFAULT_LOCATIONS.items():
            setattr(self, name, getattr(self, name) or self.path(relative_path))

    @classmethod
    def load(
        cls, environment: Mapping[str, str], overrides: Mapping[str, str | None]
    ) -> Self:
        """Read each setting from ``overrides``, falling back to the ``ROADFLOW_<NAME>`` environment variable."""
        values = {}
        for setting in fields(cls):
            raw_value = overrides.get(setting.name) or environment.get(
                ENVIRONMENT_PREFIX + setting.name.upper()
            )
            if raw_value:
                values[setting.name] = setting.type(raw_value)
        if "root" not in values:
            raise ValueError(
                f"Name the data folder with --root or {ENVIRONMENT_PREFIX}ROOT"
            )
        return cls(**values)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.quarantine_path}/{name}"

    def database(self, spark: SparkSession) -> Database:
        if not self.database_url.startswith("jdbc:"):
            return Warehouse(spark, self.database_url, self.buckets)
        connection = Connection(
            self.database_url,
            self.database_user,
            self.database_password,
            self.connector_class,
            self.batch_size,
            self.connections,
        )
        return JdbcDatabase(spark, connection)
