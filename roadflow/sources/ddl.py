"""DDL for the serving tables, including key and check constraints, for each supported SQL dialect."""

from typing import NamedTuple

from roadflow.sources.database import READINGS, ROADS, STATISTICS, Table


class Dialect(NamedTuple):
    double: str
    timestamp: str
    # Character set and collation for exact string comparison, where the default collation is not exact.
    text_options: str = ""
    # Derby measures string length in UTF-16 code units and ignores trailing spaces in comparisons.
    units_per_character: int = 1
    pads_text: bool = False


DIALECTS = {
    "derby": Dialect("DOUBLE", "TIMESTAMP", units_per_character=2, pads_text=True),
    "mysql": Dialect(
        "DOUBLE",
        "DATETIME(6)",
        text_options=" CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin",
    ),
    "postgresql": Dialect("DOUBLE PRECISION", "TIMESTAMP"),
}


def get_dialect(url: str) -> Dialect:
    name = url.split(":")[1]
    if name not in DIALECTS:
        raise ValueError(
            f"Unsupported database {name!r}; choose one of {', '.join(DIALECTS)}"
        )
    return DIALECTS[name]


def create_table_sql(table: Table, dialect: Dialect) -> str:
    """Build the CREATE TABLE statement for ``table``."""
    column_defs = _column_definitions(table, table.schema.names, dialect)
    road_key = "road_id"
    if dialect.pads_text and table != READINGS:
        # Include the length in the key so 'A1' and 'A1 ' stay distinct when trailing spaces are ignored.
        column_defs.append(
            "road_id_length INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH(road_id))"
        )
        road_key = "road_id, road_id_length"
    constraints = {
        ROADS.name: [f"PRIMARY KEY ({road_key})"],
        READINGS.name: [
            "PRIMARY KEY (id)",
            "CHECK (speed_kmh >= 0 AND vehicle_count >= 0)",
        ],
        STATISTICS.name: [
            "PRIMARY KEY (id)",
            # Lead with hour_ts so the unique index also serves loads that read or replace a time range.
            f"UNIQUE (hour_ts, {road_key})",
            f"FOREIGN KEY ({road_key}) REFERENCES {ROADS.name} ({road_key}) ON DELETE CASCADE",
            "CHECK (avg_speed >= 0 AND vehicle_count >= 0 AND congestion_index >= 0)",
        ],
    }
    return f"CREATE TABLE {table.name} ({', '.join(column_defs + constraints[table.name])})"


def create_staging_table_sql(
    name: str, template_table: Table, columns: list[str], dialect: Dialect
) -> str:
    """Build the DDL for a staging table with the given ``columns`` of ``template_table`` and no key constraints."""
    return f"CREATE TABLE {name} ({', '.join(_column_definitions(template_table, columns, dialect))})"


def _column_definitions(
    table: Table, columns: list[str], dialect: Dialect
) -> list[str]:
    sql_types = {
        "int": "INTEGER",
        "bigint": "BIGINT",
        "double": dialect.double,
        "timestamp_ntz": dialect.timestamp,
    }
    column_defs = []
    max_lengths = table.definition.max_lengths
    for name in columns:
        if name in max_lengths:
            sql_type = f"VARCHAR({max_lengths[name] * dialect.units_per_character}){dialect.text_options}"
        else:
            sql_type = sql_types[table.schema[name].dataType.simpleString()]
        column_defs.append(
            f"{name} {sql_type}"
            + ("" if name in table.definition.nullable else " NOT NULL")
        )
    return column_defs
