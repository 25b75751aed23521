"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from roadflow.sources.dataset import TABLES, table_path

DUCKDB_TO_SPARK_TYPE = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for found, wanted in zip(actual_rows, expected_rows):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} instead of {wanted}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as ``sql`` returns in DuckDB."""
    connection = connect_duckdb(data_dir)
    columns = [
        (name, DUCKDB_TO_SPARK_TYPE[dtype])
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert result_df.dtypes == columns, f"{result_df.dtypes} instead of {columns}"
    assert_rows(result_df, connection.sql(sql).fetchall())


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]

    def sort_key(row: tuple) -> tuple:
        non_floats = ["" if isinstance(value, float) else repr(value) for value in row]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(tuples, key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
