"""Compare queries that have a SQL equivalent against their DuckDB reference results."""

import duckdb
import pytest

from roadflow.llm import queries
from tests.comparing import DUCKDB_TO_SPARK_TYPE, assert_rows


@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_duplicates", "benchmark_contamination"]
)
def test_query_matches_duckdb_reference(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.duckdb_sql(name))
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.dtypes == list(
        zip(
            expected.columns,
            (DUCKDB_TO_SPARK_TYPE[str(dtype)] for dtype in expected.types),
        )
    )
    assert_rows(result_df, expected.fetchall())
