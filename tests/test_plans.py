"""Tests for the physical plan properties that queries need in order to scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from roadflow.functions.times import DAY, HOUR
from roadflow.operators.sequences import with_lookback_columns
from roadflow.plans.catalog import all_queries
from roadflow.session import session_option


@pytest.fixture
def plan_of(spark, awkward_dir):
    """Provide a function that returns a query's physical plan with automatic broadcast joins disabled."""

    def explain(query_name: str) -> str:
        output = StringIO()
        with session_option(
            spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
        ), redirect_stdout(output):
            all_queries()[query_name](spark, awkward_dir).explain("formatted")
        return output.getvalue()

    return explain


def test_rollup_parses_timestamps_once_and_uses_partial_aggregation(plan_of):
    plan = plan_of("hourly_rollup")
    assert plan.count("RLIKE(ts") == 1
    assert "partial_sum" in plan


def test_each_json_string_is_parsed_once(plan_of):
    assert plan_of("feed_canonicalize").count("from_json") == 1
    plan = plan_of("map_document_validation")
    # One parse each for the body, feature list, feature, geometry, properties and coordinates.
    assert (plan.count("regexp_replace(body"), plan.count("from_json")) == (1, 6)


def test_top_congested_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_congested")


def test_lookback_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(50_000).selectExpr(
        "'A1' AS road_id",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + id * INTERVAL 5 MINUTES AS event_ts",
    )
    windowed_df = with_lookback_columns(
        skewed_df,
        ["road_id"],
        "event_ts",
        HOUR,
        DAY,
        lambda window: {"n": count("*").over(window)},
    )
    with session_option(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_sizes = (
            windowed_df.groupBy(spark_partition_id())
            .agg(count_if(col("n") > 0))
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 50_000 / 4
