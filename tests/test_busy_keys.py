import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from roadflow.operators.busy_keys import SkewedKeys
from roadflow.session import session_option
from tests.building import make_df
from tests.comparing import assert_rows

LOADS = "road_id string, events long"


def test_key_is_skewed_only_above_average_task_load():
    loads_df = make_df(
        LOADS,
        [
            ("RING", 30),
            ("RING", 9),
            ("OVER", 11),
            ("EVEN", 10),
            (None, 20),
            ("IDLE", None),
        ],
    )
    assert SkewedKeys.find(loads_df, "road_id", "events") == SkewedKeys(
        "road_id", ("OVER", "RING"), 8
    )
    assert SkewedKeys.find(make_df(LOADS, []), "road_id", "events").values == ()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("busy", [(), ("RING", "UNKNOWN")])
def test_salted_join_matches_plain_join(how, busy):
    events_df = make_df(
        "id long, road_id string",
        enumerate(["RING", "RING", "UNKNOWN", "A1", None] * 10),
    )
    names_df = make_df(
        "road_id string, name string",
        [("RING", "inner"), ("RING", "outer"), ("A1", None), (None, "none")],
    )
    joined_df = SkewedKeys("road_id", busy, 8).join(
        events_df, names_df, ["road_id"], col("id"), how
    )
    assert_rows(joined_df, events_df.join(names_df, "road_id", how))


def test_skewed_key_is_distributed_across_partitions(spark):
    events_df = spark.range(8000).select(
        "id", lit("RING").alias("road_id"), lit(1).alias("events")
    )
    skewed_keys = SkewedKeys.find(events_df, "road_id", "events")
    with (
        session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_option(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = skewed_keys.join(
            events_df, make_df("road_id string", [("RING",)]), ["road_id"], col("id")
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 2
