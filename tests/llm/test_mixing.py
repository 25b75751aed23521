import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from roadflow.llm import queries, recipe
from roadflow.llm.mixing import to_training_order, with_training_positions
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.building import (
    assert_columns_preserved,
    read_table_rows,
    with_conflicting_columns,
)


def make_doc_sizes_df(rows):
    return make_df("doc_id long, source string, size long", rows)


def make_schedules_df(weights):
    return make_df("source string, weights array<double>", weights.items())


def test_positions_follow_inverse_cdf_of_each_schedule():
    input_df = make_doc_sizes_df(
        (doc_id, source, 1)
        for source in ("flat", "rising", "late")
        for doc_id in range(50)
    )
    plan_df = with_training_positions(
        input_df,
        make_schedules_df({"flat": [1, 1], "rising": [0, 2], "late": [0, 0, 4]}),
    )
    ordered = to_training_order(plan_df).collect()
    assert [row.position for row in ordered] == sorted(row.position for row in ordered)
    quantiles = [(rank + 0.5) / 50 for rank in range(50)]
    inverse_cdfs = {
        "flat": lambda q: q,
        "rising": math.sqrt,
        "late": lambda q: (1 + math.sqrt(q)) / 2,
    }
    for source, inverse in inverse_cdfs.items():
        assert [
            row.position for row in ordered if row.source == source
        ] == pytest.approx(list(map(inverse, quantiles)))


def test_redistributes_excess_from_capped_sources_regardless_of_partitioning():
    rng = Random(1)
    rows = [
        (1, "tiny", 10),
        (2, "small", 150),
        *((n, "hot", rng.choice([1, 3])) for n in range(420)),
    ]
    total = sum(size for _, _, size in rows)
    schedules_df = make_schedules_df(dict.fromkeys(("tiny", "small", "hot"), [1, 1]))
    plan = with_training_positions(make_doc_sizes_df(rows), schedules_df).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"tiny": 30, "small": 450, "hot": total - 480}
    )
    assert abs(sum(row.size * len(row.positions) for row in plan) - total) <= 1.5
    assert_rows(
        with_training_positions(
            make_doc_sizes_df(rows[::-1]).repartition(7), schedules_df
        ),
        plan,
    )


def test_handles_edge_case_rows():
    rows = [
        (1, None, 5),
        (1, None, 5),
        (None, "a", 10),
        (2, "a", 0),
        (3, "a", None),
        (4, "unplanned", 20),
    ]
    input_df = with_conflicting_columns(
        make_doc_sizes_df(rows), "target", "positions", "position", "epoch"
    )
    plan_df = with_training_positions(
        input_df, make_schedules_df({None: [1, 1], "a": [1, 1], "absent": [9, 9]})
    )
    ordered = to_training_order(plan_df).collect()
    assert Counter((row.doc_id, row.epoch) for row in ordered) == {
        (1, 0): 2,
        (1, 1): 2,
        (None, 0): 1,
        (None, 1): 1,
    }
    assert_columns_preserved(ordered)


def test_handles_empty_table_and_rejects_invalid_schedule():
    assert (
        with_training_positions(make_doc_sizes_df([]), make_schedules_df({})).collect()
        == []
    )
    with pytest.raises(Exception, match="finite weights"):
        with_training_positions(
            make_doc_sizes_df([(1, "a", 1)]), make_schedules_df({"a": [1, -1]})
        )


def test_schedules_are_assigned_in_code_point_order_with_nulls_last():
    schedules_df = recipe.source_schedules(
        make_doc_sizes_df((1, source, 1) for source in (None, "b", "é", "B", "b", ""))
    )
    assert dict(schedules_df.select("source", col("weights")[1]).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_each_source_is_within_half_a_document_of_target_on_sample_dataset(
    spark, sample_dir
):
    docs_by_id = {
        doc_id: rest
        for doc_id, *rest in read_table_rows(
            sample_dir, "documents", "doc_id", "source", "text"
        )
    }
    mix = queries.source_mix(spark, sample_dir).toPandas()
    sizes = {
        doc_id: len(brute_force.split_on_whitespace(text))
        for doc_id, (_, text) in docs_by_id.items()
    }
    assert dict(zip(mix.doc_id, mix["size"])) == sizes
    assert (mix.taken <= 3 * mix["size"]).all()
    by_source = mix.groupby([docs_by_id[doc_id][0] for doc_id in mix.doc_id])
    targets = by_source.target.first()
    assert targets.sum() == pytest.approx(mix["size"].sum())
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    target_per_weight = targets / [index % 3 + 1 for index in range(len(targets))]
    uncapped = target_per_weight[targets < 3 * by_source.source_size.first()]
    assert list(uncapped.round(6).unique()) == [round(target_per_weight.max(), 6)]
