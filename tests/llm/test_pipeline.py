from collections import Counter

import corpus_pipeline
from roadflow.llm.recipe import read_corpus_table
from roadflow.scratch import ScratchDir
from tests.building import make_df
from tests.llm import brute_force
from tests.llm.building import (
    DOCUMENT,
    assert_columns_preserved,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, monkeypatch
):
    stage_inputs = {}

    def wrap_with_spy(name, stage):
        def spy(spark, docs_df, sf_dir):
            assert (
                docs_df.dtypes == read_corpus_table(spark, sf_dir, "documents").dtypes
            )
            stage_inputs[name] = [(row.doc_id, row.text) for row in docs_df.collect()]
            return stage(spark, docs_df, sf_dir)

        return name, spy

    def get_input_ids(name):
        return sorted(doc_id for doc_id, _ in stage_inputs[name])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_with_spy(*stage) for stage in corpus_pipeline.STAGES],
    )
    sharded_rows = corpus_pipeline.run(spark, sample_dir).collect()

    accepted_ids = set(get_input_ids("near_duplicates"))
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in accepted_ids) != label for doc_id, label in labels
    ) <= 0.02 * len(labels)
    deduplicated_ids = [
        doc_id
        for doc_id, *_, is_kept in brute_force.near_duplicate_groups(
            stage_inputs["near_duplicates"]
        )
        if is_kept
    ]
    assert get_input_ids("decontamination") == sorted(deduplicated_ids)
    hits = brute_force.benchmark_hits(
        stage_inputs["decontamination"],
        read_table_rows(sample_dir, "benchmark", "item_id", "text"),
    )
    assert get_input_ids("mixing") == sorted(
        doc_id for doc_id, _, n_hit, _ in hits if not n_hit
    )
    copy_counts = Counter(get_input_ids("sharding"))
    assert {copy_counts[doc_id] for doc_id in get_input_ids("mixing")} == {0, 1, 2, 3}
    assert sorted(row.doc_id for row in sharded_rows) == get_input_ids("sharding")
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    assert {row.shard for row in sharded_rows} == set(range(16))


def test_each_stage_handles_edge_case_rows(spark, sample_dir):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, "no id", "en", "a", 5),
    ]
    rows += [
        *[(3, random_text(3, 80), None, None, 1)] * 2,
        (4, random_text(4, 30_000), "en", "a", None),
    ]
    docs_df = with_conflicting_columns(
        make_df(DOCUMENT, rows), "score", "size", "kept", "n_hit", "position"
    )
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, sample_dir)
        assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
        actual = result_df.collect()
        assert_columns_preserved(actual)
        id_counts[name] = Counter(row.doc_id for row in actual)
    assert id_counts["quality"].keys().isdisjoint({1, 2})
    assert id_counts["near_duplicates"] == dict.fromkeys([1, 2, None, 3, 4], 1)
    assert (
        id_counts["decontamination"]
        == id_counts["sharding"]
        == Counter(row[0] for row in rows)
    )
    assert (
        id_counts["mixing"][1],
        id_counts["mixing"][2],
        id_counts["mixing"][3],
        id_counts["mixing"][4],
    ) == (0, 0, 6, 1)


def test_each_stage_handles_empty_input(spark, sample_dir):
    with ScratchDir(spark) as scratch:
        docs_df = scratch.keep(make_df(DOCUMENT, []))
        for _, stage in corpus_pipeline.STAGES:
            docs_df = scratch.keep(stage(spark, docs_df, sample_dir))
            assert docs_df.isEmpty()
