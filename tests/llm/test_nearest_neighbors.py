import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from roadflow.llm import nearest_neighbors, neighbor_recall, queries
from roadflow.llm.nearest_neighbors import build_index, search
from roadflow.llm.neighbor_recall import measured_recall, search_with_min_recall
from tests.building import INFINITY, NAN, make_df
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.building import read_table_rows, with_conflicting_columns


def make_embeddings_df(rows):
    return make_df("vec_id long, embedding array<float>", rows).coalesce(2)


def as_queries(df):
    return df.withColumn("query_id", col("vec_id"))


def test_recall_and_exact_scores_on_sample_dataset(spark, sample_dir):
    ids, vectors = map(
        np.array, zip(*read_table_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    )
    result_pdf = (
        queries.nearest_embeddings(spark, sample_dir)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    query_ids = sorted(ids[ids % 20 == 0].tolist())
    vectors_by_id = dict(zip(ids, vectors))
    assert list(zip(result_pdf.query_id, result_pdf["rank"])) == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    pairs = list(zip(result_pdf.query_id, result_pdf.vec_id))
    assert list(result_pdf.score) == pytest.approx(
        [vectors_by_id[query_id] @ vectors_by_id[vec_id] for query_id, vec_id in pairs],
        abs=1e-12,
    )
    assert brute_force.recall(ids, vectors, pairs, query_ids, 20) >= 0.9


def test_recall_for_unseen_queries_with_varying_norms_and_heavily_duplicated_vector():
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(2050, 8)) * rng.uniform(0.5, 2, (2050, 1))).astype(
        np.float32
    )
    vectors[:2000:3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(make_embeddings_df(rows[:2000]), degree=12)
    queries_df = as_queries(make_embeddings_df(rows[2000:]))
    result_df = search(index, queries_df, k=10, beam=40)
    pairs = set(map(tuple, result_df.select("query_id", "vec_id").collect()))
    recalls = [
        brute_force.recall(
            np.r_[:2000, query_id],
            vectors[np.r_[:2000, query_id]].astype(float),
            pairs,
            [query_id],
            10,
        )
        for query_id in range(2000, 2050)
    ]
    assert np.mean(recalls) >= 0.9
    assert measured_recall(index, queries_df, result_df, 10) == pytest.approx(
        np.mean(recalls)
    )
    assert measured_recall(index, queries_df, result_df.where("rank <= 5"), 10) <= 0.5


def test_beam_widens_until_min_recall_is_met():
    vectors = np.random.default_rng(1).normal(size=(300, 16)).astype(np.float32)
    embeddings_df = make_embeddings_df(enumerate(vectors.tolist()))
    query_ids = list(range(20))
    index = build_index(embeddings_df, degree=4, tolerance=1.0)
    queries_df = as_queries(embeddings_df.where("vec_id < 20"))

    def compute_exact_recall(result_df):
        pairs = set(map(tuple, result_df.select("query_id", "vec_id").collect()))
        return brute_force.recall(
            np.arange(300), vectors.astype(float), pairs, query_ids, 10
        )

    assert compute_exact_recall(search(index, queries_df, k=10, beam=16)) < 0.9
    assert (
        compute_exact_recall(
            search_with_min_recall(index, queries_df, k=10, min_recall=0.9, beam=16)
        )
        >= 0.9
    )
    assert index.entry_groups(5000) == index.groups
    assert compute_exact_recall(search(index, queries_df, k=10, beam=5000)) == 1


def test_graph_stores_each_vector_once_and_search_spans_shards_and_lanes(monkeypatch):
    for limit_name, value in {
        "_NUMBERS_PER_SHARD": 4000,
        "_NUMBERS_PER_LANE": 1000,
        "_CELL_NODES": 4,
    }.items():
        monkeypatch.setattr(nearest_neighbors, limit_name, value)
    vectors = np.random.default_rng(2).normal(size=(800, 8))
    embeddings_df = make_df(
        "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    ).coalesce(2)
    index = build_index(embeddings_df, degree=12)
    assert tuple(index.graph.agg(count("*"), F.sum(length("vectors"))).first()) == (
        5,
        vectors.nbytes,
    )
    result_df = search(
        index, as_queries(embeddings_df.where("vec_id < 30")), k=10, beam=40
    )
    pairs = set(map(tuple, result_df.select("query_id", "vec_id").collect()))
    assert (
        brute_force.recall(np.arange(800), vectors, pairs, list(range(30)), 10) >= 0.9
    )


def test_beam_is_tuned_on_query_sample_before_full_search(monkeypatch):
    embeddings_df = make_embeddings_df(
        enumerate(np.random.default_rng(3).normal(size=(300, 4)).tolist())
    )
    search_calls = []
    recall_by_beam = {20: 0.5, 40: 0.8, 80: 0.95}
    monkeypatch.setattr(
        neighbor_recall,
        "search",
        lambda index, queries_df, k, beam: search_calls.append(
            (queries_df.count(), beam)
        ),
    )
    monkeypatch.setattr(
        neighbor_recall,
        "measured_recall",
        lambda *_: recall_by_beam[search_calls[-1][1]],
    )
    search_with_min_recall(
        build_index(embeddings_df, degree=4, tolerance=1.0),
        as_queries(embeddings_df),
        10,
        0.9,
        beam=20,
        max_queries=2,
    )
    assert search_calls == [(2, 20), (2, 40), (2, 80), (300, 80)]


def test_duplicate_vectors_and_rows_do_not_lower_measured_recall():
    embeddings_df = make_embeddings_df(
        [
            *((n, [0.1, 0.7]) for n in range(8)),
            (8, [9.0, 9.0]),
            (9, [5.0, 5.0]),
            (10, None),
        ]
        * 2
    )
    index = build_index(embeddings_df)
    queries_df = as_queries(embeddings_df)
    result_df = search_with_min_recall(index, queries_df, k=4, min_recall=1.0)
    assert measured_recall(index, queries_df, result_df, 4) == 1
    assert measured_recall(index, queries_df.limit(0), result_df, 4) is None
    with pytest.raises(ValueError, match="recall"):
        search_with_min_recall(index, queries_df, k=4, min_recall=90)


def test_search_handles_ties_fewer_than_k_candidates_and_invalid_rows():
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (2, [1, 0]), (3, [-2, 1]), (4, [1])]
    invalid_rows = [
        (5, None),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [NAN, 1]),
        (9, [INFINITY, 1]),
        (10, []),
        (None, [9, 9]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(valid_rows + invalid_rows), "score", "node"
    )
    result_df = search(
        build_index(embeddings_df),
        as_queries(embeddings_df.where("vec_id NOT IN (2, 4) OR vec_id IS NULL")),
        k=20,
    )
    expected = {
        1: [(2, 1.0), (4, 1.0), (3, -2.0)],
        3: [(1, -2.0), (2, -2.0), (4, -2.0)],
    }
    assert_rows(
        result_df,
        [
            (query_id, rank, *row)
            for query_id, neighbors in expected.items()
            for rank, row in enumerate(neighbors, 1)
        ],
    )


@pytest.mark.parametrize(
    "copies", [0, 30], ids=["an empty table", "nothing but copies"]
)
def test_search_handles_graph_without_edges(copies):
    index = build_index(make_embeddings_df((vec_id, [2.0]) for vec_id in range(copies)))
    result_df = search(index, as_queries(make_embeddings_df([(1, [2.0])])), k=2)
    assert_rows(result_df, [(1, 1, 0, 4.0), (1, 2, 2, 4.0)] if copies else [])
