from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import decontamination
from roadflow.llm.decontamination import (
    with_benchmark_hits,
    remove_benchmark_spans,
    without_contaminated,
)
from tests.building import column, make_df
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.building import (
    assert_columns_preserved,
    documents,
    numbered_words,
    random_text,
    with_conflicting_columns,
)

ITEMS = [
    (9, numbered_words(0, 14)),
    *[(10, numbered_words(3, 13))] * 2,
    (11, "Short, É!"),
    (12, "?!"),
    (13, None),
    (None, "x y z"),
]
ROWS = [
    (1, f"a {numbered_words(0, 9)} b"),
    (2, f"a {numbered_words(0, 10).upper().replace(' ', '_-')}. b"),
    *[(3, f"{numbered_words(2, 20)} {numbered_words(0, 10)}")] * 2,
    (4, "short é SHORT É"),
    (5, None),
    (6, ""),
    (None, "x y z"),
    (7, f"{random_text(1, 100_000)} {numbered_words(4, 14)}"),
]


def benchmark(items):
    return make_df("item_id long, text string", items)


@pytest.mark.parametrize(
    "broadcast_bytes",
    [decontamination.MAX_BROADCAST_BYTES, 300],
    ids=["one pass", "several"],
)
def test_benchmark_hits_match_brute_force_including_edge_cases(broadcast_bytes):
    input_df = with_conflicting_columns(documents(ROWS), "n_words", "item_ids")
    actual = with_benchmark_hits(
        input_df, benchmark(ITEMS), max_broadcast_bytes=broadcast_bytes
    ).collect()
    expected = brute_force.benchmark_hits(ROWS, ITEMS)
    assert_rows(
        [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in actual], expected
    )
    assert [row.hit_spans for row in actual if row.doc_id == 3] == [
        [(0, 12), (18, 28)]
    ] * 2
    assert_columns_preserved(actual)


def test_removes_contaminated_spans_or_documents():
    documents_df = documents([*ROWS[:2], (5, None)])
    benchmark_df = benchmark(ITEMS)
    assert_rows(
        remove_benchmark_spans(documents_df, benchmark_df),
        [ROWS[0], (2, "a b"), (5, None)],
    )
    assert_rows(without_contaminated(documents_df, benchmark_df), [ROWS[0], (5, None)])


def test_hash_collision_is_not_a_match():
    collision_table = pa.table(
        {
            "hash": decontamination._hash_phrases([b"a b"]),
            "phrase": [b"c d"],
            "items": [["1"]],
        }
    )
    fake_broadcast = SimpleNamespace(value=(collision_table, [2], np.ones(1, bool)))
    assert decontamination._scan(fake_broadcast, [b"a b"]).field(
        "new_spans"
    ).to_pylist() == [[]]


def test_handles_empty_tables():
    assert with_benchmark_hits(documents([]), benchmark(ITEMS)).collect() == []
    assert column(with_benchmark_hits(documents(ROWS[:2]), benchmark([])), "n_hit") == [
        0,
        0,
    ]
