from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm.substring_dedup import PassageOptions, remove_duplicate_passages
from roadflow.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.building import (
    assert_columns_preserved,
    documents,
    numbered_words,
    random_text,
    with_conflicting_columns,
)


@given(
    st.lists(st.text("abc", max_size=12), max_size=4),
    st.text("abc", max_size=15),
    st.integers(0, 4),
)
@settings(deadline=None, database=None)
def test_matching_statistics_use_only_earlier_documents(passages, query, doc_id):
    automaton = SuffixAutomaton()
    for passage_doc_id, passage in enumerate(passages):
        automaton.add(list(passage), passage_doc_id)
    earlier_text = "|".join(passages[:doc_id])
    prefixes = [query[:stop] for stop in range(1, len(query) + 1)]
    expected = [
        sum(prefix[start:] in earlier_text for start in range(len(prefix)))
        for prefix in prefixes
    ]
    assert automaton.matching_statistics(list(query), doc_id) == expected


def test_passage_length_threshold_and_edge_cases():
    long_text = random_text(9, 60_000)
    repeated_text = f"{numbered_words(500, 560)} {numbered_words(500, 560)}"
    cases = [
        (-1, numbered_words(0, 60), numbered_words(0, 60), []),
        (2, f"x {numbered_words(0, 49)} y", f"x {numbered_words(0, 49)} y", []),
        (
            3,
            f"x\n{numbered_words(5, 30)}\t\r\n{numbered_words(30, 55)} y  z",
            "x\ny  z",
            [(1, 51)],
        ),
        (4, numbered_words(0, 60).upper(), numbered_words(0, 60).upper(), []),
        *[(5, repeated_text, repeated_text, [])] * 2,
        (6, numbered_words(0, 50), "", [(0, 50)]),
        (6, "other text", "other text", []),
        (7, None, None, []),
        (8, "", "", []),
        (None, numbered_words(0, 60), numbered_words(0, 60), []),
        (9, long_text, long_text, []),
        (2**62, f"{long_text} end", "end", [(0, 60_000)]),
    ]
    input_df = with_conflicting_columns(
        documents(case[:2] for case in cases), "n_removed"
    )
    actual = remove_duplicate_passages(input_df).collect()
    expected = [
        (doc_id, expected_text, spans, sum(stop - start for start, stop in spans))
        for doc_id, _, expected_text, spans in cases
    ]
    assert_rows(
        [
            (row.doc_id, row.text, list(map(tuple, row.removed_spans)), row.n_removed)
            for row in actual
        ],
        expected,
    )
    assert_columns_preserved(actual)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1500], ids=["routed", "partly broadcast"]
)
def test_matches_brute_force_with_small_shards_and_frequent_passage(broadcast_bytes):
    random = Random(2)

    def make_noise() -> str:
        return " ".join(random.choices("ab", k=random.randrange(40)))

    rows = [
        (
            doc_id,
            f"{make_noise()} {numbered_words(0, 15) if doc_id % 3 else ''} {make_noise()}",
        )
        for doc_id in range(150)
    ]
    options = PassageOptions(
        window_words=12, shard_words=200, max_broadcast_text_bytes=broadcast_bytes
    )
    actual = remove_duplicate_passages(documents(rows), options).collect()
    assert {
        row.doc_id: brute_force.split_on_whitespace(row.text) for row in actual
    } == brute_force.remove_duplicate_spans(rows, 12)


def test_empty_input_returns_no_rows():
    assert remove_duplicate_passages(documents([])).collect() == []
