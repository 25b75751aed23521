from random import Random

import numpy as np
import pytest

from roadflow.llm import shingles
from roadflow.llm.components import connected_components
from roadflow.llm.near_duplicates import JoinOptions, near_duplicate_groups
from roadflow.scratch import ScratchDir
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.building import (
    documents,
    numbered_words,
    random_text,
    with_conflicting_columns,
)


def test_similarity_threshold_transitive_matches_and_edge_cases():
    long_text = random_text(1, 50_000)
    # Each document has 70 shingles. A 10-word shift gives a Jaccard similarity of 60/80; an 11-word shift only 59/81.
    chained_rows = [
        (30, numbered_words(0, 74)),
        (20, numbered_words(10, 84)),
        (-5, numbered_words(20, 94).upper()),
        (4, numbered_words(31, 105)),
    ]
    short_rows = [(5, "a b"), (6, "A\tb\n"), (7, "a b c"), (8, "É"), (9, "é")]
    blank_rows = [(10, None), (11, None), (12, ""), (13, " ")]
    rows = [
        *chained_rows,
        *short_rows,
        *blank_rows,
        (14, long_text),
        (2**62, f"{long_text} end"),
    ]
    input_df = with_conflicting_columns(
        documents([*rows, rows[0], (None, "a b")]), "kept", "component_id"
    )
    actual = near_duplicate_groups(input_df).collect()
    assert_rows(actual, brute_force.near_duplicate_groups(rows))
    assert {row.doc_id: row.component_id for row in actual if not row.kept} == {
        30: -5,
        20: -5,
        6: 5,
        2**62: 14,
    }


def test_skewed_group_with_near_misses_and_boilerplate_matches_brute_force_when_nodes_split():
    random = Random(5)

    def make_text_with_typos(num_typos: int) -> str:
        words = random_text(0, 120).split()
        for position in random.sample(range(len(words)), num_typos):
            words[position] = f"typo{random.randrange(3)}"
        return " ".join(words)

    texts = [
        make_text_with_typos(random.choice([0, 1, 2, 3, 4, 6])) for _ in range(150)
    ]
    texts += [
        f"{random_text(1, 40)} {random_text(seed // 2, 25)} {seed}"
        for seed in range(10, 160)
    ]
    rows = list(zip(random.sample(range(1000), len(texts)), texts))
    result_df = near_duplicate_groups(documents(rows), JoinOptions(node_size=6))
    assert_rows(result_df, brute_force.near_duplicate_groups(rows))


def test_sketch_filter_keeps_pairs_exactly_at_threshold():
    pairs = [
        (
            numbered_words(start, start + 7 * shift + 4),
            numbered_words(start + shift, start + 8 * shift + 4),
        )
        for shift in (1, 30, 900)
        for start in range(0, 50_000, 999)
    ]
    summary = shingles.summarize(5, [text.encode() for pair in pairs for text in pair])
    sketches = shingles.Sketches(
        summary.field("sketch"), summary.field("n_shingles").to_numpy(), 75
    )
    left = np.arange(0, 2 * len(pairs), 2)
    assert sketches.plausible(left, left + 1)[0].size == len(pairs)
    assert sketches.plausible(left[:-9], left[9:])[0].size == 0


def test_tree_count_grows_with_recall_and_invalid_recall_raises():
    assert (
        JoinOptions(recall=0.9).trees
        < JoinOptions().trees
        < JoinOptions(recall=0.99999).trees
    )
    with pytest.raises(ValueError, match="recall"):
        JoinOptions(recall=1)


def test_connected_components_contracts_graphs_too_large_for_one_task(spark):
    edges = [
        *((n, n + 1) for n in range(40)),
        *((100, n) for n in range(50, 99)),
        (200, 200),
        (301, 300),
    ]
    with ScratchDir(spark) as scratch:
        actual = dict(
            connected_components(
                make_df("a long, b long", edges), scratch, links_per_task=10
            ).collect()
        )
    assert actual == brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_input_returns_no_rows():
    assert near_duplicate_groups(documents([])).collect() == []
