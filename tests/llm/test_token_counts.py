import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from roadflow.llm import queries
from roadflow.llm.recipe import TOKENIZER
from roadflow.llm.token_counts import MergeTable, with_token_counts
from tests.comparing import assert_rows
from tests.llm.building import (
    assert_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
MERGES = MergeTable.read(MODEL_PATH)
FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        "▁",
        "the",
        "a",
        "ing",
        "\n",
        "\r",
        "});",
        "<s>",
        "\0",
        "é",
        "梦",
        "🙂",
    ]
)


@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None)
def test_batch_token_counts_match_sentencepiece(texts):
    assert MERGES.count_tokens([text.encode() for text in texts]).to_pylist() == list(
        map(len, REFERENCE_TOKENIZER.encode(texts))
    )


@pytest.mark.parametrize(
    "text", ["a" * 20_001, " " * 5000, random_text(1, 4000).replace(" ", "")], ids=len
)
def test_token_count_is_exact_for_very_long_pre_token(text):
    assert MERGES.count_tokens([b"the", text.encode()]).to_pylist() == [
        1,
        len(REFERENCE_TOKENIZER.encode(text)),
    ]


def test_handles_edge_case_rows_and_empty_input():
    rows = [
        (1, None),
        (2, ""),
        (None, "</s> x"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(4, 200_000)),
    ]
    actual = with_token_counts(
        with_conflicting_columns(documents(rows), "n_tokens"), TOKENIZER
    ).collect()
    assert [row.n_tokens for row in actual] == [
        len(REFERENCE_TOKENIZER.encode(text or "")) for _, text in rows
    ]
    assert_columns_preserved(actual)
    assert with_token_counts(documents([]), TOKENIZER).collect() == []


def test_sample_dataset_token_counts_match_sentencepiece(spark, sample_dir):
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected_counts = [
        (doc_id, len(text.encode()), len(REFERENCE_TOKENIZER.encode(text)))
        for doc_id, text in texts
    ]
    assert_rows(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 4096) for row in expected_counts],
    )
