"""Tests for the toxicity and quality classifiers. The insults and low-quality texts are synthetic test data."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roadflow.llm import queries
from roadflow.llm.lexicon import LexiconAutomaton
from roadflow.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_quality_rules,
    text_statistics,
    with_quality_score,
)
from roadflow.llm.toxicity import (
    Lexicon,
    ToxicityModel,
    fit_toxicity,
    with_toxicity_score,
)
from roadflow.llm.training import (
    is_held_out,
    fit_lasso_logistic,
    sigmoid,
    training_examples,
)
from tests.building import column, make_df
from tests.llm import brute_force
from tests.llm.building import (
    assert_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

LABEL = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labelled():
    """Return documents and labels. Every fourth has a fake insult, the rest a benign variant; every fifth is all caps."""
    texts = [
        f"{random_text(n, 30)} {'glorp' if n % 4 else 'glorb'} {random_text(1000 + n, 30)}"
        for n in range(150)
    ]
    rows = [(n, text if n % 5 else text.upper()) for n, text in enumerate(texts)]
    labels = [(n, int(n % 5 > 0), int(n % 4 == 0)) for n in range(150)]
    edge_case_labels = [
        labels[0],
        (None, 1, 1),
        (500, None, None),
        (501, 1, 0),
        (999, 0, 1),
    ]
    return documents([*rows, rows[0], (500, "x"), (501, None), (None, "y")]), make_df(
        LABEL, labels + edge_case_labels
    )


@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéx", max_size=8)),
)
@settings(deadline=None, database=None)
def test_automaton_finds_closest_term_within_max_edit_distance(max_edits, words):
    def find_closest(word: str) -> tuple[int, int]:
        distances = [
            (brute_force.edit_distance(word, term), n, max_edits[term])
            for n, term in enumerate(max_edits)
        ]
        return min(
            ((edits, index) for edits, index, limit in distances if edits <= limit),
            default=(0, -1),
        )

    terms, edits = LexiconAutomaton(max_edits).match(words)
    assert list(zip(edits, terms)) == list(map(find_closest, words))


def test_wildcard_stem_matches_any_suffix():
    terms, _ = LexiconAutomaton({"glorbs": 0, "glor*": 0}).match(
        ["glor", "glorbish", "glorbs", "glo", "aglor"]
    )
    assert terms.tolist() == [1, 1, 0, -1, -1]


def test_toxicity_flags_misspellings_but_not_quotations_or_empty_text():
    expected = {
        "What an IDIOT.": True,
        "You 1diot!": True,
        "such a moorn idoit idiott morn": True,
        f"{random_text(1, 100_000)} moron": True,
        'A "fine" idiot and a "good" day': True,
        'The letter read "you are an idiot" in red.': False,
        "The letter read “you are an idiot” in red.": False,
        "The word idiot comes from Greek.": False,
        "You know the idiom.": False,
        "": False,
        None: False,
    }
    model = ToxicityModel(Lexicon({"idiot": 1.0, "moron": 1.0, "idiom": 0.0}))
    input_df = with_conflicting_columns(
        documents([(None, text) for text in expected] * 2), "score"
    )
    scored = with_toxicity_score(input_df, model).collect()
    assert [row.score > 0.5 for row in scored] == [*expected.values()] * 2
    assert_columns_preserved(scored)
    assert with_toxicity_score(documents([]), model).collect() == []


def test_lexicon_learns_new_terms_and_benign_near_matches(labelled):
    weights = fit_toxicity(*labelled).lexicon.weights
    assert (weights["glorb"], weights["glorp"]) == (pytest.approx(1), 0)
    assert weights["idiot"] > 0.9 and "glor*" not in weights


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality_rules])
def test_model_is_independent_of_held_out_labels_and_partitioning(labelled, fit):
    documents_df, labels_df = labelled
    flip_mask = is_held_out(col("doc_id")).cast("int")
    flipped_labels = {
        name: col(name).bitwiseXOR(flip_mask) for name in ("quality", "toxic")
    }
    assert fit(
        documents_df.repartition(3), labels_df.withColumns(flipped_labels)
    ) == fit(documents_df, labels_df)


def test_training_sample_respects_max_examples(labelled):
    assert 0 < training_examples(*labelled, "toxic", max_examples=20).count() <= 20


def test_models_fall_back_to_priors_without_labels():
    assert fit_quality_rules(documents([]), make_df(LABEL, [])) == RuleEnsemble(0.0, {})
    assert fit_toxicity(
        documents([]), make_df(LABEL, []), seed_terms=["glorb"]
    ) == ToxicityModel(Lexicon({"glorb": 1.0}))


def test_quality_model_is_sparse_and_penalizes_uppercase_text(labelled):
    model = fit_quality_rules(*labelled)
    assert 0 < len(model.weights) <= 12 and "case_share" in str(model)
    good, bad = column(
        with_quality_score(
            documents([(1, random_text(-7, 61)), (2, random_text(-7, 61).upper())]),
            model,
        ),
        "score",
    )
    assert good > 0.9 and bad < 0.1


def test_compiled_rules_handle_edge_case_rows():
    short_uppercase_rule = (
        Condition("words", False, 2.0),
        Condition("upper_case_share", True, 0.5),
    )
    rows = [
        (1, None),
        (2, " "),
        (None, "AB CD"),
        *[(3, "AB CD EF")] * 2,
        (4, "aB"),
        (5, random_text(1, 100_000)),
    ]
    model = RuleEnsemble(1.0, {short_uppercase_rule: -3.0})
    scored = with_quality_score(
        with_conflicting_columns(documents(rows), "score"), model
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [0, 0, sigmoid(-2), *[sigmoid(1)] * 4]
    )
    assert_columns_preserved(scored)
    assert with_quality_score(documents([]), model).collect() == []


def test_text_statistics_are_independent_of_other_texts_in_batch():
    _, stats, _ = text_statistics(
        [b"go", "go go é1\ngo go é1".encode(), b""]
    ).to_pylist()
    expected = {
        "words": 6,
        "distinct_word_share": 1 / 3,
        "stutter_share": 1 / 3,
        "digit_share": 2 / 17,
    }
    expected |= {"repeated_trigram_share": 1 / 4, "repeated_line_share": 1 / 2}
    assert {name: stats[name] for name in expected} == pytest.approx(expected)


def test_lasso_selects_only_the_informative_feature():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 6))
    intercept, weights = fit_lasso_logistic(
        features, rng.random(4000) < sigmoid(2 * features[:, 0] - 1), 0.02
    )
    assert weights[0] > 1.3 and intercept < -0.6 and not weights[1:].any()


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_on_sample_dataset(spark, sample_dir, query, label):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", label))
    scored = query(spark, sample_dir).collect()
    assert sorted(row[:1] for row in scored) == sorted(
        read_table_rows(sample_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in scored
    )
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.95
    )
