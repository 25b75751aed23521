"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

The lexicon is seeded with a few common insults and learns more words and stems from labelled texts. A match is
weighted down if it is misspelled, quoted or reported, and up if it addresses the reader. Logistic regression maps
the weighted sum of a text's matches to a probability.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    octet_length,
)

from roadflow.llm import shingles
from roadflow.llm.lexicon import ANY_ENDING, LexiconAutomaton
from roadflow.llm.training import (
    MAX_EXAMPLES,
    fit_lasso_logistic,
    probability,
    sigmoid,
    training_examples,
)
from roadflow.llm.words import NON_ALPHANUMERIC, Words, map_texts
from roadflow.scratch import ScratchDir

# Common English insults, treated as abusive unless the labels indicate otherwise.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dimwit",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
)
MAX_TERMS = 5000

# Weight multipliers for matches that are misspelled, quoted, after a reporting cue, or near a second-person cue.
_MISSPELLED = 0.5
_QUOTED = 0.1
_REPORTED = 0.3
_ADDRESSED = 1.5
_CONTEXT_BYTES = 160
_CUE_WORDS = 3
_REPORTING_CUES = frozenset(
    b"said says wrote called quoted quote word words term slur sagte wort mot dijo palabra".split()
)
_ADDRESS_CUES = frozenset(b"you your yourself dich dein vous toi eres usted".split())
_OPEN_QUOTATION = re.compile(rb'(?<![^\s(:])"(?!\s)[^"\n]*\Z')
_CLOSED_QUOTATION = re.compile(rb'[^"\n]*"')
_QUOTATION_MARKS = tuple(mark.encode() for mark in "“”„«»")
_TYPOGRAPHIC_PUNCTUATION = re.compile(rb"\xe2\x80.")

# Minimum term lengths for edit distances of one and two, and the candidate stem lengths.
_EDIT_LENGTHS = (4, 10)
_STEM_LENGTHS = (4, 5, 6)
# Assumed probability that a text containing an abusive term is toxic. Other terms follow the base rate.
_ABUSIVE_PRECISION = 0.97
_PRIOR_LOG_ODDS, _SEED_LOG_ODDS = -7.0, 3.0
_MIN_WEIGHT = 0.2
_MIN_EXAMPLES_PER_LABEL = 10
_SHORT_TEXT_BYTES = 1000
_L1_PENALTY = 5e-4
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with weights from 0 to 1. Weight 0 allowlists a harmless word that resembles a term."""

    weights: dict[str, float]

    def evidence(self, text: Column) -> Column:
        """Sum the text's lexicon matches, weighting each by its term, spelling and context."""
        return map_texts(make_valid_utf8(text), self._evidence, "double", _CHUNK_BYTES)

    @cached_property
    def _automaton(self) -> tuple[LexiconAutomaton, np.ndarray]:
        # Ties go to the first term, so sort allowlisted words first and the rest by descending weight.
        terms = sorted(
            self.weights,
            key=lambda term: (self.weights[term] > 0, -self.weights[term], term),
        )
        is_exact = {
            term: term.endswith(ANY_ENDING) or not self.weights[term] for term in terms
        }
        max_edits = {
            term: (
                0
                if is_exact[term]
                else sum(len(term) >= min_len for min_len in _EDIT_LENGTHS)
            )
            for term in terms
        }
        return LexiconAutomaton(max_edits), np.array(
            [*map(self.weights.get, terms), 0.0]
        )

    def _evidence(self, texts: list[bytes]) -> pa.Array:
        automaton, term_weights = self._automaton
        words, vocabulary, word_ids = _build_vocabulary(texts)
        terms, edits = automaton.match(vocabulary)
        weights = (term_weights[terms] * np.where(edits > 0, _MISSPELLED, 1))[word_ids]
        matches = np.flatnonzero(weights)
        rows = words.text_of(matches)
        factors = [
            _context_factor(words, position, row)
            for position, row in zip(matches.tolist(), rows.tolist())
        ]
        return pa.array(
            np.bincount(rows, weights[matches] * factors, len(texts)), pa.float64()
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model on the log of the lexicon evidence. By default one plain match classifies a text as toxic.

    ``length_slope`` compensates for incidental matches that accumulate in long texts.
    """

    lexicon: Lexicon
    intercept: float = -4.0
    slope: float = 8.0
    length_slope: float = 0.0


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on at most ``max_examples`` texts outside the holdout set.

    A term's weight is the probability that it is abusive, given the labels of the texts containing it. If either
    class has fewer than ten examples, fall back to the seed terms with the default coefficients.
    """
    is_toxic = col("label") == 1
    with ScratchDir(documents.sparkSession) as scratch:
        sample = scratch.keep(
            training_examples(documents, labels, "toxic", max_examples)
        )
        examples, n_toxic, n_clean = _deduplicate_examples(sample)
        if min(n_toxic, n_clean) < _MIN_EXAMPLES_PER_LABEL:
            return ToxicityModel(Lexicon(dict.fromkeys(seed_terms, 1.0)))
        candidates = map_texts(
            make_valid_utf8("text"), _candidate_terms, "array<string>"
        )
        counts = scratch.keep(
            examples.select("label", explode(candidates).alias("term"))
            .groupBy("term")
            .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
        )
        toxic_log_ratio = math.log(_ABUSIVE_PRECISION * (n_toxic + n_clean) / n_toxic)
        clean_log_ratio = math.log(
            (1 - _ABUSIVE_PRECISION) * (n_toxic + n_clean) / n_clean
        )
        log_odds = _score_top_terms(
            counts, seed_terms, toxic_log_ratio, clean_log_ratio, max_terms
        )
        allowlist = _find_false_positive_words(
            counts, _build_lexicon(log_odds), max_terms
        )
        lexicon = _build_lexicon(log_odds, allowlist)
        # Use leave-one-out weights so that each toxic example is scored as if it were unseen.
        toxic_df = examples.filter(is_toxic).select(
            "label",
            *_features(_build_lexicon(log_odds, allowlist, left_out=toxic_log_ratio))
        )
        clean_df = examples.filter(~is_toxic).select("label", *_features(lexicon))
        scored = np.array(sorted(clean_df.union(toxic_df).collect()))
    intercept, slopes = fit_lasso_logistic(scored[:, 1:], scored[:, 0], _L1_PENALTY)
    return ToxicityModel(
        lexicon, intercept, max(float(slopes[0]), 0.0), min(float(slopes[1]), 0.0)
    )


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic. No shuffle is needed.

    Null and empty texts score as texts with no matches. Duplicate rows are kept; an existing ``score`` is replaced.
    """
    evidence, length = _features(model.lexicon)
    log_odds = model.intercept + model.slope * evidence + model.length_slope * length
    return documents.withColumn("score", probability(log_odds))


def _features(lexicon: Lexicon) -> tuple[Column, Column]:
    length = greatest(octet_length("text") / _SHORT_TEXT_BYTES, lit(1.0))
    return log1p(lexicon.evidence(col("text"))), log(length)


def _build_vocabulary(texts: list[bytes]) -> tuple[Words, list[str], np.ndarray]:
    """Return the tokenized words, their lowercase vocabulary and each word's index in that vocabulary."""

    def normalize_punctuation(text: bytes) -> bytes:
        if b"\xe2" in text or b"\xc2" in text:
            for mark in _QUOTATION_MARKS:
                text = text.replace(mark, b'"')
            return _TYPOGRAPHIC_PUNCTUATION.sub(b" ", text)
        return text

    words = Words(
        [normalize_punctuation(text) for text in texts], NON_ALPHANUMERIC, lower=True
    )
    encoded = words.strings().dictionary_encode()
    return (
        words,
        pc.utf8_lower(encoded.dictionary).to_pylist(),
        encoded.indices.to_numpy(),
    )


def _context_factor(words: Words, position: int, row: int) -> float:
    start = words.starts[position]
    end = words.ends[position]
    before = words.data[max(start - _CONTEXT_BYTES, words.text_offsets[row]) : start]
    after = words.data[end : min(end + _CONTEXT_BYTES, words.text_offsets[row + 1])]
    if _CLOSED_QUOTATION.match(after) and _OPEN_QUOTATION.search(before):
        return _QUOTED
    first = max(position - _CUE_WORDS, words.offsets[row])
    last = min(position + _CUE_WORDS + 1, words.offsets[row + 1])
    window = words.phrase(first, last - first).split()
    if not _ADDRESS_CUES.isdisjoint(window):
        return _ADDRESSED
    return 1.0 if _REPORTING_CUES.isdisjoint(window[: position - first]) else _REPORTED


def _deduplicate_examples(sample: DataFrame) -> tuple[DataFrame, int, int]:
    """Drop near-duplicates, which would inflate term scores. Return the examples and the toxic and clean counts."""

    def compute_signatures(texts: list[bytes]) -> pa.Array:
        signatures = shingles.minhash_signatures(
            *shingles.shingle_hashes(texts, 5), count=16
        )
        return pa.array(list(signatures.view(np.int64)), pa.list_(pa.int64()))

    seen, ids_by_label = set(), ([], [])
    signatures_df = sample.select(
        "doc_id", "label", map_texts(col("text"), compute_signatures, "array<long>")
    )
    for doc_id, label, signature in sorted(signatures_df.collect()):
        bucket_keys = {(label, minhash) for minhash in signature}
        if seen.isdisjoint(bucket_keys):
            ids_by_label[label].append(doc_id)
        seen |= bucket_keys
    clean_ids, toxic_ids = ids_by_label
    ids_df = sample.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(clean_ids + toxic_ids, pa.int64())})
    )
    return sample.join(broadcast(ids_df), "doc_id"), len(toxic_ids), len(clean_ids)


def _stems(word: str) -> list[str]:
    return [
        word[:length] + ANY_ENDING for length in _STEM_LENGTHS if length < len(word)
    ]


def _candidate_terms(texts: list[bytes]) -> pa.Array:
    """Return the distinct words and stems of each text."""
    words, vocabulary, word_ids = _build_vocabulary(texts)
    forms = [[word, *_stems(word)] for word in vocabulary]
    ids_by_text = (
        np.unique(ids).tolist() for ids in np.split(word_ids, words.offsets[1:-1])
    )
    return pa.array(
        [list({form for i in ids for form in forms[i]}) for ids in ids_by_text],
        pa.list_(pa.string()),
    )


def _score_top_terms(
    counts: DataFrame,
    seed_terms: Sequence[str],
    toxic_log_ratio: float,
    clean_log_ratio: float,
    max_terms: int,
) -> dict[str, float]:
    """Return the log odds of being abusive for the seed terms and the top-scoring candidate terms."""
    is_seed = col("term").isin(list(seed_terms))
    scored = counts.select(
        "term",
        (col("toxic") * toxic_log_ratio + col("clean") * clean_log_ratio).alias(
            "log_ratio"
        ),
    )
    meets_min_weight = probability(col("log_ratio") + _PRIOR_LOG_ODDS) >= _MIN_WEIGHT
    ranked = scored.filter(is_seed | meets_min_weight).orderBy(
        ~is_seed, desc("log_ratio"), "term"
    )
    top_terms = set(map(tuple, ranked.take(max_terms + len(seed_terms))))
    # A stem that scores the same as one of its words would only add false positives with the same prefix.
    redundant_stems = {
        (stem, ratio)
        for term, ratio in top_terms
        for stem in _stems(term.removesuffix(ANY_ENDING))
    }
    ratios = dict.fromkeys(seed_terms, 0.0) | dict(top_terms - redundant_stems)
    return {
        term: ratio + (_SEED_LOG_ODDS if term in seed_terms else _PRIOR_LOG_ODDS)
        for term, ratio in ratios.items()
    }


def _find_false_positive_words(
    counts: DataFrame, lexicon: Lexicon, max_terms: int
) -> list[str]:
    """Return the most frequent words in clean texts that the lexicon would incorrectly match."""
    clean_words = counts.filter(
        (col("clean") > greatest("toxic", lit(1))) & ~col("term").endswith(ANY_ENDING)
    )
    false_positives = clean_words.filter(lexicon.evidence(col("term")) > 0)
    return [
        row.term
        for row in false_positives.orderBy(desc("clean"), "term").take(max_terms)
    ]


def _build_lexicon(
    log_odds: dict[str, float], allowlist: Sequence[str] = (), left_out: float = 0.0
) -> Lexicon:
    weights = {
        term: float(sigmoid(value - left_out)) for term, value in log_odds.items()
    }
    filtered_weights = {
        term: weight for term, weight in weights.items() if weight >= _MIN_WEIGHT
    }
    return Lexicon(filtered_weights | dict.fromkeys(allowlist, 0.0))
