"""An interpretable rule-based quality classifier (Friedman and Popescu's rule ensembles).

Shallow gradient-boosted trees are trained on statistics of labelled texts. Every root-to-node path is a candidate
rule. Lasso logistic regression selects a few of them, which are compiled into a single column expression.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from roadflow.llm.arrays import distinct_per_segment, struct_array, segment_sums
from roadflow.llm.tables import pack_rows, unpack_rows, with_fields
from roadflow.llm.training import (
    MAX_EXAMPLES,
    fit_lasso_logistic,
    probability,
    sigmoid,
    training_examples,
)
from roadflow.llm.words import Words, map_texts

# Character-class ratio features. A non-ASCII character is counted by its leading UTF-8 byte.
_CHARACTER_SHARES = {
    "upper_case_share": "A-Z",
    "lower_case_share": r"a-z\xC0-\xFF",
    "digit_share": "0-9",
    "sentence_mark_share": ".,;:",
    "symbol_share": r"!#-&*+/<-@\[-`{-~",
    "line_break_share": r"\n",
}
STATISTICS = (
    "words",
    "mean_word_length",
    "long_word_share",
    "distinct_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    *_CHARACTER_SHARES,
)

_LONG_WORD_BYTES = 20
_THRESHOLDS_PER_STATISTIC = 255
_MIN_NODE_EXAMPLES = 3
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log odds of good quality: ``intercept`` plus the weight of every matching rule."""

    intercept: float
    weights: dict[Rule, float]

    def log_odds(self) -> Column:
        """Return the log odds as an expression over the ``STATISTICS`` columns."""
        total = lit(self.intercept)
        for rule, weight in self.weights.items():
            is_match = reduce(
                operator.and_,
                (condition.holds(col(condition.statistic)) for condition in rule),
            )
            total += when(is_match, weight).otherwise(0.0)
        return total

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels.quality`` on at most ``max_examples`` texts, excluding the holdout set.

    Only the examples' statistics are collected to the driver. Unless both classes are present, the model has no
    rules and predicts the smoothed positive rate, which is 0.5 for an empty training set.
    """
    examples_df = _with_statistics(
        training_examples(documents, labels, "quality", max_examples), col("text")
    )
    sample = (
        examples_df.filter(col("words") > 0)
        .select("doc_id", "label", *STATISTICS)
        .toArrow()
        .sort_by("doc_id")
    )
    targets = sample["label"].to_numpy()
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    prior = math.log((targets.sum() + 1) / (targets.size - targets.sum() + 1))
    # Deduplicate rules that match the same examples, keeping the shortest.
    rules: dict[bytes, Rule] = {}
    if 0 < targets.sum() < targets.size:
        for rule in sorted(
            _tree_paths(features, targets, prior, trees, depth), key=len
        ):
            rules.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
    if not rules:
        return RuleEnsemble(prior, {})
    rule_matrix = np.column_stack([np.frombuffer(mask, bool) for mask in rules]).astype(
        np.float32
    )
    intercept, weights = fit_lasso_logistic(rule_matrix, targets, penalty)
    return RuleEnsemble(
        intercept,
        {
            rule: weight
            for rule, weight in zip(rules.values(), weights.tolist())
            if weight
        },
    )


def with_quality_score(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is of good quality. Requires no shuffle.

    Null texts and texts with no words score 0. Duplicate rows are kept, and an existing ``score`` is overwritten.
    """
    features_df = _with_statistics(pack_rows(documents), col("row.text"))
    score = when(col("words") > 0, probability(model.log_odds())).otherwise(0.0)
    return unpack_rows(features_df.withColumn("score", score), "score")


def _with_statistics(df: DataFrame, text: Column) -> DataFrame:
    return with_fields(
        df,
        map_texts(
            text, text_statistics, ", ".join(f"{name} double" for name in STATISTICS)
        ),
    )


def text_statistics(texts: list[bytes]) -> pa.Array:
    """Compute the ``STATISTICS`` for each text. Ratios with a zero denominator are 0."""

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def count_chars(char_class: str) -> np.ndarray:
        return segment_sums(words.byte_mask(char_class), words.text_offsets, np.int32)

    words = Words(texts)
    lengths = words.ends - words.starts
    char_counts = count_chars(r"^\x80-\xBF") - 1
    repeats_previous = np.append(words.hashes == np.roll(words.hashes, 1), False)
    repeats_previous[words.offsets] = False
    trigram_starts, trigram_counts = words.windows(3)
    _, distinct_trigrams = distinct_per_segment(
        words.phrase_hashes(trigram_starts, 3), trigram_counts
    )
    _, distinct_words = distinct_per_segment(words.hashes, words.counts)
    lines_per_text = [text.splitlines() for text in texts]
    line_bytes, distinct_line_bytes = (
        np.array([sum(map(len, container(lines))) for lines in lines_per_text])
        for container in (list, set)
    )
    return struct_array(
        words=words.counts.astype(float),
        mean_word_length=safe_ratio(segment_sums(lengths, words.offsets), words.counts),
        long_word_share=safe_ratio(
            segment_sums(lengths > _LONG_WORD_BYTES, words.offsets), words.counts
        ),
        distinct_word_share=safe_ratio(distinct_words, words.counts),
        stutter_share=safe_ratio(
            segment_sums(repeats_previous, words.offsets), words.counts
        ),
        repeated_trigram_share=safe_ratio(
            trigram_counts - distinct_trigrams, trigram_counts
        ),
        repeated_line_share=safe_ratio(line_bytes - distinct_line_bytes, line_bytes),
        **{
            name: safe_ratio(count_chars(char_class), char_counts)
            for name, char_class in _CHARACTER_SHARES.items()
        },
    )


def _evaluate_rule(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(features[condition.statistic]) for condition in rule]
    )


def _tree_paths(
    features: dict[str, np.ndarray],
    targets: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield every root-to-node path. Each tree uses a random half of the features."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    rng = np.random.default_rng(0)
    margin = np.full(targets.size, prior)
    for _ in range(trees):
        predicted = sigmoid(margin)
        gradient, hessian = targets - predicted, predicted * (1 - predicted)
        feature_subset = rng.choice(
            STATISTICS, len(STATISTICS) // 2, replace=False
        ).tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(targets.size))]
        while nodes:
            path, rows = nodes.pop()
            splits = (
                (
                    *_find_best_split(bins[name][rows], gradient[rows], hessian[rows]),
                    name,
                )
                for name in feature_subset
            )
            gain, split_bin, name = (
                max(splits) if len(path) < depth else (0, None, None)
            )
            if gain <= 0:
                margin[rows] += (
                    _LEARNING_RATE * gradient[rows].sum() / (hessian[rows].sum() + 1)
                )
                continue
            for above in (False, True):
                condition = Condition(name, above, float(thresholds[name][split_bin]))
                nodes.append(
                    ((*path, condition), rows[condition.holds(features[name][rows])])
                )
                yield nodes[-1][0]


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values: a sample evenly spaced by rank, plus the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    widest_gaps = np.argsort(np.diff(distinct), kind="stable")[
        -_THRESHOLDS_PER_STATISTIC:
    ]
    return np.union1d(
        midpoints[:: midpoints.size // _THRESHOLDS_PER_STATISTIC + 1],
        midpoints[widest_gaps],
    )


def _find_best_split(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, int]:
    """Return the best split's gain (loss reduction) and the last bin on its left side."""
    cum_count, cum_grad, cum_hess = (
        np.cumsum(np.bincount(bins, values)) for values in (None, gradient, hessian)
    )
    gain = cum_grad**2 / (cum_hess + 1) + (cum_grad[-1] - cum_grad) ** 2 / (
        cum_hess[-1] - cum_hess + 1
    )
    gain = np.where(
        np.minimum(cum_count, cum_count[-1] - cum_count) >= _MIN_NODE_EXAMPLES,
        gain - gain[-1],
        0,
    )
    # Bins that are empty in this node tie on gain; pick the middle one to leave a margin on both sides.
    best_bins = np.flatnonzero(gain == gain.max())
    return float(gain.max()), int(best_bins[best_bins.size // 2])
