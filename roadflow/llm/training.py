"""Shared training utilities for the two classifiers: holdout split, bounded sampling and lasso logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, exp, xxhash64

MAX_EXAMPLES = 20_000

_MAX_STEPS = 1500
_TOLERANCE = 1e-5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used for evaluation. False for a null ID."""
    return (crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a 0/1 ``label`` for at most ``max_examples`` documents outside the holdout set.

    Sampling uses a hash of the ID, so it is deterministic. Null IDs and labels are skipped. Rows are deduplicated
    by ID, taking the maximum label and the maximum text.
    """
    sampled_labels = (
        labels.filter(
            col("doc_id").isNotNull()
            & col(label_col).isin(0, 1)
            & ~is_held_out(col("doc_id"))
        )
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def probability(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the weights' L1 norm.

    Uses accelerated proximal gradient descent with adaptive restarts on centered features.
    """
    means = features.mean(axis=0)
    design = np.column_stack([np.ones(len(labels), features.dtype), features - means])
    step_size = 4 * len(labels) / float(np.linalg.eigvalsh(design.T @ design)[-1])
    shrinkage = np.full(design.shape[1], step_size * penalty, design.dtype)
    shrinkage[0] = 0
    weights = lookahead = np.zeros_like(shrinkage)
    targets, momentum = labels.astype(design.dtype), 0
    for _ in range(_MAX_STEPS):
        updated = lookahead - step_size / len(labels) * (
            (sigmoid(design @ lookahead) - targets) @ design
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(weights - lookahead).max() < _TOLERANCE * step_size:
            break
        momentum = (
            0 if (lookahead - weights) @ (weights - prev_weights) > 0 else momentum + 1
        )
        lookahead = weights + momentum / (momentum + 3) * (weights - prev_weights)
    return float(weights[0] - means @ weights[1:]), weights[1:]
