"""Word shingle sets: MinHash signatures, sketches for pruning candidate pairs, and exact Jaccard comparison."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from roadflow.llm.arrays import (
    distinct_per_segment,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
    struct_array,
    segment_sums,
)
from roadflow.llm.words import Words

NUM_MINHASHES = 128
SUMMARY_SCHEMA = "n_shingles long, digest binary, tokens binary, sketch binary"

_PARITY_BITS = 2048
_PERMUTATIONS = (
    mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SKETCH_MISS_RATE = 1e-7


def shingle_hashes(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their count. A text shorter than a shingle counts as one."""
    words = Words(texts, lower=True)
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    hashes = words.phrase_hashes(
        concat_ranges(words.offsets[:-1], counts), np.repeat(lengths, counts)
    )
    return distinct_per_segment(hashes, counts)


def minhash_signatures(
    hashes: np.ndarray, sizes: np.ndarray, count: int = NUM_MINHASHES
) -> np.ndarray:
    """Compute each set's MinHash signature over ``count`` random permutations. An empty set gets all zeros."""
    elements = (hashes >> 32).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((sizes.size, count), np.uint32)
    minhashes = [
        np.minimum.reduceat(elements * permutation, starts)
        for permutation in _PERMUTATIONS[:count]
    ]
    signatures[sizes > 0] = np.column_stack(minhashes) >> 1
    return signatures


def summarize(shingle_words: int, texts: list[bytes]) -> pa.Array:
    """Summarize each text's shingle set as a ``SUMMARY_SCHEMA`` struct.

    ``digest`` has 128 bits, and ``tokens`` is the MinHash signature. ``sketch`` holds one byte of each MinHash
    value, followed by the parity of the element count in each of 2,048 buckets.
    """
    hashes, sizes = shingle_hashes(texts, shingle_words)
    signatures = minhash_signatures(hashes, sizes)
    buckets = np.zeros(sizes.size * _PARITY_BITS, np.uint8)
    np.add.at(
        buckets,
        segment_ids(sizes) * _PARITY_BITS + hashes.view(np.int64) % _PARITY_BITS,
        np.uint8(1),
    )
    parities = np.packbits(buckets & 1).reshape(sizes.size, -1)
    digest_halves = [
        segment_sums(values, lengths_to_offsets(sizes), np.uint64)
        for values in (hashes, mix64(hashes))
    ]
    return struct_array(
        n_shingles=sizes,
        digest=_to_binary_array(np.column_stack(digest_halves)),
        tokens=_to_binary_array(signatures),
        sketch=_to_binary_array(np.hstack([signatures.astype(np.uint8), parities])),
    )


def as_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode equal-length binary values into the rows of a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


def minhash_agreement_pmf(percent: int) -> np.ndarray:
    """Return the probabilities that two sets with ``percent`` similarity match on 0 to ``NUM_MINHASHES`` values."""
    similarity = percent / 100
    return np.array(
        [
            math.comb(NUM_MINHASHES, n)
            * similarity**n
            * (1 - similarity) ** (NUM_MINHASHES - n)
            for n in range(NUM_MINHASHES + 1)
        ]
    )


class Sketches:
    """A batch of set sketches for pruning candidate pairs at a similarity threshold of ``percent``."""

    def __init__(self, sketches: pa.Array, sizes: np.ndarray, percent: int):
        matrix = as_matrix(sketches, np.uint8)
        self.tokens = matrix[:, :NUM_MINHASHES].copy()
        self.parities = matrix[:, NUM_MINHASHES:].copy().view(np.uint64)
        self.sizes, self.percent = sizes, percent
        self.least_agreement = np.searchsorted(
            np.cumsum(minhash_agreement_pmf(percent)), _SKETCH_MISS_RATE
        )

    def plausible(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs that may meet the similarity threshold, with their counts of matching MinHash values.

        The size difference and the parity Hamming distance are lower bounds on the symmetric difference, so those
        two filters have no false negatives. The MinHash filter prunes long texts, whose parity buckets are
        saturated, with a false negative rate of one in ten million.
        """

        def is_within_threshold(distance: np.ndarray) -> np.ndarray:
            return distance * (100 + self.percent) <= (
                self.sizes[left] + self.sizes[right]
            ) * (100 - self.percent)

        mask = is_within_threshold(np.abs(self.sizes[left] - self.sizes[right]))
        left, right = left[mask], right[mask]
        mask = is_within_threshold(
            np.bitwise_count(self.parities[left] ^ self.parities[right]).sum(
                1, np.int64
            )
        )
        left, right = left[mask], right[mask]
        agreement = (self.tokens[left] == self.tokens[right]).sum(axis=1)
        mask = agreement >= self.least_agreement
        return left[mask], right[mask], agreement[mask]


def are_similar(
    shingle_words: int, percent: int, texts: pa.Array, others: pa.Array
) -> Iterator[bool]:
    """Yield whether each text pair's Jaccard similarity is at least ``percent``, comparing words instead of hashes."""

    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
        )

    for text, other in zip(texts, others):
        left = extract_shingles(text.as_py())
        right = extract_shingles(other.as_py())
        intersection_size = len(left & right)
        yield 100 * intersection_size >= percent * (
            len(left) + len(right) - intersection_size
        )


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())
