"""Word tokenization helpers: column expressions and vectorized batch operations that run inside a task."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, lit, regexp_count

from roadflow.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)

# Word separators as regex character class bodies: ASCII whitespace, or all non-alphanumeric ASCII.
WHITESPACE = r"\x20\x09-\x0D"
NON_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# A span is a half-open range ``[start, stop)`` of zero-based word indices.
Span = tuple[int, int]
SPANS_TYPE = "array<struct<start:int,stop:int>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

CHUNK_BYTES = 1 << 19


def word_count(text: Column, separators: str = WHITESPACE) -> Column:
    """Return the number of words, or 0 for null text."""
    return coalesce(regexp_count(text, lit(f"[^{separators}]+")), lit(0)).cast("long")


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start_row, texts)`` chunks of about ``chunk_bytes``. Texts are never split; nulls become empty."""
    filled = texts.fill_null(b"")
    boundaries = run_offsets(
        lengths_to_offsets(pc.binary_length(filled).to_numpy())[:-1] // chunk_bytes
    ).tolist()
    for start, stop in zip(boundaries, boundaries[1:]):
        yield start, filled[start:stop].to_pylist()


def map_texts(
    text: Column,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of UTF-8 texts, so that its memory usage is independent of the Arrow batch size."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in chunk_texts(texts, chunk_bytes)]
        )

    return arrow_udf(process_batch, return_type)(text.cast("binary"))


class Words:
    """A tokenized batch of texts with consecutive word indices. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self, texts: Sequence[bytes], separators: str = WHITESPACE, lower: bool = False
    ):
        # The padding terminates the last word and keeps eight-byte reads from any position in it within bounds.
        joined = b" ".join([*texts, b" " * 8])
        self.data = joined.lower() if lower else joined
        self.text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        boundaries = np.flatnonzero(
            np.diff(self.byte_mask(f"^{separators}"), prepend=False)
        )
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def byte_mask(self, char_class: str) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that match the character class."""
        matching_bytes = set(
            b"".join(re.findall(f"[{char_class}]".encode(), bytes(range(256))))
        )
        return np.frombuffer(
            self.data.translate(bytes(byte in matching_bytes for byte in range(256))),
            bool,
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def phrase(self, first: int, length: int) -> bytes:
        """Join ``length`` consecutive words, starting at index ``first``, with single spaces."""
        bounds = zip(
            self.starts[first : first + length].tolist(),
            self.ends[first : first + length].tolist(),
        )
        return b" ".join(self.data[start:end] for start, end in bounds)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array. The texts must be valid UTF-8."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        segments = pa.LargeStringArray.from_buffers(
            bounds.size - 1, pa.py_buffer(bounds), pa.py_buffer(self.data)
        )
        return segments.take(np.arange(0, len(segments), 2))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``length``-word n-gram within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def phrase_hashes(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return 64-bit n-gram hashes that depend only on the words and their order."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[first + length] - prefix_sums[first]) * inverse_powers[first]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over eight-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        remaining = (np.repeat(self.ends, block_counts) - block_starts).view(np.uint64)
        blocks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))[
            block_starts
        ]
        blocks <<= 64 - 8 * np.minimum(remaining, 8)
        return segment_sums(
            mix64(blocks + remaining * GOLDEN_GAMMA),
            lengths_to_offsets(block_counts),
            np.uint64,
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(self.starts.size, base, np.uint64))

        prefix_sums = np.zeros(self.starts.size + 1, np.uint64)
        np.cumsum(self.hashes * compute_powers(int(GOLDEN_GAMMA)), out=prefix_sums[1:])
        return prefix_sums, compute_powers(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def span_length(spans: Column) -> Column:
    """Return the total number of words in ``spans``, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def merge_spans_column(spans: Column) -> Column:
    """Apply ``merge_spans`` to a ``SPANS_TYPE`` column, treating null as an empty array."""

    def merge_batch(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [merge_spans(spans) for spans in _to_span_lists(span_lists)],
            ARROW_SPANS_TYPE,
        )

    return arrow_udf(merge_batch, SPANS_TYPE)(spans)


def remove_spans(text: Column, spans: Column, separators: str = WHITESPACE) -> Column:
    """Remove the words in ``spans`` and their trailing separators. The spans must be sorted and disjoint."""

    def remove_words(data: bytes, ranges: list[Span]) -> bytes:
        starts = np.append(Words([data], separators).starts, len(data))
        boundaries = [0, *starts[np.ravel(ranges)].tolist(), len(data)]
        return b"".join(
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )

    def process_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip((text.as_py() for text in texts), _to_span_lists(span_lists))
        return pa.array(
            [remove_words(data, ranges) if ranges else data for data, ranges in rows],
            pa.binary(),
        )

    return arrow_udf(process_batch, "binary")(text.cast("binary"), spans).cast("string")


def _to_span_lists(span_lists: pa.Array) -> list[list[Span]]:
    return [
        [(span["start"], span["stop"]) for span in spans or ()]
        for spans in span_lists.to_pylist()
    ]
