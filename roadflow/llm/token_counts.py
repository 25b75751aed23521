"""Count tokens for a SentencePiece BPE model using vectorized merges.

Each batch of texts is split into pre-tokens, whose boundaries no piece crosses. The distinct pre-tokens are stored
in one ragged array of symbols. Each step merges the lowest-ranked pair of every sequence at once and deactivates
sequences with no mergeable pair. The remaining symbols are the tokens; only their counts are returned, not their IDs.
"""

import heapq
import os
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from roadflow.llm.arrays import lengths_to_offsets, segment_sums
from roadflow.llm.words import map_texts

_SPACE_MARK = "▁"
_NO_RANK = np.iinfo(np.int32).max
_VECTORIZED_MERGE_STEPS = 64
_CHUNK_BYTES = 4 << 20
# Synthetic text to detect models that normalize text, drop spaces or split by rules other than plain BPE.
_PROBE_TEXT = "  Tokenizers disagree:\tﬁrst  Ａ 2048 interchangeabilities\n\U000e0041 "


def with_token_counts(
    documents: DataFrame, model_file: str, model_dir: str | None = None
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full ``text``, excluding BOS and EOS tokens.

    Only the driver reads the model from ``model_dir`` (default ``$TOKENIZER_DIR``); the merge table is serialized
    with the tasks. No shuffle is needed. Null and empty texts have 0 tokens, strings such as ``<s>`` are treated as
    ordinary text, duplicate rows are preserved, and an existing ``n_tokens`` column is replaced.
    """
    merges = MergeTable.read(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], model_file)
    )
    counts = map_texts(
        make_valid_utf8("text"), merges.count_tokens, "long", _CHUNK_BYTES
    )
    return documents.withColumn("n_tokens", counts)


@dataclass(frozen=True)
class MergeTable:
    """A BPE vocabulary stored as mergeable symbol pairs. The last entry of each array is a "not found" sentinel."""

    characters: pd.Index
    character_symbols: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a BPE model with byte fallback and no normalization. Raise ``ValueError`` for any other model."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            symbol
            for symbol in range(len(model))
            if not any(check(symbol) for check in special_checks)
        ]
        symbols = {
            model.id_to_piece(symbol).replace(_SPACE_MARK, " "): symbol
            for symbol in regular_ids
        }
        characters = {
            ord(piece): symbol for piece, symbol in symbols.items() if len(piece) == 1
        }
        merge_rules = {
            _pair_key(symbols[piece[:split]], symbols[piece[split:]]): symbol
            for piece, symbol in symbols.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        _, ranks = np.unique(
            [-model.get_score(symbol) for symbol in merge_rules.values()],
            return_inverse=True,
        )
        merges = cls(
            pd.Index(characters),
            np.array([*characters.values(), model.unk_id()]),
            pd.Index(merge_rules),
            np.append(ranks, _NO_RANK),
            np.array([*merge_rules.values(), model.unk_id()]),
        )
        crosses_words = any(" " in piece.lstrip(" ") for piece in symbols)
        if crosses_words or merges.count_tokens([_PROBE_TEXT.encode()]).to_pylist() != [
            len(model.encode(_PROBE_TEXT))
        ]:
            raise ValueError(
                f"{path} is not a word-wise BPE model with byte fallback and without normalization."
            )
        return merges

    def count_tokens(self, texts: list[bytes]) -> pa.Array:
        pre_tokens, text_offsets = _pre_tokenize(texts)
        distinct = pre_tokens.dictionary.to_pylist()
        code_points = np.frombuffer(
            "".join(distinct).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        char_indices = self.characters.get_indexer(code_points)
        # Byte fallback: an out-of-vocabulary character never merges and becomes one token per UTF-8 byte.
        extra_bytes = (char_indices < 0) * np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        counts = self._survivors(
            self.character_symbols[char_indices], lengths
        ) + segment_sums(extra_bytes, lengths_to_offsets(lengths))
        return pa.array(
            segment_sums(counts[pre_tokens.indices.to_numpy()], text_offsets)
        )

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each sequence after applying all merges."""
        counts = lengths.copy()
        active = np.arange(lengths.size)
        for _ in range(_VECTORIZED_MERGE_STEPS):
            if not active.size:
                return counts
            offsets = lengths_to_offsets(counts[active])
            pair_indices = self.pairs.get_indexer(
                _pair_key(symbols, np.roll(symbols, -1))
            )
            pair_indices[offsets[1:] - 1] = -1
            # Pack the position into the low 32 bits to break rank ties in favor of the leftmost pair.
            best_pairs = np.minimum.reduceat(
                self.ranks[pair_indices] << 32 | np.arange(symbols.size), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[positions] = self.products[pair_indices[positions]]
            keep_mask = np.repeat(can_merge, counts[active])
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            active = active[can_merge]
            counts[active] -= 1
        # Fall back to a heap: each further vectorized step would scan a very long pre-token for a single merge.
        merge_rules = dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.products.tolist()))
        )
        for sequence_index, remaining in zip(
            active, np.split(symbols, np.cumsum(counts[active]))
        ):
            counts[sequence_index] = _count_tokens_with_heap(
                remaining.tolist(), merge_rules
            )
        return counts


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right


def _pre_tokenize(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words with their leading spaces. Return these pre-tokens and each text's offset into them."""
    prefixed = [
        b" " + text.replace(_SPACE_MARK.encode(), b" ") if text else b""
        for text in texts
    ]
    data = b"".join(prefixed)
    text_offsets = lengths_to_offsets([len(text) for text in prefixed])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        boundaries.size - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pre_tokens.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def _count_tokens_with_heap(
    symbols: list[int], merge_rules: dict[int, tuple[int, int]]
) -> int:
    """Count the tokens in one long sequence using a heap, with the same merge order as the vectorized path."""
    size, tombstone = len(symbols), -1
    symbols.append(tombstone)
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_pair(position: int) -> None:
        if (
            position >= 0
            and (pair := _pair_key(symbols[position], symbols[next_index[position]]))
            in merge_rules
        ):
            heapq.heappush(heap, (merge_rules[pair][0], position, pair))

    for position in range(size):
        push_pair(position)
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = next_index[left]
        if _pair_key(symbols[left], symbols[right]) == pair:
            symbols[left], symbols[right] = merge_rules[pair][1], tombstone
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            size -= 1
            push_pair(prev_index[left])
            push_pair(left)
    return size
