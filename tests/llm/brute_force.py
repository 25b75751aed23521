"""Brute-force reference implementations of the operators, for data that fits in memory."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

Document = tuple[int, str | None]


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def normalized_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def windows(words: Sequence[bytes], length: int) -> list[bytes]:
    return [
        b" ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    ]


def remove_duplicate_spans(
    documents: Iterable[Document], length: int
) -> dict[int, list[bytes]]:
    """Return each document's words, excluding those covered by an n-gram seen in an earlier document."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(documents):
        words = split_on_whitespace(text)
        ngrams = windows(words, length)
        covered = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(length)
        }
        deduplicated[doc_id] = [
            word for position, word in enumerate(words) if position not in covered
        ]
        seen.update(ngrams)
    return deduplicated


def shingles(text: str | None) -> set[bytes]:
    words = [word.lower() for word in split_on_whitespace(text)]
    return set(windows(words, min(5, len(words)))) if words else set()


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_groups(
    documents: Iterable[Document],
) -> list[tuple[int, int, int, bool]]:
    sizes = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in documents:
        ngrams, overlaps = shingles(text), Counter()
        sizes[doc_id] = len(ngrams)
        for ngram in ngrams:
            overlaps.update(inverted_index[ngram])
            inverted_index[ngram].append(doc_id)
        edges += [
            (doc_id, other)
            for other, n in overlaps.items()
            if 100 * n >= 75 * (len(ngrams) + sizes[other] - n)
        ]
    group_ids = smallest_reachable(sizes, edges)
    return [
        (doc_id, sizes[doc_id], group_id, doc_id == group_id)
        for doc_id, group_id in group_ids.items()
    ]


def benchmark_hits(
    documents: Iterable[Document], items: Iterable[Document]
) -> list[tuple[int, int, int, list[str]]]:
    """Return each document's id, word count, contaminated word count and matching benchmark item ids."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = normalized_words(text)
        for ngram in windows(words, min(10, len(words))) if words else ():
            items_by_ngram[ngram].add(item_id)
    lengths = {ngram.count(b" ") + 1 for ngram in items_by_ngram}
    results = []
    for doc_id, text in documents:
        words, hit_positions, matched_items = normalized_words(text), set(), set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_items |= items_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(str(item) for item in matched_items - {None}),
            )
        )
    return results


def recall(
    ids: np.ndarray,
    vectors: np.ndarray,
    retrieved: Iterable[tuple[int, int]],
    queries: Sequence[int],
    k: int,
) -> float:
    """Compute recall@k of the ``retrieved`` (query, neighbor) pairs against the exact nearest neighbors."""
    pairs, hits = set(retrieved), 0
    for query in queries:
        mask = ids != query
        scores = (vectors @ vectors[~mask][0])[mask]
        hits += sum(
            (query, neighbor) in pairs
            for neighbor in ids[mask][np.lexsort((ids[mask], -scores))[:k]].tolist()
        )
    return hits / (k * len(queries))


def edit_distance(word: str, term: str) -> int:
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
