"""Detect and remove benchmark contamination in training documents.

The benchmark's normalized word n-grams are broadcast as a hash set. Each task hashes every n-gram in its
documents, looks up the hashes, and verifies each hit by comparing the words. The documents are never shuffled.
"""

import math
import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    col,
    collect_set,
    concat,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
)

from roadflow.llm.arrays import struct_array
from roadflow.llm.tables import pack_rows, unpack_rows, with_fields
from roadflow.llm.words import (
    ARROW_SPANS_TYPE,
    NON_ALPHANUMERIC,
    SPANS_TYPE,
    Words,
    map_texts,
    span_length,
    merge_spans,
    merge_spans_column,
    remove_spans,
)
from roadflow.scratch import ScratchDir

NGRAM_WORDS = 10
MAX_BROADCAST_BYTES = 128 << 20

_FILTER_SLOTS_PER_NGRAM = 16
# Per-n-gram overhead beyond its text and item ids: the hash, the length, two offsets and its share of the filter.
_NGRAM_OVERHEAD_BYTES = 20 + 2 * _FILTER_SLOTS_PER_NGRAM


def with_benchmark_hits(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = NGRAM_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with the spans of its ``text`` that match an n-gram of a benchmark item.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Text is split into words on ASCII punctuation, control
    characters and spaces, and A-Z is lowercased. An n-gram is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. A benchmark too large for one broadcast is hash-partitioned and scanned in one
    pass per partition.

    Adds or replaces ``n_words``, ``hit_spans`` (the merged matching spans), ``n_hit`` (the number of words in those
    spans) and ``item_ids`` (the matched ids as sorted strings).

    Null and empty texts have no words in either input. Items with a null id still match but are omitted from
    ``item_ids``. Duplicate items count once, and duplicate documents are preserved.
    """
    spark = documents_df.sparkSession
    scanned_df = pack_rows(
        documents_df,
        spans=array().cast(SPANS_TYPE),
        item_ids=array().cast("array<string>"),
    )
    pass_scratch = ScratchDir(spark)
    materialized_df = None
    with ScratchDir(spark) as scratch:
        ngrams_df, [total_bytes] = scratch.keep_measured(
            _benchmark_ngrams(benchmark_df, window_words), F.sum("bytes")
        )
        num_passes = max(math.ceil((total_bytes or 0) / max_broadcast_bytes), 1)
        for pass_idx in range(num_passes):
            window_set = _broadcast_ngrams(
                ngrams_df.filter(pmod("hash", lit(num_passes)) == pass_idx)
            )
            scanned_df = _with_hits(scanned_df, window_set)
            if pass_idx + 1 < num_passes:
                scanned_df = materialized_df = pass_scratch.keep(
                    scanned_df, replacing=materialized_df
                )
                window_set.destroy()
    spans = merge_spans_column(col("spans")) if num_passes > 1 else col("spans")
    hits_df = scanned_df.withColumn("hit_spans", spans).withColumn(
        "n_hit", span_length(col("hit_spans"))
    )
    return unpack_rows(hits_df, "n_words", "n_hit", "hit_spans", "item_ids")


def without_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Drop documents in which ``with_benchmark_hits`` finds a match and return the rest unchanged."""
    scanned_df = with_benchmark_hits(
        pack_rows(documents_df, text=col("text")), benchmark_df, **options
    )
    return scanned_df.filter(col("n_hit") == 0).select("row.*")


def remove_benchmark_spans(
    documents_df: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Return all documents, with the spans matched by ``with_benchmark_hits`` removed from ``text``."""
    scanned_df = with_benchmark_hits(
        pack_rows(documents_df, text=col("text")), benchmark_df, **options
    )
    cleaned_text = remove_spans(col("text"), col("hit_spans"), NON_ALPHANUMERIC)
    return unpack_rows(scanned_df.withColumn("text", cleaned_text), "text")


def _benchmark_ngrams(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return the benchmark's distinct n-grams: ``phrase``, ``length``, ``hash``, ``items`` and size in ``bytes``."""
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercase_text, lit(f"[^{NON_ALPHANUMERIC}]+"), 0)
    items_df = benchmark_df.select(
        col("item_id").cast("string"), words.alias("words")
    ).filter(size("words") > 0)
    length = least(size("words"), lit(window_words))
    starts = sequence(lit(1), size("words") - length + 1)
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start, length), " ")
    )
    item_id_bytes = octet_length(array_join("items", "")) + 4 * size("items")
    return (
        items_df.select(
            "item_id", length.alias("length"), explode(phrases).alias("phrase")
        )
        .groupBy(col("phrase").cast("binary").alias("phrase"), "length")
        .agg(collect_set("item_id").alias("items"))
        .withColumn("hash", map_texts(col("phrase"), _hash_phrases, "long"))
        .withColumn(
            "bytes", octet_length("phrase") + item_id_bytes + _NGRAM_OVERHEAD_BYTES
        )
    )


def _hash_phrases(phrases: list[bytes]) -> pa.Array:
    words = Words(phrases)
    return pa.array(
        words.phrase_hashes(words.offsets[:-1], words.counts).view(np.int64)
    )


def _broadcast_ngrams(ngrams_df: DataFrame) -> Broadcast:
    """Broadcast the n-grams sorted by hash, their distinct lengths, and a prefilter that rejects most non-matches."""
    table = (
        ngrams_df.select("hash", "length", "phrase", "items")
        .toArrow()
        .sort_by("hash")
        .combine_chunks()
    )
    prefilter = np.zeros(
        1 << (table.num_rows * _FILTER_SLOTS_PER_NGRAM).bit_length(), bool
    )
    prefilter[_filter_slots(table["hash"].to_numpy(), prefilter)] = True
    return ngrams_df.sparkSession.sparkContext.broadcast(
        (table, table["length"].unique().to_pylist(), prefilter)
    )


def _filter_slots(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return (hashes >> 32) & (prefilter.size - 1)


def _with_hits(scanned_df: DataFrame, window_set: Broadcast) -> DataFrame:
    hits_schema = f"n_words long, new_spans {SPANS_TYPE}, new_items array<string>"
    return with_fields(
        scanned_df, map_texts(col("row.text"), partial(_scan, window_set), hits_schema)
    ).select(
        "row",
        "n_words",
        concat("spans", "new_spans").alias("spans"),
        sort_array(array_union("item_ids", "new_items")).alias("item_ids"),
    )


def _scan(window_set: Broadcast, texts: list[bytes]) -> pa.Array:
    table, lengths, prefilter = window_set.value
    benchmark_hashes = table["hash"].to_numpy()
    phrases = table["phrase"]
    items = table["items"]
    words = Words(texts, NON_ALPHANUMERIC, lower=True)
    spans = [[] for _ in texts]
    matched_ngrams = [set() for _ in texts]
    for length in lengths:
        starts, _ = words.windows(length)
        hashes = words.phrase_hashes(starts, length).view(np.int64)
        candidates = np.flatnonzero(prefilter[_filter_slots(hashes, prefilter)])
        low, high = (
            np.searchsorted(benchmark_hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        text_indices = words.text_of(starts[candidates])
        hits = np.column_stack(
            [
                starts[candidates],
                text_indices,
                starts[candidates] - words.offsets[text_indices],
                low,
                high,
            ]
        )[low < high]
        for word_idx, text_idx, start, *hash_range in hits.tolist():
            for ngram_idx in range(*hash_range):
                if phrases[ngram_idx].as_py() == words.phrase(word_idx, length):
                    spans[text_idx].append((start, start + length))
                    matched_ngrams[text_idx].add(ngram_idx)
    item_ids = [
        list({item for ngram_idx in matches for item in items[ngram_idx].as_py()})
        for matches in matched_ngrams
    ]
    return struct_array(
        n_words=words.counts,
        new_spans=pa.array(
            [merge_spans(text_spans) for text_spans in spans], ARROW_SPANS_TYPE
        ),
        new_items=pa.array(item_ids, pa.list_(pa.string())),
    )
