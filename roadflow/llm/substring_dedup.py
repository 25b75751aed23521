"""Substring deduplication: remove long passages found in an earlier document, using sharded suffix automata.

Documents are streamed through the automata to compute matching statistics, and maximal matches that meet the length
threshold are removed. Probing every shard with every document would be quadratic, so text is routed by anchor:

1. A window's *anchor* is the minimum hash of its shorter n-grams (a minimizer), so equal windows have equal anchors.
2. When several documents share an anchor, its first segment (a run of consecutive windows) is indexed in a
   reference shard, and its other segments probe that shard's automaton.
3. Unmatched text can still duplicate other unmatched text. A second pass uses whole windows as anchors, after
   which every window has been compared with its first occurrence.

The busiest shards' automata are broadcast, up to a size limit. The other shards go only to the tasks that need them.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    floor,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    struct_array,
)
from roadflow.llm.suffix_automaton import SuffixAutomaton
from roadflow.llm.tables import (
    salt_skewed_keys,
    hint_build_side,
    pack_rows,
    shuffle_partitions,
    unpack_rows,
)
from roadflow.llm.words import (
    SPANS_TYPE,
    Words,
    map_texts,
    span_length,
    merge_spans,
    merge_spans_column,
    remove_spans,
)
from roadflow.scratch import ScratchDir

# A passage is the word range [``start``, ``stop``) of one version of a document.
_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "text": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [*_PASSAGE_SCHEMA, ("home", pa.int64()), ("is_probe", pa.bool_())]
)
_ROWS_PER_BATCH = 1000
_PROBE_WORDS_PER_REFERENCE_WORD = 4
_MAX_BROADCAST_SHARDS = 1000


@dataclass(frozen=True)
class PassageOptions:
    """Passage deduplication options. Only ``window_words``, the length threshold, affects the result."""

    window_words: int = 50
    shard_words: int = 20_000
    max_broadcast_text_bytes: int = 2 << 20


def remove_duplicate_passages(
    documents: DataFrame, options: PassageOptions = PassageOptions()
) -> DataFrame:
    """Remove from ``text`` every window of words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, and
    repeats within one document are kept. The added columns ``removed_spans`` and ``n_removed`` are measured in
    words of the original text and overwrite existing columns with those names.

    Null, empty and short texts, and documents with a null id, pass through unchanged and do not affect other
    rows. Rows that share an id are not deduplicated against each other and are all returned.
    """
    spark = documents.sparkSession
    packed_df = pack_rows(
        documents, doc_id=col("doc_id").cast("long"), version=F.hash("text")
    )
    passages_df = packed_df.where(col("doc_id").isNotNull()).select(
        "doc_id",
        "version",
        lit(0).alias("start"),
        col("row.text").cast("binary").alias("text"),
    )
    with ScratchDir(spark) as scratch:
        coarse_df = _match_passages(
            passages_df, math.ceil(options.window_words / 2), options, scratch
        )
        fine_df = _match_passages(
            coarse_df.where(col("text").isNotNull()),
            options.window_words,
            options,
            scratch,
        )
        matches_df = coarse_df.union(fine_df).where(col("text").isNull())
        grouped_df = matches_df.groupBy("doc_id", "version").agg(
            collect_set(struct("start", "stop")).alias("spans")
        )
        spans_df = ScratchDir(spark).keep(
            grouped_df.withColumn("spans", merge_spans_column(col("spans")))
        )
    removed_spans = coalesce("spans", array().cast(SPANS_TYPE))
    output_columns = {
        "text": remove_spans(col("row.text"), removed_spans),
        "removed_spans": removed_spans,
        "n_removed": span_length(removed_spans),
    }
    return unpack_rows(
        packed_df.join(
            hint_build_side(spans_df), ["doc_id", "version"], "left"
        ).withColumns(output_columns),
        *output_columns,
    )


def _match_passages(
    passages_df: DataFrame,
    anchor_words: int,
    options: PassageOptions,
    scratch: ScratchDir,
) -> DataFrame:
    """Match passages against their anchors' shards. Matched spans have null text; unmatched spans keep theirs."""
    spark = passages_df.sparkSession
    num_words = col("stop") - col("start")
    is_probe = col("is_probe")
    with ScratchDir(spark) as routing_scratch:
        routed_df = _route_segments(passages_df, anchor_words, options, routing_scratch)
        materialized_df, [reference_words] = scratch.keep_measured(
            routed_df, F.sum(when(~is_probe, num_words))
        )
    num_shards = math.ceil((reference_words or 1) / options.shard_words)
    segments_df = materialized_df.withColumns(
        {"shard": pmod("home", lit(num_shards)), "lane": lit(0)}
    )
    references_df = segments_df.where(~is_probe)
    probes_df = segments_df.where(is_probe)

    broadcast_shards = _busiest_shards(segments_df, options.max_broadcast_text_bytes)
    is_broadcast = col("shard").isin(broadcast_shards)
    automata = _broadcast_automata(references_df.where(is_broadcast))
    match_input_df = probes_df.where(is_broadcast)
    if len(broadcast_shards) < num_shards:
        load = num_words / (_PROBE_WORDS_PER_REFERENCE_WORD * options.shard_words)
        salt = struct("doc_id", "start")
        replicated_df, salted_df = salt_skewed_keys(
            references_df, probes_df.where(~is_broadcast), "shard", load, salt, scratch
        )
        match_input_df = match_input_df.unionByName(
            replicated_df.unionByName(salted_df).repartition(
                shuffle_partitions(spark), "shard", "lane"
            )
        )
    sorted_df = match_input_df.sortWithinPartitions(
        "shard", "lane", "is_probe", "doc_id"
    )
    results_df = sorted_df.mapInArrow(
        partial(_match_probes, automata, options.window_words),
        from_arrow_schema(_PASSAGE_SCHEMA),
    )
    results_df = scratch.keep(results_df, replacing=materialized_df)
    automata.destroy()
    return results_df


def _route_segments(
    passages_df: DataFrame,
    anchor_words: int,
    options: PassageOptions,
    scratch: ScratchDir,
) -> DataFrame:
    """Return segments with a shared anchor as references or probes, keyed by its first occurrence (``home``)."""
    find_segments = partial(_anchor_segments, options.window_words, anchor_words)
    segment_array = map_texts(
        col("text"), find_segments, "array<struct<anchor:long,first:int,end:int>>"
    )
    passage_keys = ["doc_id", "version", "start"]
    segments_df = scratch.keep(
        passages_df.select(*passage_keys, segment_array.alias("all"))
    ).select(*passage_keys, inline("all"))
    position = col("start") + col("first")
    first_occurrences_df = scratch.keep(
        segments_df.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("owner"),
            min_by(position, "doc_id").alias("place"),
            F.max("doc_id").alias("last"),
        )
        .where(col("owner") < col("last"))
        .drop("last")
    )
    shard_key = xxhash64("owner", floor(col("place") / options.shard_words))
    is_probe = (col("doc_id") != col("owner")) | (position != col("place"))
    routes_df = scratch.keep(
        segments_df.join(first_occurrences_df, "anchor")
        .groupBy(*passage_keys)
        .agg(
            collect_set(
                struct(
                    shard_key.alias("home"), is_probe.alias("is_probe"), "first", "end"
                )
            ).alias("cuts")
        )
    )
    joined_df = passages_df.select(*passage_keys, "text").join(
        hint_build_side(routes_df), passage_keys
    )
    return joined_df.mapInArrow(
        lambda batches: _to_record_batches(
            _split_passages(_iter_rows(batches)), _SEGMENT_SCHEMA
        ),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )


def _anchor_segments(
    window_words: int, anchor_words: int, texts: list[bytes]
) -> pa.Array:
    """Return each text's runs of consecutive windows that share an anchor, with the word range of each run."""
    words = Words(texts)
    min_hashes = words.phrase_hashes(
        np.arange(words.starts.size - anchor_words + 1), anchor_words
    )
    width = 1
    phrases_per_window = window_words - anchor_words + 1
    while step := min(width, phrases_per_window - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    window_starts, counts = words.windows(window_words)
    anchors = min_hashes[window_starts]
    text_ids = segment_ids(counts)
    runs = run_offsets(anchors, text_ids)
    positions = (window_starts - words.offsets[text_ids]).astype(np.int32)
    segments = struct_array(
        anchor=anchors[runs[:-1]].view(np.int64),
        first=positions[runs[:-1]],
        end=positions[runs[1:] - 1] + window_words,
    )
    return list_array(np.searchsorted(runs, lengths_to_offsets(counts)), segments)


def _split_passages(passages: Iterable[dict]) -> Iterator[dict]:
    """Merge each passage's ``cuts`` by shard key and role (reference or probe), and yield one segment per span."""
    for passage in passages:
        words = passage["text"].split()
        spans_by_route = defaultdict(list)
        for span in passage["cuts"]:
            spans_by_route[span["home"], span["is_probe"]].append(
                (span["first"], span["end"])
            )
        for (shard_key, is_probe), spans in spans_by_route.items():
            for start, end in merge_spans(spans):
                yield _slice_passage(
                    passage, start, end, b" ".join(words[start:end])
                ) | {"home": shard_key, "is_probe": is_probe}


def _busiest_shards(segments_df: DataFrame, max_text_bytes: int) -> list[int]:
    """Return the shards with the highest probe load, up to ``max_text_bytes`` of reference text in total."""
    size = octet_length("text")
    is_probe = col("is_probe")
    top_shards = (
        segments_df.groupBy("shard")
        .agg(
            F.sum(when(is_probe, size)).alias("load"),
            F.sum(when(~is_probe, size)).alias("size"),
        )
        .orderBy(desc("load"), "shard")
        .take(_MAX_BROADCAST_SHARDS)
    )
    running_totals = accumulate(row.size for row in top_shards)
    return [
        row.shard
        for row, total in zip(top_shards, running_totals)
        if total <= max_text_bytes
    ]


def _broadcast_automata(references_df: DataFrame) -> Broadcast:
    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton()
        for segment in shard.sort_by("doc_id").to_pylist():
            automaton.add(segment["text"].split(), segment["doc_id"])
        return pa.table(
            {"shard": shard["shard"][:1], "automaton": [pickle.dumps(vars(automaton))]}
        )

    automata_df = references_df.groupBy("shard").applyInArrow(
        build_automaton, "shard long, automaton binary"
    )
    return references_df.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )


def _match_probes(
    automata: Broadcast, window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Probe each salted shard's automaton, which is either broadcast or built from the preceding reference rows."""

    def iter_results() -> Iterator[dict]:
        for (shard, _), segments in groupby(
            _iter_rows(batches), itemgetter("shard", "lane")
        ):
            serialized = automata.value.get(shard)
            automaton = (
                SuffixAutomaton(**pickle.loads(serialized))
                if serialized
                else SuffixAutomaton()
            )
            for segment in segments:
                if segment["is_probe"]:
                    yield from _split_probe_by_match(automaton, segment, window_words)
                else:
                    automaton.add(segment["text"].split(), segment["doc_id"])

    return _to_record_batches(iter_results(), _PASSAGE_SCHEMA)


def _split_probe_by_match(
    automaton: SuffixAutomaton, probe: dict, window_words: int
) -> Iterator[dict]:
    words = probe["text"].split()
    is_duplicate = (
        np.array(automaton.matching_statistics(words, probe["doc_id"]))[
            window_words - 1 :
        ]
        >= window_words
    )
    runs = run_offsets(is_duplicate).tolist()
    for start, next_start in zip(runs, runs[1:]):
        end = next_start - 1 + window_words
        yield _slice_passage(
            probe,
            start,
            end,
            None if is_duplicate[start] else b" ".join(words[start:end]),
        )


def _slice_passage(passage: dict, start: int, end: int, text: bytes | None) -> dict:
    return passage | {
        "start": passage["start"] + start,
        "stop": passage["start"] + end,
        "text": text,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )
