"""Near-duplicate document clustering with a Chosen Path similarity join (Christiani, Pagh and Sivertsen).

Each tree node samples two MinHash positions and partitions its documents into child nodes by their values, so
similar documents tend to share a node. Small nodes are compared exhaustively and large ones are split again. The
number of independent trees is derived from the target recall. Every match is verified on the full shingle sets.

Only the connected components are needed, not all matching pairs, which keeps large clusters cheap. Identical sets
are deduplicated up front. The remaining documents are first linked to their best match only; after that, only
documents outside a node's largest component count toward its split threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from roadflow.llm import shingles
from roadflow.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
)
from roadflow.llm.components import connected_components
from roadflow.llm.tables import pack_rows, shuffle_partitions
from roadflow.llm.words import map_texts
from roadflow.operators.frames import union_all
from roadflow.scratch import ScratchDir

_LEVELS = 5
_MINHASHES_PER_STEP = 2
_PAIRS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class JoinOptions:
    """Similarity join settings. ``recall`` targets the worst case: a pair exactly at ``percent``, at maximum depth."""

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.999
    node_size: int = 256

    def __post_init__(self) -> None:
        if not (
            50 <= self.percent <= 100
            and 0 < self.recall < 1
            and min(self.shingle_words, self.node_size) > 0
        ):
            raise ValueError(
                "Give a percent from 50 to 100, a recall between 0 and 1, and positive sizes."
            )

    @property
    def branches(self) -> int:
        """Branching factor at which a matching pair is expected to share at least one child node."""
        return int(np.ceil((100 / self.percent) ** _MINHASHES_PER_STEP))

    @property
    def trees(self) -> int:
        p_same_child = (
            np.arange(shingles.NUM_MINHASHES + 1) / shingles.NUM_MINHASHES
        ) ** _MINHASHES_PER_STEP
        p_same_leaf = p_same_child
        for _ in range(_LEVELS - 1):
            p_same_leaf = p_same_child * (1 - (1 - p_same_leaf) ** self.branches)
        pmf = shingles.minhash_agreement_pmf(self.percent)
        return next(
            num_trees
            for num_trees in count(1)
            if pmf @ (1 - p_same_leaf) ** num_trees <= 1 - self.recall
        )


def near_duplicate_groups(
    documents: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its cluster's smallest id) and ``kept``.

    Each document is represented by its set of word shingles, after splitting on ASCII whitespace and lowercasing
    A-Z. A text shorter than the shingle size yields one shingle. Two documents match if their Jaccard similarity is
    at least ``options.percent``.

    Null or blank texts have no shingles and never match. Rows with a null id are dropped, and rows with the same id
    are deduplicated to the one with the smallest text hash. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        col("text").cast("binary"),
    )
    with ScratchDir(spark) as scratch:
        summaries = _with_first_copy(texts, options.shingle_words, scratch)
        distinct = summaries.filter(
            (col("doc_id") == col("first_copy")) & (col("n_shingles") > 0)
        )
        labels = (
            _LshForest(distinct, texts, options, scratch)
            .groups()
            .toDF("first_copy", "component")
        )
        component = coalesce("component", "first_copy").alias("component_id")
        labeled = summaries.join(labels, "first_copy", "left").select(
            "doc_id", "n_shingles", component
        )
        return ScratchDir(spark).keep(
            labeled.withColumn("kept", col("doc_id") == col("component_id"))
        )


def without_near_duplicates(
    documents: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep one unmodified row for the smallest id in each cluster, plus all rows with a null id."""
    duplicates = near_duplicate_groups(documents, options).filter(~col("kept"))
    has_id = col("doc_id").isNotNull()
    packed = pack_rows(
        documents.filter(has_id), doc_id=col("doc_id"), version=xxhash64("text")
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    deduplicated = (
        packed.join(duplicates, "doc_id", "left_anti")
        .withColumn("copy", row_num)
        .filter(col("copy") == 1)
    )
    return deduplicated.select("row.*").union(documents.filter(~has_id))


def _with_first_copy(
    texts: DataFrame, shingle_words: int, scratch: ScratchDir
) -> DataFrame:
    """Summarize each document's shingle set and add ``first_copy``, the smallest id with an identical set."""
    summary = map_texts(
        col("text"), partial(shingles.summarize, shingle_words), shingles.SUMMARY_SCHEMA
    )
    summaries = scratch.keep(
        texts.select("doc_id", "version", summary.alias("summary"))
        .groupBy("doc_id")
        .agg(
            F.min("version").alias("version"),
            min_by("summary", "version").alias("summary"),
        )
        .select("doc_id", "version", "summary.*")
    )
    non_empty = summaries.filter(col("n_shingles") > 0)
    digest_counts = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("first_copy"), F.count("*").alias("copies")
    )
    duplicates = scratch.keep(digest_counts.filter(col("copies") > 1).drop("copies"))
    annotated = summaries.join(duplicates, "digest", "left").withColumn(
        "first_copy", coalesce("first_copy", "doc_id")
    )
    return scratch.keep(annotated.drop("digest"), replacing=summaries)


class _LshForest:
    """LSH trees over distinct shingle sets. ``labels`` holds the ``component`` of each document matched so far."""

    def __init__(
        self,
        summaries: DataFrame,
        texts: DataFrame,
        options: JoinOptions,
        scratch: ScratchDir,
    ):
        self.options, self.scratch = options, scratch
        roots = sequence(lit(1).cast("long"), lit(options.trees))
        assignments = _expand_child_nodes(
            summaries.withColumn("nodes", roots), branches=1
        )
        shared_nodes = scratch.keep(
            assignments.groupBy("node").count().filter(col("count") > 1).select("node")
        )
        self.first_level = scratch.keep(assignments.join(shared_nodes, "node"))
        # Most documents share no node with another document and can be pruned here.
        self.sets = scratch.keep(
            summaries.join(self.first_level.select("doc_id").distinct(), "doc_id")
        )
        keys = ["doc_id", "version"]
        self.texts = scratch.keep(
            texts.join(self.sets, keys, "left_semi")
            .dropDuplicates(keys)
            .drop("version")
        )
        self.labels = scratch.keep(
            self.texts.select("doc_id", col("doc_id").alias("component")).limit(0)
        )

    def groups(self) -> DataFrame:
        self._link_closest_partners()
        tiles = self._leaves().withColumn(
            "tile", explode(_covering_tiles(self.options.node_size))
        )
        self._confirm(
            self._candidates(tiles, closest_only=False)
            .select("doc_id", "other")
            .distinct()
        )
        return self.labels

    def _link_closest_partners(self) -> None:
        """Verify each document's best candidate on every pass, until few cross-component candidates remain."""
        for iteration in count():
            members, _ = self._open_nodes(self.first_level)
            num_blocks = ceil(col("size") / self.options.node_size)
            tiles = members.withColumn(
                "tile", pmod(xxhash64("doc_id", "node", lit(iteration)), num_blocks)
            )
            best_candidates, [num_docs, num_pairs] = self.scratch.keep_measured(
                self._candidates(tiles, closest_only=True)
                .groupBy("doc_id")
                .agg(
                    F.max(struct("agreement", "other"))["other"].alias("other"),
                    F.sum("pairs").alias("pairs"),
                ),
                F.count("*"),
                F.sum("pairs"),
            )
            if (
                not self._confirm(best_candidates.drop("pairs"))
                or num_pairs <= 2 * self.options.trees * num_docs
            ):
                return

    def _leaves(self) -> DataFrame:
        """Split oversized nodes and return the members of the leaves. Leaves at maximum depth have no size limit."""
        is_oversized = col("outsiders") > self.options.node_size
        assignments, leaves = self.first_level, []
        for level in range(1, _LEVELS + 1):
            members, max_non_main = self._open_nodes(assignments)
            if level == _LEVELS or max_non_main <= self.options.node_size:
                break
            leaves.append(members.filter(~is_oversized))
            parents = (
                members.filter(is_oversized)
                .groupBy("doc_id")
                .agg(collect_list("node").alias("nodes"))
            )
            assignments = self.scratch.keep(
                _expand_child_nodes(
                    parents.join(self.sets, "doc_id"), self.options.branches
                )
            )
        return union_all([*leaves, members])

    def _open_nodes(self, assignments: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of nodes that span multiple components, and the maximum ``outsiders`` of any node.

        ``outsiders`` counts the documents that are not in ``main``, the node's largest component.
        """
        members = assignments.join(self.labels, "doc_id", "left").withColumn(
            "component", coalesce("component", "doc_id")
        )
        node_stats, [max_non_main] = self.scratch.keep_measured(
            members.groupBy("node", "component")
            .count()
            .groupBy("node")
            .agg(
                F.sum("count").alias("size"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
                max_by("component", "count").alias("main"),
            )
            .filter(col("outsiders") > 0),
            F.max("outsiders"),
        )
        return members.join(node_stats, "node"), max_non_main or 0

    def _candidates(self, tiles: DataFrame, closest_only: bool) -> DataFrame:
        member = struct("doc_id", "component", "n_shingles", "sketch")
        return (
            tiles.join(self.sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
            .repartition(shuffle_partitions(tiles.sparkSession), "node", "tile")
            .groupBy("node", "tile", "size")
            .agg(sort_array(collect_list(member)).alias("members"))
            .select("size", "members")
            .mapInArrow(
                partial(_compare_sketches, self.options.percent, closest_only),
                "doc_id long, other long, agreement long, pairs double",
            )
        )

    def _confirm(self, pairs: DataFrame) -> int:
        """Verify (``doc_id``, ``other``) pairs on the full sets, merge matched components and return the match count."""
        compare = partial(
            shingles.are_similar, self.options.shingle_words, self.options.percent
        )

        @arrow_udf("boolean")
        def is_match(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            return pa.array(compare(texts, other_texts), pa.bool_())

        text_pairs = pairs.join(self.texts, "doc_id").join(
            self.texts.toDF("other", "other_text"), "other"
        )
        matches = text_pairs.filter(
            is_match.asNondeterministic()("text", "other_text")
        ).select("doc_id", "other")
        edges, [num_matches] = self.scratch.keep_measured(matches, F.count("*"))
        if num_matches:
            self.labels = connected_components(edges.union(self.labels), self.scratch)
        return num_matches


def _expand_child_nodes(parents: DataFrame, branches: int) -> DataFrame:
    """Return a (``node``, ``doc_id``) row for ``branches`` children of each of a document's ``nodes``."""

    def assign_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minhashes = shingles.as_matrix(batch["tokens"], np.uint32)
            rows = segment_ids(batch["nodes"].value_lengths().to_numpy())
            for branch in range(branches):
                rng_state = node = mix64(
                    batch["nodes"].flatten().to_numpy().view(np.uint64) * GOLDEN_GAMMA
                    + branch
                )
                for _ in range(_MINHASHES_PER_STEP):
                    rng_state = mix64(rng_state + GOLDEN_GAMMA)
                    node = mix64(
                        node + minhashes[rows, rng_state % shingles.NUM_MINHASHES]
                    )
                yield pa.record_batch(
                    {"node": node.view(np.int64), "doc_id": batch["doc_id"].take(rows)}
                )

    return parents.select("doc_id", "tokens", "nodes").mapInArrow(
        assign_children, "node long, doc_id long"
    )


def _covering_tiles(block_size: int) -> Column:
    """Return a member's tiles: pairs of its node's blocks that cover all pairs with a document outside ``main``."""
    non_main_blocks = ceil(col("outsiders") / block_size)
    main_blocks = ceil((col("size") - col("outsiders")) / block_size)
    is_main = col("component") == col("main")
    doc_hash = xxhash64("doc_id", "node")
    block = when(is_main, non_main_blocks + pmod(doc_hash, main_blocks)).otherwise(
        pmod(doc_hash, non_main_blocks)
    )
    num_paired_blocks = when(is_main, non_main_blocks).otherwise(
        non_main_blocks + main_blocks
    )
    other_blocks = array_remove(sequence(lit(0), num_paired_blocks - 1), block)
    return transform(
        other_blocks,
        lambda other: shiftleft(least(block, other), 32) + greatest(block, other),
    )


def _compare_sketches(
    percent: int, closest_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile member's sketch with those of the preceding members from other components.

    ``pairs`` is the number of candidate pairs an output row represents, extrapolated from the tile to its node.
    """
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten()
        ids, components, sizes = (
            members.field(name).to_numpy()
            for name in ("doc_id", "component", "n_shingles")
        )
        sketches = shingles.Sketches(members.field("sketch"), sizes, percent)
        scale = np.repeat(batch["size"].to_numpy() / tile_sizes, tile_sizes)
        positions = concat_ranges(0, tile_sizes)
        chunk_offsets = run_offsets(
            lengths_to_offsets(positions)[:-1] // _PAIRS_PER_BATCH
        )
        for rows in map(np.arange, chunk_offsets[:-1], chunk_offsets[1:]):
            left = np.repeat(rows, positions[rows])
            right = concat_ranges(rows - positions[rows], positions[rows])
            is_cross_component = components[left] != components[right]
            left, right, agreement = sketches.plausible(
                left[is_cross_component], right[is_cross_component]
            )
            runs = run_offsets(left) if closest_only else np.arange(left.size + 1)
            agreement, right = np.divmod(
                np.maximum.reduceat(agreement * ids.size + right, runs[:-1]), ids.size
            )
            left = left[runs[:-1]]
            candidates = {
                "doc_id": ids[left],
                "other": ids[right],
                "agreement": agreement,
            }
            yield pa.record_batch(candidates | {"pairs": np.diff(runs) * scale[left]})
