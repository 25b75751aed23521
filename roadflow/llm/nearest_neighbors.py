"""Approximate maximum inner product search on a k-NN graph built with NN-descent (Dong, Charikar and Li).

The graph is initialized from random edges and from cells of vectors with similar directions. Each iteration joins
every node's forward and reverse neighbors with their vectors and scores them pairwise, since a neighbor's neighbor is
likely to be a neighbor. Queries use greedy beam search: each keeps the best nodes seen so far and expands the newly
added ones, until a step adds less than one node per query on average.

Nodes are partitioned into blocks of bounded size, and a vector is shuffled to a given block once per iteration.
Identical vectors share a node and reverse neighbors are sampled, so neighborhood size is independent of data size. The
final graph stores each vector only once, in a shard of bounded size, because every search step has to read it.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import FloatType

from roadflow.llm.neighbor_lists import (
    CANDIDATES_SCHEMA,
    NEIGHBORHOOD_BLOCK_SCHEMA,
    SHARD_SCHEMA,
    merge_candidates,
    assign_cells,
    generate_cell_candidates,
    generate_neighbor_candidates,
    pack_neighborhoods,
    pack_shard,
    generate_query_candidates,
)
from roadflow.scratch import ScratchDir

DEGREE = 32
BEAM_WIDTH = 200

_ELEMENTS_PER_BLOCK = 1 << 24
_NUMBERS_PER_SHARD = 1 << 22
_NUMBERS_PER_LANE = 1 << 22
_MIN_BLOCK_NODES = 250
_CELL_NODES = 2000
_MIN_PIVOTS = 512
_MAX_PIVOT_ELEMENTS = 1 << 20
_MAX_PASSES = 30
_QUERIES_PER_TASK = 1000
_ENTRY_GROUPS = 4
_EDGE_COLUMNS = ("hub", "member", "is_fresh")


@dataclass(frozen=True)
class NeighborIndex:
    """A materialized index: ``rows`` (``vec_id``, ``embedding``, ``node``) and the ``graph``, split into ``shards``."""

    rows: DataFrame
    graph: DataFrame
    dimensions: int
    dtype: type
    shards: int
    groups: int

    def entry_groups(self, beam: int) -> int:
        """Return how many of the ``groups`` seed a search of width ``beam``. Each node is in exactly one group."""
        return min(_ENTRY_GROUPS * math.ceil(beam / BEAM_WIDTH), self.groups)


def build_index(
    embeddings: DataFrame, degree: int = DEGREE, tolerance: float = 0.3
) -> NeighborIndex:
    """Index (``vec_id``, ``embedding``) rows. NN-descent stops once at most a ``tolerance`` fraction of edges change.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    index_dir = ScratchDir(spark)
    rows, [dimensions] = index_dir.keep_measured(
        select_valid_vectors(embeddings, "vec_id"), F.max(F.size("embedding"))
    )
    dimensions = dimensions or 1
    with ScratchDir(spark) as scratch:
        graph, [size] = scratch.keep_measured(
            _init_neighbor_lists(rows, dimensions), F.count("*")
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism, size // _MIN_BLOCK_NODES
        )
        num_elements = size * max(dimensions, 2 * degree)
        num_blocks = max(
            math.ceil(2 * degree * num_elements / _ELEMENTS_PER_BLOCK), parallelism, 1
        )
        num_shards = max(math.ceil(num_elements / _NUMBERS_PER_SHARD), parallelism, 1)
        num_groups = max(size // (degree + 1), 1)

        if size:
            candidates = _find_cell_candidates(
                graph, size, dimensions, degree, num_blocks, scratch
            )
            graph, _ = _update_neighbor_lists(
                graph, candidates, degree, num_blocks, scratch
            )
        edges, k_per_hub = (
            _neighborhood_edges(graph, degree).union(_random_edges(graph, num_groups)),
            degree,
        )
        for _ in range(_MAX_PASSES):
            candidates = _find_neighbor_candidates(
                edges, graph, k_per_hub, degree, num_blocks
            )
            graph, num_updates = _update_neighbor_lists(
                graph, candidates, degree, num_blocks, scratch
            )
            edges, k_per_hub = _neighborhood_edges(graph, degree), math.ceil(degree / 4)
            if num_updates <= tolerance * degree * size:
                break
        all_edges = edges.union(_random_edges(graph, num_groups)).drop("is_fresh")
        packed = _cogroup_nodes_and_edges(all_edges, graph, num_shards).applyInArrow(
            pack_shard, SHARD_SCHEMA
        )
        return NeighborIndex(
            rows,
            index_dir.keep(packed),
            dimensions,
            _vector_dtype(graph),
            num_shards,
            num_groups,
        )


def search(
    index: NeighborIndex, queries: DataFrame, k: int, beam: int = BEAM_WIDTH
) -> DataFrame:
    """Return the approximate top ``k`` (``rank``, ``vec_id``, ``score``) for each query (``query_id``, ``embedding``).

    The score is the exact inner product in double precision, with ties broken by the smaller id. The row with the
    query's own id is excluded. The search starts from random nodes, and from the query's vector if it is indexed.
    Queries that ``build_index`` would drop return no rows. Duplicate ids on either side keep their best score.
    """
    spark = queries.sparkSession
    capacity = max(beam, k + 1)
    with ScratchDir(spark) as scratch:
        valid_queries = scratch.keep(
            select_valid_vectors(queries, "query_id").distinct()
        )
        entry_points = array_append(_entries(index, capacity), col("owner"))
        initial_beams = _init_neighbor_lists(
            valid_queries, index.dimensions
        ).withColumn("fresh", entry_points)
        beams, [num_queries] = scratch.keep_measured(initial_beams, F.count("*"))
        load = num_queries * math.ceil(capacity / BEAM_WIDTH)
        num_tasks = max(
            math.ceil(load / _QUERIES_PER_TASK),
            min(index.shards, spark.sparkContext.defaultParallelism),
        )
        # Nodes are hash-partitioned, so cap each shard just above its share of the beam, leaving room for a full top k.
        k_per_shard = min(math.ceil(capacity / index.shards) + 2 * (k + 1), capacity)
        num_updates = num_queries
        while num_updates >= max(num_queries, 1):
            num_buckets = math.ceil(
                (num_updates + num_queries * (index.dimensions + k_per_shard))
                / _NUMBERS_PER_LANE
            )
            step_candidates = _expand_beams(
                index, beams, k_per_shard, num_buckets, num_tasks
            )
            beams, num_updates = _update_neighbor_lists(
                beams, step_candidates, capacity, num_tasks, scratch
            )
        top_nodes = beams.select(
            "owner", F.slice("nodes", 1, 2 * (k + 1)).alias("nodes")
        )
        candidates = valid_queries.toDF("query_id", "query", "owner").join(
            top_nodes, "owner"
        )
        return ScratchDir(spark).keep(
            _rerank_candidates(candidates, index.rows, k, scratch)
        )


def select_valid_vectors(rows: DataFrame, key: str) -> DataFrame:
    """Select ``key``, ``embedding`` and its hash as ``node`` from rows with a key and a finite, nonzero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_rows = rows.where(
        col(key).isNotNull() & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_rows.select(
        col(key).cast("long"), "embedding", xxhash64("embedding").alias("node")
    )


def resize_embedding(dimensions: int) -> Column:
    """Zero-pad or truncate ``embedding`` to ``dimensions``. Truncated components would only be multiplied by zero."""
    zeros = array_repeat(lit(0).cast("float"), dimensions - F.size("embedding"))
    return F.slice(concat("embedding", zeros), 1, dimensions)


def _init_neighbor_lists(rows: DataFrame, dimensions: int) -> DataFrame:
    """Create an empty neighbor list for each distinct vector."""
    owners = rows.groupBy(col("node").alias("owner")).agg(
        F.first("embedding").alias("embedding")
    )
    return owners.select(
        "owner",
        resize_embedding(dimensions).alias("vector"),
        array().cast("array<long>").alias("nodes"),
        array().cast("array<double>").alias("scores"),
        array().cast("array<long>").alias("fresh"),
        lit(float("-inf")).alias("bound"),
    )


def _vector_dtype(lists: DataFrame) -> type:
    return (
        np.float32
        if lists.schema["vector"].dataType.elementType == FloatType()
        else np.float64
    )


def _random_group(num_groups: int) -> Column:
    return pmod(xxhash64("owner", lit(0)), lit(num_groups))


def _entries(index: NeighborIndex, beam: int) -> Column:
    """Return a query's distinct entry groups: consecutive group ids from a random starting offset."""
    first = _random_group(index.groups)
    return transform(
        sequence(first, first + index.entry_groups(beam) - 1),
        lambda group: group % index.groups,
    )


def _random_edges(graph: DataFrame, num_groups: int) -> DataFrame:
    """Connect each node to a random synthetic hub. These hubs provide initial neighbors and search entry points."""
    return graph.select(_random_group(num_groups), "owner", lit(True)).toDF(
        *_EDGE_COLUMNS
    )


def _neighborhood_edges(graph: DataFrame, degree: int) -> DataFrame:
    """Return edges from each ``hub`` to its neighbors and to a sample of up to ``degree`` reverse neighbors."""
    edges = graph.select("owner", explode("nodes").alias("node"), "fresh").select(
        "owner", "node", array_contains("fresh", col("node")).alias("is_fresh")
    )
    sample_rank = row_number().over(
        Window.partitionBy("node").orderBy(xxhash64("owner", "node"))
    )
    reverse = (
        edges.withColumn("draw", sample_rank)
        .where(col("draw") <= degree)
        .select("node", "owner", "is_fresh")
    )
    return edges.union(reverse).toDF(*_EDGE_COLUMNS)


def _cogroup_nodes_and_edges(
    edges: DataFrame, graph: DataFrame, num_partitions: int
) -> PandasCogroupedOps:
    """Partition the nodes and cogroup each partition with its incoming edges."""
    nodes = _group_by_node_partition(
        graph.select("owner", "vector", "bound"), "owner", num_partitions
    )
    return nodes.cogroup(_group_by_node_partition(edges, "member", num_partitions))


def _sample_pivots(graph: DataFrame, count: int) -> np.ndarray:
    """Return unit vectors for up to ``count`` nodes. Node ids are hashes, so the smallest form a random sample."""
    vectors = np.array(
        [
            row.vector
            for row in graph.select("owner", "vector").orderBy("owner").take(count)
        ]
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_cell_candidates(
    graph: DataFrame,
    size: int,
    dimensions: int,
    degree: int,
    num_blocks: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Find candidate neighbors among nodes assigned to the same pivot. Oversized cells are split by salting.

    With random initialization alone, NN-descent needs more iterations as the graph grows and yields worse neighbors.
    """
    cells_per_node = math.ceil(degree / 3)
    k_per_cell = math.ceil(degree / 4)
    target_pivots = max(size * cells_per_node // _CELL_NODES, _MIN_PIVOTS)
    pivots = _sample_pivots(
        graph, min(target_pivots, math.ceil(_MAX_PIVOT_ELEMENTS / dimensions))
    )
    nodes = graph.select("owner", "vector").repartition(num_blocks, "owner")
    schema = f"owner long, vector {graph.schema['vector'].dataType.simpleString()}, cells array<long>"
    assigned = scratch.keep(
        nodes.mapInArrow(
            lambda rows: assign_cells(pivots, min(cells_per_node, len(pivots)), rows),
            schema,
        )
    )
    members = assigned.select("owner", "vector", explode("cells").alias("cell"))
    salt_counts = members.groupBy("cell").agg(
        ceil(F.count("*") / (2 * _CELL_NODES)).alias("lanes")
    )
    salted = members.join(broadcast(salt_counts), "cell").withColumn(
        "lane", pmod(xxhash64("owner", "cell"), "lanes")
    )
    cells = _group_round_robin(salted.drop("lanes"), num_blocks, "cell", "lane")
    return cells.applyInArrow(
        lambda cell: generate_cell_candidates(k_per_cell, num_blocks, cell),
        CANDIDATES_SCHEMA,
    )


def _find_neighbor_candidates(
    edges: DataFrame, graph: DataFrame, k_per_hub: int, degree: int, num_blocks: int
) -> DataFrame:
    """Find candidates among each node's neighbors of neighbors by colocating their vectors in the hub's ``block``."""
    cogrouped = _cogroup_nodes_and_edges(edges, graph, num_blocks)
    dtype = _vector_dtype(graph)
    packed = cogrouped.applyInArrow(
        lambda lists, in_edges: pack_neighborhoods(num_blocks, lists, in_edges),
        NEIGHBORHOOD_BLOCK_SCHEMA,
    )
    blocks = _group_round_robin(packed, num_blocks, "block")
    return blocks.applyInArrow(
        lambda block: generate_neighbor_candidates(
            k_per_hub, degree, num_blocks, dtype, block
        ),
        CANDIDATES_SCHEMA,
    )


def _expand_beams(
    index: NeighborIndex,
    beams: DataFrame,
    k_per_shard: int,
    num_buckets: int,
    num_tasks: int,
) -> DataFrame:
    """Find candidates among the neighbors of each beam's new nodes, with one task per shard and query bucket."""

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1).cast("long")))

    def group_by_shard_bucket(rows: DataFrame) -> GroupedData:
        return _group_round_robin(
            rows.withColumn("meeting", col("shard") * num_buckets + col("lane")),
            num_cogroups,
            "meeting",
        )

    num_cogroups = index.shards * num_buckets
    dtype = index.dtype
    frontiers = beams.where(F.size("fresh") > 0).select(
        "owner", "vector", "bound", col("fresh").alias("hubs")
    )
    replicated = frontiers.withColumn(
        "lane", pmod("owner", lit(num_buckets))
    ).withColumn("shard", explode_range(index.shards))
    cogrouped = group_by_shard_bucket(
        index.graph.withColumn("lane", explode_range(num_buckets))
    ).cogroup(group_by_shard_bucket(replicated))
    return cogrouped.applyInArrow(
        lambda shard, queries: generate_query_candidates(
            k_per_shard, num_tasks, dtype, shard, queries
        ),
        CANDIDATES_SCHEMA,
    )


def _update_neighbor_lists(
    lists: DataFrame,
    candidates: DataFrame,
    capacity: int,
    num_tasks: int,
    scratch: ScratchDir,
) -> tuple[DataFrame, int]:
    """Merge candidates into the neighbor lists, and return the updated lists and the number of new neighbors.

    Each list's ``bound`` is set to the score a candidate must exceed to be added.
    """
    without_bound = lists.drop("bound")
    cogrouped = _group_by_node_partition(without_bound, "owner", num_tasks).cogroup(
        _group_round_robin(candidates, num_tasks, "part")
    )
    merged = cogrouped.applyInArrow(
        lambda old, new: merge_candidates(capacity, old, new),
        without_bound.schema.simpleString(),
    )
    bound = coalesce(get("scores", capacity - 1), lit(float("-inf")))
    updated, [num_updates] = scratch.keep_measured(
        merged.withColumn("bound", bound), F.sum(F.size("fresh"))
    )
    scratch.release(lists)
    return updated, num_updates or 0


def _group_by_node_partition(rows: DataFrame, node: str, num_tasks: int) -> GroupedData:
    return _group_round_robin(
        rows.withColumn("part", pmod(node, lit(num_tasks))), num_tasks, "part"
    )


def _group_round_robin(rows: DataFrame, num_tasks: int, *keys: str) -> GroupedData:
    """Group by small integer keys, assigned to tasks round-robin. Hashing a few large groups would leave tasks idle."""
    task_id = (sum(map(col, keys)) % num_tasks).cast("int")
    return (
        rows.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", *keys)
    )


def _rerank_candidates(
    candidates: DataFrame, rows: DataFrame, k: int, scratch: ScratchDir
) -> DataFrame:
    """Rescore each query's candidate ``nodes`` on the original vectors and return the top ``k`` rows."""
    # Among identical vectors, only those with the smallest ids can appear in a query's results.
    row_num = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    eligible = scratch.keep(
        rows.distinct().withColumn("copy", row_num).where(col("copy") <= k + 1)
    )
    products = zip_with(
        "query",
        "embedding",
        lambda left, right: left.cast("double") * right.cast("double"),
    )
    score = aggregate(
        products, lit(0.0), lambda total, product: total + coalesce(product, lit(0.0))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", "query", explode("nodes").alias("node"))
        .join(eligible, "node")
        .where(col("vec_id") != col("query_id"))
        .select("query_id", "vec_id", score.alias("score"))
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
    )
