"""Connected components for graphs whose edges link nodes that are close in space and time.

Edges are partitioned by spatiotemporal block, and each task contracts the edges it receives. Only nodes that
appear in multiple tasks produce an edge for the next level, whose blocks are sixteen times as wide. The number
of levels depends on the extent of the largest component, not on its path lengths, and no component has to be
collected into a single task.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, shiftright

from roadflow.scratch import ScratchDir

BLOCK_COLUMNS = ("block_x", "block_y", "block_t")

_GROWTH_BITS = 4
# Limits how much a task holds in memory at once: five million edges at Spark's default Arrow batch size.
_BATCHES_PER_CONTRACTION = 500


def with_connected_components(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add ``component`` to ``nodes``: the smallest ``node`` ID in the row's connected component.

    ``edges`` must have the node IDs ``node`` and ``other`` and the non-negative integer ``BLOCK_COLUMNS``. The
    blocks only control which edges are contracted together first; they do not affect the result.
    """
    labelled = nodes.join(_compute_components(edges, scratch), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _compute_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge."""
    columns = ("node", "other", *BLOCK_COLUMNS)
    contracted_edges = scratch.keep(
        edges.select(*(col(name).cast("long") for name in columns))
        .repartition(*BLOCK_COLUMNS)
        .sortWithinPartitions(*BLOCK_COLUMNS)
        .mapInArrow(
            _make_edge_contractor(), ", ".join(f"{name} long" for name in columns)
        )
    )
    roots = contracted_edges.groupBy("node").agg(F.min("other").alias("component"))
    boundary_edges = scratch.keep(
        contracted_edges.join(roots, "node")
        .filter(col("other") != col("component"))
        .groupBy("component", "other")
        .agg(
            *(
                shiftright(F.min(name), _GROWTH_BITS).alias(name)
                for name in BLOCK_COLUMNS
            )
        )
        .withColumnRenamed("component", "node")
    )
    if boundary_edges.isEmpty():
        return roots
    merged = _compute_components(boundary_edges, scratch).toDF("component", "merged")
    return roots.join(merged, "component", "left").select(
        "node", coalesce("merged", "component").alias("component")
    )


def _make_edge_contractor() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a ``mapInArrow`` function that emits one edge from each node to its smallest reachable node.

    It is a closure so that Spark serializes it by value and executors do not need this package installed.
    """

    def find_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
        parent = np.arange(num_nodes)
        while left.size:
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            left, right = parent[left], parent[right]
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
        return parent

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
            edges = pa.Table.from_batches(chunk)
            endpoints = np.concatenate(
                [edges["node"].to_numpy(), edges["other"].to_numpy()]
            )
            nodes, first_indices, node_indices = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            roots = nodes[find_roots(*np.split(node_indices, 2), nodes.size)]
            blocks = {
                name: edges[name].take(first_indices % edges.num_rows)
                for name in BLOCK_COLUMNS
            }
            yield from pa.table({"node": nodes, "other": roots, **blocks}).to_batches()

    return contract_edges
