"""Connected components for document graphs, which have no ordering or locality to exploit."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from roadflow.scratch import ScratchDir

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, scratch: ScratchDir, links_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component`` (the smallest reachable id) for each vertex in a two-column edge list.

    Uses randomized graph contraction: each document picks the first vertex of its neighborhood in a random order
    as its leader, and edges are relabeled to connect the leaders. Each round shrinks both chains and stars by a
    constant factor, until the remaining graph fits in a single task.
    """
    with ScratchDir(edges_df.sparkSession) as contraction_scratch:
        return scratch.keep(
            _contract_graph(
                edges_df.toDF("doc_id", "other"),
                contraction_scratch,
                links_per_task,
                seed=0,
            )
        )


def _contract_graph(
    edges_df: DataFrame, scratch: ScratchDir, links_per_task: int, seed: int
) -> DataFrame:
    edges_df, [num_edges] = scratch.keep_measured(edges_df, count("*"))
    if num_edges <= links_per_task:
        return edges_df.coalesce(1).mapInArrow(
            _union_find, "doc_id long, component long"
        )
    endpoints = explode(array("doc_id", "other"))
    neighbors_df = edges_df.select("*", endpoints.alias("center")).select(
        col("center").alias("doc_id"), endpoints.alias("near")
    )
    min_hash_neighbor = min_by("near", xxhash64("near", lit(seed)))
    leaders_df = scratch.keep(
        neighbors_df.groupBy("doc_id").agg(min_hash_neighbor.alias("leader"))
    )
    contracted_df = (
        edges_df.join(leaders_df, "doc_id")
        .join(leaders_df.toDF("other", "other_leader"), "other")
        .filter(col("leader") != col("other_leader"))
        .select(
            least("leader", "other_leader").alias("doc_id"),
            greatest("leader", "other_leader").alias("other"),
        )
        .distinct()
    )
    leader_components_df = scratch.keep(
        _contract_graph(contracted_df, scratch, links_per_task, seed + 1).toDF(
            "leader", "merged"
        )
    )
    groups_df = leaders_df.join(leader_components_df, "leader", "left").select(
        "doc_id", coalesce("merged", "leader").alias("group")
    )
    component_ids_df = scratch.keep(
        groups_df.groupBy("group").agg(F.min("doc_id").alias("component"))
    )
    return groups_df.join(component_ids_df, "group").drop("group")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.concatenate(
        [
            np.empty((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    ids, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(ids.size)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"doc_id": ids, "component": ids[roots]})
