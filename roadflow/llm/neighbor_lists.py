"""Per-block kernels for nearest neighbor search: pairwise vector scoring and top-k selection.

A *neighbor list* belongs to an ``owner`` and holds ``nodes`` with their ``scores``, highest first. A *neighborhood* is
the set of members adjacent to a hub. All data shuffled from one task to another is packed into a single row of arrays.
A *shard* of the final graph is also a single row, holding a subset of the nodes and their incoming edges.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from roadflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
    unnest,
)

CANDIDATES_SCHEMA = (
    "part long, owners array<long>, nodes array<long>, scores array<double>"
)
# Vectors are stored as binary because Spark copies bytes in bulk but arrays element by element.
# ``link_counts`` is the number of ``hubs`` entries for each member.
NEIGHBORHOOD_BLOCK_SCHEMA = (
    "block long, members array<long>, bounds array<double>, "
    "link_counts array<long>, hubs array<long>, is_fresh array<boolean>, vectors binary"
)
# CSR layout: ``seats[offsets[h]:offsets[h + 1]]`` holds the indices of the shard's members adjacent to ``hubs[h]``.
SHARD_SCHEMA = "shard long, members binary, vectors binary, hubs binary, offsets binary, seats binary"

_ELEMENTS_PER_BATCH = 1 << 19
_HUBS_PER_BATCH = 1 << 13
_BUCKETS_PER_CANDIDATE = 4


class _Neighborhoods:
    """A block as a padded matrix: ``seats[h]`` holds the member indices of ``hubs[h]``, valid where ``is_taken[h]``."""

    def __init__(self, block: pa.Table, dtype: type):
        self.members, self.bounds, link_counts, hub, is_fresh = (
            unnest(block[name])[0]
            for name in ("members", "bounds", "link_counts", "hubs", "is_fresh")
        )
        self.vectors = _numbers(block["vectors"], dtype).reshape(self.members.size, -1)
        member = segment_ids(link_counts)
        order = np.argsort(hub, kind="stable")
        distinct = run_offsets(hub[order], member[order])[:-1]
        hub = hub[order[distinct]]
        member = member[order[distinct]]
        offsets = run_offsets(hub)
        self.hubs = pd.Index(hub[offsets[:-1]])
        self.is_taken = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
        self.seats, self.is_fresh = np.zeros(
            self.is_taken.shape, np.int64
        ), np.zeros_like(self.is_taken)
        self.seats[self.is_taken] = member
        self.is_fresh[self.is_taken] = np.logical_or.reduceat(is_fresh[order], distinct)

    def slabs(self, num_hubs: int) -> list[slice]:
        """Split the hubs into chunks small enough for their members' vectors and scores to fit in the CPU cache."""
        width = self.seats.shape[1]
        chunk_size = max(
            _ELEMENTS_PER_BATCH // (width * max(width, self.vectors.shape[1])), 1
        )
        return [
            slice(start, start + chunk_size)
            for start in range(0, max(num_hubs, 1), chunk_size)
        ]


def assign_cells(
    pivots: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column holding the indices of the ``k`` pivots with the largest inner product."""
    chunk_size = max(_ELEMENTS_PER_BATCH // len(pivots), 1)
    for batch in batches:
        vectors = _to_matrix(pa.chunked_array([batch["vector"]]))
        cells = np.empty((len(vectors), k), np.int64)
        for start in range(0, len(vectors), chunk_size):
            scores = vectors[start : start + chunk_size] @ pivots.T
            cells[start : start + chunk_size] = np.argpartition(scores, -k, axis=1)[
                :, -k:
            ]
        yield batch.append_column(
            "cells", list_array(np.arange(len(vectors) + 1) * k, cells.ravel())
        )


def generate_cell_candidates(
    k_per_cell: int, num_partitions: int, cell: pa.Table
) -> pa.Table:
    """Find each node's approximate top neighbors in its cell, ranking only per-bucket maxima to avoid a full sort."""
    cell = cell.sort_by("owner")
    owners = cell["owner"].to_numpy()
    vectors = _to_matrix(cell["vector"]).astype(np.float64)
    num_buckets = k_per_cell * _BUCKETS_PER_CANDIDATE
    bucket_size = -(-owners.size // num_buckets)
    padded = np.pad(vectors, ((0, num_buckets * bucket_size - owners.size), (0, 0)))
    chunk_size = max(_ELEMENTS_PER_BATCH // len(padded), 1)
    candidates = []
    for start in range(0, owners.size, chunk_size):
        scores = vectors[start : start + chunk_size] @ padded.T
        scores[:, owners.size :] = -np.inf
        np.fill_diagonal(scores[:, start:], -np.inf)
        best_idx = (
            scores.reshape(-1, num_buckets, bucket_size).argmax(axis=2)
            + np.arange(num_buckets) * bucket_size
        )
        scores = np.take_along_axis(scores, best_idx, axis=1)
        row, bucket = np.nonzero(
            (scores >= np.sort(scores, axis=1)[:, -k_per_cell, None])
            & (scores > -np.inf)
        )
        candidates.append((start + row, best_idx[row, bucket], scores[row, bucket]))
    return _pack_candidates(owners, owners, candidates, k_per_cell, num_partitions)


def pack_neighborhoods(num_blocks: int, lists: pa.Table, links: pa.Table) -> pa.Table:
    """Join ``links`` with their members' vectors and pack one row per block of hubs, with deduplicated vectors."""
    owners = lists["owner"].to_numpy()
    vectors = _to_matrix(lists["vector"])
    hubs = links["hub"].to_numpy()
    rows = pd.Index(owners).get_indexer(links["member"].to_numpy())
    order = np.argsort(hubs % num_blocks << 32 | rows)
    block = hubs[order] % num_blocks
    rows = rows[order]
    link_offsets = run_offsets(block)
    member_starts = run_offsets(block, rows)
    members = rows[member_starts[:-1]]
    offsets = np.searchsorted(member_starts, link_offsets)
    return pa.table(
        {
            "block": block[link_offsets[:-1]],
            "members": list_array(offsets, owners[members]),
            "bounds": list_array(offsets, lists["bound"].to_numpy()[members]),
            "link_counts": list_array(offsets, np.diff(member_starts)),
            "hubs": list_array(link_offsets, hubs[order]),
            "is_fresh": list_array(link_offsets, links["is_fresh"].to_numpy()[order]),
            "vectors": pa.array(
                [
                    vectors[members[start:stop]].tobytes()
                    for start, stop in pairwise(offsets)
                ]
            ),
        }
    )


def generate_neighbor_candidates(
    k_per_hub: int, capacity: int, num_partitions: int, dtype: type, block: pa.Table
) -> pa.Table:
    """Find each member's top candidates that share a hub and exceed its bound, skipping pairs already compared."""
    neighborhoods = _Neighborhoods(block, dtype)
    width = neighborhoods.seats.shape[1]
    candidates = []
    for chunk in neighborhoods.slabs(len(neighborhoods.hubs)):
        member_idx = neighborhoods.seats[chunk]
        is_valid = neighborhoods.is_taken[chunk]
        is_fresh = neighborhoods.is_fresh[chunk]
        vectors = neighborhoods.vectors[member_idx].astype(np.float64)
        is_new_pair = (is_fresh[:, :, None] & is_valid[:, None, :]) | (
            is_valid[:, :, None] & is_fresh[:, None, :]
        )
        scores = np.where(
            is_new_pair & ~np.eye(width, dtype=bool), vectors @ vectors.mT, -np.inf
        )
        cutoff = np.sort(scores, axis=2)[:, :, max(width - k_per_hub, 0), None]
        hub, left, right = np.nonzero(
            (scores >= cutoff) & (scores > neighborhoods.bounds[member_idx][:, :, None])
        )
        candidates.append(
            (member_idx[hub, left], member_idx[hub, right], scores[hub, left, right])
        )
    return _pack_candidates(
        neighborhoods.members,
        neighborhoods.members,
        candidates,
        capacity,
        num_partitions,
    )


def pack_shard(lists: pa.Table, links: pa.Table) -> pa.Table:
    """Pack one partition's nodes, their vectors (stored once) and their incoming ``links``, sorted by hub."""
    members = lists["owner"].to_numpy()
    order = np.argsort(links["hub"].to_numpy())
    hubs = links["hub"].to_numpy()[order]
    member_idx = pd.Index(members).get_indexer(links["member"].to_numpy()[order])
    offsets = run_offsets(hubs)
    columns = {
        "members": members,
        "vectors": _to_matrix(lists["vector"]),
        "hubs": hubs[offsets[:-1]],
        "offsets": offsets.astype(np.int32),
        "seats": member_idx.astype(np.int32),
    }
    return pa.table(
        {
            "shard": lists["part"][:1],
            **{name: [values.tobytes()] for name, values in columns.items()},
        }
    )


def generate_query_candidates(
    k_per_shard: int,
    num_partitions: int,
    dtype: type,
    shard: pa.Table,
    frontiers: pa.Table,
) -> pa.Table:
    """For each query, find the shard's top members that are adjacent to its ``hubs`` and exceed its ``bound``."""
    if not shard.num_rows or not frontiers.num_rows:
        empty = np.empty(0, np.int64)
        return _pack_candidates(
            empty, empty, [(empty, empty, np.empty(0))], k_per_shard, num_partitions
        )
    members = _numbers(shard["members"], np.int64)
    queries = _to_matrix(frontiers["vector"]).astype(np.float64)
    vectors = _numbers(shard["vectors"], dtype).reshape(members.size, -1)
    cutoffs = np.nextafter(frontiers["bound"].to_numpy(), np.inf)
    candidates = []
    for query_idx, member_idx in _iter_query_member_pairs(shard, frontiers):
        scores = np.empty(member_idx.size)
        for start, stop in pairwise(run_offsets(query_idx).tolist()):
            query = query_idx[start]
            query_scores = np.dot(
                vectors.take(member_idx[start:stop], axis=0),
                queries[query],
                out=scores[start:stop],
            )
            if (
                query_scores.size > k_per_shard
                and np.count_nonzero(query_scores >= cutoffs[query]) > k_per_shard
            ):
                cutoffs[query] = np.partition(query_scores, -k_per_shard)[-k_per_shard]
        is_candidate = scores >= cutoffs[query_idx]
        candidates.append(
            (query_idx[is_candidate], member_idx[is_candidate], scores[is_candidate])
        )
    return _pack_candidates(
        frontiers["owner"].to_numpy(), members, candidates, k_per_shard, num_partitions
    )


def merge_candidates(capacity: int, lists: pa.Table, candidates: pa.Table) -> pa.Table:
    """Merge candidates into each neighbor list, keeping the top ``capacity``. ``fresh`` holds the newly added nodes."""
    (existing_nodes, lengths), owners = unnest(lists["nodes"]), pd.Index(
        lists["owner"].to_numpy()
    )
    rows = np.concatenate(
        [segment_ids(lengths), owners.get_indexer(unnest(candidates["owners"])[0])]
    )
    nodes = np.concatenate([existing_nodes, unnest(candidates["nodes"])[0]])
    scores = np.concatenate(
        [unnest(table["scores"])[0] for table in (lists, candidates)]
    )
    top_k = _top_k_indices(rows, pd.factorize(nodes)[0], scores, capacity)
    added = top_k[top_k >= existing_nodes.size]

    def to_lists(indices: np.ndarray, values: np.ndarray) -> pa.Array:
        return list_array(
            np.searchsorted(rows[indices], np.arange(lists.num_rows + 1)),
            values[indices],
        )

    merged = {
        "nodes": to_lists(top_k, nodes),
        "scores": to_lists(top_k, scores),
        "fresh": to_lists(added, nodes),
    }
    return pa.table({"owner": lists["owner"], "vector": lists["vector"], **merged})


def _iter_query_member_pairs(
    shard: pa.Table, frontiers: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted, distinct (query, member) index pairs for the members of each query's hubs, batched by query."""
    hubs = pd.Index(_numbers(shard["hubs"], np.int64))
    offsets, member_idx = (
        _numbers(shard[name], np.int32) for name in ("offsets", "seats")
    )
    query_hubs, lengths = unnest(frontiers["hubs"])
    hub_idx = hubs.get_indexer(query_hubs)
    starts = lengths_to_offsets(lengths)
    for first, last in pairwise(run_offsets(starts[:-1] // _HUBS_PER_BATCH)):
        hub = hub_idx[starts[first] : starts[last]]
        hub, query_idx = (
            hub[hub >= 0],
            first + segment_ids(lengths[first:last])[hub >= 0],
        )
        counts = offsets[hub + 1] - offsets[hub]
        pairs = np.sort(
            np.repeat(query_idx << 32, counts)
            | member_idx[concat_ranges(offsets[hub], counts)]
        )
        pairs = pairs[run_start_mask(pairs)]
        yield pairs >> 32, pairs & 0xFFFFFFFF


def _top_k_indices(
    rows: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's top ``k`` distinct nodes, ordered by row and rank.

    For duplicate (row, node) pairs, the first occurrence is kept.
    """
    indices = np.flatnonzero(~pd.Index(rows << 32 | nodes).duplicated())
    indices = indices[np.argsort(-scores[indices])]
    indices = indices[
        np.sort(rows[indices] << 32 | np.arange(indices.size)) & 0xFFFFFFFF
    ]
    return indices[concat_ranges(0, np.diff(run_offsets(rows[indices]))) < k]


def _pack_candidates(
    owners: np.ndarray,
    members: np.ndarray,
    candidates: list[tuple[np.ndarray, ...]],
    capacity: int,
    num_partitions: int,
) -> pa.Table:
    """Keep each owner's top (owner index, member index, score) triples and pack one row per owner partition."""
    rows, nodes, scores = map(np.concatenate, zip(*candidates))
    rank_by_partition = np.argsort(np.argsort(owners % num_partitions))
    top_k = _top_k_indices(rank_by_partition[rows], nodes, scores, capacity)
    owner_ids = owners[rows[top_k]]
    offsets = run_offsets(owner_ids % num_partitions)
    columns = {
        "owners": owner_ids,
        "nodes": members[nodes[top_k]],
        "scores": scores[top_k],
    }
    packed = {name: list_array(offsets, values) for name, values in columns.items()}
    return pa.table({"part": owner_ids[offsets[:-1]] % num_partitions, **packed})


def _numbers(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(value.as_buffer(), dtype) for value in packed])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return unnest(vectors)[0].reshape(len(vectors), -1)
