"""Measure nearest neighbor recall against brute force and tune the beam width to reach a target recall."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    row_number,
    xxhash64,
)

from roadflow.llm.arrays import run_offsets
from roadflow.llm.nearest_neighbors import (
    BEAM_WIDTH,
    NeighborIndex,
    resize_embedding,
    search,
    select_valid_vectors,
)
from roadflow.scratch import ScratchDir

MAX_MEASURED_QUERIES = 200

# Relative tolerance for score differences caused by floating-point summation order.
_SCORE_TOLERANCE = 1e-9
# A tuning run scans the graph as often as a full search, so it only pays off on a very small fraction of the queries.
_MIN_QUERIES_PER_TRIAL_QUERY = 100


def search_with_min_recall(
    index: NeighborIndex,
    queries: DataFrame,
    k: int,
    min_recall: float,
    beam: int = BEAM_WIDTH,
    max_queries: int = MAX_MEASURED_QUERIES,
) -> DataFrame:
    """Run ``search`` for all queries, doubling the beam width while ``measured_recall`` is below ``min_recall``.

    Recall at a fixed beam width drops as the index grows. A wider beam also uses more entry groups, and eventually
    all of them, so the loop terminates even on a disconnected graph. Invalid rows and empty inputs are handled as in
    ``search``. For large query sets, the beam is first tuned on the recall sample to avoid rerunning every query.
    """
    if not 0 <= min_recall <= 1:
        raise ValueError("Give a recall from 0 to 1.")
    beam = max(beam, k + 1)
    if queries.count() > _MIN_QUERIES_PER_TRIAL_QUERY * max_queries:
        with ScratchDir(queries.sparkSession) as scratch:
            _, beam = _widen_beam_until_recall(
                index,
                scratch.keep(_sample_queries(queries, max_queries)),
                k,
                min_recall,
                beam,
                max_queries,
            )
    return _widen_beam_until_recall(index, queries, k, min_recall, beam, max_queries)[0]


def measured_recall(
    index: NeighborIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = MAX_MEASURED_QUERIES,
) -> float | None:
    """Compute recall@k of the ``results`` of ``search`` on a sample of the ``queries``.

    Ground truth comes from scoring the sample against every indexed row in batches. A row tied with the last true
    neighbor counts as a hit, and duplicate ids count once. Returns ``None`` if there are no true neighbors.
    """
    ground_truth = _exact_nearest(index, queries, k, max_queries)
    thresholds = ground_truth.groupBy("query_id").agg(
        count("*").alias("wanted"), F.min("score").alias("bar")
    )
    is_hit = col("score") >= col("bar") - _SCORE_TOLERANCE * F.abs("bar")
    hit_counts = (
        thresholds.join(results, "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(count_if(is_hit).alias("hits"))
    )
    return hit_counts.agg(F.sum(least("hits", "wanted")) / F.sum("wanted")).first()[0]


def _widen_beam_until_recall(
    index: NeighborIndex,
    queries: DataFrame,
    k: int,
    min_recall: float,
    beam: int,
    max_queries: int,
) -> tuple[DataFrame, int]:
    """Return the results and beam width of the first search that reaches ``min_recall`` or uses every entry group."""
    while True:
        results = search(index, queries, k, beam)
        if index.entry_groups(beam) == index.groups:
            return results, beam
        recall = measured_recall(index, queries, results, k, max_queries)
        if recall is None or recall >= min_recall:
            return results, beam
        beam *= 2


def _sample_queries(queries: DataFrame, max_queries: int) -> DataFrame:
    """Sample up to ``max_queries`` valid queries by a hash of their id."""
    return (
        select_valid_vectors(queries, "query_id")
        .orderBy(xxhash64("query_id"))
        .limit(max_queries)
    )


def _exact_nearest(
    index: NeighborIndex, queries: DataFrame, k: int, max_queries: int
) -> DataFrame:
    """Compute the exact top ``k`` scores by brute force for the queries selected by ``_sample_queries``."""
    vector = resize_embedding(index.dimensions).cast("array<double>").alias("vector")
    sample = dict(
        _sample_queries(queries, max_queries).select("query_id", vector).collect()
    )
    query_ids = np.array(list(sample), np.int64)
    matrix = np.reshape(list(sample.values()), (-1, index.dimensions))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (unsorted.sort_by("vec_id") for unsorted in batches):
            ids = batch["vec_id"].to_numpy()
            products = (
                matrix @ batch["vector"].flatten().to_numpy().reshape(ids.size, -1).T
            )
            run_starts = run_offsets(ids)[:-1]
            scores = np.maximum.reduceat(products, run_starts, axis=1)
            top_idx = np.argsort(-scores, axis=1)[:, : k + 1]
            pairs = {
                "query_id": np.repeat(query_ids, top_idx.shape[1]),
                "vec_id": ids[run_starts[top_idx]].ravel(),
            }
            yield pa.record_batch(
                pairs | {"score": np.take_along_axis(scores, top_idx, axis=1).ravel()}
            )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        index.rows.select("vec_id", vector)
        .mapInArrow(score_batches, "query_id long, vec_id long, score double")
        .filter(col("vec_id") != col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
