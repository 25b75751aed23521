"""Queries that run each corpus operator with production settings and return a flat result for comparison.

The dataset directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``, each as ``NAME.parquet``.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
)

from roadflow.llm import licenses
from roadflow.llm.decontamination import with_benchmark_hits
from roadflow.llm.mixing import with_training_positions
from roadflow.llm.near_duplicates import near_duplicate_groups
from roadflow.llm.nearest_neighbors import build_index
from roadflow.llm.neighbor_recall import search_with_min_recall
from roadflow.llm.quality import with_quality_score
from roadflow.llm.recipe import (
    CONTEXT_TOKENS,
    MIN_QUALITY,
    MIN_RECALL,
    MIN_TOXICITY,
    SHARD_DIMENSIONS,
    SHARDS,
    TOKENIZER,
    quality_model,
    read_corpus_table,
    source_schedules,
    stored_size,
)
from roadflow.llm.sharding import with_shards
from roadflow.llm.substring_dedup import remove_duplicate_passages
from roadflow.llm.token_counts import with_token_counts
from roadflow.llm.toxicity import fit_toxicity, with_toxicity_score
from roadflow.llm.training import is_held_out
from roadflow.llm.words import WHITESPACE, word_count
from roadflow.scratch import ScratchDir

NEIGHBORS = 20
QUERY_ID_STEP = 20
# License names mapped to their labels. Every mention of these is reported, regardless of surrounding detections.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL that computes a query's exact columns from views of the dataset's tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), TOKENIZER
    )
    return counts_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages of 50+ words found in an earlier document, and hash the rest."""
    deduped_df = remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    words = regexp_extract_all(coalesce("text", lit("")), lit(f"[^{WHITESPACE}]+"), 0)
    return deduped_df.withColumn("kept", words).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and where it mentions any of the three most common ones."""
    base_rules = [
        licenses.Rule(label, "name", tuple(phrase.split()), phrase)
        for phrase, label in BASE_PHRASES.items()
    ]
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned_df = licenses.scan_licenses(
        documents, [*base_rules, *licenses.standard_rules()]
    )
    base_labels = array_distinct("base.label")
    return scanned_df.withColumn(
        "base", F.filter("detections", lambda match: match["rule"] < len(base_rules))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        array_join(sort_array(base_labels), ",").alias("base_labels"),
        array_join(sort_array(array_union(base_labels, "labels")), ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first training position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes_df = ScratchDir(spark).keep(
        documents.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    positions_df = with_training_positions(sizes_df, source_schedules(sizes_df))
    return positions_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        get("positions", 0).alias("first_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a 75% similarity threshold on 5-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_hits(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every twentieth id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0).withColumn(
        "query_id", col("vec_id")
    )
    return search_with_min_recall(
        build_index(embeddings), queries_df, NEIGHBORS, MIN_RECALL
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of near-equal byte size, with a text checksum for verification."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    documents = read_corpus_table(spark, data_dir, "documents")
    metadata_df = documents.select(
        "doc_id",
        *SHARD_DIMENSIONS,
        stored_size().alias("size"),
        checksum.alias("text_crc32"),
    )
    return with_shards(
        ScratchDir(spark).keep(metadata_df), SHARD_DIMENSIONS, SHARDS, col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on the labels outside the holdout set."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _predictions(
        with_toxicity_score(documents, fit_toxicity(documents, labels)), MIN_TOXICITY
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, training on the labels outside the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return _predictions(
        with_quality_score(documents, quality_model(spark, data_dir)), MIN_QUALITY
    )


def _predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    held_out = is_held_out(col("doc_id"))
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
