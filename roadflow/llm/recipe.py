"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, octet_length, struct

from roadflow.llm.quality import RuleEnsemble, fit_quality_rules
from roadflow.operators.quantiles import ranked_values
from roadflow.sources.dataset import table_path

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIN_QUALITY = 0.5
MIN_TOXICITY = 0.7
# Target 90% recall, plus a margin because recall is measured on a sample of the queries.
MIN_RECALL = 0.92
SHARDS = 16
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
# Source weights at the start, middle and end of training. Their means are 1, 2 and 3: low weights decrease over
# time, and high weights increase.
SCHEDULES = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    return fit_quality_rules(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def source_schedules(documents: DataFrame) -> DataFrame:
    """Assign ``SCHEDULES`` round-robin to the sources, sorted by code point with nulls last."""
    sort_key = struct(col("source").isNull().alias("is_last"), "source")
    ranked_df = ranked_values(
        documents.select(lit(True).alias("all"), sort_key.alias("key")).distinct(),
        ["all"],
        "key",
    )
    schedules = array(*(lit(list(weights)) for weights in SCHEDULES))
    return ranked_df.select(
        "key.source",
        schedules[(col("last_rank") - 1) % len(SCHEDULES)].alias("weights"),
    )


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its text plus one separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1
