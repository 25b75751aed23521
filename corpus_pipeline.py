"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the dataset directory. All stages but the last
preserve the input columns, regardless of their names, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.llm import recipe
from roadflow.llm.decontamination import without_contaminated
from roadflow.llm.mixing import to_training_order, with_training_positions
from roadflow.llm.near_duplicates import without_near_duplicates
from roadflow.llm.quality import with_quality_score
from roadflow.llm.sharding import in_curve_order, with_shards, write_shards
from roadflow.llm.tables import pack_rows
from roadflow.llm.words import word_count
from roadflow.scratch import ScratchDir
from roadflow.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality model trained on the dataset's labels. Null or wordless texts are dropped."""
    scored_df = with_quality_score(
        pack_rows(docs, text=col("text")), recipe.quality_model(spark, sf_dir)
    )
    return scored_df.filter(col("score") >= recipe.MIN_QUALITY).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Documents with no words or no id are retained."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text shares an n-gram with the dataset's benchmark. Null and empty texts are retained."""
    return without_contaminated(
        docs, recipe.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat rows according to the curriculum, in training order. Rows with no words are dropped."""
    sized_df = pack_rows(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count(col("text"))
    )
    return to_training_order(
        with_training_positions(sized_df, recipe.source_schedules(docs))
    ).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` to every row, including duplicates and nulls, and sort by them."""
    return in_curve_order(
        with_shards(docs, recipe.SHARD_DIMENSIONS, recipe.SHARDS, recipe.stored_size())
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result to shared storage."""
    scratch, checkpoint_df = ScratchDir(spark), None
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_df = scratch.keep(
            stage(spark, docs, sf_dir), replacing=checkpoint_df
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a dataset's documents into training shards."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder, which gets one Parquet folder per shard"
    )
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
