"""Streaming feed ingestion and deduplication of replayed readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from roadflow.jobs.ingest import load_refreshed_index, store_messages
from roadflow.operators.events import with_event_time
from roadflow.operators.rules import split_by_rules
from roadflow.schemas import DOUBLE, INT, STRING, TIMESTAMP, schema_of
from roadflow.settings import Settings
from roadflow.sources.folder_table import FolderTable, TimePartitionSpec, by_day
from roadflow.streaming.runner import write_batch

DISTINCT_READING = schema_of(
    event_id=STRING,
    road_id=STRING,
    event_ts=TIMESTAMP,
    speed_kmh=DOUBLE,
    vehicle_count=INT,
)


def ingest_feeds(messages_df: DataFrame, settings: Settings) -> DataStreamWriter:
    """Merge feed messages into the raw store as they arrive, with the same result as the batch job.

    Files that other tools add to the store are indexed when the stream starts.
    """
    index = load_refreshed_index(messages_df.sparkSession, settings)
    return messages_df.writeStream.foreachBatch(
        lambda batch_df, _: store_messages(batch_df, settings, index)
    )


def readings_table(
    spark: SparkSession, root: str, partition_spec: TimePartitionSpec = by_day
) -> FolderTable:
    return FolderTable(spark, root, DISTINCT_READING, partition_spec("event_ts"))


def deduplicate_readings(
    events_df: DataFrame, target: FolderTable, quarantine_path: str
) -> DataStreamWriter:
    """Append each reading to a ``readings_table`` exactly once, regardless of how often or how late it is replayed.

    Event time is part of the deduplication key, so duplicates always fall in the same partition. Events without
    an id or a parseable timestamp are quarantined.
    """
    rules = {
        "event_id": coalesce(col("event_id") != "", lit(False)),
        "ts": col("event_ts").isNotNull(),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_by_rules(batch_df, rules)
        write_batch(rejected_df, quarantine_path, batch_id)
        target.append_new(
            valid_df.select(*DISTINCT_READING.names).distinct(), DISTINCT_READING.names
        )

    return with_event_time(events_df).writeStream.foreachBatch(process_batch)
