"""Queries over feed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from roadflow.jobs.ingest import ingest_feeds, validate_and_quarantine_messages
from roadflow.operators import audits, feeds
from roadflow.plans.sandbox import land_messages, create_sandbox
from roadflow.schemas import EVENT_COLUMNS
from roadflow.scratch import ScratchDir
from roadflow.sources.dataset import read_table
from roadflow.sources.raw_store import message_quarantine, open_raw_store


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and ingest all feed messages; return the resulting events from the raw store."""
    settings = create_sandbox(spark, data_dir)
    land_messages(spark, data_dir, settings)
    ingest_feeds(spark, settings)
    return (
        open_raw_store(spark, settings.raw_path)
        .read()
        .select(*EVENT_COLUMNS, "dt", "hour")
    )


def feed_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all feed messages, including invalid ones, to the canonical event schema."""
    return feeds.canonicalize(read_table(spark, data_dir, "feed_messages"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid events and quarantine invalid messages; return one row per quarantined message and reason."""
    settings = create_sandbox(spark, data_dir)
    with ScratchDir(spark) as scratch:
        validated = validate_and_quarantine_messages(
            read_table(spark, data_dir, "feed_messages"), settings, scratch
        )
        feeds.get_valid_events(validated).write.parquet(settings.path("valid"))
    quarantined = message_quarantine(spark, settings.quarantine("messages")).read()
    reasons = quarantined.select("message_id", "feed", inline("reasons"))
    return reasons.select("message_id", "field", "feed", "problem")


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid feed events that are missing from the raw store or differ from the stored version."""
    events = feeds.get_latest_valid_events(
        feeds.validate(read_table(spark, data_dir, "feed_messages"))
    )
    return audits.ingest_backlog(events, read_table(spark, data_dir, "raw_events"))


def feed_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: find each feed's fields that are not in the event schema."""
    return feeds.find_unknown_fields(read_table(spark, data_dir, "feed_messages"))
