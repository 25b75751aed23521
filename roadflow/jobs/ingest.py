"""Ingestion and maintenance jobs for the raw store."""

import re
import uuid
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    input_file_name,
    struct,
    unix_millis,
)

from roadflow.functions.folders import folder_value
from roadflow.operators import feeds
from roadflow.operators.events import feed_version
from roadflow.operators.frames import null_safe_join
from roadflow.schemas import PARTITION_COLUMNS, RAW_EVENT
from roadflow.scratch import ScratchDir
from roadflow.settings import Settings
from roadflow.sources import files, landing
from roadflow.sources.ledger import FileLedger, collect_reader_paths
from roadflow.sources.raw_store import (
    EventLocationIndex,
    RawStore,
    event_archive,
    drop_missing_partitions,
    message_quarantine,
    open_raw_store,
)


def ingest_feeds(spark: SparkSession, settings: Settings) -> None:
    """Upsert newly landed feed messages into the raw store and quarantine the invalid ones.

    Reads only files that no previous run has fully processed, and scans only partitions containing a resent event.
    Idempotent: redelivering the same messages modifies no files.
    """
    ledger = FileLedger(
        spark, settings.landing_path, f"{settings.raw_path}/_filing/landed"
    )
    new_files = ledger.unseen()
    messages = landing.read_feeds(
        spark,
        settings.landing_path,
        collect_reader_paths(new_files),
        settings.landing_format,
    )
    index = load_refreshed_index(spark, settings)
    store_messages(messages, settings, index)
    index.note_own_files()
    ledger.note(new_files)


def load_refreshed_index(spark: SparkSession, settings: Settings) -> EventLocationIndex:
    """Load the raw store's index and sync it with the store's files."""
    index = EventLocationIndex(
        open_raw_store(spark, settings.raw_path, settings.raw_compression),
        settings.buckets,
    )
    index.catch_up()
    return index


def store_messages(
    messages: DataFrame, settings: Settings, index: EventLocationIndex
) -> None:
    """Quarantine invalid messages and upsert the events from valid ones into ``index.store``."""
    store = index.store
    with ScratchDir(store.spark) as scratch:
        events = scratch.keep(
            feeds.get_latest_valid_events(
                validate_and_quarantine_messages(messages, settings, scratch)
            )
        )
        partitions_df = None if store.is_blank() else index.places_of(events, scratch)
        index.add(events)
        store.append(
            events
            if partitions_df is None
            else _delete_superseded_rows(store, events, partitions_df, scratch)
        )


def validate_and_quarantine_messages(
    messages: DataFrame, settings: Settings, scratch: ScratchDir
) -> DataFrame:
    """Parse each payload once, quarantine invalid messages and return the full ``feeds.validate`` result."""
    validated_df = scratch.keep(feeds.validate(messages))
    quarantine = message_quarantine(scratch.spark, settings.quarantine("messages"))
    quarantine.append_new(feeds.get_invalid_messages(validated_df), ["message_id"])
    return validated_df


def _delete_superseded_rows(
    store: RawStore, events: DataFrame, partitions_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Delete rows superseded by ``events`` from the given partitions and return the events to append.

    An incoming event is skipped only if a stored version came from a feed and is at least as recent, so the result
    is independent of merge order. Only partitions with deleted rows are rewritten.
    """
    matched_df = scratch.keep(
        store.read_beside(partitions_df)
        .groupBy("event_id", *PARTITION_COLUMNS)
        .agg(F.min(_precedence()).alias("oldest"), F.max(_precedence()).alias("newest"))
        .join(events.select("event_id", _precedence().alias("incoming")), "event_id")
    )
    superseded_df = matched_df.filter(col("oldest") < col("incoming"))
    if not superseded_df.isEmpty():
        updates_df = superseded_df.select(
            col("event_id").alias("resent_id"), "incoming"
        ).distinct()
        is_superseded = (col("event_id") == col("resent_id")) & (
            _precedence() < col("incoming")
        )
        store.remove(
            superseded_df,
            lambda existing_df: existing_df.join(
                updates_df, is_superseded, "left_anti"
            ),
        )
    return events.join(
        matched_df.filter(col("newest") >= col("incoming")), "event_id", "left_anti"
    )


def _precedence() -> Column:
    return struct(
        col("message_id").isNotNull().alias("from_feed"),
        feed_version().alias("version"),
    )


def compact_raw_store(
    spark: SparkSession, settings: Settings, days: tuple[str, str] | None = None
) -> DataFrame:
    """Compact the raw store, or the inclusive date range ``days``, into gzip files, dropping exact duplicates.

    Returns each partition's row counts before and after, and its resulting file count. A malformed line fails the
    job before any data is modified, because the rewrite would drop that line. The store's index is also compacted.
    """
    store = open_raw_store(spark, settings.raw_path, "gzip", strict=True)
    store.complete_change()

    def read_events() -> DataFrame:
        return store.read_range(*days) if days else store.read()

    counts_path = ScratchDir(spark).path("rows_before")

    def write_input_row_counts(staged_df: DataFrame) -> None:
        staged_df.groupBy(*PARTITION_COLUMNS).agg(
            F.sum("copies").alias("rows_before")
        ).write.parquet(counts_path)

    grouped_events = read_events().groupBy(*RAW_EVENT.names)
    deduplicated_df = grouped_events.agg(
        F.max("message_id").alias("message_id"), count("*").alias("copies")
    )
    store.replace(deduplicated_df, inspect=write_input_row_counts)
    EventLocationIndex(store, settings.buckets).compact()
    counts_before_df = spark.read.parquet(counts_path)
    counts_after_df = (
        read_events()
        .withColumn("file", input_file_name())
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("rows_after"), count_distinct("file").alias("files_after")
        )
    )
    return null_safe_join(counts_before_df, counts_after_df, PARTITION_COLUMNS)


def archive_expired(spark: SparkSession, settings: Settings, cutoff: date) -> None:
    """Archive raw store partitions dated before ``cutoff`` and drop them from the external table.

    Rows are appended to the Parquet archive atomically before their partitions are removed from the store. No files
    are deleted: the directories move to ``_originals`` in the archive, which must be on the store's file system.
    A rerun skips files that are already archived. Partitions whose value is not a valid date never expire.
    """

    def is_expired(dt: str | None) -> bool:
        with suppress(ValueError):
            return (
                bool(re.fullmatch(r"\d{4}-\d\d-\d\d", dt or ""))
                and date.fromisoformat(dt) < cutoff
            )
        return False

    store = open_raw_store(spark, settings.raw_path)
    archive = event_archive(spark, settings.archive_path)
    for table in (store, archive):
        table.complete_change()
    expired_partitions = [
        name
        for name in files.list_names(spark, store.root, "dt=")
        if is_expired(folder_value(name))
    ]
    if expired_partitions:
        mtime_ms = unix_millis("_metadata.file_modification_time")
        expired_df = store.read(is_expired).withColumn(
            "source_file", concat_ws(" ", "_metadata.file_path", mtime_ms)
        )
        archived_df = archive.read_range(
            folder_value(expired_partitions[0]), folder_value(expired_partitions[-1])
        )
        archive.add(
            expired_df.join(
                archived_df.select("source_file").distinct(), "source_file", "left_anti"
            )
        )
    _retire_folders(spark, settings, expired_partitions)


def _retire_folders(spark: SparkSession, settings: Settings, names: list[str]) -> None:
    originals_path = f"{settings.archive_path}/_originals/{uuid.uuid4().hex}"
    for name in names:
        files.move(spark, f"{settings.raw_path}/{name}", f"{originals_path}/{name}")
    if spark.catalog.tableExists(settings.raw_table):
        drop_missing_partitions(spark, settings.raw_table)
