"""The raw store: canonical events in JSON Lines format, partitioned by ``dt=/hour=/region=``.

External tools may add files, and ingestion preserves their lines verbatim. Compaction keeps only the fields in the
schema; use ``find_malformed_files`` beforehand to check what it would drop.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count_if,
    from_json,
    lit,
    size,
    trim,
    when,
    xxhash64,
)

from roadflow.functions.folders import safe_partition_value
from roadflow.functions.json_values import object_keys
from roadflow.operators.frames import conform_to_schema, with_column_evaluated_once
from roadflow.schemas import (
    FEED_MESSAGE,
    PARTITION_COLUMNS,
    LONG,
    RAW_EVENT,
    REASONS,
    STRING,
    schema_of,
)
from roadflow.scratch import ScratchDir
from roadflow.sources.folder_table import (
    DEFAULT_BUCKETS,
    FolderTable,
    resolve_bucket_count,
    partition_by_columns,
    by_day,
    partition_by_hash,
)
from roadflow.sources.ledger import FileLedger, collect_reader_paths

# Events ingested from a feed keep their message ID. Readers using the base schema ignore it.
STORED_EVENT = schema_of(RAW_EVENT, message_id=LONG)

_PARTITION_INDEX_SCHEMA = schema_of(
    fingerprint=LONG, dt=STRING, hour=STRING, region=STRING
)
_LINE_SCHEMA = schema_of(line=STRING, dt=STRING, hour=STRING, region=STRING)
_BODY_SCHEMA = schema_of(
    [field for field in STORED_EVENT if field.name not in PARTITION_COLUMNS],
    full_region=STRING,
)


class RawStore(FolderTable):
    """Raw event table. Regions that are not valid directory names are hashed, then restored from ``full_region``."""

    def read_files(self, paths: list[str]) -> DataFrame:
        schema = schema_of(_BODY_SCHEMA, **dict.fromkeys(PARTITION_COLUMNS, STRING))
        return self._unfiled(
            self.spark.read.schema(schema).option("basePath", self.root).json(paths)
        )

    def remove(
        self, partitions: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically rewrite ``partitions``, keeping only the events returned by ``filter_fn``.

        Retained events are copied as raw text to preserve unknown fields and malformed lines.
        """
        text_table = FolderTable(
            self.spark, self.root, _LINE_SCHEMA, self.layout, "text"
        )
        with self._change(kind="lines") as (staging_dir, state):
            lines = self._beside(partitions, text_table.read)
            retained_df = (
                filter_fn(self._parsed(lines))
                .select(*_LINE_SCHEMA.names)
                .withColumns(self._folder_values())
            )
            self._stage(retained_df, partitions, staging_dir, state)

    def _parsed(self, lines: DataFrame) -> DataFrame:
        parsed_df = with_column_evaluated_once(
            lines, "body", from_json("line", _BODY_SCHEMA)
        ).select(*_LINE_SCHEMA.names, "body.*")
        return _with_full_region(parsed_df)

    def _filed(self, rows: DataFrame) -> DataFrame:
        full_region = when(self.layout["region"] != col("region"), col("region"))
        return (
            conform_to_schema(rows, self.schema)
            .withColumn("full_region", full_region)
            .withColumns(self._folder_values())
        )

    def _unfiled(self, storage_df: DataFrame) -> DataFrame:
        return super()._unfiled(_with_full_region(storage_df))

    def _staged_rows(self, state: Mapping[str, Any]) -> DataFrame:
        staged_df = super()._staged_rows(state)
        return self._parsed(staged_df) if state["kind"] == "lines" else staged_df

    def _rewrite_folders(self, state: Mapping[str, Any]) -> None:
        if state["kind"] == "lines":
            lines = super()._staged_rows(state)
            self._write(
                lines,
                self.root,
                format="text",
                mode="overwrite",
                partitionOverwriteMode="dynamic",
            )
        else:
            super()._rewrite_folders(state)


def _with_full_region(storage_df: DataFrame) -> DataFrame:
    return storage_df.withColumn("region", coalesce("full_region", "region"))


def open_raw_store(
    spark: SparkSession, root: str, compression: str = "none", strict: bool = False
) -> RawStore:
    """Open the raw store at ``root``. Malformed JSON lines are read as nulls, or fail the read if ``strict``."""
    return RawStore(
        spark,
        root,
        STORED_EVENT,
        {
            **partition_by_columns(*PARTITION_COLUMNS),
            "region": safe_partition_value("region", col("region")),
        },
        file_format="json",
        read_options={"mode": "FAILFAST" if strict else "PERMISSIVE"},
        write_options={"compression": compression},
    )


class EventLocationIndex:
    """An index from event IDs to raw store partitions, using about eight bytes of Parquet per event.

    It locates earlier versions of redelivered events without parsing the store. Entries are bucketed and sorted by
    a hash of the ID, so a small batch reads only part of the index. A stale entry only costs an extra lookup,
    whereas a missing entry would hide the event. Entries are therefore written before their events and never deleted.
    """

    def __init__(self, store: RawStore, buckets: int = DEFAULT_BUCKETS):
        spark = store.spark
        root = f"{store.root}/_filing/entries"
        partition_spec = partition_by_hash(
            "fingerprint", resolve_bucket_count(spark, root, buckets)
        )
        self.store = store
        self._entries = FolderTable(
            spark,
            root,
            _PARTITION_INDEX_SCHEMA,
            partition_spec,
            sort_by=["fingerprint"],
        )
        self._covered = FileLedger(spark, store.root, f"{store.root}/_filing/files")

    def catch_up(self) -> None:
        """Index any unindexed files in the store, such as those written by external tools."""
        if self.store.is_blank():
            return
        self.store.complete_change()
        unindexed_files = self._covered.unseen()
        if self._entries.is_blank():
            self.add(self.store.read())
        elif paths := collect_reader_paths(unindexed_files):
            self.add(self.store.read_files(paths))
        self._covered.note(unindexed_files)

    def note_own_files(self) -> None:
        """Mark all files in the store as indexed. Call this after a run that indexed every event it wrote."""
        self._covered.note(self._covered.unseen())

    def add(self, events: DataFrame) -> None:
        self._entries.append(_to_index_entries(events))

    def places_of(self, events: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return the partitions that may contain any of the event IDs in ``events``."""
        lookup_df = _to_index_entries(events)
        entries = self._entries.read_beside(lookup_df).join(
            lookup_df, "fingerprint", "left_semi"
        )
        return scratch.keep(entries.select(*PARTITION_COLUMNS).distinct())

    def compact(self) -> None:
        """Deduplicate the index and compact its per-batch files into fewer, sorted files."""
        self._entries.complete_change()
        if not self._entries.is_blank():
            self._entries.replace(self._entries.read().distinct())


def _to_index_entries(events: DataFrame) -> DataFrame:
    return events.withColumn("fingerprint", xxhash64("event_id")).select(
        *_PARTITION_INDEX_SCHEMA.names
    )


def event_archive(spark: SparkSession, root: str) -> FolderTable:
    """Return the date-partitioned Parquet archive of expired events. ``source_file`` identifies each row's raw file."""
    return FolderTable(
        spark,
        root,
        schema_of(STORED_EVENT, source_file=STRING),
        partition_by_columns("dt"),
    )


def with_null_receipts(events: DataFrame) -> DataFrame:
    """Add a null ``message_id`` so that raw events not ingested from a feed match the store's schema."""
    return events.withColumn("message_id", lit(None).cast(LONG))


def find_malformed_files(spark: SparkSession, root: str) -> DataFrame:
    """Find files in the store with lines that are not JSON objects or that have fields outside the event schema."""
    keys = col("keys")
    known_fields = array(*map(lit, STORED_EVENT.names))
    lines = spark.read.text(root).select(
        col("_metadata.file_path").alias("file"), "value"
    )
    return (
        with_column_evaluated_once(
            lines.filter(trim("value") != ""), "keys", object_keys(col("value"))
        )
        .groupBy("file")
        .agg(
            count_if(keys.isNull()).alias("unreadable_lines"),
            count_if(size(array_except(keys, known_fields)) > 0).alias(
                "lines_with_other_fields"
            ),
        )
        .filter(col("unreadable_lines") + col("lines_with_other_fields") > 0)
    )


def message_quarantine(spark: SparkSession, root: str) -> FolderTable:
    """Return the quarantine table for invalid feed messages, partitioned by day received.

    Each row holds the original payload and all rejection reasons.
    """
    return FolderTable(
        spark, root, schema_of(FEED_MESSAGE, reasons=REASONS), by_day("received_at")
    )


def register_table(spark: SparkSession, name: str, root: str) -> None:
    """Register the store as an external table if it is not already registered, and discover new partitions."""
    location = root.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({RAW_EVENT.toDDL()})
        USING json PARTITIONED BY ({", ".join(PARTITION_COLUMNS)}) LOCATION '{location}'
        """,
        args={"name": name},
    )
    spark.catalog.recoverPartitions(name)


def drop_missing_partitions(spark: SparkSession, name: str) -> None:
    """Drop external table partitions whose directories no longer exist. No files are modified."""
    spark.sql("REPAIR TABLE IDENTIFIER(:name) DROP PARTITIONS", args={"name": name})
