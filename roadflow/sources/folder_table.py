"""Hive-style partitioned tables with atomic partition-level updates.

Spark's partition overwrite deletes old files before the new ones are in place, and the new rows are usually
derived from those same files. ``FolderTable.replace`` therefore stages the new rows first and commits them by
writing a small state file. A failure before the commit leaves the old rows intact. After the commit, readers see the
new rows and the next writer finishes applying the change. Only one application may write to a table at a time.
"""

import json
import secrets
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    hour,
    lit,
    nullif,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadflow.functions.folders import folder_name, folder_value
from roadflow.operators.frames import conform_to_schema, empty_dataframe, null_safe_join
from roadflow.schemas import STRING, schema_of
from roadflow.scratch import ScratchDir
from roadflow.session import session_option
from roadflow.sources import files

PartitionSpec = Mapping[str, Column]
TimePartitionSpec = Callable[[str], PartitionSpec]
Progress = Mapping[str, int | None]
TopPartitionFilter = Callable[[str | None], bool]
InspectionCallback = Callable[[DataFrame], object]

DEFAULT_BUCKETS = 8

# Small enough to broadcast, since a partition path is at most a few hundred bytes.
_MAX_BROADCAST_PARTITIONS = 100_000

# Stop Hadoop from writing a hidden checksum file per data file on ``file:`` paths. Other schemes are unaffected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def by_day(time: str) -> PartitionSpec:
    return {"day": col(time).cast("date")}


def by_hour(time: str) -> PartitionSpec:
    """Partition by day and hour, for tables updated too often to rewrite the current day each time."""
    return {**by_day(time), "hour_of_day": hour(time)}


def partition_by_hash(key: str, num_buckets: int) -> PartitionSpec:
    return {"bucket": pmod(xxhash64(key), lit(num_buckets))}


def partition_by_columns(*names: str) -> PartitionSpec:
    return {name: col(name) for name in names}


def resolve_bucket_count(spark: SparkSession, root: str, default: int) -> int:
    """Return the table's stored bucket count, initializing it to ``default`` for a new table."""
    return files.read_or_create_json(spark, f"{root}/_buckets", default)


def write_partitioned(
    rows: DataFrame, root: str, columns: Sequence[str], **options: str
) -> None:
    """Write ``rows`` partitioned by ``columns``, passing ``options`` to ``DataFrameWriter.save``.

    Small tasks are not coalesced, because the write cost can depend more on partition count than on data size.
    """
    # Use a random attempt ID. Otherwise every write is attempt 0 and would commit task output left by a killed job.
    attempt_conf = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    with session_option(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "4k",
    ):
        rows.write.partitionBy(*columns).options(
            **_NO_CHECKSUM_OPTIONS, **attempt_conf
        ).save(root, **options)


@dataclass(frozen=True)
class FolderTable:
    """A table with the given ``schema``, stored under ``root`` and partitioned by the expressions in ``layout``.

    Writes shuffle by the partition columns first to avoid small files. Disable ``rebalance`` if the input is
    already ordered by partition.
    """

    spark: SparkSession
    root: str
    schema: StructType
    layout: PartitionSpec
    file_format: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = True
    sort_by: Sequence[str] = ()

    def read(self, predicate: TopPartitionFilter | None = None) -> DataFrame:
        """Read all rows, or only the top-level partitions matching ``predicate``. Pruned partitions are not listed."""
        return self._unfiled(self._scan(predicate))

    def read_range(self, start: str, end: str) -> DataFrame:
        """Read the top-level partitions from ``start`` to ``end`` inclusive, comparing values as strings."""
        return self.read(lambda value: value is not None and start <= value <= end)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to, without opening files in any other partition."""
        return self._unfiled(self._beside(rows, self._scan))

    def is_blank(self) -> bool:
        """Return whether the table has no partitions and no pending change."""
        return not self._top_folders(self.root) and "staged" not in self._state()

    def progress(self) -> Progress:
        """Return the last committed checkpoint, which tracks how much of the input has been processed."""
        return self._state().get("progress", {})

    def record(self, progress: Progress) -> None:
        """Save ``progress`` without modifying any rows."""
        self.complete_change()
        self._save_state(progress=dict(progress))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. ``rows`` must not depend on it and must be recomputable after a failure."""
        self.complete_change()
        self._write(
            self._filed(rows),
            self.root,
            mode="overwrite",
            partitionOverwriteMode="static",
        )

    def append(self, rows: DataFrame) -> None:
        self.complete_change()
        self._write(self._filed(rows), self.root, mode="append")

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append idempotently, skipping rows whose ``keys`` already exist in the target partitions."""
        self.complete_change()
        with ScratchDir(self.spark) as scratch:
            if not self.is_blank():
                rows = scratch.keep(rows)
                rows = null_safe_join(
                    rows, self.read_beside(rows).select(*keys), keys, "left_anti"
                )
            self.append(rows)

    def add(self, rows: DataFrame, inspect: InspectionCallback | None = None) -> None:
        """Append atomically. ``inspect`` receives the staged rows before the commit and can raise to abort it."""
        with self._change(kind="add") as (staging_dir, _):
            self._write(self._filed(rows), staging_dir)
            if inspect:
                inspect(self._unfiled(self._load(staging_dir)))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` into their partitions, matching on ``keys``. ``rows`` is evaluated multiple times."""
        self.complete_change()
        unchanged_df = null_safe_join(
            self.read_beside(rows), rows.select(*keys), keys, "left_anti"
        )
        self.replace(unchanged_df.unionByName(rows))

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of their existing rows and ``rows``."""
        self.complete_change()
        rows = conform_to_schema(rows, self.schema)
        if self.is_blank():
            with self._change(kind="add", progress=progress) as (staging_dir, _):
                self._write(self._filed(combine(rows)), staging_dir)
            return
        with ScratchDir(self.spark) as scratch:
            rows = scratch.keep(rows)
            self.replace(
                combine(rows.unionByName(self.read_beside(rows))), progress=progress
            )

    def replace(
        self,
        rows: DataFrame,
        clear: DataFrame | None = None,
        progress: Progress | None = None,
        inspect: InspectionCallback | None = None,
    ) -> None:
        """Atomically overwrite the partitions in ``rows`` and truncate any other partitions in ``clear``.

        Both may be derived from this table, provided it was read with no change pending. ``progress`` is saved in
        the same commit. ``inspect`` receives the staged rows before the commit, including any columns outside the
        schema, and can raise to abort it.
        """
        with self._change(kind="replace", progress=progress) as (staging_dir, state):
            staged_df = self._stage(rows, clear, staging_dir, state)
            if inspect:
                inspect(staged_df)

    def complete_change(self) -> None:
        """Apply any pending change by moving its committed rows into their partitions. This is idempotent."""
        state = self._state()
        if "staged" not in state:
            return
        if state["kind"] == "add":
            files.move_contents(self.spark, f"{self.root}/{state['staged']}", self.root)
        else:
            self._rewrite_folders(state)
            for partition_values in state["emptied"]:
                self._write_empty(partition_values)
        self._save_state(progress=state["progress"])

    @contextmanager
    def _change(
        self, kind: str, progress: Progress | None = None
    ) -> Iterator[tuple[str, dict[str, Any]]]:
        """Yield a new staging directory and its commit state, then commit the change if the block succeeds."""
        self.complete_change()
        state = {
            "kind": kind,
            "staged": f"_staged-{uuid.uuid4().hex}",
            "progress": dict(progress or self.progress()),
        }
        staging_dir = f"{self.root}/{state['staged']}"
        file_system, hadoop_path = files.resolve(self.spark, staging_dir)
        try:
            yield staging_dir, state
        except Exception:
            file_system.delete(hadoop_path, True)
            raise
        self._save_state(**state)
        self.complete_change()
        file_system.delete(hadoop_path, True)

    def _stage(
        self,
        rows: DataFrame,
        clear: DataFrame | None,
        staging_dir: str,
        state: dict[str, Any],
    ) -> DataFrame:
        """Stage the replacement rows and record in ``state`` which partitions in ``clear`` receive no new rows."""
        rows.write.parquet(staging_dir)
        staged_df = self.spark.read.schema(rows.schema).parquet(staging_dir)
        state |= {"columns": rows.schema.jsonValue(), "emptied": []}
        if clear is not None:
            to_clear, to_write = (
                df.select(*self._folder_values().values()).distinct()
                for df in (clear, staged_df)
            )
            state["emptied"] = to_clear.subtract(to_write).collect()
        return staged_df

    def _scan(self, predicate: TopPartitionFilter | None = None) -> DataFrame:
        """Read the matching top-level partitions in the storage schema, with any pending change overlaid."""
        rows = self._load(self.root, predicate)
        state = self._state()
        if "staged" not in state:
            return rows
        if state["kind"] == "add":
            return rows.unionByName(
                self._load(f"{self.root}/{state['staged']}", predicate)
            )
        staged_df = self._filed(self._staged_rows(state))
        top_level_col = col(next(iter(self.layout)))
        overwritten = staged_df.select(*self.layout).distinct()
        truncated = self.spark.createDataFrame(
            state["emptied"], schema_of(**dict.fromkeys(self.layout, STRING))
        )
        selected_values = [
            value or ""
            for [value] in overwritten.select(top_level_col).distinct().collect()
            if predicate is None or predicate(value)
        ]
        unchanged_df = null_safe_join(
            rows, overwritten.union(truncated), [*self.layout], "left_anti"
        )
        return unchanged_df.unionByName(
            staged_df.filter(coalesce(top_level_col, lit("")).isin(selected_values))
        )

    def _beside(
        self, rows: DataFrame, scan: Callable[[TopPartitionFilter], DataFrame]
    ) -> DataFrame:
        values = list(self._folder_values().values())
        partitions = rows.groupBy(
            values[0].alias("_top"), _partition_key(values).alias("_folder")
        ).count()
        partition_counts = dict(partitions.groupBy("_top").count().collect())
        existing_df = scan(partition_counts.__contains__)
        if len(values) == 1:
            return existing_df
        # Dynamic partition pruning applies when the other side of the join is filtered and broadcast.
        keys_df = partitions.filter(col("count") > 0)
        keys_df = (
            broadcast(keys_df)
            if sum(partition_counts.values()) <= _MAX_BROADCAST_PARTITIONS
            else keys_df
        )
        return existing_df.join(
            keys_df,
            _partition_key(map(col, self.layout)) == col("_folder"),
            "left_semi",
        )

    def _load(
        self, root: str, predicate: TopPartitionFilter | None = None
    ) -> DataFrame:
        schema = self._filed(
            empty_dataframe(self.spark, self.schema)
        ).schema.toNullable()
        dirs = [
            name
            for name in self._top_folders(root)
            if predicate is None or predicate(folder_value(name))
        ]
        reader = (
            self.spark.read.schema(schema)
            .format(self.file_format)
            .options(basePath=root, **self.read_options)
        )
        return (
            reader.load([f"{root}/{name}" for name in dirs])
            if dirs
            else empty_dataframe(self.spark, schema)
        )

    def _filed(self, rows: DataFrame) -> DataFrame:
        """Convert ``rows`` to the storage schema: the table schema plus the partition columns."""
        return conform_to_schema(rows, self.schema).withColumns(self._folder_values())

    def _unfiled(self, storage_df: DataFrame) -> DataFrame:
        return storage_df.select(*self.schema.names)

    def _rewrite_folders(self, state: Mapping[str, Any]) -> None:
        storage_df = self._filed(self._staged_rows(state))
        self._write(
            storage_df, self.root, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def _write(self, df: DataFrame, root: str, **options: str) -> None:
        if self.rebalance:
            # Unlike ``repartition``, this splits a skewed partition that is too large for one task.
            df = df.hint("rebalance", *self.layout)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.layout, *self.sort_by)
        write_partitioned(
            df,
            root,
            [*self.layout],
            **{"format": self.file_format, **self.write_options, **options},
        )

    def _write_empty(self, partition_values: Sequence[str | None]) -> None:
        path = "/".join([self.root, *map(folder_name, self.layout, partition_values)])
        if files.exists(self.spark, path):
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.layout)
            empty_df.write.save(
                path, format=self.file_format, mode="overwrite", **self.write_options
            )

    def _folder_values(self) -> dict[str, Column]:
        return {
            name: nullif(value.cast("string"), lit(""))
            for name, value in self.layout.items()
        }

    def _top_folders(self, root: str) -> list[str]:
        return files.list_names(self.spark, root, f"{next(iter(self.layout))}=")

    def _staged_rows(self, state: Mapping[str, Any]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(state["columns"])).parquet(
            f"{self.root}/{state['staged']}"
        )

    def _state(self) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, f"{self.root}/_state") or "{}")

    def _save_state(self, **state: Any) -> None:
        files.write_text(self.spark, f"{self.root}/_state", json.dumps(state))


def _partition_key(values: Iterable[Column]) -> Column:
    # Partition values are never empty and never contain NUL, so the concatenated key is unambiguous.
    return concat_ws("\0", *(coalesce(value, lit("")) for value in values))
