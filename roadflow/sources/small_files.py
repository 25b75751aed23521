"""Read and write many small text files, one per partition directory. Partition columns must be dates or integers.

Spark's writer commits files sequentially, and its reader holds the full file listing on the driver. When the
storage is mounted on every node (a ``file:`` path), the files are therefore written, listed and read directly in
executor tasks. Any other storage falls back to Spark's built-in writer and reader.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    sequence,
    substring_index,
    udf,
    when,
)
from pyspark.sql.types import StructType

from roadflow.functions.folders import folder_name
from roadflow.operators.frames import empty_dataframe
from roadflow.schemas import STRING, schema_of
from roadflow.sources import files
from roadflow.sources.folder_table import write_partitioned

SINGLE_FILE_OPTIONS = {
    "format": "text",
    "compression": "none",
    "maxRecordsPerFile": "0",
}

_OVERWRITE_OPTIONS = {
    "mode": "overwrite",
    "partitionOverwriteMode": "static",
    **SINGLE_FILE_OPTIONS,
}
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_FILE_NAME = "part-00000.txt"
_SPLIT_BYTES = 1 << 18


def write_lines(lines_df: DataFrame, root: str, columns: Sequence[str]) -> None:
    """Overwrite ``root`` with the ``line`` column, partitioned by ``columns``.

    The rows of each output directory must be contiguous within a single Spark partition. No file becomes visible
    until all have been written.
    """
    spark = lines_df.sparkSession
    mounted_root = files.mounted_path(spark, root)
    if mounted_root is None:
        write_partitioned(lines_df, root, columns, **_OVERWRITE_OPTIONS)
        return
    write_partitioned(
        empty_dataframe(spark, lines_df.schema),
        root,
        columns,
        **_OVERWRITE_OPTIONS,
        **_NO_SUCCESS_MARKER_OPTIONS,
    )
    with files.assembled_folder(spark, root) as staging_dir:
        _write_in_tasks(lines_df, files.mounted_path(spark, staging_dir), columns)
    Path(mounted_root, "_SUCCESS").touch()


def read_lines(spark: SparkSession, root: str, columns: StructType) -> DataFrame:
    """Read the lines under ``root`` into a ``value`` column. Filters on ``columns`` prune partitions."""
    mounted_root = files.mounted_path(spark, root)
    schema = schema_of(columns, value=STRING)
    if not files.list_names(spark, root, f"{columns.names[0]}="):
        return empty_dataframe(spark, schema)
    if mounted_root is None:
        return spark.read.schema(schema).format("text").load(root)
    return _read_in_tasks(_list_in_tasks(spark, mounted_root, columns)).select(
        *schema.names
    )


# Task functions are nested so that they are pickled by value and executors do not need this package installed.
def _write_in_tasks(lines_df: DataFrame, root: str, columns: Sequence[str]) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All attempts of a task write the same bytes. Each uses its own temp file and renames it when complete.
        temp_name = f".{uuid.uuid4().hex}"
        rows = (
            row
            for batch in batches
            for row in zip(batch["folder"].to_pylist(), batch["line"].to_pylist())
        )
        for relative_dir, partition_rows in groupby(rows, itemgetter(0)):
            partition_dir = f"{root}/{relative_dir}"
            os.makedirs(partition_dir, exist_ok=True)
            with open(f"{partition_dir}/{temp_name}", "wb") as file:
                file.writelines(line + b"\n" for _, line in partition_rows)
            os.replace(f"{partition_dir}/{temp_name}", f"{partition_dir}/{_FILE_NAME}")
        yield from ()

    path_segments = (
        coalesce(
            concat(lit(f"{column}="), col(column).cast("string")),
            lit(folder_name(column, None)),
        )
        for column in columns
    )
    output_df = lines_df.select(
        concat_ws("/", *path_segments).alias("folder"), col("line").cast("binary")
    )
    output_df.mapInArrow(write_partition, output_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _list_in_tasks(spark: SparkSession, root: str, columns: StructType) -> DataFrame:
    """List the ``path``, ``size`` and partition ``columns`` of each file under ``root``."""

    @udf("array<struct<path: string, name: string, size: long>>", useArrow=False)
    def scan_directory(directory: str, prefix: str) -> list[tuple[str, str, int]]:
        visible = (
            entry
            for entry in os.scandir(directory)
            if not entry.name.startswith(("_", "."))
        )
        return [
            (entry.path, entry.name, entry.stat().st_size)
            for entry in visible
            if entry.name.startswith(prefix)
        ]

    def list_children(directories_df: DataFrame, prefix: str) -> DataFrame:
        parsed_columns = [
            name for name in columns.names if name in directories_df.columns
        ]
        return directories_df.select(
            *parsed_columns, inline(scan_directory("path", lit(prefix)))
        )

    paths_df = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    for column in columns:
        raw_value = when(
            col("name") != folder_name(column.name, None),
            substring_index("name", "=", -1),
        )
        paths_df = list_children(paths_df, f"{column.name}=").withColumn(
            column.name, raw_value.cast(column.dataType)
        )
        paths_df = _repartition_by(paths_df, "path")
    return list_children(paths_df, "")


def _read_in_tasks(files_df: DataFrame) -> DataFrame:
    """Read the lines of the listed files. Large files are split, and a line belongs to the split it starts in."""

    @udf("array<string>", useArrow=False)
    def read_split(path: str, start: int) -> list[str]:
        with open(path, "rb") as file:
            if start:
                file.seek(start - 1)
                file.readline()
            remaining_bytes = start + _SPLIT_BYTES - file.tell()
            data = (
                file.read(remaining_bytes - 1) + file.readline()
                if remaining_bytes > 0
                else b""
            )
        return [line.decode() for line in data.splitlines()]

    splits_df = files_df.withColumn(
        "start", explode(sequence(lit(0), "size", lit(_SPLIT_BYTES)))
    )
    return _repartition_by(splits_df, "path", "start").withColumn(
        "value", explode(read_split("path", "start"))
    )


def _repartition_by(rows: DataFrame, *keys: str) -> DataFrame:
    # An explicit partition count prevents AQE coalescing: a path's row size does not reflect the cost of reading it.
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)
