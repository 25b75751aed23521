"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")
_PATH_CLASS = "org.apache.hadoop.fs.Path"
_RENAME_OPTION_CLASS = "org.apache.hadoop.fs.Options$Rename"


def java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = java_class(spark, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or ``None`` if it is only accessible through Hadoop."""
    file_system, hadoop_path = resolve(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or ``None`` if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, so readers never see partial content."""
    with _atomic_write(spark, path) as (file_system, temp_path), closing(
        file_system.create(temp_path)
    ) as output:
        output.write(text.encode())


def read_or_create_json(spark: SparkSession, path: str, default: Any) -> Any:
    """Read a small JSON file, creating it with ``default`` if it does not exist."""
    if not exists(spark, path):
        write_text(spark, path, json.dumps(default))
    return json.loads(read_text(spark, path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. ``target`` must not already exist."""
    file_system, destination = resolve(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(
        resolve(spark, source)[1], destination
    ):
        raise OSError(f"Could not move {source} to {target}")


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move the non-hidden contents of ``source`` into ``target``, keeping existing files."""
    existing_names = set(list_names(spark, target))
    for name in list_names(spark, source):
        if not name.startswith(_HIDDEN_PREFIXES):
            (move_contents if name in existing_names else move)(
                spark, f"{source}/{name}", f"{target}/{name}"
            )


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system can concatenate files without copying data, as HDFS can."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


@contextmanager
def assembled_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary directory for Spark output, then concatenate its part files into the file ``path``.

    The caller must write a single part file unless ``can_concatenate`` is true.
    """
    file_system, target = resolve(spark, path)
    temp_dir = _temp_sibling_path(spark, target)
    try:
        yield temp_dir.toString()
        non_empty = [
            status.getPath()
            for status in file_system.listStatus(temp_dir)
            if status.getLen()
        ]
        parts = {
            part.getName(): part
            for part in non_empty
            if not part.getName().startswith(_HIDDEN_PREFIXES)
        }
        sorted_parts = [
            parts[name] for name in sorted(parts, key=lambda name: (len(name), name))
        ]
        with _atomic_write(spark, path) as (_, temp_path):
            _concatenate(spark, file_system, sorted_parts, temp_path)
    finally:
        file_system.delete(temp_dir, True)


@contextmanager
def assembled_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden temporary directory and move its contents into ``path`` if the block succeeds."""
    temp_dir = f"{path}/_draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve(spark, temp_dir)
    try:
        yield temp_dir
        move_contents(spark, temp_dir, path)
    finally:
        file_system.delete(hadoop_path, True)


def _concatenate(
    spark: SparkSession,
    file_system: JavaObject,
    parts: Sequence[JavaObject],
    target: JavaObject,
) -> None:
    if len(parts) == 1:
        move(spark, parts[0].toString(), target.toString())
    else:
        file_system.create(target).close()
        file_system.concat(target, _java_array(spark, _PATH_CLASS, parts))


@contextmanager
def _atomic_write(
    spark: SparkSession, path: str
) -> Iterator[tuple[JavaObject, JavaObject]]:
    """Yield the file system and a hidden temporary path, which is renamed to ``path`` if the block succeeds."""
    file_system, target = resolve(spark, path)
    temp_path = _temp_sibling_path(spark, target)
    try:
        yield file_system, temp_path
    except Exception:
        file_system.delete(temp_path, False)
        raise
    context = java_class(spark, "org.apache.hadoop.fs.FileContext").getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        temp_path,
        target,
        _java_array(
            spark,
            _RENAME_OPTION_CLASS,
            [java_class(spark, _RENAME_OPTION_CLASS).OVERWRITE],
        ),
    )


def _temp_sibling_path(spark: SparkSession, path: JavaObject) -> JavaObject:
    return java_class(spark, _PATH_CLASS)(
        path.getParent(), f"_draft-{uuid.uuid4().hex}"
    )


def _java_array(
    spark: SparkSession, element_class: str, elements: Sequence[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(
        java_class(spark, element_class), len(elements)
    )
    array[:] = elements
    return array
