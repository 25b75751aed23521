"""Scratch space on shared storage.

Intermediate results that are reused, or that end a loop iteration, are materialized here as Parquet. A materialized
table survives executor loss, truncates the lineage, and gives the optimizer size statistics, so Spark
broadcasts it only when it is actually small.
"""

import atexit
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import suppress
from pathlib import Path
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roadflow.session import is_single_process, session_option
from roadflow.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. It must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_single_process(spark):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder on storage that every executor can reach."
    )


class ScratchDir:
    """A uniquely named temporary directory that is deleted on close or at application exit.

    Use it as a context manager when all actions run inside the block. Leave it open when a returned
    DataFrame still reads from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{get_shared_root(spark)}/roadflow-{uuid.uuid4().hex}"
        self._file_system, self._folder = files.resolve(spark, self.root)
        self._tables: list[DataFrame] = []
        atexit.register(self._close_at_exit)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        Upstream shuffle files are cleaned up immediately. In a loop, pass the previous iteration's table as
        ``replacing`` to delete it after the write.
        """
        path = self.path(f"table-{len(self._tables)}")
        with session_option(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
            # Dictionary encoding can shrink millions of rows below Spark's broadcast threshold.
            df.write.option("parquet.enable.dictionary", "false").parquet(
                path, compression="snappy"
            )
        self._tables.append(self.spark.read.schema(df.schema).parquet(path))
        if replacing is not None:
            self.release(replacing)
        return self._tables[-1]

    def keep_bucketed(
        self, df: DataFrame, keys: Sequence[str], num_buckets: int | None = None
    ) -> DataFrame:
        """Materialize ``df`` bucketed by ``keys``, so repeated joins on those keys do not reshuffle it."""
        table_name = f"roadflow_{uuid.uuid4().hex}"
        path = self.path(f"table-{len(self._tables)}")
        num_buckets = num_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
        # The catalog would resolve a relative path against its warehouse directory.
        location = self._file_system.makeQualified(
            files.resolve(self.spark, path)[1]
        ).toString()
        with session_option(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
            writer.option("parquet.enable.dictionary", "false").saveAsTable(
                table_name, "parquet", path=location
            )
        try:
            self._tables.append(self.spark.table(table_name))
        finally:
            # The DataFrame has already resolved the bucket spec, and dropping an external table keeps its files.
            self.spark.sql(f"DROP TABLE {table_name}")
        return self._tables[-1]

    def keep_measured(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
        """Materialize ``df`` and return it with the aggregate ``metrics`` observed during the write."""
        observation = Observation()
        aliased_metrics = (
            metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
        )
        materialized_df = self.keep(df.observe(observation, *aliased_metrics))
        return materialized_df, [
            observation.get[f"measure_{index}"] for index in range(len(metrics))
        ]

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep``. They must no longer be in use."""
        for table in tables:
            _, table_dir = files.resolve(
                self.spark, self.path(f"table-{self._tables.index(table)}")
            )
            self._file_system.delete(table_dir, True)

    def close(self) -> None:
        atexit.unregister(self._close_at_exit)
        self._file_system.delete(self._folder, True)

    def _close_at_exit(self) -> None:
        # The JVM may shut down before the Python interpreter.
        with suppress(Py4JError, OSError):
            self._file_system.delete(self._folder, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()
