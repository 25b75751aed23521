"""Track which files in a directory have been processed, so jobs can read incrementally."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from roadflow.operators.frames import empty_dataframe
from roadflow.schemas import LONG, STRING, schema_of
from roadflow.sources import files

_FILE_SCHEMA = schema_of(path=STRING, length=LONG, modified=LONG)
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class FileLedger:
    """Tracks processed files under ``source_dir`` in a table at ``path``. A modified file is treated as new."""

    def __init__(self, spark: SparkSession, source_dir: str, path: str):
        self._spark = spark
        self._folder = source_dir
        self._path = path

    def unseen(self) -> DataFrame:
        """List the files not yet marked as processed, without opening them."""
        if not files.exists(self._spark, self._folder):
            return empty_dataframe(self._spark, _FILE_SCHEMA)
        listing = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._folder)
        )
        files_df = listing.select(
            "path", "length", unix_millis("modificationTime").alias("modified")
        )
        if not files.exists(self._spark, self._path):
            return files_df
        return files_df.join(
            self._spark.read.schema(_FILE_SCHEMA).parquet(self._path),
            _FILE_SCHEMA.names,
            "left_anti",
        )

    def note(self, processed_files: DataFrame) -> None:
        processed_files.write.mode("append").parquet(self._path)


def collect_reader_paths(files_df: DataFrame) -> list[str]:
    """Collect glob-escaped file paths for a Spark reader, which keeps its file list on the driver anyway."""
    return [
        _GLOB_CHARACTER.sub(r"\\\g<0>", row.path)
        for row in files_df.select("path").collect()
    ]
