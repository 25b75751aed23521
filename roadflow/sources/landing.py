"""The landing zone, where a collector writes each feed's responses under ``feed=NAME``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roadflow.functions.folders import folder_name, folder_value
from roadflow.operators.frames import empty_dataframe, union_all
from roadflow.schemas import FEED_MESSAGE, SOURCES
from roadflow.sources import files

_RESPONSE_SCHEMA = StructType([field for field in FEED_MESSAGE if field.name != "feed"])


def create_feed_directories(
    spark: SparkSession, root: str, feeds: Iterable[str] = SOURCES
) -> None:
    """Create a directory per feed. A stream only reads feeds whose directories exist when it first starts."""
    for feed in feeds:
        files.make_directory(spark, f"{root}/{folder_name('feed', feed)}")


def write_messages(
    messages: DataFrame, root: str, file_format: str = "parquet"
) -> None:
    """Append messages to the landing zone, partitioned by feed."""
    messages.write.mode("append").partitionBy("feed").format(file_format).save(root)


def read_feeds(
    spark: SparkSession, root: str, paths: Iterable[str], file_format: str = "parquet"
) -> DataFrame:
    """Read the messages in ``paths`` into one DataFrame, skipping files outside the feed directories."""
    feed_dirs = set(_list_feed_directories(spark, root))
    feed_paths = [path for path in paths if feed_dirs.intersection(path.split("/"))]
    reader = (
        spark.read.format(file_format).schema(FEED_MESSAGE).option("basePath", root)
    )
    return (
        reader.load(feed_paths).select(*FEED_MESSAGE.names)
        if feed_paths
        else empty_dataframe(spark, FEED_MESSAGE)
    )


def stream_feeds(
    spark: SparkSession, root: str, file_format: str = "parquet"
) -> DataFrame:
    """Create one file stream per feed and return their union."""
    streams = (
        read_file_stream(
            spark, f"{root}/{feed_dir}", _RESPONSE_SCHEMA, file_format
        ).withColumn("feed", lit(folder_value(feed_dir)).cast("string"))
        for feed_dir in _list_feed_directories(spark, root)
    )
    return union_all(streams).select(*FEED_MESSAGE.names)


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Stream new files. Each micro-batch reads all available files, since files in a delivery are unordered."""
    return spark.readStream.format(file_format).schema(schema).load(path)


def _list_feed_directories(spark: SparkSession, root: str) -> list[str]:
    if feed_dirs := files.list_names(spark, root, "feed="):
        return feed_dirs
    raise FileNotFoundError(f"No feed=NAME folder in {root}")
