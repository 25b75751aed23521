"""The curated layer: hourly statistics stored as Parquet, partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.functions.times import DayRange
from roadflow.schemas import HOURLY
from roadflow.sources import files
from roadflow.sources.folder_table import FolderTable, by_day


def curated_table(spark: SparkSession, root: str) -> FolderTable:
    return FolderTable(spark, root, HOURLY, by_day("hour_ts"))


def is_unpartitioned(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains unpartitioned Parquet files, as written by an external tool."""
    return any(name.endswith(".parquet") for name in files.list_names(spark, root))


def read_curated(
    spark: SparkSession, root: str, day_range: DayRange | None = None
) -> DataFrame:
    """Read curated data, partitioned or not. A missing directory raises so it is never loaded as an empty table."""
    table = curated_table(spark, root)
    if not table.is_blank():
        return table.read_range(*day_range.texts()) if day_range else table.read()
    unpartitioned_df = spark.read.schema(HOURLY).parquet(root)
    return (
        unpartitioned_df.filter(day_range.holds(col("hour_ts")))
        if day_range
        else unpartitioned_df
    )


def overwrite_date_partitions(
    table: FolderTable, hourly_df: DataFrame, day_range: DayRange | None
) -> None:
    """Overwrite the partitions in ``day_range`` with ``hourly_df``, or the whole table if no range is given."""
    if day_range is None:
        table.overwrite(hourly_df)
    elif is_unpartitioned(table.spark, table.root):
        raise ValueError(
            f"{table.root} has no folder per day; aggregate into it once first."
        )
    else:
        table.complete_change()
        table.replace(hourly_df, clear=table.read_range(*day_range.texts()))
