"""Serving tables stored as partitioned Parquet, for data volumes too large for a relational database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from roadflow.operators.constraints import TableConstraints, with_constraint_violation
from roadflow.operators.frames import conform_to_schema, union_all
from roadflow.sources import files
from roadflow.sources.database import (
    READINGS,
    ROADS,
    STATISTICS,
    TABLES,
    Database,
    HourRange,
    Table,
)
from roadflow.sources.folder_table import (
    DEFAULT_BUCKETS,
    FolderTable,
    resolve_bucket_count,
    by_day,
    partition_by_hash,
)

READINGS_PER_FOLDER = 1 << 30


class ConstraintViolation(ValueError):
    """Raised when a write violates a table's key or check constraints. None of its rows are committed."""


class Warehouse(Database):
    """Parquet-backed database that stages rows, validates them against stored constraints and then commits them.

    Statistics are partitioned by day, and a change rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self._spark = spark
        self._root = root
        self._buckets = buckets

    def create_tables(self) -> None:
        for table in TABLES:
            self._definition(table)

    def restore(self, table: Table, snapshot_df: DataFrame) -> None:
        """Fill an empty table with a snapshot of one that had the same definition, without checking it again."""
        target = self._folders(table)
        if not target.is_blank():
            raise ValueError(
                f"Only an empty table can be restored, and {table.name} has rows."
            )
        target.append(snapshot_df)

    def read(self, table: Table) -> DataFrame:
        return self._folders(table).read()

    def read_statistics(self, hours: HourRange) -> DataFrame:
        return self._days_of(hours).filter(hours.holds(col("hour_ts")))

    def append(self, table: Table, df: DataFrame) -> None:
        target = self._settled(table)
        existing_df = target.read()
        target.add(
            df,
            inspect=lambda staged_df: self._enforce(
                table, existing_df, staged_df, target.read_beside(staged_df)
            ),
        )

    def overwrite_statistics(self, df: DataFrame) -> None:
        target = self._settled(STATISTICS)
        self._rewrite_days(df, outgoing=target.read(), others=target.read().limit(0))

    def upsert_statistics(self, df: DataFrame) -> None:
        target = self._settled(STATISTICS)
        matched_df = target.read().join(df, "id", "left_semi")
        affected_df = target.read_beside(
            df.select("hour_ts").union(matched_df.select("hour_ts"))
        )
        self._rewrite_days(
            affected_df.join(df, "id", "left_anti").unionByName(df),
            affected_df,
            others=affected_df.limit(0),
        )

    def replace_statistics(self, hours: HourRange, df: DataFrame) -> None:
        target = self._settled(STATISTICS)
        is_replaced = hours.holds(col("hour_ts"))
        affected_df = target.read_beside(
            df.select("hour_ts").union(self._days_of(hours).select("hour_ts"))
        )
        unaffected_df = target.read().join(affected_df, "id", "left_anti")
        self._rewrite_days(
            affected_df.filter(~is_replaced).unionByName(df), affected_df, unaffected_df
        )

    def delete_roads(self, road_ids_df: DataFrame) -> None:
        for target in map(self._settled, (STATISTICS, ROADS)):
            affected_df = target.read_beside(
                target.read().join(road_ids_df, "road_id", "left_semi")
            )
            target.replace(
                affected_df.join(road_ids_df, "road_id", "left_anti"), clear=affected_df
            )

    def _rewrite_days(
        self, df: DataFrame, outgoing: DataFrame, others: DataFrame
    ) -> None:
        """Replace the day partitions of ``outgoing`` with ``df``, checking for id collisions with ``others``."""
        validate = partial(self._enforce, STATISTICS, others)
        self._folders(STATISTICS).replace(
            conform_to_schema(df, STATISTICS.schema), clear=outgoing, inspect=validate
        )

    def _enforce(
        self,
        table: Table,
        others: DataFrame,
        staged_df: DataFrame,
        colocated_df: DataFrame | None = None,
    ) -> None:
        """Raise ``ConstraintViolation`` if adding ``staged_df`` to the rows in ``others`` violates a constraint.

        ``colocated_df`` is the subset of ``others`` in the same partitions as the staged rows.
        """
        constraints = self._definition(table)
        violation_dfs = [
            with_constraint_violation(staged_df, constraints, self.read(ROADS))
            .select("outcome")
            .dropna()
        ]
        if constraints.natural_key:
            combined_df = (
                staged_df
                if colocated_df is None
                else staged_df.unionByName(colocated_df)
            )
            violation_dfs.append(
                _find_duplicate_keys(combined_df, *constraints.natural_key)
            )
        if constraints.primary_key not in constraints.natural_key:
            # New keys are usually higher than existing ones, so Parquet min/max statistics can skip all stored files.
            key_col = col(constraints.primary_key)
            in_key_range = key_col.between(
                *(
                    staged_df.agg(agg_func(key_col)).scalar()
                    for agg_func in (F.min, F.max)
                )
            )
            violation_dfs.append(
                _find_duplicate_keys(
                    staged_df.unionByName(others.filter(in_key_range)),
                    constraints.primary_key,
                )
            )
        if violations := sorted(
            row.outcome for row in union_all(violation_dfs).distinct().collect()
        ):
            raise ConstraintViolation(
                f"{table.name} refuses the rows; broken constraints: {', '.join(violations)}"
            )

    def _definition(self, table: Table) -> TableConstraints:
        path = f"{self._root}/{table.name}/_definition"
        return TableConstraints(
            **files.read_or_create_json(self._spark, path, table.definition._asdict())
        )

    def _folders(self, table: Table) -> FolderTable:
        root = f"{self._root}/{table.name}"
        if table == READINGS:
            partition_spec = {"id_block": floor(col("id") / READINGS_PER_FOLDER)}
            return FolderTable(
                self._spark, root, table.schema, partition_spec, rebalance=False
            )
        if table == ROADS:
            buckets = resolve_bucket_count(self._spark, root, self._buckets)
            return FolderTable(
                self._spark, root, table.schema, partition_by_hash("road_id", buckets)
            )
        return FolderTable(self._spark, root, table.schema, by_day("hour_ts"))

    def _settled(self, table: Table) -> FolderTable:
        """Open the table and complete any pending change, so that its files do not move while being read."""
        target = self._folders(table)
        target.complete_change()
        return target

    def _days_of(self, hours: HourRange) -> DataFrame:
        return self._folders(STATISTICS).read_range(
            hours.first.date().isoformat(), hours.last.date().isoformat()
        )


def _find_duplicate_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    return (
        df.groupBy(*key_columns)
        .count()
        .filter(col("count") > 1)
        .select(lit("unique").alias("outcome"))
    )
