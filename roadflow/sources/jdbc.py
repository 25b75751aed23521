"""JDBC access to the serving tables in a relational database.

All rows are transferred in parallel through Spark's JDBC reader and writer. Operations that the writer cannot do
atomically (overwrite, upsert, replace a time range, delete) load a staging table and apply it in one transaction.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.frames import conform_to_schema
from roadflow.sources import ddl
from roadflow.sources.database import (
    ROADS,
    STATISTICS,
    TABLES,
    Database,
    HourRange,
    Table,
)
from roadflow.sources.files import java_class

logger = logging.getLogger(__name__)

BATCH_SIZE = 5000
CONNECTIONS = 8
APPEND_ATTEMPTS = 3


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    # Required when the JDBC driver JAR is not on the JVM's system classpath, e.g. when loaded with ``--jars``.
    connector_class: str | None = None
    batch_size: int = BATCH_SIZE
    connections: int = CONNECTIONS

    def credentials(self) -> dict[str, str]:
        return {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }

    def options(self, table: str) -> dict[str, str]:
        """Return the options shared by Spark's JDBC reader and writer."""
        driver_options = (
            {"driver": self.connector_class} if self.connector_class else {}
        )
        return {
            "url": self.url,
            "dbtable": table,
            **self.credentials(),
            **driver_options,
        }


def is_jvm_timezone_utc(spark: SparkSession) -> bool:
    """Return whether the JVM's default time zone is UTC.

    JDBC converts timestamps through this zone, so any other zone shifts them or loses the hour in a DST gap.
    """
    return (
        java_class(spark, "java.time.ZoneId").systemDefault().normalized().getId()
        == "Z"
    )


class JdbcDatabase(Database):
    def __init__(self, spark: SparkSession, connection: Connection):
        if not is_jvm_timezone_utc(spark):
            raise RuntimeError(
                "To use a JDBC database, start all of Spark's JVMs with -Duser.timezone=UTC."
            )
        self._spark = spark
        self._connection = connection
        self._dialect = ddl.get_dialect(connection.url)

    def create_tables(self) -> None:
        existing = self._table_names()
        self.execute(
            *(
                ddl.create_table_sql(table, self._dialect)
                for table in TABLES
                if table.name not in existing
            )
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table. Tables keyed by ``id`` are read in parallel, with one ID range per connection."""
        reader = self._spark.read.format("jdbc").options(
            **self._connection.options(table.name),
            fetchsize=self._connection.batch_size,
            preferTimestampNTZ=True,
        )
        if table.primary_key == "id":
            min_id, max_id = self._id_bounds(table)
            reader = reader.options(
                partitionColumn="id",
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=self._connection.connections,
            )
        return conform_to_schema(reader.load(), table.schema)

    def next_id(self, table: Table) -> int:
        return self._id_bounds(table)[1] + 1

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` using one transaction per task, so a failed batch is fully rolled back.

        If a task is lost just after committing, its retry fails on duplicate keys. The write is then retried
        with only the rows that are still missing.
        """
        missing_rows = rows = conform_to_schema(rows, table.schema)
        for attempt in range(1, APPEND_ATTEMPTS + 1):
            try:
                self._insert(table.name, missing_rows, table.primary_key)
                return
            except (Py4JJavaError, PySparkException):
                if attempt == APPEND_ATTEMPTS:
                    raise
                logger.warning(
                    "Insert into %s failed; writing the missing rows again", table.name
                )
                missing_rows = rows.join(
                    self.read(table), table.primary_key, "left_anti"
                )

    def overwrite_statistics(self, rows: DataFrame) -> None:
        self._swap_statistics(rows, lambda _: "1 = 1")

    def upsert_statistics(self, rows: DataFrame) -> None:
        self._swap_statistics(
            rows, lambda staging_table: f"id IN (SELECT id FROM {staging_table})"
        )

    def replace_statistics(self, hours: HourRange, rows: DataFrame) -> None:
        start, end = (f"{{ts '{hour.isoformat(sep=' ')}'}}" for hour in hours)
        self._swap_statistics(rows, lambda _: f"hour_ts BETWEEN {start} AND {end}")

    def delete_roads(self, road_ids: DataFrame) -> None:
        """Delete the given roads. The foreign key cascades the delete to their statistics in the same transaction."""
        with self._staged(ROADS, road_ids.select("road_id")) as staging_table:
            self.execute(
                f"DELETE FROM {ROADS.name} WHERE EXISTS (SELECT 1 FROM {staging_table} gone "
                f"WHERE gone.road_id = {ROADS.name}.road_id "
                f"AND LENGTH(gone.road_id) = LENGTH({ROADS.name}.road_id))"
            )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _swap_statistics(
        self, rows: DataFrame, delete_condition: Callable[[str], str]
    ) -> None:
        """Atomically delete the statistics matching ``delete_condition(staging_table)`` and insert ``rows``."""
        columns = ", ".join(STATISTICS.schema.names)
        with self._staged(
            STATISTICS, conform_to_schema(rows, STATISTICS.schema)
        ) as staging_table:
            # Deduplicate on insert, since a retried task may have staged its rows twice.
            self.execute(
                f"DELETE FROM {STATISTICS.name} WHERE {delete_condition(staging_table)}",
                f"INSERT INTO {STATISTICS.name} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}",
            )

    @contextmanager
    def _staged(self, target_table: Table, rows: DataFrame) -> Iterator[str]:
        staging_table = f"staging_{uuid.uuid4().hex}"
        self.execute(
            ddl.create_staging_table_sql(
                staging_table, target_table, rows.columns, self._dialect
            )
        )
        try:
            self._insert(staging_table, rows, target_table.primary_key)
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _insert(self, table_name: str, rows: DataFrame, key: str) -> None:
        # Unlike ``numPartitions``, repartitioning limits connections without reducing upstream parallelism.
        writer = (
            rows.repartition(self._connection.connections, key)
            .write.format("jdbc")
            .mode("append")
        )
        writer.options(
            **self._connection.options(table_name),
            batchsize=self._connection.batch_size,
        ).save()

    def _id_bounds(self, table: Table) -> Sequence[int]:
        """The lowest and the highest id, or zeros for an empty table."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result = jdbc_statement.executeQuery(
                f"SELECT MIN(id), MAX(id) FROM {table.name}"
            )
            result.next()
            return result.getLong(1), result.getLong(2)

    def _table_names(self) -> set[str]:
        names = set()
        with self._connect() as connection:
            metadata = connection.getMetaData()
            with closing(
                metadata.getTables(
                    connection.getCatalog(), connection.getSchema(), "%", None
                )
            ) as result:
                while result.next():
                    names.add(result.getString("TABLE_NAME").lower())
        return names

    def _connect(self) -> closing[JavaObject]:
        properties = java_class(self._spark, "java.util.Properties")()
        for name, value in self._connection.credentials().items():
            properties.setProperty(name, value)
        if self._connection.connector_class:
            connect = java_class(
                self._spark, self._connection.connector_class
            )().connect
        else:
            connect = java_class(self._spark, "java.sql.DriverManager").getConnection
        return closing(connect(self._connection.url, properties))
