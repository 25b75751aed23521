"""Embedded Derby database for JDBC tests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from roadflow.sources.files import java_class

_EMBEDDED_DEFAULTS = {
    # With its default of 1,000 pages, Derby keeps evicting index pages during a load.
    "derby.storage.pageCacheSize": "10000",
    # Avoid leaving a log file in the working directory; errors propagate to the caller anyway.
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
}


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Create an in-memory Derby database, yield its JDBC URL and drop it on exit.

    It needs no server and opens no port, so it only works with a local-mode Spark session.
    """
    url = f"jdbc:derby:memory:roadflow_{uuid.uuid4().hex}"
    for name, value in _EMBEDDED_DEFAULTS.items():
        java_class(spark, "java.lang.System").getProperties().putIfAbsent(name, value)
    connect = java_class(spark, "java.sql.DriverManager").getConnection
    connect(f"{url};create=true").close()
    try:
        yield url
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")
