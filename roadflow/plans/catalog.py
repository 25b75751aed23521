"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadflow.plans import (
    aggregation,
    event_reports,
    feeds,
    hourly_reports,
    learning,
    loading,
    maps,
    raw_store,
    register,
    spatial,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feeds,
    raw_store,
    aggregation,
    loading,
    register,
    event_reports,
    hourly_reports,
    maps,
    spatial,
    streams,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
