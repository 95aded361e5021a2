"""Look up and run predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtally.queries import (
    archives,
    audits,
    estimates,
    loading,
    lookups,
    messages,
    network,
    popularity,
    rankings,
    raw_files,
    serving,
    streams,
    trips,
)
from airtally.sinks.tables import materialize

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    archives,
    raw_files,
    messages,
    rankings,
    serving,
    loading,
    lookups,
    audits,
    trips,
    network,
    popularity,
    estimates,
    streams,
)


def available_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a predefined query over a standard data directory and write the result as a table."""
    queries = available_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return materialize(queries[name](spark, data), output)
