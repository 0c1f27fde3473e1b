"""Predefined queries over a directory of exported raw tables, each taking ``(spark, data_dir)``.

A query only wires inputs to a plan or a job. Queries that write tables use a new scratch lake and
return the data read back from it. Each module's companion ``_sql`` module defines the equivalent
DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "layers audits dashboard detection triage network subscribers estimates".split()
)


def catalog() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
