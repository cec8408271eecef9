"""Catalog of named queries and their equivalent SQL.

Each package exposes its queries as the public functions of its `queries` module. If a query can be
expressed in SQL, the package's `sql` directory has a file of the same name. The SQL targets DuckDB and
shares no code with the Spark implementation, so the two can be validated against each other.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("plans", "profiling", "lake", "serving", "streaming", "network", "models")

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession, a data directory and possibly optional parameters."""
    modules = (import_module(f"farelake.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_options(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB statement that computes the query's full result from the source tables, if one exists."""
    package = query.__module__.rpartition(".")[0]
    return load_sql_file(package, query.__name__) if package else None


def load_sql_file(package: str, name: str) -> str | None:
    """Load a file from a package's `sql` directory and prepend the shared views. Return None if it is missing."""
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    views_file = resources.files("farelake.trips") / "sql" / "trip_views.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
