"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new scratch path under the shared checkpoint folder and return the stored result. To
keep the tables, call the job in ``tillroll.plans`` or ``tillroll.streaming`` with your own output location.

``sql/`` contains equivalent DuckDB SQL. The tests compare each query's result with that of its reference SQL.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import (
    customers,
    gold,
    incremental,
    layers,
    monitoring,
    products,
    quality,
    sales,
    streams,
    warehouse,
)

QUERY_MODULES = (
    layers,
    gold,
    warehouse,
    sales,
    quality,
    monitoring,
    incremental,
    customers,
    products,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str:
    """Return the reference SQL for query ``name``. It expects the data folder's tables to be registered as views."""
    return with_shared_ctes(_read_sql_file(name))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``silver`` and ``sales``, to ``statement``."""
    return f"{_read_sql_file('shared_terms')}\nSELECT * FROM (\n{statement})"


def _read_sql_file(name: str) -> str:
    return (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
