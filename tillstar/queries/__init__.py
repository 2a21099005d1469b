"""Predefined queries. Each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds Parquet tables named ``<table>.parquet``; queries that need only the star schema
also accept the location of a published warehouse. The folder is never written to: jobs that
publish do so in scratch space, so they double as dry runs. Amounts are returned as doubles.

Each module has a companion ``<module>_sql`` with equivalent DuckDB reference queries, written
independently of the Spark code. The tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by function name."""
    module_names = [
        entry.name for entry in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
