"""Comparing results, and finding the ready-made queries with their SQL."""

import importlib
import io
import math
import os
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillstar.queries import catalogue

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def get_data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def discover_queries() -> dict[str, tuple[Callable, str | None]]:
    """Every ready-made query, with the constant of its name in the ``_sql`` module beside it."""

    def statement(query: Callable) -> str | None:
        module = importlib.import_module(f"{query.__module__}_sql")
        return getattr(module, query.__name__.upper(), None)

    return {name: (query, statement(query)) for name, query in catalogue().items()}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view for each table of the folder."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, as sorted tuples with nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def fetch_sql_rows(folder: str, statement: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return _sort_rows(connection.sql(statement).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """The formatted physical plan; the final one if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Equal as multisets, but for rounding in floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(actual, expected):
        assert found == wanted or all(
            map(_close, found, wanted)
        ), f"{found} instead of {wanted}"


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    """The same columns, types and rows as DuckDB gives for the statement."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(kind), str(kind).lower()) for kind in expected.types
        ]
        columns = list(zip(expected.columns, types))
        assert result.dtypes == columns, f"{result.dtypes} instead of {columns}"
        assert_same_rows(rows(result), expected.fetchall())


def _sort_rows(table: Iterable[tuple]) -> list[tuple]:
    def order(row: tuple) -> tuple:
        exact = [(0, 0) if v is None or isinstance(v, float) else (1, v) for v in row]
        return exact, [v if isinstance(v, float) else -math.inf for v in row]

    return sorted(table, key=order)


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return found == wanted
