"""Ad hoc SQL queries against the warehouse."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import StatementError
from tillstar.schemas import STAR_TABLES
from tillstar.sources.scratch import materialize
from tillstar.star import Star

# Matches semicolons, plus comments and quoted text so that semicolons inside them are skipped.
_SQL_TOKEN_PATTERN = re.compile(
    r""";|--[^\n]*|/\*.*?\*/|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""", re.DOTALL
)
_IGNORABLE_SUFFIX_PATTERN = re.compile(
    r"(?:[\s;]|--[^\n]*+|(?>/\*.*?\*/))*+", re.DOTALL
)


def run_select(star: Star, statement: str, parameters: dict | None = None) -> DataFrame:
    """Run a single SELECT that references the four star schema tables by their warehouse names.

    The names are scoped to this statement, so analysts who share a session can each query their
    own warehouse. Non-query statements are rejected. ``parameters`` binds ``:name`` markers. The
    result is lazy; evaluate it within :func:`statement_errors`, or use :func:`materialize_select`.
    """
    tables = {name: star.table(name) for name in STAR_TABLES}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = _strip_trailing_semicolons(statement).replace("{", "{{").replace("}", "}}")
    with statement_errors(statement):
        return star.facts.sparkSession.sql(
            f"WITH {ctes} (\n{query}\n)", parameters, **tables
        )


def materialize_select(
    star: Star, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Run a SELECT and materialize the result, so query errors are raised now and not on read."""
    result = run_select(star, statement, parameters)
    aliases = [f"_{index}" for index in range(len(result.columns))]
    with statement_errors(statement):
        rows = materialize(
            result.toDF(*aliases).withColumn("at", F.monotonically_increasing_id())
        )
    return rows.orderBy("at").drop("at").toDF(*result.columns)


@contextmanager
def statement_errors(statement: str) -> Iterator[None]:
    """Re-raise Spark planning and execution errors in the block as :class:`StatementError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        cause = error.java_exception if isinstance(error, Py4JJavaError) else error
        reason = str(cause).strip().splitlines()[0]
        raise StatementError(
            f"Cannot run the statement: {reason}\n{statement}"
        ) from error


def _strip_trailing_semicolons(statement: str) -> str:
    for token in _SQL_TOKEN_PATTERN.finditer(statement):
        if token[0] == ";" and _IGNORABLE_SUFFIX_PATTERN.fullmatch(
            statement, token.end()
        ):
            return statement[: token.start()]
    return statement
