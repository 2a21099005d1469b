"""Helpers for building expressions over lists of columns."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a name literally, even if it contains a dot."""
    return value if isinstance(value, Column) else F.col(quoted(value))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; an empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; an empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def fully_matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def explode_rows(rows: Iterable[dict[str, Any]]) -> Column:
    """Explode each input row into the given rows, whose values are columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))
