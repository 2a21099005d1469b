"""Numeric parsing, and aggregation and formatting of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, column, fully_matches

INTEGER_PATTERN = "-?[0-9]{1,18}"
DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"


def postal_code(text: ColumnOrName) -> Column:
    """Parse a postal code as an integer; return null for fractional or non-numeric values.

    Spreadsheets convert ``01637`` to ``1637.0``. Both are normalized to 1637 so that they match.
    """
    is_integer = fully_matches(text, "[0-9]{1,18}([.]0+)?")
    return F.when(is_integer, F.substring_index(column(text), ".", 1).try_cast("long"))


def amount_text(text: ColumnOrName) -> Column:
    """Keep plain decimal strings within the warehouse's range; null out others, like ``$1,200``."""
    return F.when(fully_matches(text, "-?[0-9]{1,13}([.][0-9]+)?"), column(text))


def amount(text: ColumnOrName) -> Column:
    """Cast :func:`amount_text` to double. For display only, as precision is about 15 digits."""
    return amount_text(text).try_cast("double")


def number(text: ColumnOrName) -> Column:
    """Parse a plain decimal with up to 18 integer digits as a double; otherwise return null."""
    is_valid = fully_matches(text, f"{INTEGER_PATTERN}([.][0-9]+)?")
    return F.when(is_valid, column(text).try_cast("double"))


def to_exact_decimal(value: ColumnOrName) -> Column:
    """Cast a cleaned amount to decimal to preserve precision and keep sums deterministic."""
    return column(value).cast("decimal(28,14)")


def zero_if_null(value: ColumnOrName = "sales") -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName = "sales") -> Column:
    """Sum a column, ignoring nulls; return 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles; return null if ``denominator`` is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def format_currency(value: ColumnOrName) -> Column:
    """Format an amount as ``$1,234.50`` or ``$-3.00``, using half-even rounding."""
    return F.concat(F.lit("$"), F.format_number(value, 2))
