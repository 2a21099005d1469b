"""Missing-value detection for raw exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tillstar.functions.columns import column, quoted

# Null markers written by spreadsheets and CSV tools. Matching is exact, so "na" or a single
# space is treated as a regular value.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Empty strings also count as missing in raw exports. In stored tables, only null strings do.
EXPORT_MISSING_MARKERS = ("", *MISSING_MARKERS)
TABLE_MISSING_MARKERS = ()


def is_missing(
    field: StructField, markers: Sequence[str] = EXPORT_MISSING_MARKERS
) -> Column:
    """Check for null in any column, NaN in floating-point columns and markers in string columns."""
    # Build a SQL expression because ``isin`` would make one JVM call per marker.
    identifier = quoted(field.name)
    if isinstance(field.dataType, StringType) and markers:
        escaped = (
            marker.replace("\\", "\\\\").replace("'", "\\'") for marker in markers
        )
        literals = ", ".join(f"'{marker}'" for marker in escaped)
        return F.expr(f"{identifier} IS NULL OR {identifier} IN ({literals})")
    if isinstance(field.dataType, FloatType | DoubleType):
        return F.expr(f"{identifier} IS NULL OR isnan({identifier})")
    return F.expr(f"{identifier} IS NULL")


def missing_flags(
    df: DataFrame, markers: Sequence[str] = EXPORT_MISSING_MARKERS
) -> dict[str, Column]:
    """Map each column name to its missing-value predicate, in schema order."""
    return {field.name: is_missing(field, markers) for field in df.schema}


def null_if_missing(field: StructField) -> Column:
    """Normalize all missing values in the column to null."""
    return F.when(~is_missing(field), column(field.name)).alias(field.name)
