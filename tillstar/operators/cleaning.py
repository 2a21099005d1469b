"""Turning raw order lines into typed ones. A line's fate depends on that line alone.

A line is clean if no value is missing, both dates are real day/month/year dates, and its postal
code and amount are plain numbers. Nothing is trimmed or deduplicated: two equal lines may well be
two sales. Refunds and lines that ship before their order date are kept too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.frames import require_columns
from tillstar.functions import dates, numbers
from tillstar.functions.columns import any_of, explode_rows, column
from tillstar.functions.missing import missing_flags
from tillstar.schemas import DATE_PAIR_COLUMNS, EXPORT_FIELDS

# For each typed field: its parser, and the reason given when that finds no value.
_TYPED_FIELDS = {
    "order_date": (dates.day_first_date, "bad_date"),
    "ship_date": (dates.day_first_date, "bad_date"),
    "postal_code": (numbers.postal_code, "bad_postal_code"),
    "sales": (numbers.amount_text, "bad_sales"),
}


def drop_missing(df: DataFrame) -> DataFrame:
    """Keep the rows that have a value in every column."""
    return df.filter(~any_of(missing_flags(df).values()))


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_PAIR_COLUMNS) -> DataFrame:
    """Read day/month/year text columns as dates; anything else becomes null."""
    return df.withColumns({name: dates.day_first_date(name) for name in columns})


def parse_dates_strictly(
    df: DataFrame, columns: Sequence[str] = DATE_PAIR_COLUMNS
) -> DataFrame:
    """Read yyyy-MM-dd text columns as dates; any other text fails the job."""
    return df.withColumns({name: dates.strict_iso_date(name) for name in columns})


def drop_invalid_dates(
    df: DataFrame, columns: Sequence[str] = DATE_PAIR_COLUMNS
) -> DataFrame:
    """Read day/month/year text columns as dates, keeping the rows where all of them are."""
    return parse_dates(df, columns).dropna(subset=list(columns))


def add_date_columns(lines: DataFrame) -> DataFrame:
    """Add the month period, day, month and year of the order date and the ship date."""
    return lines.withColumns(
        {
            "order_month_year": dates.month_period("order_date"),
            "ship_month_year": dates.month_period("ship_date"),
            **dates.date_parts("order_date", "order_"),
            **dates.date_parts("ship_date", "ship_"),
        }
    )


def clean_lines_with_raw_sales(raw: DataFrame) -> DataFrame:
    """The clean lines with dates and postal code typed. Further columns pass through.

    The amount stays as it was written, so that all its digits reach the CSV and the warehouse.
    """
    require_columns(raw, EXPORT_FIELDS, "The export")
    parsed = {name: parse(name) for name, (parse, _) in _TYPED_FIELDS.items()}
    others = [column(name) for name in raw.columns if name not in parsed]
    # As the output of a generator, the fields are parsed once and not again for the filter.
    typed = (
        drop_missing(raw)
        .select(*others, explode_rows([parsed]))
        .dropna(subset=list(parsed))
    )
    return typed.select(*map(column, raw.columns))


def clean_and_cast_lines(raw: DataFrame) -> DataFrame:
    """The :func:`exact_lines` with the amount as a double."""
    return clean_lines_with_raw_sales(raw).withColumn(
        "sales", F.col("sales").cast("double")
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """The :func:`typed_lines` with their eight date columns. There is no shuffle."""
    return add_date_columns(clean_and_cast_lines(raw))


def first_validation_error(raw: DataFrame) -> Column:
    """Why a line is not clean, as ``reason``, ``column_name`` and ``raw_value``; null if it is."""
    checks = [
        ("missing_value", name, flag) for name, flag in missing_flags(raw).items()
    ]
    checks += [
        (why, name, parse(name).isNull())
        for name, (parse, why) in _TYPED_FIELDS.items()
    ]
    faults = [
        F.when(fails, F.struct(F.lit(why), F.lit(name), column(name).cast("string")))
        for why, name, fails in checks
    ]
    return F.coalesce(*faults).cast(
        "struct<reason:string,column_name:string,raw_value:string>"
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Exactly the lines that :func:`clean_lines` drops, unchanged, with their first fault."""
    require_columns(raw, EXPORT_FIELDS, "The export")
    faulty = raw.withColumn("_fault", first_validation_error(raw)).filter(
        F.col("_fault").isNotNull()
    )
    return faulty.select(*map(column, raw.columns), "_fault.*")
