"""Date parsing and derived calendar columns.

No expression converts to a timestamp, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, column, fully_matches

CALENDAR_FEATURES = ("month", "year", "day_of_year", "quarter")

_YEAR = "(?!0000)[0-9]{4}"
_EPOCH_ORDINAL = 719_163


def day_first_date(text: ColumnOrName) -> Column:
    """Parse a day/month/year date with optional zero padding; return null for other strings."""
    text = column(text)
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    return F.when(
        fully_matches(text, f"[0-9][0-9]?/[0-9][0-9]?/{_YEAR}"),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def iso_date(value: ColumnOrName) -> Column:
    """Parse an exact yyyy-MM-dd date; return null for other strings. Dates pass through."""
    text = column(value).cast("string")
    return F.when(
        fully_matches(text, f"{_YEAR}-[0-9][0-9]-[0-9][0-9]"), text.try_cast("date")
    )


def strict_iso_date(value: ColumnOrName) -> Column:
    """Parse like :func:`iso_date`, but fail the job on an invalid date. Nulls are preserved."""
    text = column(value).cast("string")
    parse_error = F.raise_error(F.concat(F.lit("Not a yyyy-MM-dd date: "), text))
    return F.coalesce(
        iso_date(text), F.when(text.isNotNull(), parse_error.cast("date"))
    )


def month_period(date: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(column(date).cast("string"), 1, 7)


def date_parts(date: ColumnOrName, prefix: str = "") -> dict[str, Column]:
    """Return day, month and year columns, with names prefixed by ``prefix``."""
    return {
        f"{prefix}day": F.dayofmonth(date),
        f"{prefix}month": F.month(date),
        f"{prefix}year": F.year(date),
    }


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the year (1-9999) or month is out of range."""
    is_valid = column(year).between(1, 9999) & column(month).between(1, 12)
    return F.when(is_valid, F.make_date(year, month, F.lit(1)))


def month_index(date: ColumnOrName) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def day_number(date: ColumnOrName) -> Column:
    """Return the date's ordinal, where 0001-01-01 is day 1."""
    return F.unix_date(date) + _EPOCH_ORDINAL


def calendar_features(date: ColumnOrName) -> dict[str, Column]:
    """Return the four calendar features used by the monthly forecasts."""
    values = (F.month(date), F.year(date), F.dayofyear(date), F.quarter(date))
    return dict(zip(CALENDAR_FEATURES, values, strict=True))
