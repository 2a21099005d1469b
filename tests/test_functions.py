"""Test column expressions against handwritten cases. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillstar.frames import create_small_df
from tillstar.functions import dates, numbers
from tillstar.functions.missing import MISSING_MARKERS, is_missing
from tillstar.schemas import DATE, DOUBLE, INT, MONEY, TEXT, schema


def assert_column_mapping(spark, column_fn, cases: dict, data_type=TEXT):
    input_df = create_small_df(
        spark, [(value,) for value in cases], schema(value=data_type)
    )
    assert dict(input_df.select("value", column_fn("value")).collect()) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def in_any_session(request, settings):
    time_zone = "Pacific/Kiritimati"
    settings(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": time_zone,
        }
    )


def test_parses_day_first_dates(spark):
    valid = dict.fromkeys(["05/01/2021", "5/1/2021"], date(2021, 1, 5))
    valid["29/2/2024"] = date(2024, 2, 29)
    invalid = [
        "29/02/2023",
        "1/13/2021",
        "5/1/21",
        "2021-01-05",
        "5/1/2021 ",
        "5/1/2021\n",
        "1/1/0000",
    ]
    assert_column_mapping(
        spark, dates.day_first_date, valid | dict.fromkeys([*invalid, "", None])
    )


def test_parses_iso_dates(spark):
    invalid = [
        "2021-1-5",
        "2021-02-30",
        "2021",
        "2021-01-05T00:00",
        " 2021-01-05",
        "+2021-01-05",
        None,
    ]
    assert_column_mapping(
        spark, dates.iso_date, {"2021-01-05": date(2021, 1, 5)} | dict.fromkeys(invalid)
    )


def test_strict_iso_date_error_includes_invalid_value(spark):
    assert_column_mapping(
        spark, dates.strict_iso_date, {"2021-01-05": date(2021, 1, 5), None: None}
    )
    with pytest.raises(PySparkException, match="Not a yyyy-MM-dd date: 5/1/2021"):
        assert_column_mapping(spark, dates.strict_iso_date, {"5/1/2021": None})


def test_calendar_columns_match_python_datetime(spark):
    days = [date(1, 1, 1), date(1582, 10, 10), date(2020, 12, 31), date(9999, 12, 31)]
    assert_column_mapping(
        spark, dates.day_number, {day: day.toordinal() for day in days}, DATE
    )
    assert_column_mapping(
        spark, dates.month_period, {day: day.isoformat()[:7] for day in days}, DATE
    )
    features = {
        d: [d.month, d.year, d.timetuple().tm_yday, (d.month + 2) // 3] for d in days
    }
    assert_column_mapping(
        spark, lambda d: F.array(*dates.calendar_features(d).values()), features, DATE
    )


def test_month_start_is_null_for_invalid_months(spark):
    months = {2: date(2024, 2, 1), 0: None, 13: None, None: None}
    assert_column_mapping(
        spark, lambda month: dates.month_start(F.lit(2024), month), months, INT
    )


def test_parses_postal_codes(spark):
    invalid = dict.fromkeys(["1637.5", "1637.", "-1", "1e3", "9" * 19, "none", None])
    valid = {"01403": 1403, "1637.00": 1637, "9" * 18: 10**18 - 1}
    assert_column_mapping(spark, numbers.postal_code, valid | invalid)


def test_parses_amounts(spark):
    invalid = dict.fromkeys(
        ["$1,200.50", "12,50", ".5", "1e3", "Infinity", "5d", "9" * 14, " 5"]
    )
    assert_column_mapping(
        spark,
        numbers.amount,
        {"9.9900000000003": 9.9900000000003, "-07": -7.0} | invalid,
    )


def test_format_currency_rounds_half_to_even(spark):
    cases = {
        "1234567.891": "$1,234,567.89",
        "-3": "$-3.00",
        "0.125": "$0.12",
        "2.675": "$2.68",
    }
    amounts = {Decimal(amount): text for amount, text in cases.items()}
    assert_column_mapping(spark, numbers.format_currency, amounts, MONEY)


def test_safe_divide_by_zero_returns_null(spark):
    assert_column_mapping(
        spark,
        lambda divisor: numbers.safe_divide(F.lit(1), divisor),
        {4: 0.25, 0: None},
        INT,
    )


def test_missing_markers_match_exactly(spark):
    cases = dict.fromkeys([*MISSING_MARKERS, "", None], True)
    cases |= dict.fromkeys(["na", "Null", "-", " ", "NA "], False)
    assert_column_mapping(spark, lambda _: is_missing(schema(value=TEXT)[0]), cases)


def test_nan_is_missing_in_numeric_column(spark):
    df = create_small_df(
        spark, [(float("nan"),), (0.0,)], schema(**{"odd.`name`": DOUBLE})
    )
    assert df.filter(is_missing(df.schema[0])).count() == 1
