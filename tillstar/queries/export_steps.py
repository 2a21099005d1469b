"""Individual profiling and cleaning steps, for inspecting an export at each stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.frames import cast_decimals_to_double
from tillstar.functions import numbers
from tillstar.functions.missing import TABLE_MISSING_MARKERS
from tillstar.operators import cleaning, profiling
from tillstar.schemas import DATE_PAIR_COLUMNS
from tillstar.sources.csv_tables import read_written_csv, write_csv
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.tables import read_table


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the raw export through CSV without cleaning it."""
    raw_df = _read_raw_lines(spark, folder)
    return read_written_csv(spark, _write_temp_csv(raw_df), raw_df.schema)


def csv_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape and non-null counts of the cleaned CSV."""
    clean_df = cleaning.clean_lines(_read_raw_lines(spark, folder))
    profile_df = profiling.profile(
        read_written_csv(spark, _write_temp_csv(clean_df), clean_df.schema)
    )
    return profile_df.select(
        "column_name", "row_count", "column_count", "present_count"
    )


def preview_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three cleaned lines."""
    return profiling.preview(
        cleaning.clean_and_cast_lines(_read_raw_lines(spark, folder)), ["row_id"], 3
    )


def complete_lines_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape of the export after dropping lines with missing values."""
    return profiling.table_shape(cleaning.drop_missing(_read_raw_lines(spark, folder)))


def describe_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for each numeric column of the fact table."""
    return profiling.describe_numeric(read_table(spark, folder, "fact_sales"))


def fact_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count of each fact table column, ranked highest first."""
    profile_df = profiling.profile(
        read_table(spark, folder, "fact_sales"), TABLE_MISSING_MARKERS
    )
    return profile_df.select("column_name", "missing_count", "missing_rank")


def clean_schema_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position, data type and non-null count of each column after cleaning."""
    profile_df = profiling.profile(cleaning.clean_lines(_read_raw_lines(spark, folder)))
    return profile_df.select("column_name", "position", "data_type", "present_count")


def facts_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows that contain at least one null."""
    facts = read_table(spark, folder, "fact_sales")
    return cast_decimals_to_double(
        profiling.rows_with_missing(facts, TABLE_MISSING_MARKERS)
    )


def complete_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw lines with no missing values."""
    return cleaning.drop_missing(_read_raw_lines(spark, folder))


def parsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw line's order and ship dates as day/month/year; invalid dates become null."""
    return cleaning.parse_dates(_read_raw_lines(spark, folder)).select(
        "row_id", *DATE_PAIR_COLUMNS
    )


def lines_with_valid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order and ship dates of raw lines where both are valid."""
    return cleaning.drop_invalid_dates(_read_raw_lines(spark, folder)).select(
        "row_id", *DATE_PAIR_COLUMNS
    )


def parsed_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw postal code with its parsed integer value (null if invalid)."""
    return _read_raw_lines(spark, folder).select(
        "row_id",
        F.col("postal_code").alias("postal_text"),
        numbers.postal_code("postal_code").alias("postal_code"),
    )


def month_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order month and ship month of each cleaned line as yyyy-MM."""
    return clean_sales(spark, folder).select(
        "row_id", "order_month_year", "ship_month_year"
    )


def line_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day, month and year of each cleaned line's order and ship dates."""
    columns = [
        f"{prefix}_{part}"
        for prefix in ("order", "ship")
        for part in ("day", "month", "year")
    ]
    return clean_sales(spark, folder).select("row_id", *columns)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned lines without writing them."""
    return cleaning.clean_lines(_read_raw_lines(spark, folder))


def _read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_order_lines")


def _write_temp_csv(df: DataFrame) -> str:
    location = create_scratch_folder(df.sparkSession, "csv")
    write_csv(df, location)
    return location
