"""Queries that profile and clean raw exports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.frames import cast_decimals_to_double
from tillstar.operators import cleaning, dimensions, profiling
from tillstar.plans.cleaning import clean_export, quarantine_export, write_and_compare
from tillstar.plans.file_chain import run_export_pipeline
from tillstar.plans.file_profile import profile_files, profile_summary
from tillstar.schemas import EXPORT_FIELDS
from tillstar.sources.export_files import parse_records, read_exports, restore_exports
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.store import TableStore
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import Warehouse


def profile_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw export's shape and columns, ranked by descending missing-value count."""
    return profiling.profile(read_table(spark, folder, "raw_order_lines"))


def preview_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five raw lines in input order."""
    return profiling.preview(read_table(spark, folder, "raw_order_lines"), ["row_id"])


def describe_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for row IDs, postal codes and sales, ignoring non-numeric values."""
    return profiling.describe_export(read_table(spark, folder, "raw_order_lines"))


def lines_with_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw lines with missing values, for inspection before cleaning drops them."""
    return profiling.rows_with_missing(read_table(spark, folder, "raw_order_lines"))


def clean_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return the contents of its CSV output."""
    raw_df = read_table(spark, folder, "raw_order_lines")
    return clean_export(spark, raw_df, create_scratch_folder(spark, "cleaned")).lines


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the lines that cleaning rejects and return the first validation error for each."""
    raw_df = read_table(spark, folder, "raw_order_lines")
    rejected_df = quarantine_export(
        spark, raw_df, create_scratch_folder(spark, "quarantine")
    )
    return rejected_df.select("row_id", "reason", "column_name", "raw_value")


def verify_cleaned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Verify, column by column, that a CSV round trip of the cleaned lines is lossless."""
    clean_df = cleaning.clean_and_cast_lines(
        read_table(spark, folder, "raw_order_lines")
    )
    return write_and_compare(
        clean_df, create_scratch_folder(spark, "cleaned"), "row_id"
    )


def first_address_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's gains and losses from attributing sales to a customer's first address."""
    clean_df = cleaning.clean_lines_with_raw_sales(
        read_table(spark, folder, "raw_order_lines")
    )
    return cast_decimals_to_double(
        dimensions.compare_sales_attribution(clean_df, ["row_id"])
    )


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return all export records with their file and line number, and quarantine malformed ones."""
    records = read_exports(spark, _restore_export_files(spark, folder))
    malformed_df = records.filter("malformed").select(
        "file_name", "line_no", "line_text"
    )
    TableStore(spark, create_scratch_folder(spark, "quarantine")).publish(
        malformed_records=malformed_df
    )
    return records.drop("line_text")


def profile_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the export files and return the results as a single table.

    Covers shape, missing-value counts, the first records, incomplete records and numeric statistics.
    """
    store = TableStore(spark, create_scratch_folder(spark, "profile"))
    return profile_summary(profile_files(_restore_export_files(spark, folder), store))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types per file to detect postal codes and amounts that would load as strings."""
    records = parse_records(read_table(spark, folder, "export_csv_lines"))
    return profiling.infer_types(
        records.filter(~records.malformed), "file_name", EXPORT_FIELDS
    )


def export_files_to_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and load the export files, then report monthly sales by region and category."""
    work_dir = create_scratch_folder(spark, "chain")
    warehouse = Warehouse(spark, f"{work_dir}/warehouse")
    export_dir = _restore_export_files(spark, folder)
    return cast_decimals_to_double(
        run_export_pipeline(spark, export_dir, f"{work_dir}/cleaned", warehouse)
    )


def _restore_export_files(spark: SparkSession, folder: str) -> str:
    export_dir = f"{create_scratch_folder(spark, 'exports')}/files"
    restore_exports(read_table(spark, folder, "export_csv_lines"), export_dir)
    return export_dir
