"""End-to-end pipeline from a folder of raw CSV exports to a monthly report."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import InputError, VerificationError
from tillstar.functions.numbers import to_exact_decimal, total
from tillstar.operators.joins import wide_view
from tillstar.plans.cleaning import clean_export
from tillstar.plans.loading import as_batch, stage_batches
from tillstar.schemas import EXPORT_FIELDS, MONEY
from tillstar.session import run_concurrently
from tillstar.sources.csv_tables import read_written_csv
from tillstar.sources.export_files import read_exports
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.warehouse import Warehouse, star_from_snapshot
from tillstar.star import Star


def run_export_pipeline(
    spark: SparkSession, exports_path: str, cleaned_csv_path: str, warehouse: Warehouse
) -> DataFrame:
    """Clean the exports, load the cleaned CSV into a new warehouse, and return the monthly report.

    Lines are loaded in order of file name and line number. The warehouse is published only if its
    fact count and total sales reconcile with the cleaned lines.
    """
    txn = warehouse.begin()
    if txn.has_files("fact_sales"):
        raise InputError(f"{warehouse.location} already holds facts")
    with scratch_scope():
        records = read_exports(spark, exports_path).filter(~F.col("malformed"))
        columns = ["file_name", "line_no", *EXPORT_FIELDS]
        clean_export(spark, records.select(columns), cleaned_csv_path)
        lines = as_batch(read_written_csv(spark, cleaned_csv_path), 1, "line_no")
        stage_batches(txn, lines, ("batch_id", "file_name", "line_id"))
        _reconcile(lines, txn.read("fact_sales"))
    return monthly_report(star_from_snapshot(txn.publish()))


def monthly_report(star: Star) -> DataFrame:
    """Return line count, distinct order count and sales per order month, region and category."""
    month = F.trunc("order_date", "month").alias("month_start")
    return (
        wide_view(star)
        .groupBy(month, "region", "category")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            total().alias("sales"),
        )
    )


def _reconcile(lines: DataFrame, facts: DataFrame) -> None:
    """Check fact count and sales against the source, allowing only for rounding to the stored scale."""
    exact_sales = to_exact_decimal("sales")
    rounded_count = F.count_if(exact_sales != F.col("sales").cast(MONEY))
    aggregates = [
        df.agg(F.count("*"), total(exact_sales), rounded_count) for df in (lines, facts)
    ]
    expected, actual = run_concurrently(
        lines.sparkSession, *[df.first for df in aggregates]
    )
    tolerance = expected[2] * Decimal("0.5").scaleb(-MONEY.scale)
    if expected[0] != actual[0] or abs(expected[1] - actual[1]) > tolerance:
        raise VerificationError(
            f"Count and sales are {expected[:2]} for lines but {actual[:2]} for facts"
        )
