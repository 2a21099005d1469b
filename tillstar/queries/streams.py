"""Streaming queries. Each replays a full stored table in batches, restarting between them."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.frames import cast_decimals_to_double
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.store import TableStore
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import Warehouse, open_star
from tillstar.streaming import totals
from tillstar.streaming.exports import ExportCleaner
from tillstar.streaming.job import StreamJob
from tillstar.streaming.loading import FirstSeenCustomers, WarehouseLoader
from tillstar.streaming.replay import replay_exports, replay_feed


def stream_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Clean export files as they arrive and return data quality metrics for each file."""
    archive_df = read_table(spark, folder, "export_csv_lines")
    return cast_decimals_to_double(
        replay_exports(ExportCleaner(_create_temp_store(spark)), archive_df)
    )


def stream_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load incoming order lines into an empty warehouse and return the fact row for each."""
    return _replay_staged_lines(
        WarehouseLoader(Warehouse(spark, create_scratch_folder(spark, "warehouse"))),
        folder,
    )


def stream_first_seen_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first address, even when lines arrive out of order."""
    return _replay_staged_lines(FirstSeenCustomers(_create_temp_store(spark)), folder)


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by order date and category, updating past dates with late-arriving lines."""
    return _replay_staged_lines(totals.DailySales(_create_temp_store(spark)), folder)


def stream_region_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four KPIs per region, using the customer addresses in ``dim_customer``."""
    customers_df = read_table(spark, folder, "dim_customer")
    return _replay_staged_lines(
        totals.RegionKpis(_create_temp_store(spark), customers_df), folder
    )


def stream_top_product_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's best-selling product across all lines, net of refunds."""
    return _replay_staged_lines(
        totals.TopProductPerCity(_create_temp_store(spark)), folder
    )


def stream_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer totals across existing facts and incoming lines."""
    facts_df = read_table(spark, folder, "fact_sales")
    return _replay_staged_lines(
        totals.CustomerTotals(_create_temp_store(spark), facts_df), folder
    )


def stream_intake_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly ingestion metrics: volume, invalid lines and late-arriving orders."""
    return _replay_staged_lines(
        totals.IngestionMonitor(_create_temp_store(spark)), folder
    )


def stream_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30-day trend forecast from historical sales and incoming lines."""
    return _replay_staged_lines(
        totals.TrendForecast(_create_temp_store(spark), open_star(spark, folder)),
        folder,
    )


def _replay_staged_lines(job: StreamJob, folder: str) -> DataFrame:
    return cast_decimals_to_double(
        replay_feed(job, read_table(job.spark, folder, "staged_order_lines"))
    )


def _create_temp_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, create_scratch_folder(spark, "stream"))
