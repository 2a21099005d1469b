"""Queries for individual load steps, to preview what an export or the feed would load."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.frames import cast_decimals_to_double
from tillstar.operators import dimensions, keys
from tillstar.operators.cleaning import clean_lines_with_raw_sales
from tillstar.operators.feed import deduplicate_lines, cast_feed_types
from tillstar.operators.ordering import number_rows
from tillstar.plans import loading
from tillstar.schemas import (
    DATE_PAIR_COLUMNS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_SALES,
    FEED_SORT_KEYS,
)
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.store import TableStore
from tillstar.sources.tables import read_table, get_table_path
from tillstar.sources.warehouse import Warehouse

_EXPORT_SORT_KEYS = ("row_id",)


def export_as_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned export's fact columns, using warehouse column names and types."""
    feed_df = loading.as_batch(_read_clean_export(spark, folder), 1)
    return cast_decimals_to_double(
        dimensions.select_fact_columns(feed_df, FEED_SORT_KEYS)
    )


def export_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from the raw export only."""
    products_df = dimensions.build_new_dimension_rows(
        _read_clean_export(spark, folder), "dim_product", _EXPORT_SORT_KEYS
    )
    return products_df.select(DIM_PRODUCT.names)


def export_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from the raw export only."""
    customers_df = dimensions.build_new_dimension_rows(
        _read_clean_export(spark, folder), "dim_customer", _EXPORT_SORT_KEYS
    )
    return customers_df.select(DIM_CUSTOMER.names)


def export_date_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension from the raw export only."""
    return dimensions.build_new_time_rows(
        _read_clean_export(spark, folder), _EXPORT_SORT_KEYS
    ).select(DIM_TIME.names)


def export_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each cleaned export line's time key in :func:`export_date_pairs`."""
    lines_df = _read_clean_export(spark, folder).select("row_id", *DATE_PAIR_COLUMNS)
    return dimensions.with_time_key(
        lines_df, export_date_pairs(spark, folder), required=True
    )


def export_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table from the raw export only."""
    lines_df = dimensions.select_fact_columns(
        _read_clean_export(spark, folder), _EXPORT_SORT_KEYS
    )
    numbered_df = number_rows(lines_df, _EXPORT_SORT_KEYS, "sales_id")
    dim_time_df = dimensions.build_new_time_rows(numbered_df, _EXPORT_SORT_KEYS)
    facts_df = dimensions.with_time_key(numbered_df, dim_time_df, required=True)
    return cast_decimals_to_double(facts_df.select(FACT_SALES.names))


def load_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned export into an empty warehouse and summarize its four tables."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse")).create()
    loading.load_batches(
        warehouse, loading.as_batch(_read_clean_export(spark, folder), 1)
    )
    return cast_decimals_to_double(loading.table_summary(warehouse.star()))


def feed_product_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of product ID and attributes in the feed."""
    return keys.distinct_rows(_read_staged_lines(spark, folder), DIM_PRODUCT.names)


def feed_first_line_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first feed line per order ID, with its customer and order date."""
    lines_df = _read_staged_lines(spark, folder).select(
        "order_id", *FEED_SORT_KEYS, "customer_id", "order_date"
    )
    return keys.keep_first(lines_df, ["order_id"], FEED_SORT_KEYS)


def feed_sequence_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive 1-based sequence numbers to deduplicated feed lines in load order."""
    return number_rows(
        deduplicate_lines(_read_staged_lines(spark, folder), "batch_id"), FEED_SORT_KEYS
    )


def products_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the product dimension after merging the feed, without writing anything."""
    existing_df = read_table(spark, folder, "dim_product")
    incoming_df = _read_staged_lines(spark, folder).select(
        *DIM_PRODUCT.names, *FEED_SORT_KEYS
    )
    return keys.insert_if_absent(
        existing_df, incoming_df, ["product_id"], FEED_SORT_KEYS
    )


def pending_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys within the pending facts only."""
    pending_df = read_table(spark, folder, "pending_facts")
    return keys.primary_key_violations("sales_id", pending_rows=pending_df)


def unchecked_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all pending facts to the existing facts in a scratch table without constraints."""
    transaction = TableStore(spark, create_scratch_folder(spark, "tables")).begin()
    transaction.create("facts", FACT_SALES)
    transaction.attach("facts", get_table_path(folder, "fact_sales"))
    transaction.append("facts", read_table(spark, folder, "pending_facts"))
    return cast_decimals_to_double(transaction.publish().read("facts"))


def _read_clean_export(spark: SparkSession, folder: str) -> DataFrame:
    return cast_feed_types(
        clean_lines_with_raw_sales(read_table(spark, folder, "raw_order_lines"))
    )


def _read_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_order_lines")
