"""Queries for loading, validating and repairing the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.frames import cast_decimals_to_double
from tillstar.operators import dimensions, keys
from tillstar.operators.feed import deduplicate_lines, cast_feed_types
from tillstar.operators.joins import with_time
from tillstar.plans import address_history, daily_summary, loading, maintenance, refresh
from tillstar.plans.recovery import simulate_interrupted_load
from tillstar.schemas import DATE_PAIR_COLUMNS
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.store import TableStore
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import Warehouse, open_star


def load_new_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into an empty warehouse and return the facts with dimension attributes."""
    load_result = loading.load_batches(
        _create_temp_warehouse(spark), _read_staged_lines(spark, folder)
    )
    return cast_decimals_to_double(load_result.new_lines())


def load_stored_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed incrementally and return the new facts with dimension attributes."""
    load_result = loading.load_batches(
        _create_temp_warehouse(spark).start_from(folder),
        _read_staged_lines(spark, folder),
    )
    return cast_decimals_to_double(load_result.new_lines())


def roll_back_bad_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed incrementally and return the status of each batch."""
    load_result = loading.load_batches(
        _create_temp_warehouse(spark).start_from(folder),
        _read_staged_lines(spark, folder),
    )
    return cast_decimals_to_double(
        load_result.batches().drop("first_bad_line", "reason")
    )


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and restart a load, replay the feed, and summarize the four warehouse tables."""
    warehouse = _create_temp_warehouse(spark)
    simulate_interrupted_load(warehouse, _read_staged_lines(spark, folder))
    return cast_decimals_to_double(loading.table_summary(warehouse.star()))


def refresh_all_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw export incrementally, republish all outputs, and return their summary."""
    deployment = refresh.Site(spark, create_scratch_folder(spark, "site"))
    deployment.warehouse.start_from(folder)
    export_df = read_table(spark, folder, "raw_order_lines")
    outputs = refresh.refresh_all(
        deployment, export_df, read_table(spark, folder, "state_points")
    )
    return refresh.output_summary(outputs)


def merge_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension with each new product inserted from its first feed line."""
    return _merge_feed_into_dimension(spark, folder, "dim_product")


def merge_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension with new customers inserted using their first feed address."""
    return _merge_feed_into_dimension(spark, folder, "dim_customer")


def merge_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time dimension with new feed date pairs assigned consecutive surrogate keys."""
    return _merge_feed_into_dimension(spark, folder, "dim_time")


def lookup_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each feed line's existing time key, with a status explaining any failed lookup."""
    lines_df = deduplicate_lines(
        cast_feed_types(_read_staged_lines(spark, folder)), *DATE_PAIR_COLUMNS
    )
    status = (
        F.when(F.isnull("order_date") | F.isnull("ship_date"), "bad_date")
        .when(F.isnull("time_id"), "no_pair")
        .otherwise("found")
    )
    joined_df = dimensions.with_time_key(
        lines_df, read_table(spark, folder, "dim_time")
    )
    return joined_df.withColumn("status", status)


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed attribute values discarded because an earlier value takes precedence."""
    feed_df = cast_feed_types(_read_staged_lines(spark, folder))
    return dimensions.attribute_conflicts(feed_df, open_star(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys that appending all pending facts would introduce."""
    return keys.primary_key_violations(
        "sales_id",
        stored_rows=read_table(spark, folder, "fact_sales"),
        pending_rows=read_table(spark, folder, "pending_facts"),
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in existing and pending facts with no matching dimension row."""
    star = open_star(spark, folder)
    pending_df = read_table(spark, folder, "pending_facts")
    orphans_df = keys.foreign_key_violations(
        star, fact_sales=star.facts, pending_facts=pending_df
    )
    return cast_decimals_to_double(orphans_df)


def append_checked_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Append pending facts that satisfy the key constraints to a copy of the fact table."""
    warehouse = _create_temp_warehouse(spark).start_from(folder, copy=("fact_sales",))
    pending_df = read_table(spark, folder, "pending_facts")
    return cast_decimals_to_double(
        maintenance.append_valid_facts(warehouse, pending_df)
    )


def find_duplicate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much duplicate facts inflate row counts and sales for each order date."""
    return cast_decimals_to_double(
        keys.count_duplicate_facts(with_time(open_star(spark, folder)))
    )


def undo_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate loads from a copy of the facts; return all rows with a ``removed`` flag."""
    warehouse = _create_temp_warehouse(spark).start_from(
        folder, "fact_sales", "dim_time"
    )
    facts_df = maintenance.undo_reloads(warehouse)
    return cast_decimals_to_double(
        facts_df.select("sales_id", "first_sales_id", "removed", "sales")
    )


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build customer address history by merging the latest batch, then the full feed."""
    store = TableStore(spark, create_scratch_folder(spark, "history"))
    feed_df = _read_staged_lines(spark, folder)
    customers_df = read_table(spark, folder, "dim_customer")
    latest_batch_id = F.lit(feed_df.agg(F.max("batch_id")).first()[0])
    address_history.merge_address_history(
        store, customers_df, feed_df.filter(F.col("batch_id") == latest_batch_id)
    )
    return cast_decimals_to_double(
        address_history.merge_address_history(store, customers_df, feed_df)
    )


def compact_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact's time key before and after deduplicating ``dim_time`` by date pair."""
    warehouse = _create_temp_warehouse(spark).start_from(
        folder, "fact_sales", "dim_time"
    )
    facts_df = maintenance.compact_time_dimension(warehouse)
    return cast_decimals_to_double(
        facts_df.select("sales_id", "old_time_id", "time_id", "sales")
    )


def refresh_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily product sales summary from existing facts, then merge in the feed."""
    store = TableStore(spark, create_scratch_folder(spark, "summary"))
    daily_summary.build_summary(open_star(spark, folder), store)
    daily_summary.merge_lines(store, _read_staged_lines(spark, folder))
    return cast_decimals_to_double(daily_summary.read_summary(store))


def _merge_feed_into_dimension(
    spark: SparkSession, folder: str, table: str
) -> DataFrame:
    warehouse = _create_temp_warehouse(spark).start_from(folder, table, copy=(table,))
    return loading.merge_dimension(warehouse, table, _read_staged_lines(spark, folder))


def _create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def _read_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_order_lines")
