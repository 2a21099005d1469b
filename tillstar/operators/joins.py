"""Fact-to-dimension joins. Facts with a null or unmatched join key are dropped.

The time dimension is applied first because it stays small and carries the date filters. This drops
out-of-range facts before the shuffles required by large customer and product tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import DIM_PRODUCT, FACT_SALES, FOREIGN_KEYS
from tillstar.sizing import (
    broadcast_if_small,
    with_join_hint,
    fits_one_task,
    with_shuffle_hash_hints,
    get_broadcastable_tables,
    spread,
)
from tillstar.sources.scratch import materialize
from tillstar.star import Star

WIDE_COLUMNS = (
    *FACT_SALES.names,
    "product_name",
    "category",
    "sub_category",
    "customer_name",
    "segment",
    "order_date",
    "ship_date",
    "year",
    "month",
    "day",
    "region",
    "state",
    "city",
)

_PRODUCT_ATTRIBUTES = frozenset(DIM_PRODUCT.names) - {"product_id"}


def with_time(star: Star) -> DataFrame:
    """Join facts to the time dimension."""
    return star.facts.join(star.times, "time_id")


def with_customer(star: Star) -> DataFrame:
    """Join facts to the customer dimension."""
    return star.facts.join(star.customers, "customer_id")


def with_time_and_customer(star: Star) -> DataFrame:
    """Join facts to the time and customer dimensions."""
    return with_time(star).join(star.customers, "customer_id")


def with_time_and_product(star: Star) -> DataFrame:
    """Join facts to the time and product dimensions."""
    return with_time(star).join(star.products, "product_id")


def wide_view(star: Star, columns: Sequence[str] = WIDE_COLUMNS) -> DataFrame:
    """Select ``columns`` from the denormalized reporting view of facts and all three dimensions."""
    keys = ["time_id", "customer_id"]
    if _PRODUCT_ATTRIBUTES.isdisjoint(columns):
        return _join_dimensions(filter_known_products(star), keys, columns)
    return _join_dimensions(star, [*keys, "product_id"], columns)


def preaggregated_view(star: Star, *attributes: str) -> DataFrame:
    """Build a substitute for :func:`wide_view` for queries that only sum ``sales`` by ``attributes``.

    Lines are aggregated before the product join, so a hot product causes little skew in that join.
    The result may have several rows per attribute value. If no product attribute is requested,
    lines are not grouped by product at all.
    """
    sales = F.sum("sales").alias("sales")
    if _PRODUCT_ATTRIBUTES.isdisjoint(attributes):
        return wide_view(star, [*attributes, "sales"]).groupBy(*attributes).agg(sales)
    non_product_columns = [name for name in attributes if name not in DIM_PRODUCT.names]
    lines = _join_dimensions(
        star, ["time_id", "customer_id"], ["product_id", *non_product_columns, "sales"]
    )
    if non_product_columns:
        lines = spread(lines, star.facts.count(), "product_id", *non_product_columns)
    product_sales = lines.groupBy("product_id", *non_product_columns).agg(sales)
    products = _project_dimension(star, "product_id", attributes)
    return product_sales.join(broadcast_if_small(products), "product_id").select(
        *attributes, "sales"
    )


def filter_known_products(star: Star) -> Star:
    """Drop facts with a null or unknown ``product_id`` without joining all facts to the products.

    Only the ``product_id`` column is scanned for orphan ids. A consistent warehouse has none, and a
    small number can be filtered out without a shuffle. The ids of a large catalogue are never
    broadcast, regardless of its size on disk.
    """
    facts = star.facts.filter(F.col("product_id").isNotNull())
    known_ids = with_join_hint(star.products.select("product_id"))
    orphan_ids = (
        facts.select("product_id").distinct().join(known_ids, "product_id", "left_anti")
    )
    if not orphan_ids.isEmpty():
        facts = facts.join(
            with_join_hint(materialize(orphan_ids)), "product_id", "left_anti"
        )
    return star.with_facts(facts)


def mining_sums(star: Star) -> DataFrame:
    """Return the ``sales`` and ``lines`` totals of :func:`mining_view` per customer and month.

    Facts are aggregated before the customer join.
    """
    grouped = with_time(star).groupBy("customer_id", "year", "month")
    monthly_totals = grouped.agg(
        F.sum("sales").alias("sales"), F.count("*").alias("lines")
    )
    return monthly_totals.join(
        star.customers.select("customer_id", "segment"), "customer_id"
    )


def mining_view(star: Star) -> DataFrame:
    """Select the input columns for segmentation and the monthly forecasts."""
    columns = ("sales_id", "customer_id", "segment", "sales", "year", "month")
    return with_time_and_customer(star).select(*columns)


def _project_dimension(star: Star, key: str, columns: Sequence[str]) -> DataFrame:
    dim_df = star.table(FOREIGN_KEYS[key])
    return dim_df.select(
        [name for name in dim_df.columns if name == key or name in columns]
    )


def _join_dimensions(
    star: Star, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Join facts to dimensions, with small dimensions last to avoid shuffling their attributes."""
    dimensions = {key: _project_dimension(star, key, columns) for key in keys}
    small_dims = get_broadcastable_tables(dimensions)
    large_dims = {
        key: dim_df for key, dim_df in dimensions.items() if key not in small_dims
    }
    # Skip the hints for a small fact table: Spark can broadcast it and avoid shuffling a large dimension.
    if large_dims and not fits_one_task(star.facts):
        large_dims = with_shuffle_hash_hints(large_dims)
    lines = star.facts
    # Filters apply to these two dimensions, so semi-join them first to prune facts before any shuffle.
    for key in ("time_id", "customer_id"):
        if large_dims and key in small_dims:
            lines = lines.join(small_dims[key], key, "left_semi")
    for key, dim_df in (large_dims | small_dims).items():
        lines = lines.join(dim_df, key)
    return lines.select(*columns)
