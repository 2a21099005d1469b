"""Totals, KPIs, shares and rankings over order lines.

Rows with a null grouping key are excluded, and null sales count as 0. Products and cities are
grouped by name for ranking, so those with the same name are merged. Ties sort by ascending name.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstar.functions.columns import all_of
from tillstar.functions.numbers import safe_divide, total
from tillstar.operators.ordering import top_n_per_group, number_rows
from tillstar.sources.scratch import materialize

TOP_N = 10

# Maps each distinct-count KPI to the id column it counts.
DISTINCT_COUNTS = {
    "total_orders": "order_id",
    "unique_products": "product_id",
    "unique_customers": "customer_id",
}

# Used as the earliest order date when the warehouse has no orders.
FALLBACK_START_DATE = date(2014, 1, 1)


def filter_not_null(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any key, using a predicate that Spark can push down into joins."""
    return df.filter(all_of(F.col(key).isNotNull() for key in keys))


def sales_desc_order(*tie_breakers: str) -> list[Column | str]:
    """Return the sort order used by all rankings: sales descending, then the tie-breakers."""
    return [-F.col("sales"), *tie_breakers]


def sales_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum ``sales`` by the given keys."""
    return filter_not_null(lines, *keys).groupBy(*keys).agg(total().alias("sales"))


def aggregate_sales_and_lines(grouped: GroupedData) -> DataFrame:
    """Compute total ``sales`` and the number of ``lines`` per group."""
    return grouped.agg(total().alias("sales"), F.count("*").alias("lines"))


def compute_kpis(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute line count, total sales and exact distinct orders, products and customers per key."""
    distinct_counts = [
        F.count_distinct(id_col).alias(name) for name, id_col in DISTINCT_COUNTS.items()
    ]
    grouped = filter_not_null(lines, *keys).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("line_count"), total().alias("total_sales"), *distinct_counts
    )


def sales_share(lines: DataFrame, key: str) -> DataFrame:
    """Compute each key's sales and ``share`` of the total. The share is null if the total is 0."""
    totals = materialize(sales_by(lines, key))
    return totals.withColumn(
        "share", safe_divide("sales", totals.agg(F.sum("sales")).scalar())
    )


def top_sellers(
    lines: DataFrame, key: str, group_keys: Sequence[str] = (), limit: int = TOP_N
) -> DataFrame:
    """Return the top ``limit`` values of ``key`` by sales, overall or per group."""
    return top_n_per_group(
        sales_by(lines, *group_keys, key),
        group_keys,
        sales_desc_order(key),
        limit,
        "sales_rank",
    )


def top_product_per_city(lines: DataFrame) -> DataFrame:
    """Return the best-selling product name for each city."""
    return top_sellers(lines, "product_name", ["city"], 1).drop("sales_rank")


def ranked_sales(lines: DataFrame, key: str) -> DataFrame:
    """Sum sales by key and add a ``sales_rank`` column."""
    return number_rows(sales_by(lines, key), sales_desc_order(key), "sales_rank")


def date_bounds(lines: DataFrame) -> DataFrame:
    """Return one row with the earliest order date (the fallback if none exists) and the latest."""
    return lines.agg(
        F.coalesce(F.min("order_date"), F.lit(FALLBACK_START_DATE)).alias(
            "earliest_order_date"
        ),
        F.max("order_date").alias("latest_order_date"),
    )
