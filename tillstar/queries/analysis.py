"""Exact and approximate analytical queries by product, customer, location and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.frames import cast_decimals_to_double, union_by_name
from tillstar.operators import customers, joins, products, sketches, trends
from tillstar.operators.aggregates import top_sellers
from tillstar.operators.baskets import find_frequent_pairs
from tillstar.sizing import spread
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import open_star
from tillstar.star import Star


def top_products_per_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten product names by sales for each state and year."""
    star = open_star(spark, folder)
    lines = spread(
        _wide_view_with_order_year(star),
        star.facts.count(),
        "state",
        "year",
        "product_name",
    )
    top_products = top_sellers(lines, "product_name", ["state", "year"])
    return cast_decimals_to_double(
        top_products.select("state", "year", "sales_rank", "product_name", "sales")
    )


def category_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by region, category and sub-category, with each row's share of its parent."""
    lines = joins.wide_view(open_star(spark, folder))
    return cast_decimals_to_double(
        trends.drill_down(lines, ["region", "category", "sub_category"])
    )


def monthly_growth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales per category with MoM and YoY ratios and year-to-date totals."""
    lines = joins.with_time_and_product(open_star(spark, folder))
    return cast_decimals_to_double(trends.monthly_growth(lines, "category"))


def daily_moving_average_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales per state with a 30-day moving average and running total."""
    lines = joins.with_time_and_customer(open_star(spark, folder))
    return cast_decimals_to_double(trends.daily_moving_average(lines, "state"))


def shipping_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days from order to shipment by ship mode and region."""
    lines = joins.with_time_and_customer(open_star(spark, folder))
    return trends.shipping_delays(lines, "ship_mode", "region")


def product_sales_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by sales and compute their cumulative share of the total."""
    return cast_decimals_to_double(
        products.sales_concentration(open_star(spark, folder))
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return find_frequent_pairs(open_star(spark, folder).facts)


def link_product_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Group stored and staged product IDs that are transitively linked by shared or changed names."""
    tables = (
        read_table(spark, folder, name)
        for name in ("dim_product", "staged_order_lines")
    )
    return products.link_aliases(
        union_by_name(df.select("product_id", "product_name") for df in tables)
    )


def customer_recency_frequency_value(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        customers.compute_rfm_scores(open_star(spark, folder))
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and sales for customer cohorts defined by first order month."""
    return cast_decimals_to_double(customers.cohort_retention(open_star(spark, folder)))


def approx_kpi_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and approximate distinct orders, products and customers per state and year."""
    lines = _wide_view_with_order_year(open_star(spark, folder))
    return cast_decimals_to_double(sketches.approx_kpis(lines, "state", "year"))


def approx_sales_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quartiles of line amounts per sub-category."""
    star = open_star(spark, folder)
    return sketches.approx_quartiles(
        star.facts.join(star.products, "product_id"), "sub_category"
    )


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that appear on at least 0.5% of lines, with approximate counts."""
    return sketches.frequent_values(open_star(spark, folder).facts, "product_id")


def _wide_view_with_order_year(star: Star) -> DataFrame:
    return joins.wide_view(star).withColumn("year", F.year("order_date"))
