"""Queries for individual report metrics, charts and filters, over all dates unless noted.

As in the reports, an order line is a fact row with matching product, customer and time rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.frames import cast_decimals_to_double
from tillstar.functions.numbers import format_currency, total
from tillstar.operators import aggregates, geo, saved_selections, selections
from tillstar.operators.aggregates import sales_by
from tillstar.operators.joins import preaggregated_view, wide_view
from tillstar.operators.selections import ALL, Selection
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import open_star

YEAR_2024 = Selection(start_date=date(2024, 1, 1), end_date=date(2024, 12, 31))
SOUTH_SINCE_2022 = Selection("South", start_date=date(2022, 1, 1))


def lines_of_region(
    spark: SparkSession,
    folder: str,
    region: str = "East",
    state: str = ALL,
    city: str = ALL,
) -> DataFrame:
    """Return order lines filtered by location, including those with a null order date."""
    return lines_of_selection(
        spark, folder, Selection(region, state, city, end_date=None)
    )


def lines_of_year(
    spark: SparkSession,
    folder: str,
    start_date: date | None = YEAR_2024.start_date,
    end_date: date | None = YEAR_2024.end_date,
) -> DataFrame:
    """Return order lines within a date range, which defaults to 2024."""
    return lines_of_selection(
        spark, folder, Selection(start_date=start_date, end_date=end_date)
    )


def lines_of_selection(
    spark: SparkSession, folder: str, selection: Selection = SOUTH_SINCE_2022
) -> DataFrame:
    """Return order lines matching the selection's location and date filters."""
    return cast_decimals_to_double(selection.lines_of(open_star(spark, folder)))


def empty_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Flag saved selections that match no order lines."""
    selections_df = read_table(spark, folder, "saved_selections")
    return saved_selections.flag_empty_selections(
        open_star(spark, folder), selections_df
    )


def filter_options_for_selection(
    spark: SparkSession, folder: str, selection: Selection = YEAR_2024
) -> DataFrame:
    """Return the location options and date bounds available within a selection."""
    return selections.filter_options(selection.lines_of(open_star(spark, folder)))


def order_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest order dates."""
    return aggregates.date_bounds(_load_wide_view(spark, folder))


def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sum sales across all order lines."""
    return cast_decimals_to_double(
        _load_aggregated_view(spark, folder).agg(total().alias("total_sales"))
    )


def distinct_id_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct counts of orders, products and customers."""
    return aggregates.compute_kpis(_load_wide_view(spark, folder)).select(
        *aggregates.DISTINCT_COUNTS
    )


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by product category."""
    return cast_decimals_to_double(_aggregate_sales_by(spark, folder, "category"))


def sales_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by sub-category, regardless of parent category."""
    return cast_decimals_to_double(_aggregate_sales_by(spark, folder, "sub_category"))


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by the region stored in the customer dimension."""
    return cast_decimals_to_double(_aggregate_sales_by(spark, folder, "region"))


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by order date, omitting dates with no fact rows."""
    return cast_decimals_to_double(_aggregate_sales_by(spark, folder, "order_date"))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by the year and month stored in the time dimension."""
    return cast_decimals_to_double(_aggregate_sales_by(spark, folder, "year", "month"))


def sales_by_city_product(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by city and product name."""
    return cast_decimals_to_double(
        _aggregate_sales_by(spark, folder, "city", "product_name")
    )


def region_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's sales and share of total sales."""
    return cast_decimals_to_double(
        aggregates.sales_share(_load_aggregated_view(spark, folder, "region"), "region")
    )


def city_sales_for_display(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by city formatted as currency, e.g. ``$1,234.50``."""
    city_sales_df = _aggregate_sales_by(spark, folder, "city")
    return city_sales_df.select("city", format_currency("sales").alias("display"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 product names by sales."""
    aggregated_df = _load_aggregated_view(spark, folder, "product_name")
    return cast_decimals_to_double(
        aggregates.top_sellers(aggregated_df, "product_name")
    )


def top_cities(spark: SparkSession, folder: str, state: str = ALL) -> DataFrame:
    """Return the top 10 cities by sales, optionally filtered to one state."""
    star = Selection(state=state, end_date=None).restrict(open_star(spark, folder))
    return cast_decimals_to_double(
        aggregates.top_sellers(preaggregated_view(star, "city"), "city")
    )


def top_product_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best-selling product name for each city."""
    aggregated_df = _load_aggregated_view(spark, folder, "city", "product_name")
    return cast_decimals_to_double(aggregates.top_product_per_city(aggregated_df))


def states_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all states by total sales."""
    return cast_decimals_to_double(
        aggregates.ranked_sales(_load_aggregated_view(spark, folder, "state"), "state")
    )


def sales_by_location(
    spark: SparkSession, folder: str, match: geo.MatchMode = "prefix"
) -> DataFrame:
    """Return sales by state with coordinates for the sales map."""
    state_sales_df = _aggregate_sales_by(spark, folder, "state")
    return cast_decimals_to_double(
        geo.with_coordinates(state_sales_df, _points(spark, folder), match)
    )


def customer_state_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's two-letter state prefix, used as the geocoding join key."""
    customers_df = open_star(spark, folder).customers
    return customers_df.select(
        "customer_id", "state", geo.state_prefix().alias("prefix")
    )


def customer_coordinates(
    spark: SparkSession, folder: str, match: geo.MatchMode = "prefix"
) -> DataFrame:
    """Look up the coordinates of each customer's state."""
    customers_df = open_star(spark, folder).customers.select("customer_id", "state")
    return geo.with_coordinates(customers_df, _points(spark, folder), match)


def geocode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode state sales by full name and check whether the two-letter prefix match agrees."""
    star = open_star(spark, folder)
    customer_sales_df = sales_by(star.facts, "customer_id").join(
        star.customers, "customer_id"
    )
    return cast_decimals_to_double(
        geo.audit_geocoding(
            sales_by(customer_sales_df, "state"), _points(spark, folder)
        )
    )


def _load_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    return wide_view(open_star(spark, folder))


def _load_aggregated_view(
    spark: SparkSession, folder: str, *attributes: str
) -> DataFrame:
    return preaggregated_view(open_star(spark, folder), *attributes)


def _aggregate_sales_by(spark: SparkSession, folder: str, *keys: str) -> DataFrame:
    return sales_by(_load_aggregated_view(spark, folder, *keys), *keys)


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "state_points")
