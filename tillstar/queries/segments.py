"""Customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.frames import cast_decimals_to_double
from tillstar.operators import customers, segmentation
from tillstar.operators.aggregates import aggregate_sales_and_lines
from tillstar.operators.joins import wide_view
from tillstar.plans.mining import load_segment_model, save_segment_model
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.store import TableStore
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import open_star


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and line counts per customer for facts with a matching ``dim_time`` row.

    The line count is 0 for customers with a null segment.
    """
    return cast_decimals_to_double(_load_customer_totals(spark, folder))


def customer_totals_by_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's sales and count of lines with an order ID, including undated facts."""
    return cast_decimals_to_double(_load_totals_by_order_id(spark, folder))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer totals used for segmentation, with their z-scores."""
    return cast_decimals_to_double(
        segmentation.standard_scores(_load_customer_totals(spark, folder))
    )


def customer_features_by_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer totals used by the daily mining job, with their z-scores."""
    return cast_decimals_to_double(
        segmentation.standard_scores(_load_totals_by_order_id(spark, folder))
    )


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three customer clusters on sales and line count; cluster 0 has the highest spend."""
    return cast_decimals_to_double(
        segmentation.segment(_load_customer_totals(spark, folder)).table
    )


def segment_customers_by_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three customer clusters on the totals used by the daily mining job."""
    return cast_decimals_to_double(
        segmentation.segment(_load_totals_by_order_id(spark, folder)).table
    )


def segment_reported_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three customer clusters on lines that match every dimension, with no date filter."""
    totals_df = aggregate_sales_and_lines(
        wide_view(open_star(spark, folder)).groupBy("customer_id", "segment")
    )
    return cast_decimals_to_double(
        segmentation.segment(customers.to_customer_totals(totals_df)).table
    )


def segment_with_deterministic_init(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three clusters with initial centroids derived deterministically from the data."""
    return cast_decimals_to_double(
        segmentation.segment_deterministically(
            _load_customer_totals(spark, folder)
        ).table
    )


def choose_segment_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compare fits with two to eight segments to evaluate the default of three."""
    return segmentation.compare_segment_counts(_load_customer_totals(spark, folder))


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's size, mean totals and sales per product category."""
    return cast_decimals_to_double(
        segmentation.segment_profiles(open_star(spark, folder))
    )


def score_customers_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload the segment model, then use it to score the customers in the feed."""
    fit_result = segmentation.segment(_load_customer_totals(spark, folder))
    store = TableStore(spark, create_scratch_folder(spark, "model"))
    save_segment_model(store, fit_result.model)
    feed_df = read_table(spark, folder, "staged_order_lines")
    scored_df = segmentation.assign_feed_customer_segments(
        load_segment_model(store), fit_result.table, feed_df
    )
    return cast_decimals_to_double(scored_df)


def _load_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_totals(open_star(spark, folder))


def _load_totals_by_order_id(spark: SparkSession, folder: str) -> DataFrame:
    star = open_star(spark, folder)
    return customers.filter_known_customers(
        customers.totals_by_order_id(star.facts), star
    )
