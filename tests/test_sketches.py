"""Compare sketch estimates with exact results on inputs large enough to make the sketches lossy."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_data_folder, rows, fetch_sql_rows
from tillstar.operators import sketches
from tillstar.queries import analysis, reports
from tillstar.queries.common_sql import DISTINCT_COUNTS, TOTAL, WIDE_VIEW
from tillstar.queries.reports_sql import SELECTION_KPIS


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else get_data_folder(request.param)


def assert_estimates(actual, expected, num_exact_cols):
    assert [row[:num_exact_cols] for row in actual] == [
        row[:num_exact_cols] for row in expected
    ]
    for estimates, counts in zip(actual, expected):
        assert estimates[num_exact_cols:] == pytest.approx(
            counts[num_exact_cols:], rel=0.05, abs=3
        )


def test_approx_distinct_counts_per_state_and_year(spark, folder):
    sql = f"""
        SELECT state, year(order_date), {TOTAL}::DOUBLE, {DISTINCT_COUNTS} FROM {WIDE_VIEW}
        WHERE state IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    actual = rows(analysis.approx_kpi_distinct_counts(spark, folder))
    assert_estimates(actual, fetch_sql_rows(folder, sql), 3)


def test_approx_selection_counts_are_within_tolerance(spark, folder):
    columns = "selection_id, line_count, total_orders, unique_customers"
    expected = fetch_sql_rows(folder, f"SELECT {columns} FROM ({SELECTION_KPIS})")
    assert_estimates(rows(reports.approx_selection_counts(spark, folder)), expected, 2)


def test_approx_distinct_counts_at_high_cardinality(spark):
    lines = spark.range(2_000_000).selectExpr(
        "1 AS sales",
        "string(id div 2) AS order_id",
        "'' AS product_id",
        "NULL AS customer_id",
    )
    _, orders, products, customers = sketches.approx_kpis(lines).first()
    assert orders == pytest.approx(1_000_000, rel=0.03) and (products, customers) == (
        1,
        0,
    )


def test_approx_quartiles_are_input_values_within_rank_tolerance(spark, folder):
    sql = """
        SELECT sub_category, list(sales::DOUBLE ORDER BY sales)
        FROM fact_sales JOIN dim_product USING (product_id)
        WHERE sub_category IS NOT NULL AND sales IS NOT NULL GROUP BY ALL"""
    groups = dict(fetch_sql_rows(folder, sql))
    actual = rows(analysis.approx_sales_quartiles(spark, folder))
    assert [row[0] for row in actual] == list(groups)
    for sub_category, row_count, min_sales, *quartiles, max_sales in actual:
        amounts = groups[sub_category]
        assert (row_count, min_sales, max_sales) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            ranks = [rank for rank, amount in enumerate(amounts, 1) if amount == value]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.005 * row_count + 1
            )


def assert_frequent_items(actual, counts, row_count):
    estimates = {key: estimate for key, estimate, total in actual if total == row_count}
    assert len(estimates) == len(actual)
    assert {key for key, count in counts.items() if count >= 0.005 * row_count} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.004 * row_count
            and abs(estimate - counts[key]) <= 0.001 * row_count
        )


def test_approx_frequent_products(spark, folder):
    sql = "SELECT product_id, count(*) FROM fact_sales WHERE product_id NOT NULL GROUP BY 1"
    counts = dict(fetch_sql_rows(folder, sql))
    actual = rows(analysis.approx_frequent_products(spark, folder))
    assert_frequent_items(actual, counts, sum(counts.values()))


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    slot = F.col("id") % 10_000
    key = (
        F.when(slot < 50, -1)
        .when(slot < 89, -2)
        .when(slot < 3400, -3)
        .otherwise(F.col("id"))
    )
    actual = rows(
        sketches.frequent_values(spark.range(10**6).select(key.alias("key")), "key")
    )
    assert_frequent_items(actual, {-1: 5_000, -2: 3_900, -3: 331_100}, 10**6)
