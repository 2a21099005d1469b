"""Per-customer totals, RFM scores and cohort retention.

Facts are aggregated per customer before the join to the customer dimension, so a customer with a
third of all lines does not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.columns import explode_rows
from tillstar.functions.dates import month_index
from tillstar.functions.numbers import safe_divide, total
from tillstar.operators.aggregates import (
    aggregate_sales_and_lines,
    sales_by,
    filter_not_null,
)
from tillstar.operators.joins import with_time
from tillstar.operators.ordering import compute_order_statistics
from tillstar.schemas import MONEY_TOTAL
from tillstar.sources.scratch import materialize
from tillstar.star import Star

TOTAL_COLUMNS = ("total_sales", "total_orders")
SCORE_LEVELS = 5


def customer_totals(star: Star) -> DataFrame:
    """Compute ``total_sales`` and ``total_orders`` per customer.

    Only facts that match the customer and time dimensions count, though their dates may be null.
    ``total_orders`` counts order lines, and is 0 for customers without a market segment.
    """
    totals = aggregate_sales_and_lines(with_time(star).groupBy("customer_id"))
    return to_customer_totals(totals.join(star.customers, "customer_id"))


def to_customer_totals(totals: DataFrame) -> DataFrame:
    """Convert ``sales``, ``lines`` and ``segment`` to the :func:`customer_totals` schema."""
    orders = F.when(F.col("segment").isNotNull(), F.col("lines")).otherwise(0)
    return totals.select("customer_id", "sales", orders).toDF(
        "customer_id", *TOTAL_COLUMNS
    )


def totals_by_order_id(facts: DataFrame) -> DataFrame:
    """Compute totals per customer id in the facts, counting lines with an order id as orders."""
    return (
        filter_not_null(facts, "customer_id")
        .groupBy("customer_id")
        .agg(total().alias("total_sales"), F.count("order_id").alias("total_orders"))
    )


def filter_known_customers(per_customer: DataFrame, star: Star) -> DataFrame:
    """Keep rows whose customer exists in the customer dimension."""
    return per_customer.join(star.customers.select("customer_id"), "customer_id")


def compute_rfm_scores(star: Star) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is a quintile based on the fraction of customers with a strictly lower value, so ties
    get the same score. Using four exact cutoffs per metric avoids ranking every customer.
    """
    per_customer = (
        _dated_facts(star)
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("order_date")).alias("last_day"),
            F.count_distinct("order_id").alias("order_count"),
            total().alias("total_sales"),
        )
    )
    customers = materialize(filter_known_customers(per_customer, star))
    score_metrics = {
        "recency_score": "last_day",
        "frequency_score": "order_count",
        "value_score": "total_sales",
    }
    count, latest_day = customers.agg(F.count("*"), F.max("last_day")).first()
    cutoff_ranks = [
        (count * level - 1) // SCORE_LEVELS for level in range(1, SCORE_LEVELS) if count
    ]
    metrics = score_metrics.values()
    unpivot_expr = explode_rows(
        {"measure": name, "value": F.col(name).cast(MONEY_TOTAL)} for name in metrics
    )
    unpivoted = customers.select(unpivot_expr)
    cutoffs = compute_order_statistics(
        unpivoted, dict.fromkeys(metrics, count), dict.fromkeys(metrics, cutoff_ranks)
    )

    def score_metric(metric: str) -> Column:
        above_cutoffs = [
            (F.col(metric) > cutoffs[metric, rank]).cast("int") for rank in cutoff_ranks
        ]
        return sum(above_cutoffs, F.lit(1))

    return customers.select(
        "customer_id",
        (F.lit(latest_day).cast("int") - F.col("last_day")).alias("recency_days"),
        "order_count",
        "total_sales",
        *[score_metric(metric).alias(name) for name, metric in score_metrics.items()],
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention and sales for cohorts defined by first order month."""
    facts = _dated_facts(star).withColumn(
        "active_month", F.trunc("order_date", "month")
    )
    monthly_sales = filter_known_customers(
        sales_by(facts, "customer_id", "active_month"), star
    )
    first_month = F.min("active_month").over(Window.partitionBy("customer_id"))
    months_since = month_index("active_month") - month_index("cohort_month")
    cohorts = (
        monthly_sales.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("sales").alias("sales"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "sales",
    )


def _dated_facts(star: Star) -> DataFrame:
    return filter_not_null(with_time(star), "customer_id", "order_date")
