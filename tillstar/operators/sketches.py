"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import quoted
from tillstar.functions.numbers import total
from tillstar.operators.aggregates import DISTINCT_COUNTS, filter_not_null
from tillstar.operators.saved_selections import (
    fill_missing_selections,
    match_selections,
)
from tillstar.schemas import LOCATION_COLUMNS

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six sigma.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Frequency counters tracked per reported item; keeps the estimation error below a tenth of the
# threshold.
COUNTERS_PER_ITEM = 50

_SUMMARY_COUNTS = ("total_orders", "unique_customers")


def approx_kpis(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute exact sales and approximate distinct order, product and customer counts per key."""
    estimates = [
        F.hll_sketch_estimate(_sketch(id_col)).alias(name)
        for name, id_col in DISTINCT_COUNTS.items()
    ]
    return (
        filter_not_null(lines, *keys)
        .groupBy(*keys)
        .agg(total().alias("total_sales"), *estimates)
    )


def place_day_summaries(wide_df: DataFrame) -> DataFrame:
    """Compute line counts and HLL sketches of orders and customers per location and order date."""
    sketches = [_sketch(DISTINCT_COUNTS[name]).alias(name) for name in _SUMMARY_COUNTS]
    grouped = filter_not_null(wide_df, "order_date").groupBy(
        *LOCATION_COLUMNS, "order_date"
    )
    return grouped.agg(F.count("*").alias("line_count"), *sketches)


def counts_from_summaries(summaries: DataFrame, selections: DataFrame) -> DataFrame:
    """Merge sketches into counts per saved selection; an ID in several sketches counts once."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SUMMARY_COUNTS
    ]
    matched = match_selections(summaries, selections).groupBy("selection_id")
    counts = matched.agg(F.sum("line_count").alias("line_count"), *estimates)
    return fill_missing_selections(counts, selections)


def approx_quartiles(lines: DataFrame, key: str, value_col: str = "sales") -> DataFrame:
    """Compute a column's exact count, min and max and its approximate quartiles per key."""
    value = F.col(value_col).cast("double")
    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    grouped = filter_not_null(lines, key, value_col).groupBy(key)
    return grouped.agg(
        F.count("*").alias("value_count"),
        F.min(value_col).cast("double").alias("minimum"),
        *[
            quartiles[index].alias(name)
            for index, name in enumerate(("q1", "median", "q3"))
        ],
        F.max(value_col).cast("double").alias("maximum"),
    )


def frequent_values(
    lines: DataFrame, key: str, min_support: float = 0.005
) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support``, using a one-pass sketch.

    There are no false negatives, and no value below 80% of ``min_support`` is reported.
    """
    max_items = int(1 / (0.8 * min_support)) + 1
    top_k = F.expr(
        f"approx_top_k({quoted(key)}, {max_items}, {max_items * COUNTERS_PER_ITEM})"
    )
    counts = filter_not_null(lines, key).agg(
        top_k.alias("top"), F.count("*").alias("total_lines")
    )
    items = counts.select(F.inline("top").alias(key, "estimated_lines"), "total_lines")
    return items.filter(
        F.col("estimated_lines") >= F.col("total_lines") * 0.9 * min_support
    )


def _sketch(id_col: str) -> Column:
    # Hash IDs first because the sketch ignores empty strings, which are valid IDs.
    return F.hll_sketch_agg(
        F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)), SKETCH_BITS
    )
