"""Drill-downs and time series trends. Window functions run on aggregates, never on order lines."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_index
from tillstar.functions.numbers import safe_divide, total
from tillstar.operators.aggregates import sales_by, filter_not_null
from tillstar.operators.selections import ALL


def drill_down(lines: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Roll up sales at each ``depth`` of a hierarchy, with every row's ``share`` of its parent."""
    prefixes = [list(levels[:depth]) for depth in range(1, len(levels) + 1)]
    subtotals = (
        filter_not_null(lines, *levels)
        .groupingSets(prefixes, *levels)
        .agg(total().alias("sales"))
    )
    depth = sum(F.col(level).isNotNull().cast("int") for level in levels)
    parent = [
        F.when(F.col(child).isNotNull(), F.col(level))
        for level, child in pairwise(levels)
    ]
    return subtotals.select(
        depth.alias("depth"),
        *[F.coalesce(level, F.lit(ALL)).alias(level) for level in levels],
        "sales",
        safe_divide(
            "sales", F.sum("sales").over(Window.partitionBy(depth, *parent))
        ).alias("share"),
    )


def monthly_growth(lines: DataFrame, key: str) -> DataFrame:
    """Compute monthly and year-to-date sales per key, with month-over-month and yearly ratios.

    The ratios use range frames one and twelve calendar months back, so a month without sales is
    never replaced by an earlier one.
    """
    months = lines.withColumn("month_start", F.trunc("order_date", "month"))
    month_window = Window.partitionBy(key).orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy(key, F.year("month_start")).orderBy("month_start")

    def compute_growth_ratio(lag_months: int) -> Column:
        lag_window = month_window.rangeBetween(-lag_months, -lag_months)
        return safe_divide("sales", F.sum("sales").over(lag_window))

    return sales_by(months, key, "month_start").withColumns(
        {
            "month_ratio": compute_growth_ratio(1),
            "year_ratio": compute_growth_ratio(12),
            "year_to_date": F.sum("sales").over(ytd_window),
        }
    )


def daily_moving_average(lines: DataFrame, key: str, days: int = 30) -> DataFrame:
    """Return zero-filled daily sales per key, with a trailing moving average and a running total.

    Missing dates are generated from the preceding observed date, avoiding a calendar table join.
    """
    next_date = F.lead("order_date").over(Window.partitionBy(key).orderBy("order_date"))
    gap = F.coalesce(F.datediff(next_date, "order_date") - 1, F.lit(0))
    observed = sales_by(lines, key, "order_date").withColumn("gap", gap)
    filled = observed.withColumn("offset", F.explode(F.sequence(F.lit(0), "gap")))
    series = filled.select(
        key,
        F.date_add("order_date", "offset").alias("date"),
        F.when(F.col("offset") == 0, F.col("sales")).otherwise(0).alias("sales"),
    )
    date_window = Window.partitionBy(key).orderBy("date")
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative = series.withColumn(
        "running_total", F.sum("sales").over(cumulative_window)
    )
    trailing_sum = F.col("running_total") - F.lag("running_total", days, 0).over(
        date_window
    )
    average = safe_divide(
        trailing_sum, F.least(F.row_number().over(date_window), F.lit(days))
    )
    return cumulative.select(
        key, "date", "sales", average.alias("moving_average"), "running_total"
    )


def shipping_delays(lines: DataFrame, *keys: str) -> DataFrame:
    """Summarize days from order to shipment per key.

    Negative delays are counted in ``early_lines`` and excluded from the delay statistics. Exact
    percentiles come from a histogram of delays, which stays small for any number of lines.
    """
    delay = F.col("delay")
    dated = filter_not_null(lines, *keys, "order_date", "ship_date")
    histogram = dated.groupBy(
        *keys, F.datediff("ship_date", "order_date").alias("delay")
    ).count()
    valid_count = F.when(delay >= 0, F.col("count"))
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(valid_count).over(window.orderBy(delay)),
            "all": F.sum(valid_count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("all") * percent, delay))

    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("line_count"),
        total(F.when(delay < 0, F.col("count"))).alias("early_lines"),
        safe_divide(F.sum(valid_count * delay), F.sum(valid_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max(F.when(delay >= 0, delay)).alias("max_days"),
    )
