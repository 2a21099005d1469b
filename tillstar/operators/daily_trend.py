"""Linear trends in daily sales, fitted with Spark's regression aggregates.

Missing days are not filled in, observed days are weighted equally, and a single day gives a zero
slope. A forecast starts on the last observed date, not after it, and may be negative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InputError
from tillstar.frames import union_by_name
from tillstar.functions.columns import ColumnOrName
from tillstar.functions.dates import day_number
from tillstar.functions.numbers import safe_divide, total
from tillstar.operators.aggregates import sales_by
from tillstar.operators.ordering import running_totals
from tillstar.sources.scratch import materialize
from tillstar.star import Star

HORIZON_DAYS = 30


def daily_sales(star: Star) -> DataFrame:
    """Sum ``sales`` by ``order_date``. Facts are pre-aggregated by time key before the join."""
    return sales_by(
        sales_by(star.facts, "time_id").join(star.times, "time_id"), "order_date"
    )


def fit_linear_trends(daily_df: DataFrame, *keys: str) -> DataFrame:
    """Fit a linear trend per key, as a ``slope`` through (``mean_day``, ``mean_sales``)."""
    day = day_number("order_date")
    sales = F.col("sales").cast("double")
    trends = daily_df.groupBy(*keys).agg(
        F.count("*").alias("observed_days"),
        F.max("order_date").alias("last_date"),
        F.coalesce(F.regr_slope(sales, day), F.lit(0.0)).alias("slope"),
        F.avg(day).alias("mean_day"),
        F.avg(sales).alias("mean_sales"),
    )
    return trends.filter(F.col("observed_days") > 0)


def trend_value_at(date: ColumnOrName) -> Column:
    """Evaluate each row's fitted trend at ``date``."""
    return F.col("mean_sales") + F.col("slope") * (day_number(date) - F.col("mean_day"))


def with_future_days(df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Explode each row into ``horizon`` consecutive ``date`` values, starting at ``last_date``."""
    if horizon < 1:
        raise InputError(f"Cannot forecast {horizon} days")
    steps = df.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
    return steps.withColumn("date", F.date_add("last_date", "step")).drop("step")


def trend_forecast(daily_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Extrapolate the daily sales trend over ``horizon`` days. Empty input returns no rows."""
    return with_future_days(fit_linear_trends(daily_df), horizon).select(
        "date", trend_value_at("date").alias("predicted_sales"), "observed_days"
    )


def history_and_forecast(daily_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Union daily sales with their :func:`trend_forecast`, labelling each row with ``kind``."""
    history = daily_df.select(
        F.lit("history").alias("kind"),
        F.col("order_date").alias("date"),
        F.col("sales").alias("total_sales"),
    )
    forecast = trend_forecast(daily_df, horizon).withColumn("kind", F.lit("forecast"))
    return union_by_name([history, forecast]).select(
        "kind",
        "date",
        day_number("date").alias("day_number"),
        "total_sales",
        "predicted_sales",
    )


def forecast_trend_by_key(
    lines: DataFrame, key: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Fit a trend per key and predict the first and last day of a horizon shared by all keys."""
    trends = materialize(fit_linear_trends(sales_by(lines, key, "order_date"), key))
    start_date = F.lit(trends.agg(F.max("last_date")).first()[0]).cast("date")
    return trends.select(
        key,
        "observed_days",
        "slope",
        trend_value_at(start_date).alias("predicted_first"),
        trend_value_at(F.date_add(start_date, horizon - 1)).alias("predicted_last"),
    )


def backtest(daily_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Backtest the forecast from the first day of each month, scoring it on the observed days.

    Each cutoff's regression needs only five sums over the preceding days. Running totals provide
    these for all cutoffs at once, which avoids reprocessing the history for each one.
    """
    daily_df = materialize(daily_df)
    months_back = F.explode(F.sequence(F.lit(0), F.lit(horizon // 28)))
    test_df = (
        daily_df.withColumn("back", months_back)
        .withColumn(
            "cutoff", F.add_months(F.trunc("order_date", "month"), -F.col("back"))
        )
        .filter(F.datediff("order_date", "cutoff") < horizon)
    )
    x = day_number("order_date").cast("decimal(8,0)")
    y = F.col("sales").cast("decimal(24,4)")
    terms = {"n": F.lit(1), "x": x, "xx": x * x, "y": y, "xy": x * y}
    # A day is training data for every cutoff from the next month on. Test cutoffs are unioned in
    # with null terms so that those following a month without sales are still included.
    next_month = F.add_months(F.trunc("order_date", "month"), 1).alias("cutoff")
    cutoff_terms = union_by_name(
        [
            daily_df.withColumns(terms).select(next_month, *terms),
            test_df.select("cutoff"),
        ]
    )
    per_month = cutoff_terms.groupBy("cutoff").agg(
        *[total(name).alias(name) for name in terms]
    )
    cumulative_sums = running_totals(
        per_month, ["cutoff"], {name: name for name in terms}
    )

    n, x, xx, y, xy = map(F.col, terms)
    trends = cumulative_sums.filter(n > 1).select(
        "cutoff",
        n.alias("train_days"),
        safe_divide(n * xy - x * y, n * xx - x * x).alias("slope"),
        safe_divide(x, n).alias("mean_day"),
        safe_divide(y, n).alias("mean_sales"),
    )
    predicted = trend_value_at("order_date")
    return (
        test_df.join(trends, "cutoff")
        .groupBy("cutoff", "train_days")
        .agg(
            F.count("*").alias("test_days"),
            F.sum("sales").alias("actual_sales"),
            F.sum(predicted).alias("predicted_sales"),
            F.avg(F.abs(F.col("sales") - predicted)).alias("mean_absolute_error"),
        )
    )
