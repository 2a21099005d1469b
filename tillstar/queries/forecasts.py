"""Queries for sales forecasts, model interpretation, error metrics and the two mining jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.frames import cast_decimals_to_double, union_by_name
from tillstar.operators import daily_trend, joins, monthly_forecast, regression
from tillstar.operators.sampling import train_test_split
from tillstar.plans import mining
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.warehouse import open_star


def monthly_sales_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales with calendar features, the train/test split and 12 future dates."""
    return cast_decimals_to_double(_features(spark, folder))


def forecast_monthly_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Return least-squares predictions for all observed months and the next 12."""
    return cast_decimals_to_double(
        monthly_forecast.linear_forecast(_features(spark, folder)).table
    )


def forecast_monthly_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Return random forest predictions for all observed months and the next 12."""
    return cast_decimals_to_double(
        monthly_forecast.forest_forecast(_features(spark, folder)).table
    )


def linear_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's four coefficients, ranked in descending order."""
    forecast = monthly_forecast.linear_forecast(_features(spark, folder))
    return monthly_forecast.coefficient_table(spark, forecast.model)


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the four calendar features by random forest feature importance."""
    forecast = monthly_forecast.forest_forecast(_features(spark, folder))
    return monthly_forecast.importance_table(spark, forecast.model)


def forecast_series_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the linear forecast into actual and predicted series for charting."""
    return monthly_forecast.to_long_format(forecast_monthly_linear(spark, folder))


def forecast_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return error metrics for the linear and random forest models on the holdout months."""
    return monthly_forecast.holdout_scores(_features(spark, folder))


def forecast_linear_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast 12 months of sales with a separate linear model per state."""
    lines_df = joins.with_time_and_customer(open_star(spark, folder))
    return monthly_forecast.forecast_by_key(
        lines_df, "state", regression.predict_linear_per_group
    )


def forecast_forest_per_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast 12 months of sales with a separate random forest per sub-category."""
    lines_df = joins.with_time_and_product(open_star(spark, folder))
    return monthly_forecast.forecast_by_key(
        lines_df, "sub_category", regression.predict_forest_per_group
    )


def forecast_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales history and a 30-day linear trend forecast."""
    daily_sales_df = daily_trend.daily_sales(open_star(spark, folder))
    return cast_decimals_to_double(daily_trend.history_and_forecast(daily_sales_df))


def backtest_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the 30-day trend forecast with a cutoff at the start of each historical month."""
    return cast_decimals_to_double(
        daily_trend.backtest(daily_trend.daily_sales(open_star(spark, folder)))
    )


def product_daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a daily sales trend per product and extrapolate it over a 30-day horizon."""
    return daily_trend.forecast_trend_by_key(
        joins.with_time(open_star(spark, folder)), "product_id"
    )


def split_facts_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly assign all fact rows to an exact, reproducible 80/20 train/test split."""
    facts_df = open_star(spark, folder).facts.select("sales_id", "sales")
    return cast_decimals_to_double(train_test_split(facts_df, "sales_id"))


def run_monthly_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly mining job and summarize its five output tables."""
    outputs = mining.run_monthly_mining(
        spark, folder, create_scratch_folder(spark, "mining")
    )
    return cast_decimals_to_double(mining.summarize_mining_outputs(outputs))


def run_daily_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily mining job and return the union of its three output tables."""
    outputs = mining.run_daily_mining(
        spark, folder, create_scratch_folder(spark, "mining")
    )

    def read_output(
        output_name: str, table: str, item_col: str, sales_col: str, *extra_cols: str
    ) -> DataFrame:
        return outputs.read(table).select(
            F.lit(output_name).alias("output_name"),
            F.col(item_col).cast("string").alias("item"),
            F.col(sales_col).cast("double").alias("sales"),
            *extra_cols,
        )

    return union_by_name(
        [
            read_output(
                "segments",
                "segments",
                "customer_id",
                "total_sales",
                "total_orders",
                "cluster",
            ),
            read_output("history", "daily_history", "order_date", "sales"),
            read_output("forecast", "daily_forecast", "date", "predicted_sales"),
        ]
    )


def _features(spark: SparkSession, folder: str) -> DataFrame:
    aggregated_df = joins.mining_sums(open_star(spark, folder))
    return monthly_forecast.feature_table(monthly_forecast.monthly_sales(aggregated_df))
