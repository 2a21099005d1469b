"""Queries for individual forecasting steps, plus linear and random forest fits of daily sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.frames import cast_decimals_to_double
from tillstar.functions.dates import CALENDAR_FEATURES, calendar_features, day_number
from tillstar.operators import daily_trend, monthly_forecast, regression
from tillstar.operators.joins import mining_sums
from tillstar.operators.sampling import held_out, md5_sampling_hash
from tillstar.plans import mining
from tillstar.plans.publishing import table_sizes
from tillstar.sources.scratch import materialize, create_scratch_folder
from tillstar.sources.warehouse import open_star

# Exclude day_of_year: fully grown trees would overfit by memorizing individual days.
_SEASONAL_FEATURES = ("month", "year", "quarter")


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales keyed by month-start date."""
    return cast_decimals_to_double(_load_monthly_sales(spark, folder))


def months_to_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end dates for the 12 months after the latest month with sales."""
    return monthly_forecast.future_months(_load_monthly_sales(spark, folder))


def aligned_linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear forecast using month-start dates for both observed and future months."""
    features_df = monthly_forecast.feature_table(
        _load_monthly_sales(spark, folder), anchor="start"
    )
    return cast_decimals_to_double(
        monthly_forecast.linear_forecast(features_df).table.drop("held_out")
    )


def aligned_series_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot :func:`aligned_linear_forecast` into actual and predicted series for charting."""
    return monthly_forecast.to_long_format(aligned_linear_forecast(spark, folder))


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales sorted by order date."""
    return cast_decimals_to_double(_load_daily_sales(spark, folder)).orderBy(
        "order_date"
    )


def numbered_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with the ordinal day number used to fit the trend."""
    return cast_decimals_to_double(_load_daily_sales(spark, folder)).withColumn(
        "day_number", day_number("order_date")
    )


def days_to_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 forecast dates, starting on the latest date with sales."""
    last_date_df = (
        _load_daily_sales(spark, folder)
        .agg(F.max("order_date").alias("last_date"))
        .dropna()
    )
    return daily_trend.with_future_days(last_date_df).select("date")


def daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with the four calendar features."""
    return cast_decimals_to_double(_load_daily_features(spark, folder))


def daily_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with a holdout flag for an exact 80/20 train/test split."""
    daily_sales_df = materialize(_load_daily_sales(spark, folder))
    is_test = held_out(daily_sales_df, "order_date", md5_sampling_hash("order_date"))
    return cast_decimals_to_double(daily_sales_df.withColumn("held_out", is_test))


def daily_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with least-squares predictions from the calendar features."""
    features_df = materialize(_load_daily_features(spark, folder))
    return _with_predictions(
        features_df, regression.fit_linear(features_df, CALENDAR_FEATURES, "sales")
    )


def daily_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with random forest predictions from month, year and quarter."""
    features_df = materialize(_load_daily_features(spark, folder))
    return _with_predictions(
        features_df, regression.fit_forest(features_df, _SEASONAL_FEATURES, "sales")
    )


def daily_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily random forest's feature importances for month, year and quarter."""
    features_df = materialize(_load_daily_features(spark, folder))
    model = regression.fit_forest(features_df, _SEASONAL_FEATURES, "sales")
    return monthly_forecast.importance_table(spark, model)


def daily_mining_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily mining job and return row counts for its three output tables."""
    return table_sizes(
        mining.run_daily_mining(spark, folder, create_scratch_folder(spark, "mining"))
    )


def _with_predictions(
    features_df: DataFrame, model: regression.LinearModel | regression.ForestModel
) -> DataFrame:
    return cast_decimals_to_double(
        model.predict(features_df, "predicted_sales").drop(*CALENDAR_FEATURES)
    )


def _load_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    return _load_daily_sales(spark, folder).withColumns(calendar_features("order_date"))


def _load_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_forecast.monthly_sales(mining_sums(open_star(spark, folder)))


def _load_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return daily_trend.daily_sales(open_star(spark, folder))
