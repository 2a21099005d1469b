"""Monthly sales forecasts from calendar features: month, year, day of year and quarter.

Months without facts are not filled in, and a partial month is treated as complete. Observed months
are dated by their first day. By default, future months are dated by their last day to match the
existing reports; this shifts ``day_of_year`` by a month relative to the training data, which also
shifts the linear forecast. Pass ``anchor="start"`` for consistent dates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.errors import InputError, NotEnoughData
from tillstar.frames import create_small_df, union_by_name
from tillstar.functions.columns import explode_rows
from tillstar.functions.dates import CALENDAR_FEATURES, calendar_features, month_start
from tillstar.operators.aggregates import sales_by
from tillstar.operators.regression import (
    ForestModel,
    LinearModel,
    fit_forest,
    fit_linear,
)
from tillstar.operators.sampling import SEED, held_out_dates, md5_sampling_hash
from tillstar.schemas import DOUBLE, INT, TEXT, schema
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize

HORIZON = 12

Anchor = Literal["start", "end"]


@dataclass(frozen=True)
class Forecast:
    """A fitted model and its ``predicted_sales`` for every observed and future month."""

    model: LinearModel | ForestModel
    table: DataFrame


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sum ``sales`` by the stored year and month, with the first day of the month as ``date``."""
    months = sales_by(lines, "year", "month")
    return months.select(month_start("year", "month").alias("date"), "sales").dropna(
        subset="date"
    )


def future_months(
    series: DataFrame,
    horizon: int = HORIZON,
    anchor: Anchor = "end",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Generate a ``date`` for each of the ``horizon`` months after the end of each series."""
    if horizon < 1 or anchor not in ("start", "end"):
        raise InputError(f"Cannot date {horizon} future months by their {anchor!r}")
    latest_dates = (
        series.groupBy(*keys).agg(F.max("date").alias("latest")).dropna(subset="latest")
    )
    steps = latest_dates.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    first_day = F.add_months(F.trunc("latest", "month"), "step")
    date = F.last_day(first_day) if anchor == "end" else first_day
    return steps.select(*keys, date.alias("date"))


def feature_table(
    months: DataFrame, horizon: int = HORIZON, anchor: Anchor = "end", seed: int = SEED
) -> DataFrame:
    """Build features for observed and future months, labelled by ``subset``: train, test or future.

    A random 20% of the observed months is held out as the test set.
    """
    subset = F.when(held_out_dates(md5_sampling_hash("date", seed)), "test").otherwise(
        "train"
    )
    observed_df = materialize(months.withColumn("subset", subset))
    future_df = future_months(observed_df, horizon, anchor).withColumn(
        "subset", F.lit("future")
    )
    features = union_by_name([observed_df, future_df]).withColumns(
        calendar_features("date")
    )
    return features.select("date", *CALENDAR_FEATURES, "sales", "subset")


def linear_forecast(features: DataFrame) -> Forecast:
    """Fit a least squares regression on the training months of a :func:`feature_table`."""
    return _forecast(features, fit_linear)


def forest_forecast(features: DataFrame, seed: int = SEED) -> Forecast:
    """Fit a random forest on the training months of a :func:`feature_table`."""
    return _forecast(features, partial(fit_forest, seed=seed))


def _forecast(features: DataFrame, fit: Callable) -> Forecast:
    subset = F.col("subset")
    try:
        model = fit(features.filter(subset == "train"), CALENDAR_FEATURES, "sales")
    except NotEnoughData as error:
        raise NotEnoughData(
            "A monthly forecast needs sales in at least two months"
        ) from error
    predictions = model.predict(features, "predicted_sales").select(
        "date",
        F.col("sales").alias("actual_sales"),
        F.when(subset != "future", subset == "test").alias("held_out"),
        "predicted_sales",
    )
    return Forecast(model, predictions)


def coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Rank the coefficients by signed value in descending order."""
    return _rank_features(spark, model.coefficients, "coefficient")


def importance_table(spark: SparkSession, model: ForestModel) -> DataFrame:
    """Rank the feature importances in descending order."""
    return _rank_features(spark, model.importances, "importance")


def _rank_features(
    spark: SparkSession, values: dict[str, float], name: str
) -> DataFrame:
    sorted_features = sorted(values, key=lambda feature: (-values[feature], feature))
    rows = [
        (feature, values[feature], rank)
        for rank, feature in enumerate(sorted_features, 1)
    ]
    return create_small_df(
        spark, rows, schema(feature=TEXT, **{name: DOUBLE, f"{name}_rank": INT})
    )


def to_long_format(forecast: DataFrame) -> DataFrame:
    """Unpivot actual and predicted sales into two rows per date for the forecast chart."""
    series_columns = {
        "Actual Sales": "actual_sales",
        "Predicted Sales": "predicted_sales",
    }
    series_rows = (
        {"series": title, "sales": F.col(name).cast(DOUBLE)}
        for title, name in series_columns.items()
    )
    return forecast.select("date", explode_rows(series_rows))


def holdout_scores(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Return both models' test set predictions and root mean squared errors (RMSE).

    ``baseline_error`` is the RMSE of always predicting the training mean, which a model should beat.
    """
    linear, forest = run_concurrently(
        features.sparkSession,
        partial(linear_forecast, features),
        partial(forest_forecast, features, seed),
    )
    actual = F.col("sales").cast(DOUBLE)
    baseline = features.filter(F.col("subset") == "train").agg(F.avg(actual)).scalar()
    predictions = features.filter(F.col("subset") == "test").withColumn(
        "baseline_prediction", baseline
    )
    predictions = linear.model.predict(predictions, "linear_prediction")
    predictions = forest.model.predict(predictions, "forest_prediction")
    rmse_exprs = [
        F.sqrt(F.avg((F.col(f"{name}_prediction") - actual) ** 2)).alias(
            f"{name}_error"
        )
        for name in ("linear", "forest", "baseline")
    ]
    metrics = predictions.agg(*rmse_exprs).first().asDict()
    return predictions.select(
        "date", actual.alias("actual_sales"), "linear_prediction", "forest_prediction"
    ).withColumns({name: F.lit(value) for name, value in metrics.items()})


def forecast_by_key(
    lines: DataFrame,
    key: str,
    predict: Callable,
    min_months: int = 24,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each value of ``key`` that has at least ``min_months`` months with a separate model.

    ``predict`` is one of the per-group functions in the regression module. All observed months are
    used for training, and both observed and future months are dated by their first day.
    """
    monthly_totals = sales_by(
        lines.withColumn("date", F.trunc("order_date", "month")), key, "date"
    )
    series_window = Window.partitionBy(key)
    history_df = monthly_totals.withColumns(
        {
            "months": F.count("*").over(series_window),
            "latest": F.max("date").over(series_window),
        }
    )
    # Explode each series' latest month into its future months so the totals are read only once.
    steps = F.sequence(
        F.lit(0), F.when(F.col("date") == F.col("latest"), horizon).otherwise(0)
    )
    months = (
        history_df.filter(F.col("months") >= min_months)
        .withColumn("step", F.explode(steps))
        .select(
            key,
            F.add_months("date", "step").alias("date"),
            F.when(F.col("step") == 0, F.col("sales").cast(DOUBLE)).alias(
                "actual_sales"
            ),
        )
    )
    features = months.withColumns(calendar_features("date"))
    predictions = predict(
        features, key, CALENDAR_FEATURES, "actual_sales", "predicted_sales"
    )
    return predictions.drop(*CALENDAR_FEATURES)
