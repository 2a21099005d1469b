"""Test forecasts against synthetic trends, NumPy's least squares and holdout months."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import shop
from tests.support import assert_same_rows, get_data_folder, rows, fetch_sql_rows
from tillstar.errors import InputError, ModelFailure, NotEnoughData
from tillstar.frames import create_small_df
from tillstar.operators import daily_trend, monthly_forecast, regression, solvers
from tillstar.plans import mining
from tillstar.queries import forecast_steps, forecasts
from tillstar.queries.common_sql import DATED_FACTS, TOTAL
from tillstar.queries.forecasts_sql import FORECAST_MONTHLY_LINEAR
from tillstar.schemas import DATE, MONEY_TOTAL, schema


def build_features(spark, sales, **options):
    months = [
        (date(2015 + n // 12, n % 12 + 1, 1), Decimal(s)) for n, s in enumerate(sales)
    ]
    series = create_small_df(spark, months, schema(date=DATE, sales=MONEY_TOTAL))
    return monthly_forecast.feature_table(series, **options)


def assert_forest_fits(actual, fitted, predictions):
    assert min(actual) <= min(predictions) and max(predictions) <= max(actual)
    assert np.mean((np.array(actual) - fitted) ** 2) <= np.var(actual) / 2


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(-3, 3)] * 4), min_size=1, max_size=8))
def test_least_squares_returns_minimum_norm_solution(samples):
    matrix = np.array([(1, *sample) for sample in samples])
    centred = matrix[:, 1:] - matrix[:, 1:].mean(axis=0)
    expected = np.linalg.lstsq(centred[:, :3], centred[:, 3], rcond=1e-10)[0]
    intercept, *weights = solvers.least_squares((matrix[:, :4].T @ matrix).tolist())
    assert weights == pytest.approx(expected, abs=1e-7)
    fitted = matrix[:, :4] @ [intercept, *weights]
    assert fitted.sum() == pytest.approx(matrix[:, 4].sum(), abs=1e-7)


def test_linear_forecast_recovers_synthetic_trend_exactly(spark):
    forecast = monthly_forecast.linear_forecast(
        build_features(spark, range(1010, 1490, 10))
    )
    coefficients_df = monthly_forecast.coefficient_table(spark, forecast.model)
    assert rows(coefficients_df, "coefficient_rank", "feature", "coefficient") == [
        (1, "year", 120),
        (2, "month", 10),
        (3, "day_of_year", 0),
        (4, "quarter", 0),
    ]
    assert rows(forecast.table)[-1] == (date(2019, 12, 31), None, None, 1600)


def test_future_dates_anchor_to_month_start_or_end(spark):
    def get_future_dates(anchor):
        features = build_features(spark, range(12), horizon=2, anchor=anchor)
        return [day for (day,) in rows(features.filter("subset = 'future'"), "date")]

    assert get_future_dates("end") == [date(2016, 1, 31), date(2016, 2, 29)]
    assert get_future_dates("start") == [date(2016, 1, 1), date(2016, 2, 1)]
    with pytest.raises(InputError):
        get_future_dates("middle")


@pytest.mark.parametrize(
    "fit", [monthly_forecast.linear_forecast, monthly_forecast.forest_forecast]
)
def test_forecast_is_flat_for_two_months_of_data_and_raises_for_one(spark, fit):
    forecast_df = fit(build_features(spark, ["0.1", "0.7"])).table
    [(train_sales,)] = rows(forecast_df.filter("NOT held_out"), "actual_sales")
    assert rows(forecast_df, "predicted_sales") == [(float(train_sales),)] * 14
    with pytest.raises(NotEnoughData, match="two months"):
        fit(build_features(spark, [5]))


def test_fit_linear_rejects_non_integer_features(spark):
    with pytest.raises(InputError, match="half"):
        regression.fit_linear(
            spark.range(3).selectExpr("id", "id / 2 AS half"), ["half"], "id"
        )


def test_monthly_forest_is_deterministic_and_ignores_holdout_sales(spark):
    rng = random.Random(3)
    features = build_features(
        spark, [500 * (n // 12) + rng.randrange(300) for n in range(50)]
    )
    first = monthly_forecast.forest_forecast(features)
    masked_df = features.withColumn(
        "sales", F.when(F.col("subset") == "train", F.col("sales"))
    )
    second = monthly_forecast.forest_forecast(masked_df.repartition(5))
    predictions = rows(first.table, "date", "predicted_sales")
    assert predictions == rows(second.table, "date", "predicted_sales")
    assert first.model.importances["year"] > 0.8


def test_forest_and_linear_forecasts_cover_same_months(spark, awkward):
    forecast_rows = rows(forecasts.forecast_monthly_forest(spark, awkward))
    expected = fetch_sql_rows(awkward, FORECAST_MONTHLY_LINEAR)
    assert_same_rows([row[:3] for row in forecast_rows], [row[:3] for row in expected])
    _, actual, _, fitted = zip(*[row for row in forecast_rows if row[2] is False])
    assert_forest_fits(actual, fitted, [row[3] for row in forecast_rows])


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (forecasts.forest_feature_importance, 4),
        (forecast_steps.daily_feature_importance, 3),
    ],
)
def test_feature_importances_are_ranked_and_sum_to_one(spark, awkward, query, size):
    ranks, importances = zip(
        *rows(query(spark, awkward), "importance_rank", "importance")
    )
    assert ranks == (1, 2, 3, 4)[:size] and list(importances) == sorted(
        importances, reverse=True
    )
    assert sum(importances) == pytest.approx(1) and importances[-1] >= 0


def assert_holdout_scores_correct(spark, data_dir) -> list[float]:
    months = fetch_sql_rows(data_dir, FORECAST_MONTHLY_LINEAR)
    score_rows = rows(forecasts.forecast_holdout_scores(spark, data_dir))
    holdout_rows = [
        (day, actual, predicted)
        for day, actual, is_test, predicted in months
        if is_test
    ]
    assert_same_rows([row[:3] for row in score_rows], holdout_rows)
    actual, linear, forest = np.array([row[1:4] for row in score_rows]).T
    baseline = np.mean([row[1] for row in months if row[2] is False])
    rmses = [
        np.sqrt(np.mean((actual - predicted) ** 2))
        for predicted in (linear, forest, baseline)
    ]
    assert all(row[4:] == pytest.approx(rmses) for row in score_rows)
    return rmses


def test_both_models_beat_baseline_on_holdout_months(spark):
    rmses = assert_holdout_scores_correct(spark, get_data_folder("sf0.01"))
    assert max(rmses[:2]) < rmses[2]


def test_forest_fits_each_sub_category(spark, awkward):
    sql = f"""
        SELECT sub_category, date_trunc('month', order_date)::DATE, {TOTAL}::DOUBLE
        FROM {DATED_FACTS} JOIN dim_product USING (product_id)
        WHERE sub_category IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
        QUALIFY count(*) OVER (PARTITION BY sub_category) >= 24"""
    result = forecasts.forecast_forest_per_sub_category(spark, awkward)
    forecast_rows = rows(result)
    assert forecast_rows and forecast_rows == rows(result)
    assert_same_rows(
        [row[:3] for row in forecast_rows if row[2] is not None],
        fetch_sql_rows(awkward, sql),
    )
    for sub_category in {row[0] for row in forecast_rows}:
        _, _, actual, predicted = zip(
            *[row for row in forecast_rows if row[0] == sub_category]
        )
        assert actual[-12:] == (None,) * 12
        assert_forest_fits(actual[:-12], predicted[:-12], predicted)


def test_local_forest_approximates_mllib_and_generalizes_to_unseen_rows(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 8, (200, 2))
    ground_truth = 100.0 * (features[:, 0] > 3) + features[:, 1] ** 2
    labels = np.where(
        np.arange(200) < 150, ground_truth + rng.normal(0, 3, 200), np.nan
    )
    local_preds = solvers.forest_predictions(features, labels, trees=100, seed=42)
    records = [(n, *map(int, features[n]), float(labels[n])) for n in range(200)]
    df = spark.createDataFrame(records, "n int, a int, b int, label double")
    scored_df = regression.fit_forest(df, ["a", "b"], "label").predict(df)
    mllib_preds = np.array(rows(scored_df, "n", "prediction"))[:, 1]
    assert (
        np.abs(local_preds - ground_truth)[150:].mean() < 3
        and np.abs(local_preds - mllib_preds).mean() < 1
    )


def test_daily_forest_has_lower_mse_than_linear_fit(spark, awkward):
    def compute_mse(query):
        residual = F.col("sales") - F.col("predicted_sales")
        return query(spark, awkward).agg(F.avg(residual * residual)).first()[0]

    assert compute_mse(forecast_steps.daily_forest_fit) < compute_mse(
        forecast_steps.daily_linear_fit
    )


@pytest.mark.parametrize(
    ("size", "expected"), [(60, range(168, 228, 2)), (1, [50] * 30)]
)
def test_daily_trend_starts_on_last_observed_day(spark, size, expected):
    days = [(date(2020, 1, 1) + timedelta(n), Decimal(50 + 2 * n)) for n in range(size)]
    series = create_small_df(spark, days, schema(order_date=DATE, sales=MONEY_TOTAL))
    dates, predicted, _ = zip(*rows(daily_trend.trend_forecast(series)))
    assert dates[0] == days[-1][0] and predicted == pytest.approx(list(expected))


def test_mining_reports_failed_model_and_publishes_other_outputs(spark, store):
    store.publish(segments=spark.range(1))
    times = [shop.make_time_row(n, date(2021, n, 5)) for n in (1, 2, 3)]
    star = shop.star(
        spark, [shop.fact(n, time_id=n) for n in (1, 2, 3)], dim_time=times
    )
    outputs = mining.run_monthly_mining(spark, star, store.location)
    assert set(outputs.tables) == set(mining.MONTHLY_OUTPUTS) - {"segments"}
    assert "distinct points" in outputs.notes["failed_models"]["segments"]


def test_unexpected_model_error_keeps_previous_tables_and_fails_job(
    spark, store, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(monthly_forecast, "forest_forecast", raise_disk_full)
    store.publish(forest_forecast=spark.range(1))
    times = [shop.make_time_row(n, date(2021, n, 5)) for n in (1, 2, 3)]
    star = shop.star(
        spark, [shop.fact(n, time_id=n) for n in (1, 2, 3)], dim_time=times
    )
    with pytest.raises(ModelFailure, match="forest: disk full"):
        mining.run_monthly_mining(spark, star, store.location)
    assert rows(store.read("forest_forecast")) == [(0,)]
    assert store.read("linear_forecast").count() == 15
