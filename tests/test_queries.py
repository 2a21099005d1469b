"""Test every built-in query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import discover_queries, assert_matches_sql, get_data_folder
from tillstar.errors import NotEnoughData

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, (_, sql) in QUERIES.items() if sql]

# These queries fit a model, so they must raise NotEnoughData on empty tables.
QUERIES_REQUIRING_DATA = {
    "aligned_linear_forecast",
    "aligned_series_long",
    "daily_feature_importance",
    "daily_forest_fit",
    "daily_linear_fit",
    "daily_mining_sizes",
    "forecast_holdout_scores",
    "forecast_monthly_forest",
    "forecast_monthly_linear",
    "forecast_series_long",
    "forest_feature_importance",
    "linear_coefficients",
    "run_daily_mining",
    "run_monthly_mining",
    "score_customers_with_saved_model",
    "segment_customers",
    "segment_customers_by_order_id",
    "segment_profiles",
    "segment_reported_customers",
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward, empty):
    """Run the selected checks in a thread pool, since Spark is mostly idle on small tables."""
    data_dirs = {
        "sample": get_data_folder("sf0.001"),
        "awkward": awkward,
        "empty": empty,
    }

    def check_query(name: str, tables: str) -> None:
        query, sql = QUERIES[name]
        result = query(spark, data_dirs[tables])
        if sql:
            assert_matches_sql(result, sql, data_dirs[tables])
        else:
            result.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(8)
    futures: dict[tuple, Future] = {
        (case["name"], case["tables"]): pool.submit(check_query, **case)
        for case in cases
    }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_DATA]
)
def test_query_handles_empty_tables(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_DATA))
def test_model_query_raises_on_empty_tables(outcomes, name, tables):
    with pytest.raises(NotEnoughData):
        outcomes[name, tables].result()
