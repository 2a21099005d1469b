"""Segmentation tests using k-means invariants and a fixed-init NumPy reference implementation."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from tests.support import assert_same_rows, get_data_folder, rows, fetch_sql_rows
from tillstar.errors import InputError, NotEnoughData
from tillstar.frames import create_small_df
from tillstar.operators import segmentation
from tillstar.plans.mining import load_segment_model, save_segment_model
from tillstar.queries import forecasts, segments, segments_sql
from tillstar.queries.common_sql import FEED, MINING_VIEW, TOTAL, WIDE_VIEW
from tillstar.queries.forecasts_sql import FORECAST_DAILY_TREND
from tillstar.schemas import LONG, MONEY_TOTAL, TEXT, schema


def make_totals_df(spark, points):
    records = [
        (f"C-{n:04}", Decimal(sales), orders)
        for n, (sales, orders) in enumerate(points)
    ]
    totals_schema = schema(customer_id=TEXT, total_sales=MONEY_TOTAL, total_orders=LONG)
    return create_small_df(spark, records, totals_schema)


def extract_points(records) -> np.ndarray:
    return np.array([row[1:3] for row in records], dtype=float)


def squared_distances(points, centroids, training_points=None) -> np.ndarray:
    stddevs = (points if training_points is None else training_points).std(axis=0)
    scaled_diffs = (points[:, None] - np.array(centroids)) / np.where(
        stddevs, stddevs, 1
    )
    return (scaled_diffs**2).sum(axis=2)


def assert_converged(records, num_clusters=3):
    points = extract_points(records)
    labels = np.array([row[3] for row in records])
    assert set(labels) == set(range(num_clusters))
    centroids = [points[labels == n].mean(axis=0) for n in range(num_clusters)]
    assert (
        squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.99


@pytest.fixture(scope="module")
def stored(awkward):
    return fetch_sql_rows(awkward, segments_sql.CUSTOMER_TOTALS)


@pytest.mark.parametrize(
    ("query", "totals"),
    [
        (segments.segment_customers, segments_sql.CUSTOMER_TOTALS),
        (
            segments.segment_customers_by_order_id,
            segments_sql.CUSTOMER_TOTALS_BY_ORDER_ID,
        ),
        (
            segments.segment_reported_customers,
            f"SELECT customer_id, {TOTAL}::DOUBLE, count(segment) FROM {WIDE_VIEW} GROUP BY 1",
        ),
    ],
    ids=["dated", "by order id", "reported"],
)
def test_segmentation_preserves_totals_and_converges(spark, query, totals):
    actual = rows(query(spark, get_data_folder("sf0.01")))
    assert_same_rows(
        [row[:3] for row in actual], fetch_sql_rows(get_data_folder("sf0.01"), totals)
    )
    assert_converged(actual)


def test_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    rng = random.Random(1)
    centroids = [(20_000, 60)] * 30 + [(5_000, 30)] * 30 + [(100, 2)] * 30
    points = [(s + rng.randrange(90), n + rng.randrange(2)) for s, n in centroids]
    for num_partitions in (1, 7):
        df = segmentation.segment(
            make_totals_df(spark, points).repartition(num_partitions)
        ).table
        assert [row[3] for row in rows(df)] == [0] * 30 + [1] * 30 + [2] * 30


def test_extreme_outliers_do_not_cause_empty_clusters_or_early_stopping(spark):
    rng = random.Random(2)
    inliers = [
        (int(rng.lognormvariate(6, 1)), rng.randrange(1, 9)) for _ in range(1500)
    ]
    totals_df = make_totals_df(spark, [*inliers, (10**13, 10**11), (10**10, 10**8)])
    assert_converged(rows(segmentation.segment(totals_df, clusters=6).table), 6)


def test_segmentation_requires_at_least_k_distinct_points(spark):
    points = [(1, 5)] * 200 + [(2, 5), (9, 5)]
    totals_df = make_totals_df(spark, points)
    assert_converged(rows(segmentation.segment(totals_df).table))
    assert set(rows(segmentation.standard_scores(totals_df), "orders_score")) == {(0,)}
    assert set(rows(segmentation.compare_segment_counts(totals_df), "k")) == {
        (2,),
        (3,),
    }
    with pytest.raises(NotEnoughData, match="3 distinct points"):
        segmentation.segment(make_totals_df(spark, points[:-1]))


def reference_fixed_init_kmeans(records) -> list[int]:
    points = extract_points(records)
    sorted_points = extract_points(sorted(records, key=lambda row: (row[1], row[0])))
    centroids = [
        sorted_points[math.ceil(len(records) * sixths / 6) - 1] for sixths in (5, 3, 1)
    ]
    for _ in range(300):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = [
            points[labels == n].mean(0) if n in labels else centroids[n]
            for n in range(3)
        ]
    return labels.tolist()


def test_deterministic_init_matches_numpy_reference(spark, awkward, stored):
    actual = rows(segments.segment_with_deterministic_init(spark, awkward))
    assert_same_rows(
        actual,
        [(*row, n) for row, n in zip(stored, reference_fixed_init_kmeans(stored))],
    )


@pytest.mark.parametrize("sales", [[4], [4, 4, 4, 9], [0, 1, 2, 3, 4, 5]])
def test_deterministic_init_breaks_ties_and_keeps_empty_cluster_centroids(spark, sales):
    totals_df = make_totals_df(spark, [(amount, 1) for amount in sales])
    actual = rows(segmentation.segment_deterministically(totals_df).table)
    assert [row[3] for row in actual] == reference_fixed_init_kmeans(actual)


def test_reports_correct_cluster_sizes_and_inertia_for_each_k(spark, awkward, stored):
    points = extract_points(stored)
    z_scores = (points - points.mean(axis=0)) / points.std(axis=0)
    report = np.array(rows(segments.choose_segment_count(spark, awkward)))
    min_inertia = math.inf
    for k in range(2, 9):
        fit = report[report[:, 0] == k]
        distances = squared_distances(z_scores, fit[:, 3:5])
        assert np.bincount(distances.argmin(axis=1)).tolist() == fit[:, 2].tolist()
        assert len(fit) == k and fit[:, 5].sum() == pytest.approx(
            distances.min(axis=1).sum()
        )
        assert fit[:, 5].sum() <= 1.25 * min_inertia
        min_inertia = min(min_inertia, fit[:, 5].sum())


def test_segment_profiles_match_cluster_sizes_and_category_totals(
    spark, awkward, stored
):
    sql = f"""
        SELECT category, {TOTAL}::DOUBLE FROM {MINING_VIEW} JOIN dim_product USING (product_id)
        WHERE category IS NOT NULL GROUP BY 1"""
    category_sales = dict(fetch_sql_rows(awkward, sql))
    profiles = rows(segments.segment_profiles(spark, awkward))
    assert [row[:2] for row in profiles] == [
        (n, name) for n in range(3) for name in category_sales
    ]
    for name, sales in category_sales.items():
        metrics = np.array([row[2:] for row in profiles if row[1] == name])
        labels = squared_distances(extract_points(stored), metrics[:, 1:3]).argmin(
            axis=1
        )
        assert np.bincount(labels).tolist() == metrics[:, 0].tolist()
        assert [metrics[:, 3].sum(), *metrics[:, 4]] == pytest.approx([sales] * 4)


def test_feed_customers_are_scored_with_saved_model(spark, awkward, stored):
    sql = f"""
        SELECT customer_id, {TOTAL} + coalesce(any_value(total_sales), 0),
            count(*) + coalesce(any_value(total_orders), 0)
        FROM {FEED} LEFT JOIN ({segments_sql.CUSTOMER_TOTALS}) USING (customer_id)
        WHERE customer_id IS NOT NULL GROUP BY 1"""
    actual = rows(segments.score_customers_with_saved_model(spark, awkward))
    training_points = extract_points(stored)
    assert_same_rows([row[:3] for row in actual], fetch_sql_rows(awkward, sql))
    centroids = [centroid for _, *centroid in sorted({row[3:] for row in actual})]
    labels = squared_distances(
        extract_points(actual), centroids, training_points
    ).argmin(axis=1)
    assert len(centroids) == 3 and labels.tolist() == [row[3] for row in actual]
    training_labels = squared_distances(training_points, centroids).argmin(axis=1)
    for label, centroid in enumerate(centroids):
        assert training_points[training_labels == label].mean(axis=0) == pytest.approx(
            centroid
        )


def test_segment_model_save_load_round_trip(spark, store):
    with pytest.raises(InputError, match="No segment model"):
        load_segment_model(store)
    model = segmentation.segment_deterministically(
        make_totals_df(spark, [(1, 1), (7, 3), (9, 2)])
    ).model
    save_segment_model(store, model)
    assert load_segment_model(store) == model


def test_daily_mining_returns_segments_history_and_forecast(spark, awkward):
    actual = rows(forecasts.run_daily_mining(spark, awkward))
    customers = [row[1:] for row in actual if row[0] == "segments"]
    totals = fetch_sql_rows(awkward, segments_sql.CUSTOMER_TOTALS_BY_ORDER_ID)
    assert_same_rows([row[:3] for row in customers], totals)
    assert_converged(customers)
    sql = f"""
        SELECT kind, date::VARCHAR, coalesce(total_sales, predicted_sales), NULL, NULL
        FROM ({FORECAST_DAILY_TREND})"""
    assert_same_rows(
        [row for row in actual if row[0] != "segments"], fetch_sql_rows(awkward, sql)
    )
