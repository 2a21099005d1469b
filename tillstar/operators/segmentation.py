"""Customer segmentation: k-means on standardized total sales and order line counts.

Fitting scans the customer totals several times, so these functions materialize them first.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.frames import create_small_df
from tillstar.functions.columns import explode_rows
from tillstar.functions.numbers import total
from tillstar.operators.aggregates import aggregate_sales_and_lines, filter_not_null
from tillstar.operators.clustering import (
    CLUSTERS,
    ClusterModel,
    Scaler,
    fit_kmeans_models,
    fit_kmeans,
    refine_centres,
)
from tillstar.operators.customers import TOTAL_COLUMNS, to_customer_totals
from tillstar.operators.feed import deduplicate_lines
from tillstar.operators.joins import with_time
from tillstar.operators.ordering import number_rows
from tillstar.operators.sampling import SEED
from tillstar.schemas import DOUBLE, INT, LONG, schema
from tillstar.sources.scratch import materialize
from tillstar.star import Star

_FIT_REPORT_SCHEMA = schema(
    k=INT,
    cluster=INT,
    customer_count=LONG,
    centre_sales=DOUBLE,
    centre_orders=DOUBLE,
    within_squares=DOUBLE,
)


@dataclass(frozen=True)
class Segments:
    """A fitted model, and the totals it was fitted on with each customer's ``cluster``."""

    model: ClusterModel
    table: DataFrame


def standard_scores(totals: DataFrame) -> DataFrame:
    """Add ``sales_score`` and ``orders_score``, the z-scores used as clustering features."""
    totals = materialize(totals)
    scores = Scaler.fit(totals, TOTAL_COLUMNS).scores()
    return totals.withColumns(dict(zip(("sales_score", "orders_score"), scores)))


def segment(totals: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> Segments:
    """Cluster customers with k-means; cluster 0 has the highest spend.

    Raises an error if there are too few distinct totals.
    """
    totals = materialize(totals)
    model = fit_kmeans(totals, Scaler.fit(totals, TOTAL_COLUMNS), clusters, seed)
    return Segments(model, model.assign(totals))


def segment_deterministically(totals: DataFrame, clusters: int = CLUSTERS) -> Segments:
    """Cluster with deterministic initialization, so the same data always gives the same segments.

    Customers are split into equal-frequency bins by sales. Each centroid is initialized to the
    median customer of a bin, with centroid 0 in the highest bin.
    """
    ranked = number_rows(totals, ["total_sales", "customer_id"])
    scaler = Scaler.fit(ranked, TOTAL_COLUMNS)
    midpoint_numerators = range(2 * clusters - 1, 0, -2)
    ranks = [
        -(-scaler.rows * numerator // (2 * clusters))
        for numerator in midpoint_numerators
    ]
    medians = (
        ranked.filter(F.col("position").isin(ranks))
        .select("position", *TOTAL_COLUMNS)
        .collect()
    )
    centroids = {rank: tuple(map(float, point)) for rank, *point in medians}
    initial_model = ClusterModel(
        scaler, tuple(centroids.get(rank, scaler.means) for rank in ranks)
    )
    model = refine_centres(ranked, initial_model)
    return Segments(model, model.assign(ranked.drop("position")))


def compare_segment_counts(
    totals: DataFrame, k_values: Iterable[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Fit a model for each ``k`` that the data supports, and evaluate all models in one pass.

    Centroids and squared distances are in standardized units. Use the total of ``within_squares``
    for the elbow method: once it stops falling steeply, another segment adds little.
    """
    totals = materialize(totals)
    scaler = Scaler.fit(totals, TOTAL_COLUMNS)
    models = fit_kmeans_models(totals, scaler, list(k_values), seed)
    if not models:
        return create_small_df(totals.sparkSession, [], _FIT_REPORT_SCHEMA)
    sales_score, orders_score = scaler.scores()
    assignments = totals.select(
        explode_rows(
            {"k": len(model.centres), "cluster": model.cluster()} for model in models
        ),
        sales_score.alias("sales"),
        orders_score.alias("orders"),
    )
    return assignments.groupBy("k", "cluster").agg(
        F.count("*").alias("customer_count"),
        F.avg("sales").alias("centre_sales"),
        F.avg("orders").alias("centre_orders"),
        ((F.var_pop("sales") + F.var_pop("orders")) * F.count("*")).alias(
            "within_squares"
        ),
    )


def segment_profiles(
    star: Star, clusters: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return each segment's customer count, mean totals and sales per product category."""
    categories = star.products.select("product_id", "category")
    lines = filter_not_null(with_time(star), "customer_id").join(
        categories, "product_id", "left"
    )
    sums = aggregate_sales_and_lines(lines.groupBy("customer_id", "category"))
    customers = star.customers.select("customer_id", "segment")
    spending = materialize(sums.join(customers, "customer_id"))
    per_customer = spending.groupBy("customer_id", "segment").agg(
        F.sum("sales").alias("sales"), F.sum("lines").alias("lines")
    )
    assignments = segment(to_customer_totals(per_customer), clusters, seed).table

    cluster_sales = [
        total(F.when(F.col("cluster") == n, F.col("sales"))) for n in range(clusters)
    ]
    labelled = filter_not_null(spending, "category").join(assignments, "customer_id")
    per_category = labelled.groupBy("category").agg(
        F.array(*cluster_sales).alias("in_cluster"), total().alias("category_sales")
    )
    exploded = per_category.select(
        F.posexplode("in_cluster").alias("cluster", "sales"), "*"
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("customer_count"),
        *[
            (F.sum(name).cast("double") / F.count("*")).alias(f"mean_{name}")
            for name in TOTAL_COLUMNS
        ],
    )
    return exploded.join(cluster_stats, "cluster").select(
        "cluster", "category", *cluster_stats.columns[1:], "sales", "category_sales"
    )


def assign_feed_customer_segments(
    model: ClusterModel, totals: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add the feed's lines to its customers' totals and assign clusters without refitting."""
    lines = deduplicate_lines(
        filter_not_null(feed, "customer_id"), "customer_id", "sales"
    )
    deltas = lines.groupBy("customer_id").agg(
        total().alias("sales"), F.count("*").alias("lines")
    )
    updated_totals = deltas.join(totals, "customer_id", "left").select(
        "customer_id",
        (F.coalesce("total_sales", F.lit(0)) + F.col("sales")).alias("total_sales"),
        (F.coalesce("total_orders", F.lit(0)) + F.col("lines")).alias("total_orders"),
    )
    coordinates = zip(("centre_sales", "centre_orders"), zip(*model.centres))
    centroid_cols = {
        name: F.get(F.lit(list(values)), "cluster") for name, values in coordinates
    }
    return model.assign(updated_totals).withColumns(centroid_cols)
