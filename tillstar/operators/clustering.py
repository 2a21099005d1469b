"""Z-score standardization and k-means over non-null integer or decimal columns."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.errors import NotEnoughData
from tillstar.functions.columns import quoted
from tillstar.operators.sampling import SEED
from tillstar.session import run_concurrently

CLUSTERS = 3
MAX_ITERATIONS = 300
# K-means converges once no centre moves by more than this fraction of the interquartile range. An
# absolute tolerance would stop too early when one outlier customer compresses all other z-scores.
TOLERANCE = 1e-3
POINTS_PER_PARTITION = 100_000

Point = tuple[float, ...]


@dataclass(frozen=True)
class Scaler:
    """Per-column means and population standard deviations, computed over ``rows`` rows."""

    columns: tuple[str, ...]
    means: Point
    deviations: Point
    rows: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit the scaler. MLlib's is unsuitable because it uses the sample standard deviation."""
        row_count, sums, stddevs = df.agg(
            F.count("*"),
            F.struct(*map(F.sum, columns)),
            F.struct(*map(F.stddev_pop, columns)),
        ).first()
        means = tuple(float(value / row_count) if row_count else 0.0 for value in sums)
        return cls(
            tuple(columns), means, tuple(value or 0.0 for value in stddevs), row_count
        )

    def scores(self) -> list[Column]:
        """Return the z-score of each column, or 0 for a constant column."""
        return [F.expr(sql) for sql in self.gaps_from(self.means)]

    def gaps_from(self, origin: Point) -> list[str]:
        """Return SQL for each column's offset from ``origin``, in standard deviations.

        These are rebuilt every iteration, and SQL strings are far cheaper to build than Columns.
        """
        return [
            f"(double({quoted(name)}) - {coord!r}D) / {stddev!r}D" if stddev else "0D"
            for name, coord, stddev in zip(self.columns, origin, self.deviations)
        ]

    def unscale(self, scores: Sequence[float]) -> Point:
        """Convert z-scores back to a point in the original units."""
        return tuple(
            float(m + s * d) for s, m, d in zip(scores, self.means, self.deviations)
        )


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres in the original units. Distances are computed on standardized values."""

    scaler: Scaler
    centres: tuple[Point, ...]

    def cluster(self) -> Column:
        """Return the index of the nearest centre, breaking ties by lowest index."""
        distances = self._distances()
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def squared_distance(self) -> Column:
        """Return the squared distance to the nearest centre."""
        return F.array_min(self._distances())

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``cluster`` column with each row's cluster assignment."""
        return df.withColumn("cluster", self.cluster())

    def _distances(self) -> Column:
        offsets_by_centre = map(self.scaler.gaps_from, self.centres)
        sums = (
            " + ".join(f"power({offset}, 2)" for offset in offsets)
            for offsets in offsets_by_centre
        )
        return F.expr(f"array({', '.join(sums)})")


def fit_kmeans(
    df: DataFrame, scaler: Scaler, clusters: int = CLUSTERS, seed: int = SEED
) -> ClusterModel:
    """Fit k-means on z-scores. No cluster is empty, and centres are sorted in descending order."""
    models = fit_kmeans_models(df, scaler, [clusters], seed)
    if not models:
        raise NotEnoughData(
            f"{clusters} clusters need at least {clusters} distinct points; "
            f"the {scaler.rows} rows given have fewer"
        )
    return models[0]


def fit_kmeans_models(
    df: DataFrame, scaler: Scaler, cluster_counts: Sequence[int], seed: int = SEED
) -> list[ClusterModel]:
    """Fit, side by side, each number of clusters for which there are enough distinct points."""
    with _weighted_points(df, scaler) as points:
        quartiles = [
            F.percentile_approx(score, [0.25, 0.75]) for score in scaler.scores()
        ]
        distinct_count, *ranges = points.agg(F.count("*"), *quartiles).first()
        feasible = sorted(
            clusters for clusters in cluster_counts if clusters <= distinct_count
        )
        if not feasible:
            return []
        # One significant digit of the approximate IQR is enough, and is stable across runs.
        tolerance = TOLERANCE * float(f"{max(q3 - q1 for q1, q3 in ranges):.0e}")
        fit_tasks = [
            partial(_run_mllib, points, scaler, k, seed, tolerance) for k in feasible
        ]
        results = run_concurrently(df.sparkSession, *fit_tasks)

    models, lowest_cost = [], math.inf
    for clusters, (model, cost) in zip(feasible, results):
        # A higher cost than with fewer clusters means poor initialization; extend the last model.
        model = model if cost <= lowest_cost else models[-1]
        lowest_cost = min(lowest_cost, cost)
        while len(model.centres) < clusters:
            model = _add_farthest_centre(df.select(*scaler.columns), model)
            lowest_cost = df.agg(F.sum(model.squared_distance())).first()[0]
        models.append(
            replace(model, centres=tuple(sorted(model.centres, reverse=True)))
        )
    return models


def refine_centres(
    df: DataFrame, model: ClusterModel, iterations: int = MAX_ITERATIONS
) -> ClusterModel:
    """Run Lloyd's algorithm from given centres, which MLlib's DataFrame API does not support.

    Applying the returned model is the last of at most ``iterations`` assignment steps. Centres are
    computed from exact sums, so unchanged assignments give bit-identical centres regardless of
    partitioning. An empty cluster keeps its previous centre.
    """
    for _ in range(iterations - 1):
        means = _cluster_means(df, model)
        centres = tuple(
            means.get(cluster_id, old) for cluster_id, old in enumerate(model.centres)
        )
        if centres == model.centres:
            break
        model = replace(model, centres=centres)
    return model


@contextmanager
def _weighted_points(df: DataFrame, scaler: Scaler) -> Iterator[DataFrame]:
    """Yield the distinct points with their row count as ``weight``, cached until the context exits.

    MLlib samples initial centres per partition, so a seed is reproducible only with the same data
    layout. This layout depends only on the points, and deduplicating them prevents partition skew.
    """
    columns = scaler.columns
    num_partitions = scaler.rows // POINTS_PER_PARTITION + 1
    points = df.groupBy([F.col(name).cast("double").alias(name) for name in columns])
    weighted = points.agg(F.count("*").cast("double").alias("weight"))
    partitioned = weighted.repartition(
        num_partitions, F.xxhash64(*columns)
    ).sortWithinPartitions(*columns)
    try:
        yield partitioned.persist()
    finally:
        partitioned.unpersist()


def _run_mllib(
    points: DataFrame, scaler: Scaler, clusters: int, seed: int, tolerance: float
) -> tuple[ClusterModel, float]:
    """Fit MLlib k-means. Return a model without empty clusters and the sum of squared distances."""
    kmeans = KMeans(k=clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=tolerance)
    features = points.withColumn("features", array_to_vector(F.array(*scaler.scores())))
    fitted = kmeans.setWeightCol("weight").fit(features)
    centres_with_sizes = zip(fitted.clusterCenters(), fitted.summary.clusterSizes)
    centres = tuple(
        scaler.unscale(centre) for centre, size in centres_with_sizes if size
    )
    return ClusterModel(scaler, centres), fitted.summary.trainingCost


def _cluster_means(df: DataFrame, model: ClusterModel) -> dict[int, Point]:
    sums = df.groupBy(model.cluster()).agg(
        F.count("*"), *map(F.sum, model.scaler.columns)
    )
    return {
        cluster_id: tuple(float(value / size) for value in values)
        for cluster_id, size, *values in sums.collect()
    }


def _add_farthest_centre(points: DataFrame, model: ClusterModel) -> ClusterModel:
    """Seed a cluster at the farthest point. MLlib may return too few centres given far outliers."""
    farthest = points.orderBy(-model.squared_distance(), *points.columns).first()
    refined = refine_centres(
        points, replace(model, centres=(*model.centres, tuple(map(float, farthest))))
    )
    return replace(
        refined, centres=tuple(sorted(_cluster_means(points, refined).values()))
    )
