"""Partition vectors into overlapping clusters that each fit in one task.

Oversized clusters are split recursively with spherical k-means. Centres are fitted on a bounded
sample of the cluster, and then every member is assigned. A vector near a boundary is assigned to
the clusters on both sides. Near-duplicates stay together, however many there are.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.vector_graph import cosine_similarity, to_scaled_matrix, l2_normalize
from tillstar.sources.scratch import materialize

MAX_CENTRES = 256
SAMPLE_ROWS = 16 * MAX_CENTRES

_KMEANS_ITERATIONS = 8
_LANE_ROWS = 16384

# A cluster that retains more than this fraction of its parent's members is not split again.
_MAX_CHILD_SIZE_RATIO = 0.9


def build_overlapping_clusters(
    nodes: DataFrame, max_size: int, overlap: int, reach: float
) -> DataFrame:
    """Return ``node``, ``vector`` and ``cluster`` rows, starting from one cluster per ``space``.

    Each split assigns a vector to its ``overlap`` nearest centres, excluding any whose Euclidean
    distance exceeds that of the nearest by more than ``reach``. A cluster ends up with more than
    ``max_size`` members only if they cannot be separated at that distance.
    """
    members = nodes.select("node", "vector", F.col("space").alias("cluster"))
    members = members.withColumn("parent_size", F.lit(float("inf")))
    finalized = members.limit(0)
    while True:
        size = F.col("count")
        sizes = members.groupBy("cluster", "parent_size").count()
        oversized = sizes.filter(
            (size > max_size) & (size <= _MAX_CHILD_SIZE_RATIO * F.col("parent_size"))
        )
        oversized = materialize(oversized.drop("parent_size"))
        if oversized.isEmpty():
            return finalized.unionByName(members).drop("parent_size")
        finalized = finalized.unionByName(
            members.join(oversized, "cluster", "left_anti")
        )
        members = materialize(
            _split_clusters(
                members.join(oversized, "cluster"), max_size, overlap, reach
            )
        )


def find_clique_cores(
    members: DataFrame, max_size: int, min_cosine: float
) -> DataFrame:
    """Return each ``node`` near the centre of an oversized cluster, with that cluster as ``core``.

    These nodes are within half the threshold angle of the centre, so each core forms a clique.
    """
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def select_core_members(
        vectors: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(
            cosine_similarity(vectors, centres.astype(float)) >= half_angle_cosine
        )

    oversized = materialize(
        members.groupBy("cluster").count().filter(F.col("count") > max_size)
    )
    core_members = _assign_to_centres(
        members.join(oversized, "cluster"), lambda size: 1, select_core_members, reach=0
    )
    return materialize(core_members.groupBy("node").agg(F.min("cluster").alias("core")))


def _split_clusters(
    members: DataFrame, max_size: int, overlap: int, reach: float
) -> DataFrame:
    def get_num_centres(size: int) -> int:
        return min(max(2 * size // max_size, 4) * overlap, MAX_CENTRES)

    assigned = _assign_to_centres(
        members,
        get_num_centres,
        partial(_find_nearest_centres, overlap=overlap, reach=reach),
        reach,
    )
    return assigned.select(
        "node",
        "vector",
        F.xxhash64("cluster", "centre").alias("cluster"),
        F.col("count").cast("double").alias("parent_size"),
    )


def _assign_to_centres(
    members: DataFrame,
    get_num_centres: Callable[[int], int],
    assign_fn: Callable,
    reach: float,
) -> DataFrame:
    """Fit centres per cluster and emit a row per member and ``centre`` chosen by ``assign_fn``."""

    def fit(sample: pa.Table) -> pa.Table:
        points = l2_normalize(to_scaled_matrix(sample.sort_by("draw")["vector"]))
        centres = fit_centres(
            points, get_num_centres(sample["count"][0].as_py()), reach
        )
        return sample.select(["cluster", "count"])[:1].append_column(
            "centres", [[bytes(centres)]]
        )

    def assign(bucket: pa.Table, fitted: pa.Table) -> pa.Table:
        rows = centre_ids = np.zeros(0, np.int64)
        if len(bucket):
            vectors = to_scaled_matrix(bucket["vector"])
            centres = np.frombuffer(fitted["centres"][0].as_py(), np.float32)
            rows, centre_ids = assign_fn(vectors, centres.reshape(-1, vectors.shape[1]))
        return bucket.take(rows).append_column("centre", pa.array(centre_ids))

    num_salt_buckets = F.ceil(F.col("count") / _LANE_ROWS)
    rows = members.withColumn("draw", F.xxhash64("cluster", "vector"))
    sample = rows.filter(F.pmod("draw", "count") < SAMPLE_ROWS).groupBy("cluster")
    fitted = materialize(
        sample.applyInArrow(fit, "cluster long, count long, centres binary")
    )
    fitted = fitted.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salt_buckets - 1))
    )
    rows = rows.withColumn("lane", F.pmod("draw", num_salt_buckets))
    cogrouped = rows.groupBy("cluster", "lane").cogroup(
        fitted.groupBy("cluster", "lane")
    )
    return cogrouped.applyInArrow(
        assign, rows.withColumn("centre", F.col("lane")).schema
    )


def fit_centres(points: np.ndarray, num_centres: int, reach: float) -> np.ndarray:
    """Run spherical k-means seeded with the first points; deduplicate centres within ``reach``."""
    centres = points[:num_centres]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(sums, (points @ centres.T).argmax(axis=1), points)
        centres = l2_normalize(
            np.where(np.abs(sums).max(axis=1, keepdims=True) > 1e-6, sums, centres)
        )
        centres = centres[
            ~np.tril(_distances(centres, centres) <= reach, -1).any(axis=1)
        ]
    return centres


def _find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray, overlap: int, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    distances = _distances(l2_normalize(vectors), centres)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :overlap]
    nearest_distances = np.take_along_axis(distances, nearest, axis=1)
    rows, ranks = np.nonzero(nearest_distances <= nearest_distances[:, :1] + reach)
    return rows, nearest[rows, ranks]


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * points @ centres.T).clip(min=0))
