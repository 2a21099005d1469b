"""Tiling for pairwise comparison in groups of any size, and union-find for dropping redundant edges."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.frames import join_skewed_to_aggregate


def assign_tiles(
    df: DataFrame,
    keys: Sequence[str],
    row_id: Column,
    bucket_size: int,
    resolved: Column | bool = False,
) -> DataFrame:
    """Split each group into tiles of up to about ``2 * bucket_size`` rows that cover all pairs.

    Large groups are hashed by ``row_id`` into buckets (the ``side`` column), and each pair of
    buckets forms a ``tile``. Rows in the same bucket share several tiles; ``inner`` marks the one
    in which to compare them. Rows that are ``resolved`` need no comparison with each other, so
    their (closed) buckets are paired only with unresolved (open) ones.
    """
    resolved = F.lit(resolved).eqNullSafe(True)
    bucket_counts = df.groupBy(*keys).agg(
        F.ceil(F.count_if(~resolved) / bucket_size).alias("open"),
        F.ceil(F.count_if(resolved) / bucket_size).alias("closed"),
    )
    num_open = F.col("open")
    bucket = F.col("side")
    other_bucket = F.col("facing")
    num_buckets = num_open + F.col("closed")
    with_counts = join_skewed_to_aggregate(
        df, bucket_counts.filter(num_buckets > 2), keys, "left"
    )
    with_counts = with_counts.fillna({"open": 1, "closed": 0}).filter(num_open > 0)

    row_hash = F.xxhash64(row_id, num_buckets)
    step = F.col("step")
    is_closed = resolved & (num_buckets > 1)
    bucket_expr = F.when(is_closed, num_open + F.pmod(row_hash, "closed")).otherwise(
        F.pmod(row_hash, num_open)
    )
    num_copies = F.when(is_closed, num_open).otherwise(
        F.greatest(num_buckets - 1, F.lit(1))
    )
    bucketed = with_counts.withColumn("side", bucket_expr)
    replicated = bucketed.withColumn(
        "step", F.explode(F.sequence(F.lit(1), num_copies))
    )
    other_bucket_expr = F.when(is_closed, step - 1).otherwise(
        (bucket + step) % num_buckets
    )
    return replicated.withColumn("facing", other_bucket_expr).select(
        *df.columns,
        (
            F.least(bucket, other_bucket) * num_buckets
            + F.greatest(bucket, other_bucket)
        ).alias("tile"),
        bucket,
        (step == 1).alias("inner"),
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to a union-find forest that maps each node to its component's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
