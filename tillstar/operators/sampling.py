"""Deterministic, hash-based train/test splits with an exact test set size."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.errors import InputError
from tillstar.functions.columns import ColumnOrName, column

SEED = 42
TEST_FRACTION = 0.2

# Sampling hashes are in [0, 2**60). Each pass over the table determines the next 12 bits of the
# cutoff hash, until at most _MAX_CANDIDATE_ROWS candidates remain.
_HASH_BITS = 60
_BITS_PER_PASS = 12
_MAX_CANDIDATE_ROWS = 65_536


def sampling_hash(key: ColumnOrName, seed: int = SEED) -> Column:
    """Return a pseudorandom hash that depends only on the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _HASH_BITS)


def md5_sampling_hash(key: ColumnOrName, seed: int = SEED) -> Column:
    """Return the leading bits of the MD5 of ``seed:key``; slower, but portable across engines."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), column(key).cast("string")))
    return F.conv(F.substring(digest, 1, _HASH_BITS // 4), 16, 10).cast("long")


def held_out(
    df: DataFrame, key: str, row_hash: Column, share: float = TEST_FRACTION
) -> Column:
    """Return a predicate matching the ``ceil(share * n)`` rows of ``df`` with the lowest hashes.

    ``key`` must be unique. The cutoff is found by radix selection: each pass counts rows per hash
    bucket and narrows the search to one bucket, so the table is neither sorted nor shuffled. Two
    passes are enough for a trillion rows.
    """
    if not 0 < share <= 1:
        raise InputError(f"The test share must be above 0 and at most 1, not {share}")
    candidates = df.select(row_hash.alias("draw"), F.col(key).alias("key"))
    remaining = None
    for shift in range(_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        bucket = F.shiftright("draw", shift)
        counts = sorted(candidates.groupBy(bucket).count().collect())
        if not counts:
            return F.lit(False)
        remaining = remaining or math.ceil(
            Fraction(str(share)) * sum(size for _, size in counts)
        )
        for bucket_id, size in counts:
            if remaining <= size:
                break
            remaining -= size
        candidates = candidates.filter(bucket == bucket_id)
        if size <= _MAX_CANDIDATE_ROWS:
            break
    selected = candidates.orderBy("draw", "key").limit(remaining)
    cutoff = selected.agg(F.max(F.struct("draw", "key"))).first()[0]
    return (row_hash < cutoff.draw) | (
        (row_hash == cutoff.draw) & (F.col(key) <= F.lit(cutoff.key))
    )


def held_out_dates(row_hash: Column, share: float = TEST_FRACTION) -> Column:
    """Like :func:`held_out`, but use a window to rank a short series with one row per ``date``."""
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    window = Window.partitionBy(F.isnull("date"))
    row_index = F.row_number().over(window.orderBy(row_hash, "date")) - 1
    return row_index * denominator < F.count("*").over(window) * numerator


def train_test_split(
    df: DataFrame, key: str, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``subset``: ``test`` for exactly ``ceil(share * n)`` random rows, else ``train``.

    Unlike ``randomSplit``, the split has exact sizes and is independent of row order and
    partitioning.
    """
    is_test = held_out(df, key, sampling_hash(key, seed), share)
    return df.withColumn("subset", F.when(is_test, "test").otherwise("train"))
