"""Join hints and partition counts based on measured table sizes. These affect performance only.

Spark estimates sizes from compressed bytes, a poor predictor of memory use once rows are hashed or
sorted. The thresholds here are derived from Spark's own, so they follow the session configuration.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.frames import union_by_name
from tillstar.functions.numbers import total

# Approximate ratio of in-memory hash table size to Parquet file size.
_EXPANSION = 16
# Approximate ratio of in-memory hash table size to shuffle file size.
_SHUFFLE_EXPANSION = 4
# Assumed row size. At the default advisory partition size, this gives about 500,000 rows per task.
_ROW_BYTES = 128
_MIN_TASK_ROWS = 50_000


def get_broadcastable_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the tables small enough to broadcast, with broadcast hints applied.

    The default threshold is 160 MB in memory. No tables are returned if broadcasting is disabled.
    """
    spark = next(iter(tables.values())).sparkSession
    max_bytes = _EXPANSION * _get_conf_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )
    if max_bytes <= 0:
        return {}
    sizes = _estimate_hash_table_sizes(tables)
    return {
        name: F.broadcast(df) for name, df in tables.items() if sizes[name] <= max_bytes
    }


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; see :func:`get_broadcastable_tables`."""
    return get_broadcastable_tables({"table": table}).get("table", table)


def with_shuffle_hash_hints(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add shuffle hash join hints to large tables so each task holds only its own partition.

    The probe side is streamed, and Spark can still split skewed partitions. Without a hint, Spark
    would sort the probe side or broadcast a large table that compresses well. Hash tables cannot
    spill, so tables averaging over 256 MB in memory per partition (by default) fall back to a
    sort-merge join.
    """
    spark = next(iter(tables.values())).sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_bytes = num_partitions * _SHUFFLE_EXPANSION * _get_bytes_per_task(spark)
    sizes = _estimate_hash_table_sizes(tables)
    return {
        name: df.hint("shuffle_hash" if sizes[name] <= max_bytes else "merge")
        for name, df in tables.items()
    }


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small table; otherwise apply :func:`with_shuffle_hash_hints`."""
    tables = {"table": table}
    return (get_broadcastable_tables(tables) or with_shuffle_hash_hints(tables))[
        "table"
    ]


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the rows fit in one task, stopping the scan once the limit is exceeded."""
    return df.offset(_get_rows_per_task(df.sparkSession)).isEmpty()


def spread(df: DataFrame, num_rows: int, *keys: str) -> DataFrame:
    """Repartition about ``num_rows`` rows into small partitions by their grouping keys.

    Intended for high-cardinality keys, where map-side aggregation saves little and holds a task's
    entire input in memory. The subsequent aggregation needs no additional shuffle.
    """
    spark = df.sparkSession
    num_tasks = _estimate_task_count(spark, num_rows)
    if num_tasks <= 1:
        return df
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)


@contextmanager
def tasks_sized_for(table: DataFrame) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism to the table's row count.

    Unlike a repartition, this adds no shuffle and still lets Spark split skewed partitions. The
    overrides apply to the whole session until the block exits.
    """
    spark = table.sparkSession
    num_tasks = _estimate_task_count(spark, table.count())
    if num_tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    overrides = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_tasks),
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _estimate_task_count(spark: SparkSession, num_rows: int) -> int:
    return -(-num_rows // _get_rows_per_task(spark))


def _get_rows_per_task(spark: SparkSession) -> int:
    return max(_get_bytes_per_task(spark) // _ROW_BYTES, _MIN_TASK_ROWS)


def _get_bytes_per_task(spark: SparkSession) -> int:
    return _get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def _estimate_hash_table_sizes(tables: dict[str, DataFrame]) -> dict[str, int]:
    return dict(
        union_by_name(
            _estimate_hash_table_bytes(name, df) for name, df in tables.items()
        ).collect()
    )


def _estimate_hash_table_bytes(name: str, df: DataFrame) -> DataFrame:
    """Estimate hash table size from per-row overhead, 8 bytes per value and padded string sizes."""
    string_sizes = [
        total(F.octet_length(column) + 8)
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    size = sum(string_sizes, F.count("*") * (48 + 8 * len(df.columns)))
    return df.agg(F.lit(name).alias("name"), size.alias("bytes"))


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
