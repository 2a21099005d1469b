"""Spark session setup and concurrent job submission."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only, not results.
RECOMMENDED_SETTINGS = {
    # Row-level joins rely on adaptive query execution (AQE) to split skewed partitions. Forcing
    # the optimization also covers analysts' ad hoc SQL, where a split can add a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every partition of a dimension is within this size at runtime,
    # which avoids sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use RocksDB because per-customer streaming state does not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tillstar", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    The master and resource sizing are left to ``spark-submit``.
    """
    options = RECOMMENDED_SETTINGS | (settings or {})
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    This keeps the cluster from idling on one action's straggler tasks. If an action fails, the
    others finish before the error is raised, so no writes are in progress when the caller sees it.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
