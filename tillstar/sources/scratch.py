"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet instead of being cached. They survive the loss of
any executor, and Spark knows their true size when it decides whether to broadcast them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import InputError
from tillstar.sources.files import SharedPath


class _TempFolder(SharedPath):
    """A new, randomly named temporary folder. No other kind of path is ever deleted."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(
            spark, f"{get_shared_folder(spark)}/tillstar-{label}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


_SCOPE: ContextVar[list[_TempFolder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, deleted when the :func:`scratch_scope` or application exits."""
    folder = _TempFolder(spark, label)
    if (scope := _SCOPE.get()) is not None:
        scope.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Intended for jobs that publish all their results. Without it, a stream would fill the shared
    folder.
    """
    created_folders: list[_TempFolder] = []
    token = _SCOPE.set(created_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to temporary Parquet files and read it back to truncate its lineage."""
    location = f"{create_scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
