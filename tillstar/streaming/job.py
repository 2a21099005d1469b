"""Base classes for streaming jobs: one commit per micro-batch, with recovery on restart."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillstar.errors import InputError
from tillstar.operators.feed import cast_feed_types
from tillstar.plans.incremental import apply_once
from tillstar.schemas import STAGED_LINES
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.store import Draft, TableStore


class StreamJob(ABC):
    """Streams files from an input folder into a table store, which also holds the checkpoint.

    On restart, Spark replays any micro-batch it had not yet marked as committed. The epoch ID is
    committed atomically with the results, so replays are detected and skipped.
    """

    output_mode = "append"

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def start(
        self, input_path: str, max_files: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the streaming query, with at most ``max_files`` per micro-batch if given."""
        txn = self.store.begin()
        checkpoint = self.store.path("_checkpoint")
        if "last_epoch" not in txn.notes:
            txn.notes["last_epoch"] = -1
            self.initialize(txn)
            txn.publish()
        elif txn.notes["last_epoch"] >= 0 and not checkpoint.exists():
            # Epoch IDs would restart from 0, so new micro-batches would be skipped as replays.
            raise InputError(f"Cannot resume: the checkpoint {checkpoint} is gone")
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = self.read(reader, input_path).writeStream.foreachBatch(
            self.publish_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(
            outputMode=self.output_mode, checkpointLocation=str(checkpoint)
        )

    def catch_up(self, input_path: str, max_files: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(input_path, max_files, availableNow=True).awaitTermination()

    def publish_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        txn = self.store.begin()
        if epoch_id > txn.notes["last_epoch"]:
            with scratch_scope():
                self.process(txn, batch_df)
            txn.notes["last_epoch"] = epoch_id
            txn.publish()
        elif self.output_mode != "append":
            # Force evaluation: Spark saves aggregation state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    @abstractmethod
    def initialize(self, txn: Draft) -> None:
        """Create the job's tables before the first micro-batch."""

    @abstractmethod
    def read(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def process(self, txn: Draft, batch_df: DataFrame) -> None:
        """Write one micro-batch's changes to the transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""


class FeedJob(StreamJob):
    """A job over the feed of cleaned lines that processes each ``line_id`` exactly once."""

    def read(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        return self.prepare(cast_feed_types(read_feed(reader, input_path)))

    def process(self, txn: Draft, batch_df: DataFrame) -> None:
        apply_once(txn, batch_df, self.apply)

    @abstractmethod
    def prepare(self, feed: DataFrame) -> DataFrame:
        """Project the typed feed, row by row, to ``line_id`` and the columns the job needs."""

    @abstractmethod
    def apply(self, txn: Draft, new_lines: DataFrame) -> None:
        """Write the changes for prepared lines that have not been processed before."""


def read_feed(reader: DataStreamReader, input_path: str) -> DataFrame:
    """Stream staged lines from Parquet files under ``input_path``, including subfolders."""
    return reader.schema(STAGED_LINES).parquet(input_path, recursiveFileLookup=True)
