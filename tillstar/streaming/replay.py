"""Replay a stored table through a streaming job, for backfills or to test restart recovery.

The rows are partitioned into deliveries regardless of their order, and the job is stopped after
each delivery and restarted from its checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import VerificationError
from tillstar.operators.sampling import SEED
from tillstar.sources.export_files import restore_exports
from tillstar.sources.files import SharedPath
from tillstar.sources.scratch import create_scratch_folder
from tillstar.streaming.job import StreamJob

DEFAULT_DELIVERY_COUNT = 3


def replay_feed(
    job: StreamJob, feed: DataFrame, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Replay the feed through a new job and return its result. Duplicates may span deliveries."""
    staging_dir = (
        SharedPath(job.spark, create_scratch_folder(job.spark, "outbox")) / "lines"
    )
    deliveries_df = feed.withColumn("delivery", F.floor(F.rand(SEED) * delivery_count))
    deliveries_df.write.partitionBy("delivery").parquet(str(staging_dir))
    return _replay_deliveries(job, staging_dir)


def replay_exports(
    job: StreamJob, archive: DataFrame, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Replay archived export lines as files through a new job and return its result."""
    staging_dir = (
        SharedPath(job.spark, create_scratch_folder(job.spark, "outbox")) / "files"
    )
    delivery_id = F.pmod(F.xxhash64("file_name", "first_line"), F.lit(delivery_count))
    restore_exports(archive, str(staging_dir), delivery=delivery_id)
    return _replay_deliveries(job, staging_dir)


def _replay_deliveries(job: StreamJob, staging_dir: SharedPath) -> DataFrame:
    input_dir = SharedPath(job.spark, create_scratch_folder(job.spark, "inbox"))
    partition_names = [
        name for name in staging_dir.names() if name.startswith("delivery=")
    ]
    for name in partition_names:
        if not (staging_dir / name).move_to(input_dir / name):
            raise VerificationError(f"Could not move {name} into {input_dir}")
        job.catch_up(str(input_dir))
    if not partition_names:
        job.catch_up(str(input_dir))
    return job.result()
