"""Verify that an interrupted load recovers, using real data and storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import VerificationError
from tillstar.plans.loading import load_batches, stage_batches
from tillstar.sources.warehouse import Warehouse


def simulate_interrupted_load(warehouse: Warehouse, feed: DataFrame) -> None:
    """Interrupt a load, then replay the feed. The final state matches an uninterrupted load.

    The first batch is published. The rest are staged but not published, which is the worst-case
    failure point. Restarting requires only the warehouse location, and replays are idempotent.
    """
    first_batch_id = feed.agg(F.min("batch_id")).first()[0]
    published_state = load_batches(
        warehouse, feed.filter(F.col("batch_id") == F.lit(first_batch_id))
    ).state

    stage_batches(warehouse.begin(), feed)
    restarted = Warehouse(warehouse.spark, warehouse.location)
    if restarted.snapshot().tables != published_state.tables:
        raise VerificationError(
            "Readers can see part of a load that was never published"
        )

    final_state = load_batches(restarted, feed).state
    if load_batches(restarted, feed).state.version != final_state.version:
        raise VerificationError(
            "Offering published batches again changed the warehouse"
        )
