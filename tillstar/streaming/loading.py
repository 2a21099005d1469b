"""Streaming jobs that load the warehouse and track each customer's first address."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from tillstar.operators.dimensions import build_new_dimension_rows
from tillstar.operators.feed import load_error_reason, cast_feed_types
from tillstar.plans.incremental import apply_once
from tillstar.plans.loading import insert_lines
from tillstar.schemas import (
    DATE_PAIR_COLUMNS,
    DIM_CUSTOMER,
    FACT_SALES,
    FEED_SORT_KEYS,
    LONG,
    STAGED_LINES,
    TEXT,
)
from tillstar.session import run_concurrently
from tillstar.sources.store import Draft
from tillstar.sources.warehouse import Warehouse, WarehouseTransaction
from tillstar.streaming.job import StreamJob, read_feed


class WarehouseLoader(StreamJob):
    """Loads each line exactly once, committing a fact and its dimension rows in the same version.

    Unlike the batch load, an invalid line does not roll back the batch. The raw line is quarantined
    in ``unloadable_lines`` with its error reason, and the valid lines are loaded.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)

    def initialize(self, txn: WarehouseTransaction) -> None:
        txn.create(
            "unloadable_lines", StructType([*STAGED_LINES, StructField("fault", TEXT)])
        )

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return read_feed(reader, input_dir)

    def process(self, txn: WarehouseTransaction, batch_df: DataFrame) -> None:
        apply_once(txn, batch_df, self._load)

    def _load(self, txn: WarehouseTransaction, lines: DataFrame) -> None:
        validated_df = cast_feed_types(lines.withColumn("delivered", F.struct("*")))
        validated_df = validated_df.withColumn("fault", load_error_reason())
        rejected_df = validated_df.dropna(subset="fault").select("delivered.*", "fault")
        run_concurrently(
            self.spark,
            partial(insert_lines, txn, validated_df.filter(F.isnull("fault"))),
            partial(txn.append, "unloadable_lines", rejected_df),
        )

    def result(self) -> DataFrame:
        """Return each loaded line's ``line_id``, fact columns and dates from ``dim_time``."""
        snapshot = self.store.snapshot()
        joined_df = snapshot.read("fact_sales").join(
            snapshot.read("dim_time"), "time_id"
        )
        return joined_df.dropna(subset="line_id").select(
            "line_id", *FACT_SALES.names, *DATE_PAIR_COLUMNS
        )


class FirstSeenCustomers(StreamJob):
    """Tracks the address on each customer's earliest line, even if lines arrive out of order.

    Duplicates do not affect a minimum, so this is a plain streaming aggregation with one row
    of state per customer, which the recommended session settings keep in RocksDB.
    """

    output_mode = "update"

    def initialize(self, txn: Draft) -> None:
        key_field, *address_fields = DIM_CUSTOMER
        table_schema = StructType(
            [key_field, StructField("first_line_id", LONG), *address_fields]
        )
        txn.create("first_seen_customers", table_schema, [key_field.name])

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        first_seen_df = build_new_dimension_rows(
            cast_feed_types(read_feed(reader, input_dir)),
            "dim_customer",
            FEED_SORT_KEYS,
        )
        return first_seen_df.withColumnRenamed("line_id", "first_line_id")

    def process(self, txn: Draft, batch_df: DataFrame) -> None:
        txn.upsert("first_seen_customers", batch_df)

    def result(self) -> DataFrame:
        return self.store.read("first_seen_customers")
