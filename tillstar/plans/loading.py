"""Load cleaned lines into the star schema.

Loads are insert-only. A new product or customer takes its attributes from its first line, and
surrogate keys are assigned in load order without gaps. Each batch is loaded atomically, and the
``load_log`` table, published in the same transaction, prevents a batch from being loaded twice.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.frames import require_columns, union_by_name
from tillstar.functions.numbers import total
from tillstar.operators.dimensions import (
    select_fact_columns,
    build_new_time_rows,
    build_new_dimension_rows,
    with_time_key,
)
from tillstar.operators.feed import audit_batches, cast_feed_types
from tillstar.operators.joins import wide_view
from tillstar.operators.ordering import number_rows
from tillstar.plans.incremental import append_unseen
from tillstar.schemas import (
    EXPORT_FIELDS,
    FEED_SORT_KEYS,
    FOREIGN_KEYS,
    LONG,
    MONEY_TOTAL,
    PRIMARY_KEYS,
    STAR_TABLES,
    TEXT,
    schema,
)
from tillstar.session import run_concurrently
from tillstar.sources.csv_tables import read_written_csv
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.store import Snapshot
from tillstar.sources.warehouse import (
    Warehouse,
    WarehouseTransaction,
    star_from_snapshot,
)
from tillstar.star import Star

log = logging.getLogger(__name__)

LOAD_LOG_SCHEMA = schema(
    batch_id=LONG,
    status=TEXT,
    line_count=LONG,
    bad_lines=LONG,
    facts_added=LONG,
    sales_added=MONEY_TOTAL,
    products_added=LONG,
    customers_added=LONG,
    date_pairs_added=LONG,
    first_bad_line=LONG,
    reason=TEXT,
)
_ADDED_COUNT_COLUMNS = {
    "fact_sales": "facts_added",
    "dim_product": "products_added",
    "dim_customer": "customers_added",
    "dim_time": "date_pairs_added",
}


@dataclass(frozen=True)
class LoadResult:
    """The warehouse snapshot after a load, and the rows added to each of the four tables."""

    state: Snapshot
    added: dict[str, DataFrame]

    def batches(self) -> DataFrame:
        """Return one row per batch ever submitted, with what it added or why it was rolled back."""
        return self.state.read("load_log")

    def new_lines(self) -> DataFrame:
        """Return the added facts joined with their dimension attributes."""
        return wide_view(
            star_from_snapshot(self.state).with_facts(self.added["fact_sales"])
        )


def load_batches(
    warehouse: Warehouse, feed: DataFrame, order_by: Sequence[str] = FEED_SORT_KEYS
) -> LoadResult:
    """Load the feed's valid, not yet loaded batches and publish them in one transaction.

    A batch is rolled back if any line lacks an id or a valid date, and can be resubmitted once
    fixed. New lines with an already loaded batch id are recorded in ``stray_lines`` instead of
    being loaded. All batches are processed as a single DataFrame. ``order_by`` must include
    ``batch_id`` and ``line_id``, and uniquely identify each distinct line.
    """
    txn = warehouse.begin()
    added = stage_batches(txn, feed, order_by)
    return LoadResult(txn.publish(), added)


def load_cleaned_csv(warehouse: Warehouse, folder: str, batch_id: int) -> LoadResult:
    """Load the cleaning job's CSV output as a single batch, ordered by ``row_id``."""
    cleaned = read_written_csv(warehouse.spark, folder)
    require_columns(cleaned, ("row_id", *EXPORT_FIELDS), "The cleaned CSV")
    return load_batches(warehouse, as_batch(cleaned, batch_id))


def stage_batches(
    draft: WarehouseTransaction,
    feed: DataFrame,
    order_by: Sequence[str] = FEED_SORT_KEYS,
) -> dict[str, DataFrame]:
    """Stage the writes of :func:`load_batches` without publishing. Return the added rows by table."""
    draft.create("load_log", LOAD_LOG_SCHEMA, ["batch_id"])
    load_log = draft.read("load_log")
    is_loaded = F.col("status") == "loaded"
    with scratch_scope():
        lines = materialize(cast_feed_types(feed).select(*order_by, *EXPORT_FIELDS))
        if draft.has_files("load_log"):
            _report_unmatched_lines(
                draft, lines.join(load_log.filter(is_loaded), "batch_id", "left_semi")
            )
        pending_lines = lines.join(load_log.filter(is_loaded), "batch_id", "left_anti")
        audit_results = audit_batches(pending_lines, order_by)
        audit_results = materialize(
            audit_results.subtract(load_log.select(audit_results.columns))
        )
        status_counts = dict(audit_results.groupBy("status").count().collect())
        log.info(
            "Batches offered to %s: %s",
            draft.store.location,
            status_counts or "nothing new",
        )
        if "loaded" in status_counts:
            valid_lines = lines.join(
                audit_results.filter(is_loaded), "batch_id", "left_semi"
            )
            added = insert_lines(draft, valid_lines, order_by)
        else:
            added = {name: draft.read(name).limit(0) for name in STAR_TABLES}
        if status_counts:
            write_log = partial(
                draft.upsert, "load_log", _build_log_entries(audit_results, added)
            )
            run_concurrently(feed.sparkSession, write_log, draft.check_keys)
    return added


def insert_lines(
    draft: WarehouseTransaction,
    lines: DataFrame,
    order_by: Sequence[str] = FEED_SORT_KEYS,
) -> dict[str, DataFrame]:
    """Insert the missing dimension rows and the deduplicated facts for typed, validated lines."""

    def assign_sales_ids() -> DataFrame:
        facts = select_fact_columns(lines, order_by).distinct()
        return number_rows(facts, order_by, "sales_id", draft.next_key("fact_sales"))

    dimensions = list(FOREIGN_KEYS.values())
    inserts = [
        partial(insert_dimension, draft, name, lines, order_by) for name in dimensions
    ]
    numbered_facts, *dimension_rows = run_concurrently(
        lines.sparkSession, assign_sales_ids, *inserts
    )
    facts = draft.insert(
        "fact_sales", with_time_key(numbered_facts, draft.read("dim_time"), True)
    )
    return dict(zip(dimensions, dimension_rows), fact_sales=facts)


def insert_dimension(
    draft: WarehouseTransaction,
    table: str,
    lines: DataFrame,
    order_by: Sequence[str] = FEED_SORT_KEYS,
) -> DataFrame:
    """Insert the rows missing from one dimension for the given typed lines."""
    existing = draft.read(table)
    if table == "dim_time":
        return draft.insert(
            table, build_new_time_rows(lines, order_by, existing, draft.next_key(table))
        )
    return draft.insert(
        table, build_new_dimension_rows(lines, table, order_by, existing)
    )


def merge_dimension(warehouse: Warehouse, table: str, feed: DataFrame) -> DataFrame:
    """Add missing rows from all feed lines and return the full dimension with an ``is_new`` flag."""
    txn = warehouse.begin()
    existing = txn.read(table)
    with scratch_scope():
        added = insert_dimension(txn, table, cast_feed_types(feed))
    txn.publish()
    return union_with_new_flag(existing, added, table)


def union_with_new_flag(existing: DataFrame, added: DataFrame, table: str) -> DataFrame:
    """Union a table's existing and added rows, flagging the added ones with ``is_new``."""
    columns = STAR_TABLES[table].names
    parts = ((existing, False), (added, True))
    return union_by_name(
        df.select(*columns, F.lit(is_new).alias("is_new")) for df, is_new in parts
    )


def as_batch(
    cleaned: DataFrame, batch_id: int, line_id_column: str = "row_id"
) -> DataFrame:
    """Convert a cleaned export to a single feed batch by adding ``batch_id`` and ``line_id``."""
    id_columns = {"batch_id": F.lit(batch_id), "line_id": F.col(line_id_column)}
    return cleaned.withColumns(
        {name: value.cast(LONG) for name, value in id_columns.items()}
    )


def table_summary(star: Star) -> DataFrame:
    """Return row and distinct primary key counts per table, plus total sales for the fact table."""
    return union_by_name(
        star.table(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            (total() if name == "fact_sales" else F.lit(None)).alias("total_sales"),
        )
        for name, key in PRIMARY_KEYS.items()
    )


def _report_unmatched_lines(
    draft: WarehouseTransaction, redelivered: DataFrame
) -> None:
    """Record the lines that have the id of a loaded batch but were not part of that batch."""
    min_batch_id, max_batch_id = redelivered.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    if min_batch_id is None:
        return
    # Filter on the batch id range so that Parquet statistics can skip the files of other loads.
    facts = draft.read("fact_sales").filter(
        F.col("batch_id").between(min_batch_id, max_batch_id)
    )
    incoming_keys = redelivered.select(*FEED_SORT_KEYS).distinct()
    unmatched_keys = materialize(
        incoming_keys.join(facts, list(FEED_SORT_KEYS), "left_anti")
    )
    if count := unmatched_keys.count():
        log.warning(
            "%d new lines have the id of a loaded batch and need another one", count
        )
        append_unseen(draft, "stray_lines", unmatched_keys)


def _build_log_entries(
    audit_results: DataFrame, added: dict[str, DataFrame]
) -> DataFrame:
    """Build per-batch log entries from the rows actually written, so the log matches the data."""
    rows = union_by_name(
        df.withColumn("table", F.lit(name)) for name, df in added.items()
    )
    counts = [
        F.count_if(F.col("table") == table).alias(name)
        for table, name in _ADDED_COUNT_COLUMNS.items()
    ]
    batch_totals = rows.groupBy("batch_id").agg(*counts, total().alias("sales_added"))
    zero_filled = {
        name: F.coalesce(name, F.lit(0)) for name in batch_totals.columns[1:]
    }
    return audit_results.join(batch_totals, "batch_id", "left").withColumns(zero_filled)
