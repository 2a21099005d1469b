"""Incremental updates to ``address_history``, so sales can be attributed to the correct address.

The customer dimension stores only each customer's first address and is never modified here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.addresses import ADDRESS_COLUMNS, build_address_versions
from tillstar.operators.aggregates import filter_not_null
from tillstar.operators.feed import cast_feed_types
from tillstar.plans.incremental import apply_once
from tillstar.schemas import DATE, INT, LONG, MONEY_TOTAL, TEXT, schema
from tillstar.sources.store import Draft, TableStore

HISTORY_SCHEMA = schema(
    customer_id=TEXT,
    version=INT,
    **dict.fromkeys(ADDRESS_COLUMNS, TEXT),
    valid_from=DATE,
    valid_to=DATE,
    line_count=LONG,
    sales=MONEY_TOTAL,
)
_INITIAL_VERSION_DEFAULTS = {
    "version": 1,
    "valid_from": None,
    "valid_to": None,
    "line_count": 0,
    "sales": 0,
}


def merge_address_history(
    store: TableStore, customers: DataFrame, feed: DataFrame
) -> DataFrame:
    """Merge the lines that have a customer id and a valid order date, and return the full history.

    Address versions are recomputed only for the customers in the feed, from all their lines to
    date. The merge is idempotent, and batches may arrive in any order.
    """

    def update_history(txn: Draft, new_lines: DataFrame) -> None:
        txn.append("address_lines", new_lines)
        affected_ids = new_lines.select("customer_id").distinct()
        inputs = customers, txn.read("address_lines")
        versions = build_address_versions(
            *(df.join(affected_ids, "customer_id", "left_semi") for df in inputs)
        )
        # New lines never reduce the number of versions, so the upsert leaves no stale rows.
        txn.upsert("address_history", versions)
        txn.compact_if_scattered("address_lines")

    txn = store.begin()
    if "address_history" not in txn.tables:
        txn.create("address_history", HISTORY_SCHEMA, ["customer_id", "version"])
        initial_versions = customers.withColumns(
            {name: F.lit(value) for name, value in _INITIAL_VERSION_DEFAULTS.items()}
        )
        txn.append("address_history", initial_versions)
    lines = cast_feed_types(feed).select(
        "line_id", "customer_id", "order_date", *ADDRESS_COLUMNS, "sales"
    )
    apply_once(txn, filter_not_null(lines, "customer_id", "order_date"), update_history)
    return txn.publish().read("address_history")
