"""An incrementally maintained summary table of sales per order date and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numbers import zero_if_null, total
from tillstar.operators.aggregates import filter_not_null
from tillstar.operators.feed import cast_feed_types
from tillstar.operators.joins import with_time
from tillstar.plans.incremental import accumulate, apply_once
from tillstar.schemas import DATE, LONG, MONEY_TOTAL, TEXT, schema
from tillstar.sources.store import Draft, TableStore
from tillstar.star import Star

TABLE = "daily_summary"
_KEY = ("order_date", "product_id")
_SCHEMA = schema(
    order_date=DATE,
    product_id=TEXT,
    line_count=LONG,
    sales=MONEY_TOTAL,
    merged_lines=LONG,
)


def build_summary(star: Star, store: TableStore) -> None:
    """Build and publish the summary from the fact table, unless it already exists."""
    txn = store.begin()
    if TABLE not in txn.tables:
        grouped = filter_not_null(with_time(star), *_KEY).groupBy(*_KEY)
        summary = grouped.agg(F.count("*").alias("line_count"), total().alias("sales"))
        txn.create(TABLE, _SCHEMA, _KEY)
        txn.append(TABLE, summary.withColumn("merged_lines", F.lit(0)))
        txn.publish()


def merge_lines(store: TableStore, feed: DataFrame) -> None:
    """Upsert feed lines, however late they arrive. Previously merged lines are skipped."""

    def update_summary(txn: Draft, new_lines: DataFrame) -> None:
        one = F.lit(1)
        increments = new_lines.withColumns(
            {"line_count": one, "merged_lines": one, "sales": zero_if_null()}
        )
        accumulate(txn, TABLE, increments)

    txn = store.begin()
    apply_once(
        txn,
        filter_not_null(cast_feed_types(feed), *_KEY).select("line_id", *_KEY, "sales"),
        update_summary,
    )
    txn.publish()


def read_summary(store: TableStore) -> DataFrame:
    """Return the summary with each row's merge ``outcome``: unchanged, inserted or updated."""
    outcome = (
        F.when(F.col("merged_lines") == 0, "unchanged")
        .when(F.col("merged_lines") == F.col("line_count"), "inserted")
        .otherwise("updated")
    )
    return store.read(TABLE).withColumn("outcome", outcome).drop("merged_lines")
