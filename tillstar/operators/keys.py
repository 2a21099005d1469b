"""First-row-wins deduplication, and primary and foreign key checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.frames import join_skewed_to_aggregate, union_by_name
from tillstar.functions.columns import explode_rows
from tillstar.functions.numbers import safe_divide, total
from tillstar.operators.ordering import running_totals
from tillstar.schemas import DATE_PAIR_COLUMNS, FACT_SALES, FOREIGN_KEYS
from tillstar.sources.scratch import materialize
from tillstar.star import Star

RELOAD_STRETCH = 10

# Facts that match on all of these columns are duplicates.
_CONTENT = (
    "order_id",
    "product_id",
    "customer_id",
    "ship_mode",
    "sales",
    *DATE_PAIR_COLUMNS,
)
# Consecutive keys per window partition; small enough for one task to process many such blocks.
_KEY_BLOCK = 1_000


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating nulls as equal."""
    return df.select(*columns).distinct()


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the entire first row per key, including nulls. Also supports streaming DataFrames.

    Uses an aggregate instead of a window, so each task shuffles only one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(df.columns)


def find_new_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first incoming row for each non-null key that is not in ``existing_df``.

    Existing keys are semi-joined to the incoming keys first, so a small batch never shuffles them.
    """
    deduplicated_df = keep_first(incoming_df.dropna(subset=list(keys)), keys, order_by)
    existing_keys = existing_df.select(*keys).join(
        distinct_rows(incoming_df, keys), list(keys), "left_semi"
    )
    return deduplicated_df.join(existing_keys, list(keys), "left_anti").select(
        incoming_df.columns
    )


def insert_if_absent(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the existing rows, unchanged, plus the rows from :func:`find_new_rows`."""
    return existing_df.unionByName(
        find_new_rows(existing_df, incoming_df, keys, order_by).select(
            existing_df.columns
        )
    )


def primary_key_violations(key: str, **tables: DataFrame) -> DataFrame:
    """Find null or duplicate values of ``key`` in the union of the tables.

    The result has ``violation``, the key, and a row count column named after each table.
    """
    tagged_df = union_by_name(
        df.select(key, F.lit(i).alias("_table")) for i, df in enumerate(tables.values())
    )
    counts = [
        F.count_if(F.col("_table") == i).alias(name) for i, name in enumerate(tables)
    ]
    violation = F.when(F.col(key).isNull(), "null_key").when(
        F.count("*") > 1, "duplicate_key"
    )
    checked_df = tagged_df.groupBy(key).agg(violation.alias("violation"), *counts)
    return checked_df.dropna(subset="violation").select("violation", key, *tables)


def foreign_key_violations(star: Star, **tables: DataFrame) -> DataFrame:
    """Find product, customer and time keys with no dimension row in tables with the fact schema.

    Each table is scanned once and aggregated to one row per key before the dimension join.
    """

    def build_key_row(name: str) -> dict:
        return {"column_name": name, "key_value": F.col(name).cast("string")}

    facts = union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    grouping_sets = [["table_name", name] for name in FOREIGN_KEYS]
    key_totals = facts.groupingSets(grouping_sets, "table_name", *FOREIGN_KEYS).agg(
        F.count("*").alias("fact_rows"), total().alias("sales")
    )
    fact_keys = key_totals.select(
        "table_name",
        explode_rows(map(build_key_row, FOREIGN_KEYS)),
        "fact_rows",
        "sales",
    )
    dimension_keys = union_by_name(
        star.table(dimension).select(explode_rows([build_key_row(name)]))
        for name, dimension in FOREIGN_KEYS.items()
    )
    orphans = fact_keys.dropna(subset="key_value").join(
        dimension_keys, dimension_keys.columns, "left_anti"
    )
    return orphans.select(fact_keys.columns)


def validate_pending_facts(pending_df: DataFrame, star: Star) -> DataFrame:
    """Return the distinct pending facts with the first constraint each violates, or null if valid.

    Conflicting rows that share a ``sales_id`` are all rejected, as the correct one is ambiguous.
    """
    deduplicated_df = distinct_rows(pending_df, FACT_SALES.names)
    pending_ids = distinct_rows(pending_df, ["sales_id"])
    existing_ids = star.facts.select("sales_id").join(
        pending_ids, "sales_id", "left_semi"
    )
    pk_violations = primary_key_violations(
        "sales_id", stored_rows=existing_ids, pending_rows=deduplicated_df
    )
    checked_df = join_skewed_to_aggregate(
        deduplicated_df, pk_violations, ["sales_id"], "left"
    )
    violation = (
        F.when(F.col("sales_id").isNull(), "null_sales_id")
        .when(F.col("stored_rows") > 0, "stored_sales_id")
        .when(F.col("pending_rows") > 1, "shared_sales_id")
    )
    for name, dimension in FOREIGN_KEYS.items():
        dimension_keys = star.table(dimension).select(
            name, F.lit(True).alias(f"known_{name}")
        )
        checked_df = checked_df.join(dimension_keys, name, "left")
        is_orphan = F.col(name).isNotNull() & F.col(f"known_{name}").isNull()
        violation = violation.when(is_orphan, f"unknown_{name}")
    return checked_df.select(*FACT_SALES.names, violation.alias("broken_constraint"))


def count_duplicate_facts(dated_facts: DataFrame) -> DataFrame:
    """Count, per order date, the extra copies of facts that differ only in their surrogate keys.

    A file that was loaded twice appears as consecutive days with a ``surplus_share`` of 0.5.
    """
    content_counts = (
        dated_facts.filter(F.col("order_date").isNotNull()).groupBy(*_CONTENT).count()
    )
    duplicate_count = F.col("count") - 1
    daily_totals = content_counts.groupBy("order_date").agg(
        F.sum("count").alias("fact_count"),
        F.sum(duplicate_count).alias("surplus_facts"),
        total(F.when(duplicate_count > 0, duplicate_count * F.col("sales"))).alias(
            "surplus_sales"
        ),
    )
    return daily_totals.withColumn(
        "surplus_share", safe_divide("surplus_facts", "fact_count")
    )


def find_duplicates_and_reloads(
    star: Star, min_stretch: int = RELOAD_STRETCH
) -> DataFrame:
    """Return ``sales_id``, ``first_sales_id`` and ``reloaded`` for each duplicate of an earlier fact.

    A reload is a run of at least ``min_stretch`` consecutive duplicates in ``sales_id`` order.
    """
    dated_facts = star.facts.join(star.times, "time_id", "left")
    facts = dated_facts.select("sales_id", F.struct(*_CONTENT).alias("content"))
    duplicate_groups = facts.groupBy("content").agg(F.min("sales_id"), F.count("*"))
    duplicate_groups = materialize(
        duplicate_groups.toDF("content", "first_sales_id", "twins").filter("twins > 1")
    )
    is_first = F.expr("int(first_sales_id IS NULL OR first_sales_id = sales_id)").alias(
        "is_first"
    )
    flagged_df = facts.join(duplicate_groups, "content", "left").select(
        "sales_id", "first_sales_id", is_first
    )
    run_rows = materialize(_duplicates_and_run_boundaries(flagged_df))
    # The running count of non-duplicates is constant within a run, so it serves as the run id.
    runs_df = running_totals(run_rows, ["sales_id"], {"stretch": "is_first"})
    duplicates = materialize(runs_df.filter("is_first = 0"))
    run_lengths = join_skewed_to_aggregate(
        duplicates, duplicates.groupBy("stretch").count(), ["stretch"]
    )
    is_reload = (F.col("count") >= min_stretch).alias("reloaded")
    return run_lengths.select("sales_id", "first_sales_id", is_reload)


def _duplicates_and_run_boundaries(flagged_df: DataFrame) -> DataFrame:
    """Keep all duplicates, plus the non-duplicates that could end a run.

    A non-duplicate is kept if it follows a duplicate, or starts a key block and so might follow one.
    """
    block_window = Window.partitionBy(F.expr(f"sales_id div {_KEY_BLOCK}")).orderBy(
        "sales_id"
    )
    lagged_df = flagged_df.withColumn(
        "previous", F.lag("is_first", default=0).over(block_window)
    )
    return lagged_df.filter("is_first = 0 OR is_first <> previous").drop("previous")
