"""Build dimension and fact rows from typed order lines, and audit first-row-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.frames import join_skewed_to_aggregate, union_by_name
from tillstar.functions.columns import explode_rows
from tillstar.functions.dates import date_parts
from tillstar.functions.numbers import to_exact_decimal, total
from tillstar.operators.feed import deduplicate_lines
from tillstar.operators.keys import find_new_rows, insert_if_absent, keep_first
from tillstar.operators.ordering import number_rows
from tillstar.schemas import (
    DATE_PAIR_COLUMNS,
    FEED_SORT_KEYS,
    PRIMARY_KEYS,
    STAR_TABLES,
)
from tillstar.star import Star

_DIMENSION_TABLES = {"product": "dim_product", "customer": "dim_customer"}


def build_new_dimension_rows(
    lines: DataFrame,
    table_name: str,
    order_by: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Build a dimension row for each new product or customer from its first order line.

    The ``order_by`` columns of that line are retained for lineage.
    """
    keys = [PRIMARY_KEYS[table_name]]
    candidates = lines.select(*STAR_TABLES[table_name].names, *order_by)
    if existing_df is None:
        return keep_first(candidates.dropna(subset=keys), keys, order_by)
    return find_new_rows(existing_df, candidates, keys, order_by)


def build_new_time_rows(
    lines: DataFrame,
    order_by: Sequence[str],
    existing_df: DataFrame | None = None,
    first_id: int = 1,
) -> DataFrame:
    """Build time dimension rows for new (order date, ship date) pairs, numbered by first occurrence."""
    candidates = lines.select(*DATE_PAIR_COLUMNS, *order_by)
    if existing_df is None:
        date_pairs = keep_first(
            candidates.dropna(subset=list(DATE_PAIR_COLUMNS)),
            DATE_PAIR_COLUMNS,
            order_by,
        )
    else:
        date_pairs = find_new_rows(existing_df, candidates, DATE_PAIR_COLUMNS, order_by)
    return number_rows(date_pairs, order_by, "time_id", first_id).withColumns(
        date_parts("order_date")
    )


def time_keys(dim_time: DataFrame) -> DataFrame:
    """Return the lowest ``time_id`` per date pair, since reloads may have created duplicates."""
    non_null_df = dim_time.dropna(subset=list(DATE_PAIR_COLUMNS))
    return non_null_df.groupBy(*DATE_PAIR_COLUMNS).agg(
        F.min("time_id").alias("time_id")
    )


def with_time_key(
    lines: DataFrame, dim_time: DataFrame, required: bool = False
) -> DataFrame:
    """Add ``time_id`` to each line. Unmatched lines get null, or fail the job if ``required``."""
    joined_df = join_skewed_to_aggregate(
        lines, time_keys(dim_time), DATE_PAIR_COLUMNS, "left"
    )
    time_id = F.col("time_id")
    if required:
        error_message = F.concat_ws(
            " ", F.lit("No time key for the dates"), *DATE_PAIR_COLUMNS
        )
        time_id = F.coalesce(time_id, F.raise_error(error_message).cast("long"))
    return joined_df.select(*lines.columns, time_id.alias("time_id"))


def superseded_time_keys(dim_time: DataFrame) -> DataFrame:
    """Map each duplicate key (``old_time_id``) to its date pair's lowest key (``kept_time_id``)."""
    key_mapping = with_time_key(
        dim_time.select(F.col("time_id").alias("old_time_id"), *DATE_PAIR_COLUMNS),
        dim_time,
    )
    duplicates = key_mapping.filter(F.col("old_time_id") != F.col("time_id"))
    return duplicates.select("old_time_id", F.col("time_id").alias("kept_time_id"))


def select_fact_columns(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Select the sort and fact columns, with the order and ship dates in place of ``time_id``."""
    fact_columns = (
        "order_id",
        "product_id",
        "customer_id",
        *DATE_PAIR_COLUMNS,
        "ship_mode",
        "sales",
    )
    return lines.select(*order_by, *fact_columns)


def attribute_conflicts(typed_df: DataFrame, star: Star) -> DataFrame:
    """Report product and customer attributes in the feed that differ from the retained dimension row."""
    return union_by_name(
        _conflicts(typed_df, star.table(table_name), PRIMARY_KEYS[table_name]).select(
            F.lit(dimension).alias("dimension"), "*"
        )
        for dimension, table_name in _DIMENSION_TABLES.items()
    )


def _conflicts(typed_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    attributes = [name for name in existing_df.columns if name != key]
    lines = typed_df.select(*existing_df.columns, *FEED_SORT_KEYS)
    merged_df = insert_if_absent(existing_df, lines, [key], FEED_SORT_KEYS)
    # Pre-aggregate by key and attributes so that hot keys and duplicates do not skew the join.
    variants = (
        deduplicate_lines(lines, *existing_df.columns)
        .groupBy(*existing_df.columns)
        .count()
    )
    joined_df = join_skewed_to_aggregate(
        variants, merged_df.select(key, F.struct(*attributes).alias("kept")), [key]
    )
    unpivoted_df = joined_df.select(
        "count",
        F.col(key).alias("member_id"),
        explode_rows(
            {"attribute": name, "kept_value": F.col("kept")[name], "value": F.col(name)}
            for name in attributes
        ),
    )
    group_keys = ["member_id", "attribute", "kept_value"]
    conflicts = unpivoted_df.filter(~F.col("value").eqNullSafe(F.col("kept_value")))
    value_counts = conflicts.groupBy(*group_keys, "value").agg(
        F.sum("count").alias("count")
    )
    return value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("differing_lines"), F.count("*").alias("other_values")
    )


def compare_sales_attribution(
    clean_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Compare state sales attributed by each line's address and by the customer's first address."""
    customer_states = clean_df.groupBy("customer_id", "state").agg(
        F.min(F.struct(*order_by)).alias("first_line"),
        F.count("*").alias("lines"),
        F.sum(to_exact_decimal("sales")).alias("sales"),
    )
    customer_window = Window.partitionBy("customer_id")
    attributed_df = customer_states.withColumn(
        "home", F.min_by("state", "first_line").over(customer_window)
    )
    reattributed_count = F.when(F.col("state") != F.col("home"), F.col("lines"))
    unpivoted_df = attributed_df.select(
        explode_rows(
            [
                {"state": F.col("state"), "own": True},
                {"state": F.col("home"), "own": False},
            ]
        ),
        "sales",
        reattributed_count.alias("moved"),
    )
    is_source_state = F.col("own")
    return unpivoted_df.groupBy("state").agg(
        total(F.when(is_source_state, F.col("sales"))).alias("written_sales"),
        total(F.when(~is_source_state, F.col("sales"))).alias("credited_sales"),
        total(F.when(is_source_state, F.col("moved"))).alias("lines_lost"),
        total(F.when(~is_source_state, F.col("moved"))).alias("lines_gained"),
    )
