"""Type casting, deduplication and validation for the feed of cleaned order lines.

Every line has a ``line_id`` and a ``batch_id``. Rows with the same ``line_id`` are redelivered
duplicates and count once; lines with identical content but different ids are separate sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.frames import require_columns
from tillstar.functions.dates import iso_date
from tillstar.schemas import DATE_PAIR_COLUMNS, EXPORT_FIELDS, FEED_SORT_KEYS, MONEY

# Columns required to load a line as a fact, mapped to the error reason reported when null.
LOAD_ERROR_REASONS = {
    "product_id": "null_product_id",
    "customer_id": "null_customer_id",
    "order_date": "bad_order_date",
    "ship_date": "bad_ship_date",
}


def cast_feed_types(lines: DataFrame) -> DataFrame:
    """Cast feed columns to the warehouse types. Dates not in exact yyyy-MM-dd format become null."""
    require_columns(lines, EXPORT_FIELDS, "The feed")
    return lines.withColumns(
        {
            **{name: iso_date(name) for name in DATE_PAIR_COLUMNS},
            "postal_code": F.col("postal_code").cast("string"),
            "sales": F.col("sales").cast(MONEY),
        }
    )


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate lines, returning ``line_id`` and the given columns.

    Duplicates are identical, so a plain ``distinct`` is enough, and it also deduplicates map-side.
    """
    return lines.select("line_id", *columns).distinct()


def load_error_reason() -> Column:
    """Return the reason a typed line cannot be loaded, or null if it is valid."""
    return F.coalesce(
        *[
            F.when(F.col(name).isNull(), reason)
            for name, reason in LOAD_ERROR_REASONS.items()
        ]
    )


def audit_batches(
    typed_df: DataFrame, dedup_keys: Sequence[str] = FEED_SORT_KEYS
) -> DataFrame:
    """Report each batch's status, distinct and invalid line counts, and first invalid line and reason."""
    validated_df = typed_df.select(
        *dedup_keys, load_error_reason().alias("fault")
    ).distinct()
    first_line_by_reason = {
        reason: F.min(F.when(F.col("fault") == reason, F.col("line_id")))
        for reason in LOAD_ERROR_REASONS.values()
    }
    first_bad_line = F.least(*first_line_by_reason.values())
    first_reason = F.coalesce(
        *[
            F.when(line == first_bad_line, reason)
            for reason, line in first_line_by_reason.items()
        ]
    )
    is_valid = (F.count("fault") == 0) & F.col("batch_id").isNotNull()
    return validated_df.groupBy("batch_id").agg(
        F.when(is_valid, "loaded").otherwise("rolled_back").alias("status"),
        F.count("*").alias("line_count"),
        F.count("fault").alias("bad_lines"),
        first_bad_line.alias("first_bad_line"),
        F.when(F.isnull("batch_id"), "null_batch_id")
        .otherwise(first_reason)
        .alias("reason"),
    )
