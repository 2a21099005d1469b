"""Incremental aggregation over a feed with duplicate and late-arriving lines.

Processed line ids are published in the same version as the aggregates. Each line is therefore
counted exactly once, even if a job is interrupted, with no limit on lateness.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.frames import conform_to_schema, filter_new_rows, union_by_name
from tillstar.schemas import LONG, schema
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.store import Draft

# Line ids are nearly consecutive, so they are stored as a bitmap: one row per block of 64 ids.
SEEN_LINES_SCHEMA = schema(block=LONG, mask=LONG)
_BLOCK = "shiftright(line_id, 6)"
_BIT = "shiftleft(1L, int(line_id & 63))"


def apply_once(
    draft: Draft, lines: DataFrame, apply_fn: Callable[[Draft, DataFrame], object]
) -> None:
    """Call ``apply_fn`` with the deduplicated lines not yet processed, and mark them as seen."""
    draft.create("seen_lines", SEEN_LINES_SCHEMA)
    block, bit = F.expr(_BLOCK), F.expr(_BIT)
    with scratch_scope():
        new_lines = lines.distinct()
        if draft.has_files("seen_lines"):
            # Filter on the input's block range so that Parquet statistics can skip other files.
            min_block, max_block = lines.agg(F.min(block), F.max(block)).first()
            seen = draft.read("seen_lines").filter(
                F.col("block").between(F.lit(min_block), F.lit(max_block))
            )
            is_seen = (F.col("block") == block) & (F.col("mask").bitwiseAND(bit) != 0)
            new_lines = new_lines.join(seen, is_seen, "left_anti")
        new_lines = materialize(new_lines)
        if not new_lines.isEmpty():
            masks = new_lines.groupBy(block.alias("block")).agg(
                F.bit_or(bit).alias("mask")
            )
            mark_seen = partial(draft.append, "seen_lines", masks)
            run_concurrently(
                lines.sparkSession, mark_seen, partial(apply_fn, draft, new_lines)
            )
            draft.compact_if_scattered("seen_lines")


def accumulate(
    draft: Draft, table: str, increments: DataFrame, **combine: Callable[[str], Column]
) -> DataFrame:
    """Aggregate increments into a keyed table, upserting and returning only the affected rows.

    Columns are summed unless ``combine`` maps them to another aggregate function. Existing rows are
    selected with a semi join, so a small batch never shuffles the table.
    """
    table_schema = draft.schema(table)
    keys = draft.key(table)
    increments = conform_to_schema(increments, table_schema)
    affected_rows = draft.read(table).join(
        increments.select(*keys).distinct(), keys, "left_semi"
    )
    measures = [
        combine.get(name, F.sum)(name).alias(name)
        for name in table_schema.names
        if name not in keys
    ]
    return draft.upsert(
        table, union_by_name([affected_rows, increments]).groupBy(*keys).agg(*measures)
    )


def append_unseen(draft: Draft, table: str, df: DataFrame) -> DataFrame:
    """Append and return the distinct rows not already in the table. Rows must not contain nulls."""
    draft.create(table, df.schema)
    draft.compact_if_scattered(table)
    return draft.append(
        table, filter_new_rows(df.distinct(), draft.read(table), df.columns)
    )
