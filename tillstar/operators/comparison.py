"""Round-trip validation: compare a table read back from storage with the original."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.frames import create_small_df
from tillstar.functions.columns import column
from tillstar.functions.numbers import total
from tillstar.schemas import LONG, TEXT, schema
from tillstar.session import run_concurrently

_COMPARISON_SCHEMA = schema(
    column_name=TEXT,
    row_count=LONG,
    non_null_count=LONG,
    total_characters=LONG,
    changed_count=LONG,
)


def compare_copy(original: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Profile each column of ``copy`` and count the values that differ from ``original``.

    Both sides are first reduced to a checksum per column, which needs no shuffle. Only columns
    whose checksums differ are joined by ``key`` and compared value by value.
    """
    columns = original.columns
    checksums = F.array(*[_checksum(key, name) for name in columns]).alias("checksums")
    lengths = [
        total(F.length(column(name))) if dtype == "string" else F.lit(None)
        for name, dtype in original.dtypes
    ]
    copy_stats = copy.agg(
        F.count("*").alias("rows"),
        checksums,
        F.array(*[F.count(column(name)) for name in columns]).alias("present"),
        F.array(*lengths).alias("characters"),
    )
    original_stats = original.agg(F.count("*").alias("rows"), checksums)
    expected, actual = run_concurrently(
        copy.sparkSession, original_stats.first, copy_stats.first
    )
    mismatched = [
        name
        for name, before, after in zip(columns, expected.checksums, actual.checksums)
        if before != after or expected.rows != actual.rows
    ]
    change_counts = count_changes(original, copy, key, mismatched) if mismatched else {}
    rows = [
        (name, actual.rows, non_null_count, char_count, change_counts.get(name, 0))
        for name, non_null_count, char_count in zip(
            columns, actual.present, actual.characters
        )
    ]
    return create_small_df(copy.sparkSession, rows, _COMPARISON_SCHEMA)


def count_changes(
    original: DataFrame, copy: DataFrame, key: str, columns: list[str]
) -> dict[str, int]:
    """Count changed values per column, including missing and extra rows. ``key`` must be unique."""
    sides = [
        df.select(key, F.struct(*map(column, columns)).alias(side))
        for side, df in (("before", original), ("after", copy))
    ]
    differences = [
        F.count_if(~F.col("before")[name].eqNullSafe(F.col("after")[name]))
        for name in columns
    ]
    return dict(
        zip(columns, sides[0].join(sides[1], key, "full").agg(*differences).first())
    )


def _checksum(key: str, name: str) -> Column:
    return F.bit_xor(F.xxhash64(column(key), column(name)))
