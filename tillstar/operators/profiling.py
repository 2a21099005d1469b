"""Data profiling before cleaning: shape, missing values, types and distributions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillstar.frames import create_small_df
from tillstar.functions.columns import any_of, explode_rows, column, fully_matches
from tillstar.functions.missing import (
    EXPORT_MISSING_MARKERS,
    missing_flags,
    null_if_missing,
)
from tillstar.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, number
from tillstar.operators.ordering import top_n_per_group, compute_order_statistics
from tillstar.schemas import DOUBLE, INT, LONG, TEXT, schema

_QUARTILES = {"q1": 1, "median": 2, "q3": 3}
_DESCRIBE_SCHEMA = schema(
    column_name=TEXT,
    value_count=LONG,
    **dict.fromkeys(["mean", "std_dev", "minimum", *_QUARTILES, "maximum"], DOUBLE),
)


def mask_missing(df: DataFrame) -> DataFrame:
    """Replace every missing value with null."""
    return df.select([null_if_missing(field) for field in df.schema])


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first rows in sort order, numbered by ``position``, with missing values as null."""
    top_rows = top_n_per_group(df, [], order_by, num_rows, "position")
    return mask_missing(top_rows.select("position", *map(column, df.columns)))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def column_list(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position and data type without reading any data."""
    columns = [
        (name, position, dtype) for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return create_small_df(
        df.sparkSession, columns, schema(column_name=TEXT, position=INT, data_type=TEXT)
    )


def profile(
    df: DataFrame, markers: Sequence[str] = EXPORT_MISSING_MARKERS
) -> DataFrame:
    """Profile each column's type and missing values in a single scan, ranked by most missing."""
    missing_counts = F.array(
        *[F.count_if(flag) for flag in missing_flags(df, markers).values()]
    )
    counts = df.agg(F.count("*").alias("rows"), missing_counts.alias("missing"))
    column_stats = counts.select(
        explode_rows(
            {
                "column_name": name,
                "position": index + 1,
                "data_type": dtype,
                "missing_count": F.col("missing")[index],
            }
            for index, (name, dtype) in enumerate(df.dtypes)
        ),
        "rows",
    )
    sort_keys = [-F.col("missing_count"), "position"]
    return top_n_per_group(
        column_stats, [], sort_keys, len(df.columns), "missing_rank"
    ).select(
        "column_name",
        "position",
        "data_type",
        F.col("rows").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        "missing_count",
        (F.col("rows") - F.col("missing_count")).alias("present_count"),
        "missing_rank",
    )


def rows_with_missing(
    df: DataFrame, markers: Sequence[str] = EXPORT_MISSING_MARKERS
) -> DataFrame:
    """Return incomplete rows, with missing fields set to null and listed in ``missing_columns``."""
    flags = missing_flags(df, markers)
    missing_cols = F.concat_ws(
        ",", *[F.when(flag, name) for name, flag in flags.items()]
    )
    values = [F.when(~flag, column(name)).alias(name) for name, flag in flags.items()]
    return df.filter(any_of(flags.values())).select(
        *values, missing_cols.alias("missing_columns")
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column.

    Quartiles are interpolated between adjacent order statistics. These come from a distributed
    sort, because Spark's ``percentile`` collects all values in one task and ``summary`` is
    approximate.
    """
    names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not names:
        return create_small_df(df.sparkSession, [], _DESCRIBE_SCHEMA)
    unpivoted = explode_rows(
        {"measure": name, "value": column(name).cast("double")} for name in names
    )
    values = df.select(unpivoted).dropna(subset="value")
    aggregates = [
        agg_fn("value") for agg_fn in (F.count, F.avg, F.stddev_samp, F.min, F.max)
    ]
    stats = {
        row[0]: row[1:] for row in values.groupBy("measure").agg(*aggregates).collect()
    }
    counts = {name: row[0] for name, row in stats.items()}
    ranks = {
        name: [(n - 1) * q / 4 for q in _QUARTILES.values()]
        for name, n in counts.items()
    }
    adjacent_ranks = {
        name: [
            round_fn(rank)
            for rank in ranks[name]
            for round_fn in (math.floor, math.ceil)
        ]
        for name in counts
    }
    order_stats = compute_order_statistics(values, counts, adjacent_ranks)

    def interpolate(name: str, rank: float) -> float:
        low = order_stats[name, math.floor(rank)]
        high = order_stats[name, math.ceil(rank)]
        return low + (high - low) * (rank - math.floor(rank))

    def describe_column(name: str) -> tuple:
        if name not in stats:
            return (name, 0, *[None] * (len(_DESCRIBE_SCHEMA) - 2))
        *leading_stats, maximum = stats[name]
        return (
            name,
            *leading_stats,
            *(interpolate(name, rank) for rank in ranks[name]),
            maximum,
        )

    return create_small_df(
        df.sparkSession, map(describe_column, names), _DESCRIBE_SCHEMA
    )


def describe_export(raw: DataFrame) -> DataFrame:
    """Compute summary statistics for a raw export's row IDs and numeric postal codes and sales."""
    parsed = [number(name).alias(name) for name in ("postal_code", "sales")]
    return describe_numeric(raw.select("row_id", *parsed))


def infer_types(
    records: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Count values by type and infer a common data type for each group and string column.

    Missing values must already be null. They widen an integer column to ``double``, matching the
    tools used to open these files.
    """
    unpivoted = records.unpivot(group_col, list(columns), "column_name", "value")
    value_type = (
        F.when(F.col("value").isNull(), "missing")
        .when(~fully_matches("value", DECIMAL_PATTERN), "text")
        .when(fully_matches("value", INTEGER_PATTERN), "integer")
        .otherwise("decimal")
    )
    aggs = [
        F.count_if(F.col("kind") == name).alias(f"{name}_count")
        for name in ("missing", "integer", "decimal", "text")
    ]
    inferred_type = (
        F.when(F.col("text_count") > 0, "string")
        .when(F.col("decimal_count") + F.col("missing_count") > 0, "double")
        .otherwise("bigint")
    )
    counts = (
        unpivoted.withColumn("kind", value_type)
        .groupBy(group_col, "column_name")
        .agg(*aggs)
    )
    return counts.withColumn("inferred_type", inferred_type)
