"""DataFrame helpers shared by all layers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillstar.errors import InputError
from tillstar.functions.columns import explode_rows, column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_skewed_to_aggregate(
    skewed_df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but Spark would
    reuse the aggregate's partitioning. Passing its keys through a generator prevents that reuse.
    """
    value_cols = [name for name in agg_df.columns if name not in keys]
    unpartitioned = agg_df.select(
        explode_rows([{key: column(key) for key in keys}]), *value_cols
    )
    return skewed_df.join(unpartitioned, list(keys), how)


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``existing_df``. Reads ``df`` twice.

    A plain anti join would shuffle the existing table. A semi join first reduces it to the
    incoming keys, which Spark does during the scan if it finds that key set small enough.
    """
    matched_keys = existing_df.select(*keys).join(
        df.select(*keys), list(keys), "left_semi"
    )
    return df.join(matched_keys, list(keys), "left_anti").select(df.columns)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select([column(f.name).cast(f.dataType).alias(f.name) for f in schema])


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for charts and notebooks. Apply this as the final step."""
    # Rename columns by position, since a SQL result may have duplicate column names.
    positional_df = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    decimal_cols = [
        f.name for f in positional_df.schema if isinstance(f.dataType, DecimalType)
    ]
    result = positional_df.withColumns(
        {name: column(name).cast("double") for name in decimal_cols}
    )
    return result.toDF(*df.columns)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python values, such as model coefficients.

    Passing the data as Arrow embeds it in the query plan, which avoids starting a Python worker.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_label: str
) -> None:
    """Raise ``InputError`` if any required column is missing."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise InputError(f"{table_label} lacks the columns {', '.join(missing_cols)}")
