"""Helpers for passing rows to NumPy in chunks whose size is independent of partition size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.functions.columns import ColumnOrName, column
from tillstar.llm.arrays import slice_by_size

CHUNK_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def sanitize_text(text: ColumnOrName) -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(text).cast("string"), F.lit("")))


def get_column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type for use in a DDL schema string."""
    return df.select(column(name)).dtypes[0][1]


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def assign_salt(key: str, num_salts: int) -> Column:
    """Hash ``key`` to distribute rows evenly across ``num_salts`` salt values."""
    return F.pmod(F.xxhash64(key), F.lit(num_salts)).cast("int")


def explode_salts(num_salts: int) -> Column:
    """Replicate each row for every salt value that :func:`assign_salt` can produce."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows with about ``chunk_bytes`` of data in the last column.

    The last column must not contain nulls. Oversized rows are not split. If the session has no
    Arrow batch size configured, this sets one below Spark's default, since both the JVM and Python
    hold several copies of each batch.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.columns[-1]
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(length_fn(values).to_numpy(), chunk_bytes):
                yield func(batch[row_slice])

    return df.mapInArrow(process_batches, schema)


def add_columns(
    df: DataFrame,
    source: Column,
    fields_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns in ``fields_ddl``, computed from ``source`` without a shuffle.

    Existing columns with the same names are replaced. Spark cannot prune columns that pass through
    Python, so list any unneeded columns in ``drop``.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    excluded = {name.lower() for name in [*added_schema.names, *drop]}
    aliases = [f"_{i}" for i in range(len(df.columns))]
    passthrough = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if name.lower() not in excluded
    }
    input_df = (
        df.select("*", source).toDF(*aliases, "source").select(*passthrough, "source")
    )
    schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)
    output_names = schema.names

    def append_columns(chunk: pa.RecordBatch) -> pa.RecordBatch:
        *passthrough_arrays, values = chunk.columns
        return pa.record_batch([*passthrough_arrays, *compute(values)], output_names)

    return map_chunks(input_df, append_columns, schema).toDF(
        *passthrough.values(), *added_schema.names
    )
