"""Read and write CSV tables with a header, in the Excel dialect (quotes escaped by doubling)."""

import csv
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.errors import InputError
from tillstar.functions.columns import column, fully_matches
from tillstar.functions.missing import null_if_missing
from tillstar.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tillstar.sources.csv_records import (
    DOUBLED_QUOTES,
    scan_lines,
    parse_fields,
    assemble_records,
)
from tillstar.sources.files import SharedPath
from tillstar.sources.scratch import materialize

# Size each output file for one task, so reads don't have to search for record boundaries.
ROWS_PER_FILE = 500_000

# Source file and position of each record. Normalized headers never collide with these names.
FILE, PLACE_IN_FILE = "_file", "_place"

_CSV_OPTIONS = DOUBLED_QUOTES | {"header": True, "encoding": "UTF-8"}
_OUTPUT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")
_TYPE_PROMOTION_ORDER = ("long", "double", "string")


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite a CSV folder with ``df``, using ISO dates and preserving whitespace.

    Raises ``InputError`` if the folder contains anything other than previous CSV output or is an
    input of ``df``, so a mistyped path cannot delete other data.
    """
    target = SharedPath(df.sparkSession, folder)
    names = target.names()
    if unexpected := [
        name for name in names if not _OUTPUT_FILE_PATTERN.fullmatch(name)
    ]:
        raise InputError(
            f"Will not overwrite {folder}: it holds {unexpected[0]}, not a CSV output"
        )
    if names and not set(names).isdisjoint(
        file.rpartition("/")[2] for file in df.inputFiles()
    ):
        raise InputError(f"Will not overwrite {folder} while it is being read")
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(folder, mode="overwrite")


def read_written_csv(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read :func:`write_csv` output with ``schema`` or as strings, failing on malformed records."""
    options = _CSV_OPTIONS | {"multiLine": True, "lineSep": "\n", "mode": "FAILFAST"}
    # Use a null marker that never occurs, so only unquoted empty fields are null and "" stays empty.
    return spark.read.options(**options, nullValue=uuid.uuid4().hex).csv(folder, schema)


def read_csv_records(
    spark: SparkSession, path: str, files: Sequence[str] = ()
) -> DataFrame:
    """Read any CSV as strings, normalizing its header (``Sub-Category`` to ``sub_category``).

    Large files are split across tasks, even with multiline values. :data:`FILE` and
    :data:`PLACE_IN_FILE` define the record order; ``files`` selects a subset of the files under
    ``path``.

    Records with too many fields are not truncated, which would read an amount of ``12,50`` as 12.
    Their raw text goes into the last column and the others are null, so cleaning rejects them.
    """
    text, position = F.col("text"), F.col("place")
    records = assemble_records(scan_lines(spark.read, path, files)).filter(
        F.trim(text) != ""
    )
    first_splits = records.filter(position["split"] == 0).groupBy("path")
    header_ids = materialize(
        first_splits.agg(F.min(position["slot"]).alias("first")).select("first")
    )
    is_header = position["slot"] == F.col("first")
    names = _normalize_column_names(
        records.join(header_ids, is_header, "left_semi"), path
    )

    positional_names = [f"_{i}" for i in range(len(names))]
    # Wrap the parse in a generator so it runs once per record instead of once per filter.
    fields = F.explode(F.array(parse_fields(text, positional_names)))
    parsed = records.join(header_ids, is_header, "left_anti").withColumn(
        "fields", fields
    )
    values = [F.nullif(F.col("fields")[name], F.lit("")) for name in positional_names]
    values[-1] = F.when(F.isnull("fields"), text).otherwise(values[-1])
    return parsed.select(*values, "path", position).toDF(*names, FILE, PLACE_IN_FILE)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV with a header, inferring numeric types for columns that contain only numbers.

    Spark's schema inference supports only one null marker, so a single ``N/A`` would turn a numeric
    column into strings. This converts all markers to null first, then infers types from every
    value. All-null columns remain strings.
    """
    df = read_csv_records(spark, path).drop(FILE, PLACE_IN_FILE)
    df = df.select([null_if_missing(field) for field in df.schema])
    type_ranks = [
        F.when(fully_matches(name, INTEGER_PATTERN), 0)
        .when(fully_matches(name, f"{DECIMAL_PATTERN}([eE][-+]?[0-9]+)?"), 1)
        .when(column(name).isNotNull(), 2)
        for name in df.columns
    ]
    max_ranks = zip(df.columns, df.agg(*map(F.max, type_ranks)).first())
    types = {
        name: _TYPE_PROMOTION_ORDER[rank]
        for name, rank in max_ranks
        if rank is not None
    }
    return df.withColumns(
        {name: column(name).cast(dtype) for name, dtype in types.items()}
    )


def _normalize_column_names(headers: DataFrame, path: str) -> list[str]:
    raw_headers = [row.text for row in headers.select("text").distinct().collect()]
    variants = {
        tuple(
            re.sub(r"\W+", "_", name).strip("_").lower()
            for name in next(csv.reader([header]))
        )
        for header in raw_headers
    }
    if len(variants) != 1:
        raise InputError(
            f"The CSV at {path} has {len(variants)} different headers instead of one"
        )
    (names,) = variants
    invalid_names = {"", *(name for name in names if names.count(name) > 1)}
    return [
        f"{name or 'c'}{i}" if name in invalid_names else name
        for i, name in enumerate(names)
    ]
