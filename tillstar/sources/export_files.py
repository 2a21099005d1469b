"""Read folders of raw CSV exports, tracking the file name and line number of every record.

An export has a header followed by one record per line. Files are scanned as text and parsed with
the declared schema, because Spark's CSV reader would skip blank lines without counting them and
accept an unclosed quote. Large files are still split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.missing import null_if_missing
from tillstar.schemas import EXPORT_FIELDS, EXPORT_RECORD
from tillstar.sources.csv_records import scan_lines, parse_fields, strip_carriage_return
from tillstar.sources.scratch import materialize

# Restored exports are split into chunks of this many lines, so no task has to write a whole export.
LINES_PER_PIECE = 100_000

_BYTE_ORDER_MARK = "\ufeff"
_PIECE = "(?:^|/)export=([^/]+)/first_line=([0-9]+)/[^/]+$"


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all export records in a folder; see :func:`parse_records`."""
    return parse_records(add_line_numbers(scan_lines(spark.read, folder)))


def add_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Number scanned lines, returning ``file_name``, ``line_no`` and ``line_text``.

    Lines are counted per split, and only the counts are shuffled to compute each split's offset.
    The scan is materialized first because both steps must see the same splits.
    """
    lines = materialize(scanned_df.withColumn("slot", F.monotonically_increasing_id()))
    splits = lines.groupBy("path", "split").agg(
        F.count("*").alias("lines"), F.min("slot").alias("first_slot")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("path").orderBy("split")
    ) - F.col("lines")
    first_line = F.coalesce(
        F.regexp_extract("path", _PIECE, 2).try_cast("long"), F.lit(1)
    )
    offsets = splits.select(
        "path",
        "split",
        _extract_export_name(F.col("path")).alias("file_name"),
        (first_line + lines_before - F.col("first_slot")).alias("shift"),
    )
    return lines.join(materialize(offsets), ["path", "split"]).select(
        "file_name",
        (F.col("slot") + F.col("shift")).alias("line_no"),
        strip_carriage_return(F.col("value")).alias("line_text"),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Add ``malformed`` and the 17 string fields to numbered lines, skipping headers and blanks.

    A record with too many fields or an unclosed quote is malformed, and its fields are null. In
    well-formed records, missing values and absent trailing fields are null; nothing is trimmed.
    """
    records = lines.filter((F.col("line_no") != 1) & (F.trim("line_text") != ""))
    fields = parse_fields(F.col("line_text"), EXPORT_FIELDS)
    # The generator blocks predicate pushdown on the parsed fields. Without it, each filter would
    # parse the line again.
    parsed = records.withColumn("record", F.explode(F.array(fields)))
    flat_df = parsed.select(
        *lines.columns, F.col("record").isNull().alias("malformed"), "record.*"
    )
    return flat_df.select(
        *lines.columns, "malformed", *map(null_if_missing, EXPORT_RECORD)
    )


def restore_exports(
    archive_df: DataFrame, folder: str, **extra_partitions: Column
) -> None:
    """Rebuild export files from archived lines (``file_name``, ``line_no``, ``line_text``).

    Each chunk is written to ``export=<name>/first_line=<number>``, from which the reader recovers
    file names and line numbers. Missing lines are written blank. ``extra_partitions`` adds leading
    partition columns, derived from ``file_name`` and ``first_line``.
    """
    line_no = F.col("line_no")
    text = F.col("line_text")
    chunks = archive_df.withColumns(
        {
            "export": _encode_folder_name(F.col("file_name")),
            "first_line": line_no - F.pmod(line_no - 1, F.lit(LINES_PER_PIECE)),
        }
    ).withColumns(extra_partitions)
    partition_cols = [*extra_partitions, "export", "first_line"]
    prev_line_no = F.lag(line_no).over(
        Window.partitionBy(*partition_cols).orderBy(line_no)
    )
    gap = line_no - F.coalesce(prev_line_no + 1, F.col("first_line"))
    error_msg = F.format_string(
        "Line %d of %s cannot be a line of a file", line_no, "file_name"
    )
    # Readers strip a file's leading BOM, so prepend one to preserve a BOM that is part of a record.
    bom_prefix = F.when(
        prev_line_no.isNull() & (line_no > 1), _BYTE_ORDER_MARK
    ).otherwise("")
    content = F.when(
        text.contains("\n") | (line_no < 1), F.raise_error(error_msg)
    ).otherwise(F.concat(bom_prefix, F.repeat(F.lit("\r\n"), gap.cast("int")), text))
    sorted_df = chunks.withColumn("content", content).sortWithinPartitions(
        *partition_cols, line_no
    )
    writer = sorted_df.select(*partition_cols, "content").write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy(*partition_cols).text(folder, lineSep="\r\n")


def _encode_folder_name(name: Column) -> Column:
    """URL-encode a name, using ``~`` for ``%`` so Spark and file systems don't double-encode it."""
    return F.translate(
        F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A")), "%", "~"
    )


def _extract_export_name(path: Column) -> Column:
    """Extract the export name from a restored chunk's path, falling back to the relative path."""
    export_name = F.url_decode(F.translate(F.regexp_extract(path, _PIECE, 1), "~", "%"))
    return F.coalesce(F.nullif(export_name, F.lit("")), path)
