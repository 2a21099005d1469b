"""The cleaning job: convert a raw export to a verified CSV and quarantine the rejected lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import InputError, VerificationError
from tillstar.functions.columns import column
from tillstar.functions.missing import missing_flags
from tillstar.operators.cleaning import (
    add_date_columns,
    clean_lines_with_raw_sales,
    rejected_lines,
)
from tillstar.operators.comparison import compare_copy
from tillstar.operators.ordering import number_rows
from tillstar.schemas import DOUBLE
from tillstar.sources.csv_tables import (
    FILE,
    PLACE_IN_FILE,
    read_csv_records,
    read_written_csv,
    write_csv,
)
from tillstar.sources.files import SharedPath
from tillstar.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cleaned:
    """Cleaned lines read back from CSV, with the (rows, columns) shape before and after cleaning."""

    lines: DataFrame
    shape_before: tuple[int, int]
    missing_before: dict[str, int]
    shape_after: tuple[int, int]


def is_csv(source: DataFrame | str) -> bool:
    return isinstance(source, str) and not source.rstrip("/").endswith(".parquet")


def open_export(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read a raw export from a DataFrame, a ``.parquet`` path, or a path to CSV with a header.

    If the CSV has no ``row_id`` column, one is generated in file and line order, because each
    product and customer takes its attributes from its first line.
    """
    if not is_csv(source):
        return spark.read.parquet(source) if isinstance(source, str) else source
    records = read_csv_records(spark, source)
    export = records.drop(FILE, PLACE_IN_FILE)
    if "row_id" in export.columns:
        return export.withColumn("row_id", F.col("row_id").try_cast("long"))
    return number_rows(records, [FILE, PLACE_IN_FILE], "row_id").select(
        "row_id", *export.columns
    )


def clean_export(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    quarantine: str | None = None,
) -> Cleaned:
    """Clean a raw export, overwrite the CSV folder ``output`` with the result, and verify it.

    Input and output metrics are observed during the write, so the export is read once.
    If ``quarantine`` is given, the rejected lines are published to that location.
    """
    if isinstance(source, str) and SharedPath(spark, source).lies_in(
        SharedPath(spark, output)
    ):
        raise InputError(f"Will not overwrite {output} while it is being read")
    raw_df = open_export(spark, source)
    input_metrics = Observation()
    output_metrics = Observation()
    if quarantine:
        quarantine_export(spark, raw_df, quarantine)
    row_count = F.count(F.lit(1)).alias("rows")
    missing_aggs = [
        F.count_if(flag).alias(f"c{i}")
        for i, flag in enumerate(missing_flags(raw_df).values())
    ]
    clean_df = add_date_columns(
        clean_lines_with_raw_sales(
            raw_df.observe(input_metrics, row_count, *missing_aggs)
        )
    )
    write_csv(clean_df.observe(output_metrics, row_count), output)

    missing_counts = {
        name: input_metrics.get[f"c{i}"] for i, name in enumerate(raw_df.columns)
    }
    result = Cleaned(
        read_written_csv(
            spark,
            output,
            clean_df.withColumn("sales", clean_df.sales.cast(DOUBLE)).schema,
        ),
        (input_metrics.get["rows"], len(raw_df.columns)),
        dict(sorted(missing_counts.items(), key=lambda item: -item[1])),
        (output_metrics.get["rows"], len(clean_df.columns)),
    )
    log.info(
        "Raw export: shape %s, missing %s", result.shape_before, result.missing_before
    )
    _verify_complete(result.lines, result.shape_after[0])
    log.info("Cleaned export: shape %s, verified at %s", result.shape_after, output)
    return result


def _verify_complete(lines: DataFrame, expected_count: int) -> None:
    """Verify the row count and each column's non-null count, since cleaned lines have no nulls."""
    counts = lines.agg(
        F.count("*"), *[F.count(column(name)) for name in lines.columns]
    ).first()
    actual_counts = dict(zip(["rows", *lines.columns], counts))
    if mismatches := {
        name: count for name, count in actual_counts.items() if count != expected_count
    }:
        raise VerificationError(
            f"Wrote {expected_count} clean lines but read back {mismatches}"
        )


def quarantine_export(
    spark: SparkSession, source: DataFrame | str, location: str
) -> DataFrame:
    """Publish the lines rejected by cleaning as ``rejected_lines``, overwriting the table."""
    rejected = rejected_lines(open_export(spark, source))
    return (
        TableStore(spark, location)
        .publish(rejected_lines=rejected)
        .read("rejected_lines")
    )


def write_and_compare(table: DataFrame, folder: str, key: str) -> DataFrame:
    """Overwrite a CSV folder with a table, read it back, and return a per-column comparison."""
    write_csv(table, folder)
    return compare_copy(
        table, read_written_csv(table.sparkSession, folder, table.schema), key
    )
