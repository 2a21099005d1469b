"""Incremental ingestion: clean and load only the new lines of an export or a folder of exports.

Two tracking tables are published in the same version as the facts. ``taken_files`` lets a run skip
files that were already ingested, even under another name. ``taken_lines`` identifies each line by
its export, position and content, so appended and corrected lines are still picked up.
"""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.frames import filter_new_rows, require_columns
from tillstar.functions.columns import column
from tillstar.operators.keys import keep_first
from tillstar.operators.ordering import number_rows
from tillstar.plans.cleaning import clean_export, is_csv, open_export
from tillstar.plans.loading import as_batch, stage_batches
from tillstar.schemas import LONG, TEXT, schema
from tillstar.sources.csv_tables import (
    FILE,
    PLACE_IN_FILE,
    read_csv_records,
    read_written_csv,
)
from tillstar.sources.files import relative_file_name
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.warehouse import Warehouse, WarehouseTransaction

log = logging.getLogger(__name__)

TAKEN_FILES = schema(export_name=TEXT, size=LONG, modified=LONG, content=LONG)
TAKEN_LINES = schema(export_name=TEXT, export_line=LONG, content=LONG)

_ORIGIN = ["export_name", "export_line"]
_TABLE = "(table)"
_GLOB_SIGN = re.compile(r"[\\*?\[\]{}]")


def ingest_export(
    warehouse: Warehouse, export: DataFrame | str, work_folder: str
) -> None:
    """Atomically load the lines not yet ingested as a single batch.

    The cleaned CSV and the quarantined lines are written to ``work_folder``, under the batch id.
    """
    spark, txn = warehouse.spark, warehouse.begin()
    txn.create("taken_lines", TAKEN_LINES)
    with scratch_scope():
        incoming = (
            _read_new_files(txn, export)
            if is_csv(export)
            else _table_lines(spark, export)
        )
        if incoming is not None:
            _load_new_lines(txn, incoming, work_folder)
    txn.publish()


def fingerprint(rows: DataFrame) -> int:
    """Return a non-negative checksum of the rows, independent of their order and partitioning."""
    return rows.agg(_checksum(_row_hash(rows))).first()[0] or 0


def _load_new_lines(
    txn: WarehouseTransaction, incoming: DataFrame, work_folder: str
) -> None:
    spark = incoming.sparkSession
    content_hash = _row_hash(incoming.drop(*_ORIGIN))
    new_keys = all_keys = materialize(
        incoming.select(*_ORIGIN, content_hash.alias("content")).distinct()
    )
    if txn.has_files("taken_lines"):
        new_keys = materialize(
            filter_new_rows(new_keys, txn.read("taken_lines"), TAKEN_LINES.names)
        )
    if new_keys.isEmpty():
        log.info("Every line offered to %s has been taken before", txn.store.location)
        return
    batch_id = fingerprint(new_keys)
    key_structs = new_keys.select(F.struct("*").alias("_new"))
    # The semi join shuffles full records, so skip it when every line is new.
    if new_keys.count() < all_keys.count():
        incoming = incoming.join(
            key_structs,
            F.struct(*_ORIGIN, content_hash) == key_structs["_new"],
            "left_semi",
        )
    lines = materialize(incoming)
    batch_folder = f"{work_folder}/{batch_id}"
    clean_export(spark, lines, f"{batch_folder}/cleaned", f"{batch_folder}/quarantine")
    txn.append("taken_lines", new_keys)
    feed = as_batch(
        read_written_csv(spark, f"{batch_folder}/cleaned"), batch_id, "export_line"
    )
    stage_batches(txn, feed, ("batch_id", "export_name", "line_id"))
    txn.compact_if_scattered("taken_lines")


def _table_lines(spark: SparkSession, export: DataFrame | str) -> DataFrame:
    raw_df = open_export(spark, export)
    require_columns(raw_df, ["row_id"], "The export")
    return raw_df.withColumns(
        {"export_name": F.lit(_TABLE), "export_line": raw_df["row_id"].cast(LONG)}
    )


def _read_new_files(txn: WarehouseTransaction, location: str) -> DataFrame | None:
    """Mark new or modified files as ingested and return their records, skipping duplicate files."""
    spark = txn.store.spark
    txn.create("taken_files", TAKEN_FILES)
    ingested_files = txn.read("taken_files")
    listing = (
        spark.read.format("binaryFile")
        .load(location, recursiveFileLookup=True)
        .select(
            _export_name(relative_file_name(spark, location)),
            F.col("length").alias("size"),
            F.unix_millis("modificationTime").alias("modified"),
            "path",
        )
    )
    pending_files = materialize(
        listing.join(ingested_files, TAKEN_FILES.names[:3], "left_anti")
    )
    paths = [
        _GLOB_SIGN.sub(r"\\\g<0>", row.path)
        for row in pending_files.select("path").collect()
    ]
    if not paths:
        return None

    records = read_csv_records(spark, location, paths)
    numbered = number_rows(records, [FILE, PLACE_IN_FILE], "_position")
    file_offsets = materialize(
        numbered.groupBy(FILE).agg(F.min("_position").alias("_first"))
    )
    lines = numbered.join(file_offsets, FILE).select(
        _export_name(F.col(FILE)),
        F.expr("_position - _first + 1").alias("export_line"),
        *records.drop(FILE, PLACE_IN_FILE).columns,
    )
    checksum = _checksum(_row_hash(lines.drop("export_name"))).alias("content")
    file_checksums = materialize(lines.groupBy("export_name").agg(checksum))
    txn.append("taken_files", pending_files.join(file_checksums, "export_name", "left"))
    txn.compact_if_scattered("taken_files")
    new_files = file_checksums.join(ingested_files, "content", "left_anti")
    unique_files = keep_first(new_files, ["content"], ["export_name"])
    return lines.join(materialize(unique_files), "export_name", "left_semi")


def _export_name(path: Column) -> Column:
    """Prefix the path with ``./`` so that no file name is mistaken for a missing value."""
    return F.concat(F.lit("./"), path).alias("export_name")


def _row_hash(rows: DataFrame) -> Column:
    # xxhash64 ignores nulls, so hash a null flag for each column too.
    values = [column(name) for name in rows.columns]
    return F.xxhash64(*values, *[value.isNull() for value in values])


def _checksum(hashes: Column) -> Column:
    return F.pmod(F.sum(hashes.cast("decimal(20,0)")), F.lit(2**63 - 1)).cast(LONG)
