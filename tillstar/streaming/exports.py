"""Streaming job that cleans raw CSV exports as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DecimalType

from tillstar.functions.numbers import amount_text, to_exact_decimal, total
from tillstar.operators.cleaning import clean_lines, first_validation_error
from tillstar.plans.incremental import accumulate
from tillstar.schemas import EXPORT_FIELDS, LONG, TEXT, schema
from tillstar.session import run_concurrently
from tillstar.sources.export_files import add_line_numbers, parse_records, scan_lines
from tillstar.sources.scratch import materialize
from tillstar.sources.store import Draft
from tillstar.streaming.job import StreamJob

_FILE_STATS_SCHEMA = schema(
    file_name=TEXT,
    record_count=LONG,
    malformed_count=LONG,
    rejected_count=LONG,
    clean_count=LONG,
    clean_sales=DecimalType(38, 14),
)


class ExportCleaner(StreamJob):
    """Appends to ``clean_lines`` and ``quarantine``, with per-file stats in ``file_accounts``.

    The quarantine holds malformed and rejected records with their raw text and rejection reason.
    """

    def initialize(self, txn: Draft) -> None:
        txn.create("file_accounts", _FILE_STATS_SCHEMA, ["file_name"])

    def read(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        return scan_lines(reader, input_path)

    def process(self, txn: Draft, batch_df: DataFrame) -> None:
        records = parse_records(add_line_numbers(batch_df))
        validation_error = first_validation_error(records.select(*EXPORT_FIELDS))[
            "reason"
        ]
        reason = F.when(F.col("malformed"), "malformed").otherwise(validation_error)
        validated_df = materialize(records.withColumn("reason", reason))
        lineage_cols = ("file_name", "line_no")
        is_valid = F.isnull("reason")
        file_stats = validated_df.groupBy("file_name").agg(
            F.count("*").alias("record_count"),
            F.count_if("malformed").alias("malformed_count"),
            F.count_if(~is_valid & ~F.col("malformed")).alias("rejected_count"),
            F.count_if(is_valid).alias("clean_count"),
            total(F.when(is_valid, to_exact_decimal(amount_text("sales")))).alias(
                "clean_sales"
            ),
        )
        clean_df = clean_lines(validated_df.select(*lineage_cols, *EXPORT_FIELDS))
        quarantine_df = validated_df.filter(~is_valid).select(
            *lineage_cols, "line_text", "reason"
        )
        run_concurrently(
            self.spark,
            partial(txn.append, "clean_lines", clean_df),
            partial(txn.append, "quarantine", quarantine_df),
            partial(accumulate, txn, "file_accounts", file_stats),
        )

    def result(self) -> DataFrame:
        return self.store.read("file_accounts")
