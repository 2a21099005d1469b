"""Data profiling for user-supplied export files, with the results published as tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.frames import union_by_name
from tillstar.functions.columns import explode_rows
from tillstar.functions.missing import TABLE_MISSING_MARKERS
from tillstar.functions.numbers import number
from tillstar.operators import profiling
from tillstar.operators.ordering import top_n_per_group
from tillstar.schemas import DOUBLE, EXPORT_FIELDS
from tillstar.sources.export_files import read_exports
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.store import Snapshot, TableStore

PREVIEW_ROWS = 5

_SORT_COLUMNS = ["file_name", "line_no"]


def profile_files(exports_path: str, store: TableStore) -> Snapshot:
    """Publish ``shape``, ``columns``, ``numbers``, ``first_records`` and ``incomplete_records``.

    ``exports_path`` is a file or a folder and is parsed once. Malformed records are only counted.
    """
    with scratch_scope():
        parsed = materialize(read_exports(store.spark, exports_path).drop("line_text"))
        records = parsed.filter("NOT malformed").drop("malformed")
        numeric_columns = [
            number(name).alias(name) for name in ("postal_code", "sales")
        ]
        return store.publish(
            shape=parsed.agg(
                F.count_if(~F.col("malformed")).alias("rows"),
                F.lit(len(EXPORT_FIELDS)).alias("columns"),
                F.count_if("malformed").alias("malformed"),
            ),
            columns=profiling.profile(
                records.select(*EXPORT_FIELDS), TABLE_MISSING_MARKERS
            ),
            numbers=profiling.describe_numeric(records.select(numeric_columns)),
            first_records=top_n_per_group(
                records, [], _SORT_COLUMNS, PREVIEW_ROWS, "position"
            ),
            incomplete_records=profiling.rows_with_missing(
                records, TABLE_MISSING_MARKERS
            ),
        )


def profile_summary(profile: Snapshot) -> DataFrame:
    """Unpivot a profile to ``section``, ``item`` and ``value``; a record's value is its null count."""

    def build_section(
        table: str, title: Column | str, *items: tuple[Column | str, Column]
    ) -> DataFrame:
        rows = (
            {"section": title, "item": item, "value": value.cast(DOUBLE)}
            for item, value in items
        )
        return profile.read(table).select(explode_rows(rows))

    null_count_item = F.concat_ws(":", *_SORT_COLUMNS), sum(
        F.isnull(name).cast("int") for name in EXPORT_FIELDS
    )
    numeric_stats = [
        (name.removeprefix("value_"), F.col(name))
        for name in profile.schema("numbers").names[1:]
    ]
    return union_by_name(
        [
            build_section(
                "shape",
                "shape",
                *[(name, F.col(name)) for name in profile.schema("shape").names]
            ),
            build_section(
                "columns", "missing", (F.col("column_name"), F.col("missing_count"))
            ),
            build_section("first_records", "first", null_count_item),
            build_section("incomplete_records", "incomplete", null_count_item),
            build_section("numbers", F.col("column_name"), *numeric_stats),
        ]
    )
