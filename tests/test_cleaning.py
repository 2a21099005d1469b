"""Tests for the cleaning job and its CSV I/O. The malformed lines are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.support import rows
from tillstar.errors import InputError, VerificationError
from tillstar.frames import create_small_df
from tillstar.operators import cleaning, profiling
from tillstar.operators.comparison import compare_copy
from tillstar.plans import cleaning as job
from tillstar.schemas import LONG, TEXT, schema
from tillstar.sources import csv_tables
from tillstar.sources.tables import read_table


@pytest.fixture
def export(spark):
    lines = [
        shop.make_raw_line(1, product_name=' Chair 24", oak\n', postal_code="73301.0"),
        shop.make_raw_line(
            2, order_date="15/03/2018", ship_date="14/03/2018", sales="-5"
        ),
        shop.make_raw_line(3, postal_code=None, order_date="31/02/2018"),
        shop.make_raw_line(4, ship_mode="N/A", postal_code=""),
        shop.make_raw_line(5, ship_date="2018-04-03", sales="$5"),
        shop.make_raw_line(6, postal_code="1637.5", sales="$5"),
        shop.make_raw_line(7, sales="12,50"),
    ]
    return shop.table(spark, "raw_order_lines", lines)


def test_job_reports_stats_before_and_after_cleaning(spark, export, tmp_path):
    cleaned = job.clean_export(spark, export, str(tmp_path / "out"))
    assert (cleaned.shape_before, cleaned.shape_after) == ((7, 18), (2, 26))
    assert list(cleaned.missing_before.items())[:2] == [
        ("postal_code", 2),
        ("ship_mode", 1),
    ]
    assert rows(
        cleaned.lines, "row_id", "product_name", "postal_code", "order_date", "sales"
    ) == [
        (1, ' Chair 24", oak\n', 73301, date(2021, 1, 5), 10.5),
        (2, "Pen", 1403, date(2018, 3, 15), -5.0),
    ]
    text = "".join(part.read_text() for part in (tmp_path / "out").glob("part-*.csv"))
    assert text.startswith("row_id,order_id,") and ",2018-03-15,2018-03-14," in text


def test_rerun_overwrites_csv_output_but_not_unrelated_files(spark, export, tmp_path):
    output = tmp_path / "out"
    job.clean_export(spark, export, str(output))
    assert (
        job.clean_export(spark, export.filter("row_id > 1"), str(output)).lines.count()
        == 1
    )
    (output / "notes.txt").write_text("keep me")
    with pytest.raises(InputError, match="notes.txt"):
        job.clean_export(spark, export, str(output))
    assert (output / "notes.txt").exists()


def test_rejects_overwriting_input_folder(spark, export, tmp_path):
    csv_tables.write_csv(export, str(tmp_path))
    with pytest.raises(InputError, match="being read"):
        job.clean_export(spark, str(tmp_path), str(tmp_path))
    assert csv_tables.read_written_csv(spark, str(tmp_path)).count() == 7


def test_missing_output_row_fails_verification(spark, export, tmp_path, monkeypatch):
    def read_with_missing_row(*args):
        return csv_tables.read_written_csv(*args).filter("row_id > 1")

    monkeypatch.setattr(job, "read_written_csv", read_with_missing_row)
    with pytest.raises(VerificationError, match="Wrote 2 clean lines"):
        job.clean_export(spark, export, str(tmp_path / "out"))


def test_csv_exports_are_numbered_in_order_and_keep_extra_columns(spark, tmp_path):
    def make_record(order_id: str, note: str) -> str:
        return f"{shop.csv_line(shop.make_raw_line(0, order_id=order_id))},{note}\r\n"

    header = f"\ufeff{shop.HEADER},Gift Note\r\n"
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "b.csv").write_bytes(
        (header + make_record("O-3", "NA") + make_record("O-4", "x" * 99)).encode()
    )
    (input_dir / "a.csv").write_bytes(
        (header + make_record("O-2", '"a\nb"') + make_record("O-1", "c")).encode()
    )
    cleaned = job.clean_export(spark, str(input_dir), str(tmp_path / "out"))
    expected = [(1, "O-2", "a\nb"), (2, "O-1", "c"), (4, "O-4", "x" * 99)]
    assert rows(cleaned.lines, "row_id", "order_id", "gift_note") == expected


def test_rejects_record_with_extra_field_and_preserves_raw_text(spark, tmp_path):
    valid_line = shop.csv_line(shop.make_raw_line(0, sales="12"))
    (tmp_path / "a.csv").write_text(
        f"{shop.HEADER}\n{valid_line},50\nO-9,1/1/2021\n{valid_line}\n"
    )
    export = job.open_export(spark, str(tmp_path))
    assert rows(cleaning.clean_lines(export), "row_id") == [(3,)]
    rejected_rows = rows(cleaning.rejected_lines(export), "row_id", "order_id", "sales")
    assert rejected_rows == [(1, None, f"{valid_line},50"), (2, "O-9", None)]


def test_rejects_export_with_missing_column(export):
    with pytest.raises(InputError, match="lacks the columns sales"):
        cleaning.clean_lines(export.drop("sales"))


def test_quarantine_stores_full_rows_with_first_validation_error(spark, export, store):
    job.quarantine_export(spark, export.limit(4), store.location)
    rejected_df = job.quarantine_export(spark, export, store.location)
    assert rows(rejected_df, "row_id", "reason", "column_name", "raw_value") == [
        (3, "missing_value", "postal_code", None),
        (4, "missing_value", "ship_mode", "N/A"),
        (5, "bad_date", "ship_date", "2018-04-03"),
        (6, "bad_postal_code", "postal_code", "1637.5"),
        (7, "bad_sales", "sales", "12,50"),
    ]
    assert rows(rejected_df, *export.columns) == rows(export.filter("row_id > 2"))


def test_every_input_row_is_either_clean_or_rejected(spark, awkward):
    raw_df = read_table(spark, awkward, "raw_order_lines")
    row_ids = rows(cleaning.clean_lines(raw_df), "row_id") + rows(
        cleaning.rejected_lines(raw_df), "row_id"
    )
    assert sorted(row_ids) == rows(raw_df, "row_id")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng, alphabet = random.Random(3), 'a ,""\\\n\r\t#\0\ufeff\u2028é\U0001f58a'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(6000)]
    records = [*zip(texts[::2], range(3000), texts[1::2]), ("x" * 200_000, -1, None)]
    df = create_small_df(spark, records, schema(first=TEXT, key=LONG, last=TEXT))
    csv_tables.write_csv(df, str(tmp_path))
    assert rows(csv_tables.read_written_csv(spark, str(tmp_path), df.schema)) == rows(
        df
    )


def test_comparison_counts_changed_swapped_and_missing_values(spark):
    df_schema = schema(key=LONG, a=TEXT, b=TEXT)
    original_df = create_small_df(
        spark, [(1, "x", "p"), (2, "y", "q"), (3, "z", "r")], df_schema
    )
    swapped_df = create_small_df(
        spark, [(1, "y", "p"), (2, "x", "q"), (3, "z", "r")], df_schema
    )

    def count_changes(copy_df):
        return dict(
            rows(
                compare_copy(original_df, copy_df, "key"),
                "column_name",
                "changed_count",
            )
        )

    assert count_changes(swapped_df) == {"key": 0, "a": 2, "b": 0}
    assert count_changes(original_df.filter(F.col("key") < 3)) == {
        "key": 1,
        "a": 1,
        "b": 1,
    }


def test_schema_inference_ignores_missing_value_markers(spark, tmp_path):
    (tmp_path / "t.csv").write_text("Row ID,Amount,Code,Void\n1,N/A,7,\n2,1.5e3,x,NA\n")
    df = csv_tables.read_csv(spark, str(tmp_path))
    assert rows(profiling.column_list(df), "position", "column_name", "data_type") == [
        (1, "row_id", "bigint"),
        (2, "amount", "double"),
        (3, "code", "string"),
        (4, "void", "string"),
    ]
    assert rows(df) == [(1, None, "7", None), (2, 1500.0, "x", None)]


def test_quartiles_interpolate(spark):
    df = spark.range(1, 5).withColumn("lone", F.when(F.col("id") == 1, 7))
    stats_df = profiling.describe_numeric(df)
    actual = rows(stats_df, "column_name", "q1", "median", "q3", F.isnull("std_dev"))
    assert actual == [("id", 1.75, 2.5, 3.25, False), ("lone", 7.0, 7.0, 7.0, True)]
