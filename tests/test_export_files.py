"""Tests for reading directories of export files. The malformed records are synthetic."""

import csv
import random
from decimal import Decimal

import pytest

from tests import shop
from tests.support import rows
from tillstar.errors import InputError
from tillstar.plans.file_chain import run_export_pipeline
from tillstar.schemas import EXPORT_FIELDS
from tillstar.sources import export_files


def archive(spark, texts, first_line_no=2):
    lines = enumerate(texts, first_line_no)
    records = [
        {"file_name": "a.csv", "line_no": n, "line_text": text} for n, text in lines
    ]
    return shop.table(spark, "export_csv_lines", records)


def test_line_numbers_are_correct_when_files_span_partitions(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = []
    for name, line_ending in {"a b+c%.csv": "\n", "z.csv": "\r\n"}.items():
        lines = [
            shop.HEADER,
            *("" if n % 7 == 0 else f"{name}-{n}" for n in range(2, 500)),
        ]
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
        expected += [
            (name, n, text) for n, text in enumerate(lines, 1) if text and n > 1
        ]
    records = export_files.read_exports(spark, str(tmp_path))
    assert rows(records, "file_name", "line_no", "order_id") == expected


def test_large_export_is_restored_as_multiple_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export_files, "LINES_PER_PIECE", 10)
    lines = archive(spark, [f"\ufeffO-{n}\r" for n in range(2, 40)]).filter(
        "line_no % 4 != 1"
    )
    export_files.restore_exports(lines, str(tmp_path / "files"))
    assert len(list(tmp_path.rglob("part-*"))) == 4
    records = export_files.read_exports(spark, str(tmp_path / "files"))
    assert rows(records, *lines.columns) == rows(lines)


def test_restore_rejects_embedded_newline(spark, tmp_path):
    with pytest.raises(Exception, match="Line 2 of a.csv"):
        export_files.restore_exports(archive(spark, ["a\nb"]), str(tmp_path / "files"))


def test_only_extra_fields_and_unclosed_quotes_are_malformed(spark):
    cases = {
        "," * 16: False,
        "," * 17: True,
        '"' + "," * 30 + '"': False,
        'a,"b': True,
        'a,"b""': True,
        'a,5" nail': False,
        'a, "b': False,
        '"' + 'long ""text"" ' * 20_000 + '"': False,
    }
    records = export_files.parse_records(archive(spark, cases))
    assert dict(rows(records, "line_text", "malformed")) == cases
    assert set(rows(records.filter("malformed"), *EXPORT_FIELDS)) == {(None,) * 17}


def test_field_parsing_matches_python_csv_module(spark):
    rng, alphabet = random.Random(5), 'ab ,,"""\\#\t\0\uffff'
    texts = {"".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(6000)}
    records = export_files.parse_records(archive(spark, texts)).filter("NOT malformed")
    parsed = rows(records, "line_text", *EXPORT_FIELDS)
    assert len(parsed) > 3000
    for text, *fields in parsed:
        expected = [value or None for value in next(csv.reader([text]))]
        assert fields == expected + [None] * (17 - len(expected)), text


def test_pipeline_takes_attributes_from_first_file_by_name(spark, tmp_path, warehouse):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, region in {"a.csv": "East", "B.csv": "North"}.items():
        record = shop.csv_line(shop.make_raw_line(0, region=region))
        (input_dir / name).write_text(
            f"{shop.HEADER}\n{record}\n{record}\n{record},extra\n"
        )
    args = (spark, str(input_dir), str(tmp_path / "cleaned"), warehouse)
    report = run_export_pipeline(*args)
    assert rows(report, "region", "line_count", "order_count", "sales") == [
        ("North", 4, 1, 42)
    ]
    with pytest.raises(InputError, match="already holds facts"):
        run_export_pipeline(*args)


def test_same_named_files_are_distinguished_by_subdirectory(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
        (tmp_path / name / "orders.csv").write_text(f"{shop.HEADER}\n{name}")
    actual = rows(
        export_files.read_exports(spark, str(tmp_path)), "file_name", "order_id"
    )
    assert actual == [("a/orders.csv", "a"), ("b/orders.csv", "b")]


def test_pipeline_preserves_amount_precision(spark, tmp_path, warehouse):
    amounts = {"9.9900000000003": "9.99", "1234567890123.4567": "1234567890123.4567"}
    records = [shop.csv_line(shop.make_raw_line(0, sales=text)) for text in amounts]
    (tmp_path / "in.csv").write_text("\n".join([shop.HEADER, *records]))
    run_export_pipeline(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "cleaned"), warehouse
    )
    assert rows(warehouse.star().facts, "sales") == [
        (Decimal(x),) for x in amounts.values()
    ]
