"""Tests for reading large CSV files in parallel. The malformed records are synthetic."""

import csv
import io
import random

import pytest

from tests import shop
from tests.support import get_physical_plan, rows
from tillstar.errors import InputError
from tillstar.plans.cleaning import open_export
from tillstar.sources import csv_records
from tillstar.sources.csv_tables import read_csv


@pytest.fixture
def small_splits(settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def test_partitioned_read_preserves_row_order_and_embedded_newlines(
    spark, tmp_path, small_splits
):
    texts = [
        *shop.EDGE_CASE_TEXTS,
        "\n",
        '"\n"',
        "\n\n",
        'x\n1,"2",3\n' * 800,
        "plain\n" * 2000,
    ] * 3
    with open(tmp_path / "big.csv", "w", newline="") as file:
        csv.writer(file).writerows([("Number", "Long\nNote"), *enumerate(texts)])
    df = read_csv(spark, str(tmp_path / "big.csv"))
    assert df.rdd.getNumPartitions() > 10
    assert rows(df, "number", "long_note") == list(enumerate(texts))
    numbered_rows = rows(open_export(spark, str(tmp_path)))
    assert numbered_rows == [(n + 1, str(n), text) for n, text in enumerate(texts)]


def test_unescaped_quote_handling_matches_python_csv_module(
    spark, tmp_path, small_splits
):
    body = (
        "".join(random.Random(4).choices(['"', '"', ",", "\n", "a", "b"], k=30_000))
        + 'x"x\n'
    )
    (tmp_path / "odd.csv").write_text(
        ",".join(f"c{n}" for n in range(25)) + f"\n{body}"
    )
    records = [record for record in csv.reader(io.StringIO(body)) if record]
    expected = [
        tuple(x or None for x in record) + (None,) * (25 - len(record))
        for record in records
    ]
    assert [row[1:] for row in rows(open_export(spark, str(tmp_path)))] == expected


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\na,a,\n"1,2",x,5" nail\n')
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["a0", "a1", "c2"] and rows(df) == [("1,2", "x", '5" nail')]
    assert "hashpartitioning" not in get_physical_plan(df)


def test_rejects_mismatched_headers_and_unclosed_quotes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 10)
    (tmp_path / "a.csv").write_text('a,b\n"1,2\n' + "3,4\n" * 20)
    with pytest.raises(InputError, match="not closed"):
        read_csv(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n1,2\n")
    with pytest.raises(InputError, match="2 different headers"):
        read_csv(spark, str(tmp_path))
