"""End-to-end CLI tests, from CSV ingestion to reporting."""

import pytest

from tests import shop
from tests.support import rows
from tillstar.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0) -> str:
        assert main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_end_to_end_pipeline_from_export_to_report(spark, run, tmp_path):
    lines = [
        shop.make_raw_line(0),
        shop.make_raw_line(0, state="Texas"),
        shop.make_raw_line(0, city=""),
    ]
    export, cleaned, warehouse = (
        tmp_path / name for name in ("in.csv", "cleaned", "warehouse")
    )
    export.write_text("\n".join([shop.HEADER, *map(shop.csv_line, lines)]))

    profile = run("profile", export)
    assert all(
        x in profile for x in ("position", "median", "missing_columns", "missing_rank")
    )
    assert "missing_rank" not in run("profile", export, "--part", "first-rows")
    run("clean", export, cleaned, "--quarantine", tmp_path / "quarantine")
    assert "missing_value" in run("show", tmp_path / "quarantine", "rejected_lines")
    assert "loaded" in run("load", cleaned, warehouse, "--batch-id", 1)
    assert "$21.00" in run("report", "home", warehouse, "--state", "Corvath")
    assert "$0.00" in run("report", "home", warehouse, "--start-date", "2021-01-06")
    run("publish", "wide_view", warehouse, tmp_path / "views")
    assert "$21.00" in run("report", "home", tmp_path / "views", "--from-view")
    assert "Corvath" in run(
        "extract", warehouse, tmp_path / "extracts", "--region", "West"
    )
    assert "P-1" not in run("undo-reloads", warehouse)
    run("compact", warehouse, "fact_sales")
    assert "21.0" in run("query", "total_sales", warehouse)
    assert "no version 9" in run(
        "show", warehouse, "fact_sales", "--version", 9, status=1
    )
    run(
        "sql",
        warehouse,
        "SELECT max(sales_id) AS n FROM fact_sales",
        "--save",
        tmp_path / "out",
    )
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(2,)]
    assert "Cannot run" in run(
        "sql", warehouse, "SELECT int(order_id) FROM fact_sales", status=1
    )
    assert "2021-01-05" in run("compact-time", warehouse)
    assert "3 distinct points" in run(
        "mine", "daily", warehouse, tmp_path / "mined", status=1
    )


def test_reports_can_read_from_a_database(run, awkward, tmp_path):
    url = f"jdbc:derby:memory:{tmp_path.name}"
    options_file = tmp_path / "jdbc.properties"
    options_file.write_text("create=true\n")
    run("to-database", awkward, url, "--jdbc-options", options_file)
    reports = [run("report", "category_analysis", source) for source in (url, awkward)]
    assert sorted(reports[0].splitlines()) == sorted(reports[1].splitlines())


def test_streaming_jobs_validate_required_options(run, tmp_path):
    assert "--warehouse" in run("stream", "trend", tmp_path, tmp_path / "out", status=1)
    (tmp_path / "inbox").mkdir()
    assert "line_count" in run(
        "stream", "daily-sales", tmp_path / "inbox", tmp_path / "out"
    )
