"""Tests for the scheduled refresh job."""

import pytest

from tests import shop
from tests.support import rows, fetch_sql_rows
from tillstar.plans import refresh
from tillstar.plans.intake import ingest_export
from tillstar.plans.mining import MONTHLY_OUTPUTS
from tillstar.plans.publishing import PAGES
from tillstar.queries.common_sql import CLEAN_LINES
from tillstar.queries.loads import refresh_all_outputs
from tillstar.queries.reports import report_home
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import WarehouseTransaction


def test_refresh_resumes_after_post_load_failure(spark, awkward, tmp_path, monkeypatch):
    deployment = refresh.Site(spark, str(tmp_path))
    deployment.warehouse.start_from(awkward)
    export, state_points = (
        read_table(spark, awkward, n) for n in ("raw_order_lines", "state_points")
    )

    def simulate_crash(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(refresh, "write_monthly_mining", simulate_crash)
        refresh.refresh_all(deployment, export, state_points)
    assert deployment.outputs.latest_version() == 0

    outputs = refresh.refresh_all(deployment, export.repartition(3), state_points)
    sql = f"SELECT count(*) + (SELECT count(*) FROM {CLEAN_LINES}) FROM fact_sales"
    assert [(deployment.warehouse.star().facts.count(),)] == fetch_sql_rows(
        awkward, sql
    )
    assert set(outputs.tables) >= {
        *PAGES,
        *MONTHLY_OUTPUTS,
        "daily_forecast",
        "filter_options",
    }
    home_df = outputs.read("home").selectExpr("panel", "label", "double(value)")
    assert rows(home_df) == rows(
        report_home(spark, deployment.warehouse.location), *home_df.columns
    )
    assert (
        refresh.refresh_all(deployment, export, state_points).version
        == outputs.version
        == 1
    )


def test_different_exports_have_distinct_fingerprints(spark):
    variants = [
        {},
        {"sales": "10.51"},
        {"city": None, "state": "x"},
        {"city": "x", "state": None},
    ]
    exports = [
        shop.table(spark, "raw_order_lines", [shop.make_raw_line(1, **v)])
        for v in variants
    ]
    assert len(set(map(refresh.fingerprint, exports))) == len(variants)


def get_order_ids(warehouse) -> str:
    return "".join(
        order_id for _, order_id in rows(warehouse.star().facts, "sales_id", "order_id")
    )


def test_incremental_directory_ingest_loads_new_files_and_lines_once(
    tmp_path, warehouse
):
    input_dir = tmp_path / "in"
    (input_dir / "late").mkdir(parents=True)

    def write_and_ingest(files: dict[str, str]) -> str:
        for name, order_ids in files.items():
            lines = [
                shop.csv_line(shop.make_raw_line(0, order_id=order_id))
                for order_id in order_ids
            ]
            (input_dir / name).write_text("\n".join([shop.HEADER, *lines]))
        ingest_export(warehouse, str(input_dir), str(tmp_path / "work"))
        return get_order_ids(warehouse)

    assert write_and_ingest({"week [1] 100%.csv": "aab"}) == "aab"
    assert write_and_ingest({"late/NA": "ac", "empty.csv": ""}) == "aabac"
    version = warehouse.latest_version()
    assert write_and_ingest({}) == "aabac" and warehouse.latest_version() == version
    assert write_and_ingest({"late/NA": "acd", "copy.csv": "aab"}) == "aabacd"


def test_incremental_table_ingest_loads_new_rows_once_despite_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    def ingest_orders(*order_ids: str | None) -> str:
        lines = [
            shop.make_raw_line(n, order_id=order_id)
            for n, order_id in enumerate(order_ids)
        ]
        ingest_export(
            warehouse,
            shop.table(spark, "raw_order_lines", lines),
            str(tmp_path / "work"),
        )
        return get_order_ids(warehouse)

    def simulate_crash(*_):
        raise OSError("power cut")

    assert ingest_orders("a", None, "a") == "aa"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(WarehouseTransaction, "publish", simulate_crash)
        ingest_orders("a", "b", "a", "c")
    assert get_order_ids(warehouse) == "aa"
    assert (
        ingest_orders("a", "b", "a", "c") == ingest_orders("a", "b", "a", "c") == "aabc"
    )


def test_refresh_query_lists_every_output_with_row_count(spark, tmp_path):
    lines = [
        shop.make_raw_line(
            n, customer_id=f"C-{n}", order_date=f"5/{n}/2021", sales=str(n)
        )
        for n in (1, 2, 3)
    ]
    data_dir = shop.write_tables(
        tmp_path, {"raw_order_lines": [*lines, shop.make_raw_line(4, city="")]}
    )
    row_counts = {
        "category_analysis": 2,
        "daily_forecast": 30,
        "daily_history": 3,
        "data_overview": 3,
        "filter_options": 8,
        "forest_forecast": 15,
        "forest_importances": 4,
        "home": 7,
        "linear_coefficients": 4,
        "linear_forecast": 15,
        "location_analysis": 2,
        "product_analysis": 3,
        "sales_trends": 5,
        "segments": 3,
    }
    assert rows(refresh_all_outputs(spark, data_dir)) == [
        (*item, 2) for item in row_counts.items()
    ]
