"""Jobs that write their own output tables: address history, extracts, profiles and removed facts."""

from datetime import date
from decimal import Decimal

from tests import shop
from tests.shop import fact, make_staged_line
from tests.support import get_physical_plan, rows
from tillstar.operators.selections import Selection
from tillstar.plans import maintenance, publishing
from tillstar.plans.address_history import merge_address_history
from tillstar.plans.file_profile import profile_files


def test_late_arriving_line_splits_address_version(spark, store):
    customers = shop.star(spark, []).customers.replace("01403", "1403")
    first, late, last = (
        make_staged_line(n, order_date=f"2025-02-0{n}", city=city)
        for n, city in enumerate(["Peveness", None, "Peveness"], 1)
    )
    columns = ("version", "city", "valid_from", "valid_to", "line_count")
    history = merge_address_history(
        store, customers, shop.make_staged_df(spark, first, last, last)
    )
    assert rows(history, *columns) == [(1, "Peveness", None, None, 2)]
    for _ in range(2):
        history = merge_address_history(
            store, customers, shop.make_staged_df(spark, late, last)
        )
    assert store.latest_version() == 2
    assert rows(history, *columns) == [
        (1, "Peveness", None, date(2025, 2, 2), 1),
        (2, None, date(2025, 2, 2), date(2025, 2, 3), 1),
        (3, "Peveness", date(2025, 2, 3), None, 1),
    ]


def test_extracts_are_partition_pruned_and_overwritten_on_rerun(spark, store):
    star = shop.star(spark, [fact(1), fact(2)])
    filters = {"region": "West", "state": "All", "city": "All"}
    selections_df = shop.table(
        spark, "saved_selections", [filters | {"selection_id": n} for n in (7, 8)]
    )
    extract_df = publishing.publish_extracts(star, selections_df, store).filter(
        "selection_id = 8"
    )
    assert rows(extract_df, "sales_id") == [
        (1,),
        (2,),
    ] and "PartitionFilters: [isnotnull" in get_physical_plan(extract_df)
    single_extract_df = publishing.publish_extracts(star, Selection("West"), store)
    assert rows(single_extract_df, "selection_id", "sales_id") == [(1, 1), (1, 2)]
    assert publishing.publish_extracts(star, Selection("East"), store).isEmpty()


def test_profile_keeps_full_records_and_ranks_columns_by_missing_values(
    tmp_path, store
):
    lines = [
        shop.csv_line(shop.make_raw_line(0, city=city)) for city in ("Brill", "N/A")
    ]
    (tmp_path / "NA").write_text(
        "\n".join([shop.HEADER, *lines, f"{lines[0]},surplus"])
    )
    profile = profile_files(str(tmp_path / "NA"), store)
    assert rows(profile.read("shape")) == [(2, 17, 1)]
    assert rows(profile.read("first_records"), "line_no", "city") == [
        (2, "Brill"),
        (3, None),
    ]
    incomplete = rows(
        profile.read("incomplete_records"), "file_name", "state", "missing_columns"
    )
    assert incomplete == [("NA", "Corvath", "city")]
    assert rows(profile.read("columns"), "missing_rank", "column_name")[0] == (
        1,
        "city",
    )


def test_undo_reloads_removes_only_long_duplicate_runs_and_is_idempotent(
    tmp_path, warehouse
):
    amounts = [1, 2, 3, 3, None, 1, 2, None, 5, 1, 2]
    facts = [
        fact(10 * n, sales=x and Decimal(x), time_id=n % 2)
        for n, x in enumerate(amounts)
    ]
    times = [shop.make_time_row(n, date(2021, 1, 5)) for n in (0, 1)]
    tables = {"fact_sales": facts, "dim_time": times}
    warehouse.start_from(shop.write_tables(tmp_path / "tables", tables))
    for _ in range(2):
        maintenance.undo_reloads(warehouse, min_stretch=3)
        removed = rows(
            warehouse.read("removed_facts"), "sales_id", "first_sales_id", "order_id"
        )
        assert removed == [(50, 0, "O-1"), (60, 10, "O-1"), (70, 40, "O-1")]
        assert warehouse.star().facts.count() == 8
