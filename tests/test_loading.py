"""Tests for warehouse loading, key constraints and maintenance."""

from datetime import date
from decimal import Decimal

import pytest

from tests import shop
from tests.shop import fact, make_staged_line
from tests.support import rows
from tillstar.errors import KeyViolation
from tillstar.operators.dimensions import with_time_key
from tillstar.operators.feed import cast_feed_types
from tillstar.plans import daily_summary, loading, maintenance
from tillstar.plans.recovery import simulate_interrupted_load
from tillstar.schemas import STAR_TABLES
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import Warehouse, open_star


def collect_star_tables(warehouse):
    return {name: rows(warehouse.star().table(name)) for name in STAR_TABLES}


def test_new_warehouse_has_four_empty_tables(spark, warehouse):
    warehouse.create().create()
    star = open_star(spark, warehouse.location)
    assert warehouse.latest_version() == 1
    for name, expected_schema in STAR_TABLES.items():
        assert star.table(name).schema == expected_schema and star.table(name).isEmpty()


def test_invalid_batch_rolls_back_and_loads_after_correction(spark, warehouse):
    valid_lines = [
        make_staged_line(9, 1),
        make_staged_line(9, 1),
        make_staged_line(1, 3, product_name="Renamed"),
    ]
    batch_2_line = make_staged_line(4, 2, product_id="P-2", ship_date="2025-02-01")
    load = loading.load_batches(
        warehouse,
        shop.make_staged_df(
            spark,
            *valid_lines,
            batch_2_line,
            make_staged_line(5, 2, order_date="2025-02-30")
        ),
    )
    assert rows(load.batches()) == [
        (1, "loaded", 1, 0, 1, Decimal("10.5"), 1, 1, 1, None, None),
        (2, "rolled_back", 2, 1, 0, 0, 0, 0, 0, 5, "bad_order_date"),
        (3, "loaded", 1, 0, 1, Decimal("10.5"), 0, 0, 0, None, None),
    ]
    assert rows(warehouse.star().products, "product_id", "product_name") == [
        ("P-1", "Pen")
    ]

    load = loading.load_batches(
        warehouse,
        shop.make_staged_df(spark, *valid_lines, batch_2_line, make_staged_line(5, 2)),
    )
    assert rows(load.batches().filter("batch_id = 2"), "status", "facts_added") == [
        ("loaded", 2)
    ]
    facts = rows(warehouse.read("fact_sales"), "sales_id", "line_id", "time_id")
    assert facts == [(1, 9, 1), (2, 1, 1), (3, 4, 2), (4, 5, 1)]


def test_late_lines_for_loaded_batch_are_recorded_once(spark, warehouse):
    loading.load_batches(warehouse, shop.make_staged_df(spark, make_staged_line(1)))
    for _ in range(2):
        loading.load_batches(
            warehouse,
            shop.make_staged_df(spark, make_staged_line(1), make_staged_line(2)),
        )
    assert rows(warehouse.read("stray_lines")) == [(1, 2)]
    assert warehouse.star().facts.count() == 1


def test_lines_with_null_batch_id_are_reported_and_not_loaded(spark, warehouse):
    load = loading.load_batches(
        warehouse, shop.make_staged_df(spark, make_staged_line(1, None))
    )
    assert rows(load.batches(), "status", "reason") == [
        ("rolled_back", "null_batch_id")
    ]


def test_recovered_load_matches_uninterrupted_load(spark, awkward, tmp_path, warehouse):
    feed = read_table(spark, awkward, "staged_order_lines")
    loading.load_batches(warehouse, feed)
    interrupted = Warehouse(spark, str(tmp_path / "interrupted"))
    simulate_interrupted_load(interrupted, feed.filter("batch_id > 0"))
    assert collect_star_tables(interrupted) == collect_star_tables(warehouse)
    assert interrupted.unused_folders()


@pytest.mark.parametrize(
    ("table", "record"),
    [
        ("fact_sales", fact(0)),
        ("fact_sales", fact(None)),
        ("fact_sales", fact(2**50, product_id="P-1  ")),
        ("fact_sales", fact(2**50, customer_id="nobody")),
        ("fact_sales", fact(2**50, time_id=-5)),
        ("dim_product", {"product_id": "P-1"}),
        ("dim_time", {"time_id": None}),
    ],
)
def test_rows_violating_key_constraints_are_not_published(
    spark, awkward, warehouse, table, record
):
    txn = warehouse.start_from(awkward).begin()
    valid_time_key = {"time_id": 2} if record.get("time_id") == 1 else {}
    txn.insert(table, shop.table(spark, table, [record | valid_time_key]))
    with pytest.raises(KeyViolation):
        txn.publish()
    assert warehouse.latest_version() == 1


def test_missing_required_time_key_fails_job(spark):
    lines = cast_feed_types(shop.make_staged_df(spark, make_staged_line(1)))
    with pytest.raises(
        Exception, match="No time key for the dates 2025-02-03 2025-02-05"
    ):
        with_time_key(lines, shop.star(spark, []).times, required=True).collect()


@pytest.mark.parametrize("table", ["dim_product", "dim_customer", "dim_time"])
def test_merge_dimension_is_idempotent(spark, awkward, warehouse, table):
    feed = read_table(spark, awkward, "staged_order_lines")
    first_df = loading.merge_dimension(warehouse.start_from(awkward), table, feed)
    rerun_df = loading.merge_dimension(warehouse, table, feed)
    assert (
        not first_df.filter("is_new").isEmpty() and rerun_df.filter("is_new").isEmpty()
    )
    assert rows(first_df.drop("is_new")) == rows(warehouse.star().table(table))


def test_rejected_facts_report_constraint_and_key_sequence_continues(spark, warehouse):
    loading.load_batches(warehouse, shop.make_staged_df(spark, make_staged_line(1)))
    violations = {
        "null_sales_id": [fact(None)],
        "stored_sales_id": [fact(1)],
        "shared_sales_id": [fact(2), fact(2, product_id="P-9")],
        "unknown_product_id": [fact(3, product_id="")],
        "unknown_customer_id": [fact(4, customer_id="c-1")],
        "unknown_time_id": [fact(5, time_id=2)],
    }
    incoming_facts = [fact(70, customer_id=None)] * 2 + sum(violations.values(), [])
    pending_df = shop.table(spark, "pending_facts", incoming_facts)
    appended_df = maintenance.append_valid_facts(warehouse, pending_df)
    assert rows(appended_df, "sales_id", "is_new") == [(1, False), (70, True)]
    expected = [
        (row["sales_id"], constraint)
        for constraint, facts in violations.items()
        for row in facts
    ]
    assert (
        rows(warehouse.read("refused_facts"), "sales_id", "broken_constraint")
        == expected
    )

    assert (
        maintenance.append_valid_facts(warehouse, pending_df).filter("is_new").isEmpty()
    )
    loading.load_batches(warehouse, shop.make_staged_df(spark, make_staged_line(2, 2)))
    assert rows(warehouse.star().facts, "sales_id") == [(1,), (70,), (71,)]


def test_compaction_preserves_fact_dates_and_is_idempotent(awkward, warehouse):
    def collect_fact_dates():
        star = warehouse.star()
        joined_df = star.facts.join(star.times, "time_id", "left")
        return rows(joined_df, "sales_id", "order_date", "ship_date")

    warehouse.start_from(awkward)
    before = collect_fact_dates()
    maintenance.compact_time_dimension(warehouse)
    date_pairs = warehouse.star().times.select("order_date", "ship_date").dropna()
    assert (
        collect_fact_dates() == before
        and date_pairs.count() == date_pairs.distinct().count()
    )
    assert (
        maintenance.compact_time_dimension(warehouse)
        .filter("old_time_id != time_id")
        .isEmpty()
    )
    assert warehouse.latest_version() == 2
    load = loading.load_batches(
        warehouse, shop.make_staged_df(warehouse.spark, make_staged_line(1))
    )
    assert load.new_lines().count() == 1


def test_summary_merge_deduplicates_redelivered_lines(spark, store):
    star = shop.star(spark, [fact(1), fact(2, product_id="P-2", sales=None)])
    late = make_staged_line(1, order_date="2021-01-05")
    new = make_staged_line(65, 2, sales=None)
    for incoming_lines in ([late, late], [late, new], [new]):
        daily_summary.build_summary(star, store)
        daily_summary.merge_lines(store, shop.make_staged_df(spark, *incoming_lines))
    assert rows(daily_summary.read_summary(store)) == [
        (date(2021, 1, 5), "P-1", 2, Decimal("20.5"), "updated"),
        (date(2021, 1, 5), "P-2", 1, 0, "unchanged"),
        (date(2025, 2, 3), "P-1", 1, 0, "inserted"),
    ]
    assert store.latest_version() == 3
