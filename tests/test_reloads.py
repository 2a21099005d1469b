"""Tests for reload deduplication: how much data it scans and sorts, and edge-case keys."""

import re
from decimal import Decimal

import pytest

from tests import shop
from tests.shop import fact
from tests.support import discover_queries, assert_matches_sql, get_physical_plan, rows
from tillstar.operators import keys
from tillstar.plans import maintenance
from tillstar.sources.store import Draft

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_facts(amounts, ids=None) -> list[dict]:
    """Build one fact per amount. Facts with equal amounts are duplicates."""
    ids = range(len(amounts)) if ids is None else ids
    return [fact(n, sales=x and Decimal(x)) for n, x in zip(ids, amounts, strict=True)]


def run_reload_dedup(warehouse, base_dir, facts, min_run_length=3) -> list[tuple]:
    warehouse.start_from(shop.write_tables(base_dir / "tables", {"fact_sales": facts}))
    result = maintenance.undo_reloads(warehouse, min_run_length)
    return rows(result, "sales_id", "first_sales_id", "removed")


def test_running_totals_are_computed_only_near_duplicates(spark, monkeypatch):
    row_counts = []
    original_running_totals = keys.running_totals

    def spy_running_totals(df, *args):
        row_counts.append(df.count())
        return original_running_totals(df, *args)

    monkeypatch.setattr(keys, "running_totals", spy_running_totals)
    duplicates = keys.find_duplicates_and_reloads(
        shop.star(spark, make_facts([*range(2995), *range(10)]))
    )
    assert rows(duplicates) == [(2995 + n, n, True) for n in range(10)]
    assert len(row_counts) == 1 and row_counts[0] < 20


def test_removed_facts_scan_pushes_down_reload_key_range(
    tmp_path, warehouse, monkeypatch
):
    plans, original_append = {}, Draft.append

    def spy_append(txn, name, df):
        plans[name] = get_physical_plan(df)
        return original_append(txn, name, df)

    monkeypatch.setattr(Draft, "append", spy_append)
    result = run_reload_dedup(
        warehouse, tmp_path, make_facts([1, 1, 2, 3, 1, 2, 3, 4, 4])
    )
    assert [key for key, _, removed in result if removed] == [4, 5, 6]
    bounds = r"GreaterThanOrEqual\(sales_id,4\), LessThanOrEqual\(sales_id,6\)"
    scan_pattern = rf"PushedFilters: .*{bounds}.*\nReadSchema: .*order_id"
    assert re.search(scan_pattern, plans["removed_facts"])


@pytest.mark.parametrize("step", [1, 70, 1000, 2**40])
def test_key_gaps_and_block_boundaries_do_not_merge_or_split_duplicate_runs(
    spark, tmp_path, step
):
    first_load = [None, *range(1, 12)]
    amounts = [
        *first_load,
        *first_load[:9],
        20,
        *first_load[:10],
        21,
        22,
        23,
        *first_load[:5],
        24,
        *first_load[:5],
    ]
    ids = [step * (n - 21) for n in range(len(amounts))]
    data_dir = shop.write_tables(tmp_path, {"fact_sales": make_facts(amounts, ids)})
    query, sql = discover_queries()["undo_repeated_loads"]
    result = query(spark, data_dir)
    assert_matches_sql(result, sql, data_dir)
    assert rows(result.filter("removed"), "sales_id") == [(key,) for key in ids[22:32]]


def test_facts_sharing_a_key_are_removed_together_and_null_keys_are_kept(
    tmp_path, warehouse
):
    facts = make_facts([1, 1, 2, 1, 2, 2, 1, 7], ids=[1, 1, 2, 3, 4, 4, None, None])
    retained_rows = [(None, None, False)] * 2 + [(1, 1, False)] * 2 + [(2, 2, False)]
    assert run_reload_dedup(warehouse, tmp_path, facts) == [
        *retained_rows,
        (3, 1, True),
        *[(4, 2, True)] * 4,
    ]


@pytest.mark.parametrize(
    "amounts", [[], [1, 2], [1, 1]], ids=["empty", "distinct", "repeated"]
)
def test_no_facts_are_removed_without_reload(tmp_path, warehouse, amounts):
    assert len(run_reload_dedup(warehouse, tmp_path, make_facts(amounts))) == len(
        amounts
    )
    assert warehouse.read("removed_facts").isEmpty()
