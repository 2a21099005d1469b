"""Tests for the KPI cube's shuffles and its aggregation of edge-case rows."""

import re
from datetime import date

import pytest

from tests import shop
from tests.shop import fact
from tests.support import get_physical_plan, rows
from tillstar.operators.cube import build_kpi_cube
from tillstar.plans import publishing
from tillstar.sources.store import TableStore

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

MEASURES = ("total_sales", "total_orders", "unique_products", "unique_customers")


@pytest.fixture
def shuffles(monkeypatch) -> list[tuple[str, str]]:
    """Capture the input columns and partitioning of each shuffle in a published cube's plan."""
    exchanges = []
    original_publish = TableStore.publish

    def publish_spy(store, kpi_cube):
        exchanges.extend(
            re.findall(
                r"\) Exchange\nInput (.*)\nArguments: (.*)", get_physical_plan(kpi_cube)
            )
        )
        return original_publish(store, kpi_cube=kpi_cube)

    monkeypatch.setattr(TableStore, "publish", publish_spy)
    return exchanges


def test_does_not_shuffle_facts_by_product_or_shuffle_member_hash(
    spark, store, shuffles
):
    publishing.publish_cube(shop.star(spark, [fact(1), fact(2)]), store)
    fact_shuffles = [
        partitioning for columns, partitioning in shuffles if "order_id" in columns
    ]
    assert re.findall(r"(\w+)#", " ".join(fact_shuffles)) == ["time_id", "customer_id"]
    assert not any("member_hash" in columns for columns, _ in shuffles)


def test_member_shuffle_partitions_scale_with_fact_count(
    spark, store, shuffles, monkeypatch
):
    monkeypatch.setattr("tillstar.sizing._ROW_BYTES", 1 << 40)
    monkeypatch.setattr("tillstar.sizing._MIN_TASK_ROWS", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    publishing.publish_cube(
        shop.star(spark, [fact(n) for n in range(10 * num_partitions)]), store
    )
    member_shuffles = [
        partitioning for _, partitioning in shuffles if "member#" in partitioning
    ]
    assert member_shuffles and all(
        f", {num_partitions})" in partitioning for partitioning in member_shuffles
    )


@pytest.mark.parametrize(
    ("listed", "sales"), [(["P-1"], 40), (["P-1", "P-1", None], 80)]
)
def test_duplicate_dimension_keys_fan_out_sales_but_not_distinct_counts(
    spark, store, listed, sales
):
    edge_cases = [
        {},
        {"order_id": None},
        {"sales": None},
        {"product_id": None},
        {"product_id": "P-9"},
    ]
    star = shop.star(
        spark,
        [fact(1, **changes) for changes in edge_cases],
        dim_product=[{"product_id": key} for key in listed],
        dim_customer=[
            {"customer_id": "C-1", "region": region} for region in ("West", None)
        ],
        dim_time=[shop.make_time_row(1, date(2021, 1, 5))] * 2,
    )
    assert rows(
        publishing.publish_cube(star, store), "filters", "region", *MEASURES
    ) == [
        ("none", "All", 2 * sales, 1, 1, 1),
        ("region", "West", sales, 1, 1, 1),
    ]


def test_fact_with_null_ids_contributes_to_total_sales(spark):
    facts = shop.star(
        spark, [fact(1, order_id=None, product_id=None, customer_id=None)]
    ).facts
    location_exprs = [f"string(NULL) AS {name}" for name in ("region", "state", "city")]
    cube = build_kpi_cube(facts.selectExpr("*", *location_exprs))
    assert rows(cube, "filters", *MEASURES) == [("none", 10, 0, 0, 0)]
