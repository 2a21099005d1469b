"""Tests for report pages, using a dataset small enough to verify by hand."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tests import shop
from tests.shop import fact
from tests.support import get_physical_plan, rows
from tillstar.errors import InputError
from tillstar.operators import geo, pages
from tillstar.operators.joins import wide_view
from tillstar.operators.selections import Selection
from tillstar.plans import publishing
from tillstar.sources.us_states import create_us_state_points


@pytest.fixture(scope="module")
def star(spark):
    product_names = {"P-1": "Chair", "P-2": "Paper", "P-3": "Phone", "P-4": "Paper"}
    locations = {
        "C-1": {"region": "West", "state": "California", "city": "Fresno"},
        "C-2": {"region": "East", "state": "New Jersey", "city": "Springfield"},
        "C-3": {"region": "South", "state": "Virginia", "city": "Springfield"},
    }
    days = [date(2017, 11, 8), date(2018, 1, 5), date(2018, 1, 31), date(2025, 1, 1)]
    sales = [
        (1, 1, 1, 100.5),
        (2, 1, 2, 50.25),
        (3, 2, 3, 200),
        (4, 3, 3, 200),
        (1, 1, 4, 9),
    ]
    return shop.star(
        spark,
        [
            fact(
                n,
                product_id=f"P-{p}",
                customer_id=f"C-{c}",
                time_id=t,
                sales=Decimal(amount),
            )
            for n, (p, c, t, amount) in enumerate(sales, 1)
        ],
        dim_product=[
            {"product_id": key, "product_name": name}
            for key, name in product_names.items()
        ],
        dim_customer=[
            {"customer_id": key, **location} for key, location in locations.items()
        ],
        dim_time=[shop.make_time_row(n, day) for n, day in enumerate(days, 1)],
    )


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), [1, 2, 3, 4]),
        (Selection(end_date=None), [1, 2, 3, 4, 5]),
        (Selection(start_date=date(2018, 1, 5), end_date=date(2018, 1, 31)), [2, 3, 4]),
        (Selection(city="Springfield"), [3, 4]),
        (Selection(state="Virginia", city="Springfield"), [4]),
        (Selection(region="west"), []),
        (Selection(region="all"), []),
        (Selection(city=None), []),
        (Selection(start_date=date(2019, 1, 1), end_date=date(2017, 1, 1)), []),
    ],
)
def test_selection_filters_rows(star, selection, expected):
    assert rows(selection.apply(wide_view(star)), "sales_id") == [
        (n,) for n in expected
    ]


def test_product_page_groups_by_name_and_breaks_ties_alphabetically(star):
    page = pages.product_page(Selection().apply(wide_view(star)), top=2)
    assert rows(page, "panel", "label", "product_name", "sales", "sales_rank") == [
        ("city_best", "Fresno", "Chair", Decimal("100.5"), None),
        ("city_best", "Springfield", "Paper", 200, None),
        ("top_product", "Paper", None, Decimal("250.25"), 1),
        ("top_product", "Phone", None, 200, 2),
    ]


def test_empty_selection_returns_zero_home_kpis_and_empty_other_pages(spark, star):
    lines = Selection("Nowhere").apply(wide_view(star))
    points = create_us_state_points(spark)
    page_dfs = {
        name: publishing.report_page(name, lines, points) for name in publishing.PAGES
    }
    assert rows(page_dfs.pop("home"), "value", "display") == [(0, None)] * 3 + [
        (0, "$0.00")
    ]
    assert all(page.isEmpty() for page in page_dfs.values())


def test_geocoding_misplaces_states_by_prefix_but_not_by_name(spark, star):
    lines = wide_view(star)
    points = create_us_state_points(spark)

    def get_latitudes(match):
        page = pages.location_page(lines, points, match).filter("panel = 'state'")
        return [int(latitude) for _, latitude in rows(page, "label", "latitude")]

    assert (get_latitudes("prefix"), get_latitudes("name")) == (
        [36, 41, 0],
        [36, 40, 37],
    )
    with pytest.raises(InputError):
        get_latitudes("nearest")
    audit_df = geo.audit_geocoding(points.selectExpr("state_name AS state"), points)
    counts = dict(rows(audit_df.groupBy("verdict").count()))
    assert counts == {"correct": 19, "misplaced": 14, "unplaced": 17}


def test_republishing_overwrites_wide_view_and_date_filter_prunes_partitions(
    spark, star, store
):
    for _ in range(2):
        view = publishing.publish_wide_view(star, create_us_state_points(spark), store)
    assert view.count() == 5
    filtered_df = Selection(start_date=date(2018, 1, 6)).apply(view)
    assert rows(filtered_df, "sales_id") == [(3,), (4,)]
    assert re.search(
        r"PartitionFilters: .*order_year#\d+ >= 2018", get_physical_plan(filtered_df)
    )
