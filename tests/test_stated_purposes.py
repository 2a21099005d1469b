"""Check queries against hand-computed results where the reference SQL could share the same bug."""

from datetime import date

import pytest

from tests import shop
from tests.shop import fact
from tests.support import rows
from tillstar.operators.cleaning import parse_dates_strictly
from tillstar.queries import export_steps, figures, forecast_steps, reports, segments

RAW_ROWS = [
    shop.make_raw_line(1, city="NA", state="", region=None),
    shop.make_raw_line(2, sales="null"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        "raw_order_lines": RAW_ROWS,
        "fact_sales": [
            fact(1, order_id="NA", ship_mode="None"),
            fact(2, order_id="", time_id=2),
            fact(3, order_id="NA", ship_mode=None, customer_id="C-2", time_id=3),
            fact(4, customer_id="C-3"),
            fact(5, product_id="P-9"),
        ],
        "dim_product": [{"product_id": "P-1"}],
        "dim_customer": [
            {
                "customer_id": "C-1",
                "segment": "Household",
                "region": "East",
                "city": "Ashby",
            },
            {
                "customer_id": "C-2",
                "segment": "Business",
                "region": "West",
                "city": "Brill",
            },
            {"customer_id": "C-3", "segment": None, "region": "West", "city": "Crewe"},
        ],
        "dim_time": [
            shop.make_time_row(1, date(2024, 1, 5)),
            {"time_id": 2},
            shop.make_time_row(3, date(2025, 1, 5)),
        ],
    }
    return shop.write_tables(tmp_path_factory.mktemp("by-hand"), tables)


def test_null_dates_are_included_unless_filtering_by_date(spark, folder):
    assert rows(figures.lines_of_region(spark, folder), "sales_id") == [(1,), (2,)]
    assert rows(figures.top_cities(spark, folder))[0] == ("Ashby", 20, 1)
    assert rows(figures.lines_of_year(spark, folder), "sales_id") == [(1,), (4,)]


def test_filters_accept_custom_values(spark, folder):
    assert rows(
        figures.lines_of_region(spark, folder, "West", city="Brill"), "sales_id"
    ) == [(3,)]
    assert rows(
        figures.lines_of_year(spark, folder, date(2025, 1, 1), None), "sales_id"
    ) == [(3,)]


def test_only_null_counts_as_missing_in_stored_facts(spark, folder):
    actual = rows(
        export_steps.facts_with_nulls(spark, folder), "order_id", "missing_columns"
    )
    assert actual == [("NA", "ship_mode")]
    null_counts = export_steps.fact_null_counts(spark, folder)
    assert rows(null_counts.filter("missing_count > 0")) == [("ship_mode", 1, 1)]


def test_csv_round_trip_preserves_na_markers_empty_strings_and_nulls(spark, folder):
    assert rows(export_steps.csv_sink(spark, folder)) == [
        tuple(line.values()) for line in RAW_ROWS
    ]


def test_customer_order_counts_include_null_dates_and_exclude_null_segments(
    spark, folder
):
    expected = [("C-1", 30, 3), ("C-2", 10, 1), ("C-3", 10, 0)]
    assert rows(segments.customer_totals(spark, folder)) == expected


def test_default_date_filter_applies_to_home_page_but_not_wide_view_segments(
    spark, folder
):
    actual = rows(segments.segment_reported_customers(spark, folder).drop("cluster"))
    assert actual == [("C-1", 20, 2), ("C-2", 10, 1), ("C-3", 10, 0)]
    kpis_df = reports.report_home(spark, folder).filter("panel = 'kpi'")
    assert dict(rows(kpis_df, "label", "value")) == {
        "total_sales": 20,
        "total_orders": 2,
        "unique_products": 1,
        "unique_customers": 2,
    }


def test_strict_parsing_raises_on_invalid_date(spark):
    lines = shop.make_staged_df(
        spark,
        shop.make_staged_line(1),
        shop.make_staged_line(2, ship_date="2025-02-30"),
    )
    with pytest.raises(Exception, match="Not a yyyy-MM-dd date: 2025-02-30"):
        parse_dates_strictly(lines).collect()


def test_daily_series_is_sorted_by_date(spark, awkward, as_on_a_cluster):
    days = [
        row.order_date for row in forecast_steps.daily_series(spark, awkward).collect()
    ]
    assert len(days) > 20 and days == sorted(days)
