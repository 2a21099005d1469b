"""Materialized tables that let reports avoid rejoining or rescanning the fact table.

Each job replaces its table atomically; readers see the old version until the new one is complete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.frames import union_by_name
from tillstar.operators import pages
from tillstar.operators.cube import CUBE_COLUMNS, build_kpi_cube
from tillstar.operators.geo import MatchMode, with_coordinates
from tillstar.operators.joins import (
    WIDE_COLUMNS,
    preaggregated_view,
    wide_view,
    filter_known_products,
    with_time_and_customer,
)
from tillstar.operators.keys import primary_key_violations
from tillstar.operators.saved_selections import selected_lines
from tillstar.operators.selections import Selection
from tillstar.operators.sketches import place_day_summaries
from tillstar.schemas import LOCATION_COLUMNS
from tillstar.sizing import tasks_sized_for
from tillstar.sources.store import Snapshot, TableStore
from tillstar.star import Star

PAGES = {
    "home": pages.home_page,
    "data_overview": lambda lines: lines,
    "sales_trends": pages.trends_page,
    "category_analysis": pages.category_page,
    "product_analysis": pages.product_page,
    "location_analysis": pages.location_page,
}


def publish_wide_view(
    star: Star, points: DataFrame, store: TableStore, match: MatchMode = "prefix"
) -> DataFrame:
    """Publish ``wide_view``, the denormalized star schema with coordinates, usable by all pages.

    The table is partitioned by ``order_year`` so that a selection's date range prunes partitions.
    """
    geocoded = with_coordinates(wide_view(star), points, match)
    with_year = geocoded.withColumn("order_year", F.year("order_date"))
    txn = store.begin()
    # Each write task sorts its rows by the partition column, so oversized tasks would spill.
    with tasks_sized_for(star.facts):
        txn.replace("wide_view", with_year, partition_by=["order_year"])
    return txn.publish().read("wide_view")


def publish_cube(
    star: Star, store: TableStore, selection: Selection = Selection()
) -> DataFrame:
    """Publish ``kpi_cube``, which holds precomputed KPIs for lookup by location filter."""
    # The product join is only needed when a duplicate product key would fan out the fact rows.
    keys_unique = primary_key_violations("product_id", rows=star.products).isEmpty()
    cube = build_kpi_cube(
        selection.lines_of(star, CUBE_COLUMNS if keys_unique else WIDE_COLUMNS)
    )
    # Spark sizes partitions by bytes, which would put too many of these narrow rows in one task.
    with tasks_sized_for(star.facts):
        return store.publish(
            kpi_cube=cube.sortWithinPartitions("filters", *LOCATION_COLUMNS)
        ).read("kpi_cube")


def publish_summaries(star: Star, store: TableStore) -> DataFrame:
    """Publish ``place_day_summaries``, used to estimate counts for any selection."""
    summaries = place_day_summaries(wide_view(star))
    return store.publish(place_day_summaries=summaries).read("place_day_summaries")


def publish_extracts(
    star: Star, selections: DataFrame | Selection, store: TableStore
) -> DataFrame:
    """Publish ``extracts``, the lines matching each selection, partitioned by ``selection_id``.

    A single selection is assigned ID 1.
    """
    if isinstance(selections, Selection):
        lines = selections.lines_of(star).selectExpr("1L AS selection_id", "*")
    else:
        lines = selected_lines(star, selections)
    txn = store.begin()
    with tasks_sized_for(star.facts):
        txn.replace("extracts", lines, partition_by=["selection_id"])
    return txn.publish().read("extracts")


def table_sizes(outputs: Snapshot) -> DataFrame:
    """Return the ``output_name`` and ``row_count`` of every table in a snapshot."""
    return union_by_name(
        outputs.read(name).agg(
            F.lit(name).alias("output_name"), F.count("*").alias("row_count")
        )
        for name in sorted(outputs.tables)
    )


def report_page(
    name: str, lines: DataFrame, points: DataFrame, match: MatchMode = "prefix"
) -> DataFrame:
    """Build one of the :data:`PAGES` from the selected lines of the wide view."""
    return _build_page(name, lines.select(*WIDE_COLUMNS), points, match)


def star_page(
    name: str, star: Star, points: DataFrame | None = None, match: MatchMode = "prefix"
) -> DataFrame:
    """Build a page from the star schema without shuffling individual facts for the product join."""
    if name == "home":
        lines = with_time_and_customer(filter_known_products(star))
        return pages.home_page(lines, products=star.products)
    attributes = pages.PAGE_ATTRIBUTES.get(name)
    lines = preaggregated_view(star, *attributes) if attributes else wide_view(star)
    return _build_page(name, lines, points, match)


def _build_page(
    name: str, lines: DataFrame, points: DataFrame | None, match: MatchMode
) -> DataFrame:
    return (
        PAGES[name](lines, points, match)
        if name == "location_analysis"
        else PAGES[name](lines)
    )
