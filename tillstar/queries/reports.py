"""Report page queries, and the same metrics computed in bulk for multiple selections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.frames import cast_decimals_to_double
from tillstar.operators import saved_selections, selections, sketches
from tillstar.operators.joins import wide_view
from tillstar.operators.selections import Selection
from tillstar.plans import publishing
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.store import TableStore
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import open_star

DEFAULT_SELECTION = Selection()
WEST_2021_TO_2023 = Selection(
    "West", start_date=date(2021, 1, 1), end_date=date(2023, 12, 31)
)


def report_home(
    spark: SparkSession, folder: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the four KPIs, sales by category and region, and the top ten products."""
    return _build_report_page("home", spark, folder, selection)


def report_data_overview(
    spark: SparkSession, folder: str, selection: Selection = WEST_2021_TO_2023
) -> DataFrame:
    """Return all order lines matching the selection, with their dimension attributes."""
    return _build_report_page("data_overview", spark, folder, selection)


def report_sales_trends(
    spark: SparkSession, folder: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return sales by order date, by category and by region, with each region's share."""
    return _build_report_page("sales_trends", spark, folder, selection)


def report_category_analysis(
    spark: SparkSession, folder: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return sales by category and by sub-category."""
    return _build_report_page("category_analysis", spark, folder, selection)


def report_product_analysis(
    spark: SparkSession, folder: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the top product per city, the top ten overall, and each category's sales share."""
    return _build_report_page("product_analysis", spark, folder, selection)


def report_location_analysis(
    spark: SparkSession, folder: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return all states ranked by sales with their coordinates, and the top ten cities."""
    state_points_df = read_table(spark, folder, "state_points")
    return _build_report_page(
        "location_analysis", spark, folder, selection, state_points_df
    )


def report_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regions, states, cities and date bounds available as report filters."""
    return selections.filter_options(wide_view(open_star(spark, folder)))


def selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs for each saved selection, flagging selections that match no rows."""
    selections_df = read_table(spark, folder, "saved_selections")
    return cast_decimals_to_double(
        saved_selections.compute_selection_kpis(open_star(spark, folder), selections_df)
    )


def selection_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products and top ten cities by sales for each saved selection."""
    selections_df = read_table(spark, folder, "saved_selections")
    return cast_decimals_to_double(
        saved_selections.selection_top_sellers(open_star(spark, folder), selections_df)
    )


def export_selected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write an order line extract for each saved selection, then read the extracts back."""
    store = TableStore(spark, create_scratch_folder(spark, "extracts"))
    selections_df = read_table(spark, folder, "saved_selections")
    return cast_decimals_to_double(
        publishing.publish_extracts(open_star(spark, folder), selections_df, store)
    )


def approx_selection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order and customer counts per saved selection using only stored summaries."""
    store = TableStore(spark, create_scratch_folder(spark, "reports"))
    summaries = publishing.publish_summaries(open_star(spark, folder), store)
    return sketches.counts_from_summaries(
        summaries, read_table(spark, folder, "saved_selections")
    )


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the KPIs for every combination of region, state and city filters."""
    store = TableStore(spark, create_scratch_folder(spark, "reports"))
    return cast_decimals_to_double(
        publishing.publish_cube(open_star(spark, folder), store)
    )


def _build_report_page(
    page_name: str,
    spark: SparkSession,
    folder: str,
    selection: Selection,
    *lookup_dfs: DataFrame
) -> DataFrame:
    star = selection.restrict(open_star(spark, folder))
    return cast_decimals_to_double(publishing.star_page(page_name, star, *lookup_dfs))
