"""Report pages, each built from the filtered lines of the wide view.

All pages except the home page only sum sales, so they also accept a view pre-aggregated by their
:data:`PAGE_ATTRIBUTES`.

Each page is one long-format table: ``panel`` identifies a chart and ``label`` one of its bars,
slices or points. Columns that a panel does not use are null. Empty input is not an error.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.frames import create_small_df, union_by_name
from tillstar.functions.columns import explode_rows
from tillstar.functions.numbers import format_currency, safe_divide, total
from tillstar.operators.aggregates import (
    DISTINCT_COUNTS,
    TOP_N,
    sales_desc_order,
    sales_by,
)
from tillstar.operators.geo import MatchMode, with_coordinates
from tillstar.operators.ordering import top_n_per_group
from tillstar.schemas import MONEY_TOTAL, TEXT, schema

PAGE_ATTRIBUTES = {
    "sales_trends": ("order_date", "category", "region"),
    "category_analysis": ("category", "sub_category"),
    "product_analysis": ("city", "product_name", "category"),
    "location_analysis": ("state", "city"),
}


def home_page(
    lines: DataFrame, top: int = TOP_N, products: DataFrame | None = None
) -> DataFrame:
    """Compute the four KPIs, sales by category and by region, and the best-selling products.

    Lines are aggregated by id, and names are joined afterwards, from ``products`` if given.
    """
    id_columns = list(DISTINCT_COUNTS.values())
    # One grouping set each for orders, products and customers. Their row counts give the distinct
    # counts, and the last two sets provide the sales totals for the other panels.
    aggregated_df = lines.groupingSets(
        [["order_id"], ["product_id"], ["customer_id", "region"]], *id_columns, "region"
    ).agg(total().alias("sales"), (F.grouping("customer_id") == 0).alias("of_customer"))
    counts = [
        F.count(id_column).alias(name) for name, id_column in DISTINCT_COUNTS.items()
    ]
    grouped = aggregated_df.groupBy("product_id", "region", "of_customer")
    if products is None:
        products = lines.select("product_id", "product_name", "category").distinct()
    aggregated_df = grouped.agg(total().alias("sales"), *counts).join(
        products, "product_id", "left"
    )

    def build_panel_row(panel: str, label: Column, value: Column) -> dict:
        return {"panel": panel, "label": label, "sales": value.cast(MONEY_TOTAL)}

    sales = F.col("sales")
    panel_rows = [
        build_panel_row("kpi", F.when(F.col("of_customer"), "total_sales"), sales),
        *(build_panel_row("kpi", F.lit(name), F.col(name)) for name in DISTINCT_COUNTS),
        build_panel_row("category", F.col("category"), sales),
        build_panel_row("region", F.col("region"), sales),
        build_panel_row("top_product", F.col("product_name"), sales),
    ]
    kpi_placeholders = create_small_df(
        lines.sparkSession,
        [("kpi", name) for name in ("total_sales", *DISTINCT_COUNTS)],
        schema(panel=TEXT, label=TEXT),
    )
    panels = sales_by(
        union_by_name(
            [aggregated_df.select(explode_rows(panel_rows)), kpi_placeholders]
        ),
        "panel",
        "label",
    )
    is_total_sales = _in_panel("kpi") & (F.col("label") == "total_sales")
    return _limit_panel(panels, "top_product", top).select(
        "panel",
        "label",
        sales.alias("value"),
        _panel_share("region"),
        F.when(_in_panel("top_product"), F.col("rank")).alias("sales_rank"),
        F.when(is_total_sales, format_currency(sales)).alias("display"),
    )


def trends_page(lines: DataFrame) -> DataFrame:
    """Compute sales by order date (numbered chronologically), by category, and by region with shares."""
    panels = _aggregate_panels(
        lines, day="order_date", category="category", region="region"
    )
    position = F.row_number().over(Window.partitionBy("panel").orderBy("label"))
    numbered_df = panels.withColumn("position", F.when(_in_panel("day"), position))
    return numbered_df.select(*panels.columns, _panel_share("region"), "position")


def category_page(lines: DataFrame) -> DataFrame:
    """Compute sales by category, and by sub-category across categories."""
    return _aggregate_panels(lines, category="category", sub_category="sub_category")


def product_page(lines: DataFrame, top: int = TOP_N) -> DataFrame:
    """Compute the top product per city, the top products overall, and each category's sales share."""
    product = F.col("product_name")
    city = F.when(product.isNotNull(), F.col("city"))
    panel_rows = explode_rows(
        [
            {"panel": "city_best", "label": city, "name": product},
            {"panel": "top_product", "label": product, "name": None},
            {"panel": "category", "label": F.col("category"), "name": None},
        ]
    )
    labelled_df = lines.select(panel_rows, "sales").dropna(subset="label")
    panels = labelled_df.groupBy("panel", "label", "name").agg(total().alias("sales"))
    ranked_df = _limit_panel(panels, "top_product", top, "name")
    return ranked_df.filter(_in_panel("top_product") | (F.col("rank") == 1)).select(
        "panel",
        "label",
        F.col("name").alias("product_name"),
        "sales",
        F.when(_in_panel("top_product"), F.col("rank")).alias("sales_rank"),
        _panel_share("category"),
    )


def location_page(
    lines: DataFrame, points: DataFrame, match: MatchMode = "prefix", top: int = TOP_N
) -> DataFrame:
    """Return all states ranked by sales, with their coordinates, and the top cities."""
    panels = _limit_panel(
        _aggregate_panels(lines, state="state", top_city="city"), "top_city", top
    )
    rank = F.row_number().over(
        Window.partitionBy("panel").orderBy(*sales_desc_order("label"))
    )
    ranked_df = panels.select(
        "panel", F.col("label").alias("state"), "sales", rank.alias("rank")
    )
    return with_coordinates(ranked_df, points, match).select(
        "panel",
        F.col("state").alias("label"),
        "sales",
        F.col("rank").alias("sales_rank"),
        *[
            F.when(_in_panel("state"), F.col(name)).alias(name)
            for name in ("latitude", "longitude")
        ],
    )


def _aggregate_panels(lines: DataFrame, **label_columns: str) -> DataFrame:
    """Sum sales by each given column, producing one panel per column.

    The columns have low combined cardinality, so lines are aggregated once instead of per panel.
    """
    aggregated_df = lines.groupBy(*label_columns.values()).agg(total().alias("sales"))
    panel_rows = explode_rows(
        {"panel": panel, "label": F.col(column).cast("string")}
        for panel, column in label_columns.items()
    )
    return sales_by(aggregated_df.select(panel_rows, "sales"), "panel", "label")


def _in_panel(panel: str) -> Column:
    return F.col("panel") == panel


def _panel_partition_keys(panel: str) -> list[Column]:
    """Return window keys that put ``panel`` in one partition and partition other panels by label."""
    return [F.col("panel"), F.when(~_in_panel(panel), F.col("label"))]


def _limit_panel(
    panels: DataFrame, panel: str, top: int, *tie_breakers: str
) -> DataFrame:
    """Keep the ``top`` rows of one panel, with their ``rank``, pruning the panel before the shuffle.

    Rows in the other panels are ranked and limited within each label.
    """
    return top_n_per_group(
        panels,
        _panel_partition_keys(panel),
        sales_desc_order("label", *tie_breakers),
        top,
    )


def _panel_share(panel: str) -> Column:
    panel_total = F.sum("sales").over(Window.partitionBy(*_panel_partition_keys(panel)))
    return F.when(_in_panel(panel), safe_divide("sales", panel_total)).alias("share")
