"""Metrics for all saved selections, computed in one batch using bitmasks.

Selections are matched against distinct locations and dates, never against fact rows. Each selection
is assigned one bit of a 64-bit ``word``. Each customer and date gets a bitmask of the selections it
matches, and a fact's ``mask`` is the bitwise AND of the two. Facts are aggregated per mask, and
only those aggregates are expanded to individual selections.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.frames import join_skewed_to_aggregate
from tillstar.functions.columns import all_of, explode_rows
from tillstar.functions.numbers import total
from tillstar.operators.aggregates import DISTINCT_COUNTS, TOP_N, sales_by, top_sellers
from tillstar.operators.joins import WIDE_COLUMNS, filter_known_products
from tillstar.operators.ordering import number_rows
from tillstar.operators.selections import ALL, DEFAULT_END_DATE
from tillstar.schemas import LOCATION_COLUMNS
from tillstar.sizing import broadcast_if_small
from tillstar.sources.scratch import materialize
from tillstar.star import Star

_MASK_COLUMNS = ("word", "mask")


def flag_empty_selections(star: Star, selections: DataFrame) -> DataFrame:
    """Compute ``is_empty`` per saved selection, so reports can show a notice instead of charts."""
    bits = _assign_selection_bits(selections)
    product_masks = (
        _facts_with_bitmasks(star, bits).select(*_MASK_COLUMNS, "product_id").distinct()
    )
    masks = (
        product_masks.join(star.products, "product_id")
        .select(*_MASK_COLUMNS)
        .distinct()
    )
    counts = _expand_bitmasks(masks, bits).groupBy("selection_id").count()
    all_counts = fill_missing_selections(counts, selections)
    return all_counts.select("selection_id", (F.col("count") == 0).alias("is_empty"))


def compute_selection_kpis(star: Star, selections: DataFrame) -> DataFrame:
    """Compute exact KPIs and an ``is_empty`` flag for every saved selection."""
    bits = _assign_selection_bits(selections)
    id_cols = list(DISTINCT_COUNTS.values())
    lines = _facts_with_bitmasks(filter_known_products(star), bits).withColumn(
        "line_mask", F.col("mask")
    )
    # An ID counts towards every selection that matches any of its lines, so its masks are ORed.
    # Line counts and sales use each line's own mask.
    keys = [*id_cols, "line_mask"]
    per_key = lines.groupingSets([["word", key] for key in keys], "word", *keys).agg(
        F.bit_or("mask").alias("mask"),
        F.count("*").alias("lines"),
        F.sum("sales").alias("sales"),
    )
    is_line_group = F.col("line_mask").isNotNull()
    per_mask = per_key.groupBy(*_MASK_COLUMNS).agg(
        total(F.when(is_line_group, F.col("lines"))).alias("line_count"),
        total(F.when(is_line_group, F.col("sales"))).alias("total_sales"),
        *[F.count(id_col).alias(name) for name, id_col in DISTINCT_COUNTS.items()],
    )
    sums = [F.sum(name).alias(name) for name in per_mask.drop(*_MASK_COLUMNS).columns]
    kpis = _expand_bitmasks(per_mask, bits).groupBy("selection_id").agg(*sums)
    return fill_missing_selections(kpis, selections).select(
        "selection_id", (F.col("line_count") == 0).alias("is_empty"), *kpis.columns[1:]
    )


def selection_top_sellers(
    star: Star, selections: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the top product names and cities by sales for every saved selection."""
    bits = _assign_selection_bits(selections)
    panels = {"product": "product_name", "city": "city"}
    grouped = _facts_with_bitmasks(star, bits).groupBy(
        *_MASK_COLUMNS, "product_id", "city"
    )
    sales = grouped.agg(total().alias("sales")).join(star.products, "product_id")
    labels = explode_rows(
        {"panel": panel, "label": F.col(name)} for panel, name in panels.items()
    )
    per_mask = sales_by(
        sales.select(*_MASK_COLUMNS, labels, "sales"), *_MASK_COLUMNS, "panel", "label"
    )
    ranked = top_sellers(
        _expand_bitmasks(per_mask, bits), "label", ["selection_id", "panel"], limit
    )
    return ranked.select("selection_id", "panel", "sales_rank", "label", "sales")


def selected_lines(star: Star, selections: DataFrame) -> DataFrame:
    """Return the wide view's lines for each ``selection_id``; rows fan out after all other joins."""
    bits = _assign_selection_bits(selections)
    lines = _facts_with_bitmasks(star, bits).join(
        broadcast_if_small(star.products), "product_id"
    )
    return _expand_bitmasks(lines, bits).select("selection_id", *WIDE_COLUMNS)


def match_selections(summaries: DataFrame, selections: DataFrame) -> DataFrame:
    """Join summaries per location and order date to every matching ``selection_id``."""
    with_location = summaries.withColumn("place", F.struct(*LOCATION_COLUMNS))
    candidates = with_location.join(_match_places(with_location, selections), "place")
    return candidates.filter(_in_date_range()).select(
        "selection_id", *summaries.columns
    )


def fill_missing_selections(metrics: DataFrame, selections: DataFrame) -> DataFrame:
    """Add a row of zeros for each selection missing from ``metrics``."""
    filled_cols = [
        F.coalesce(name, F.lit(0)).alias(name) for name in metrics.columns[1:]
    ]
    all_selections = selections.select("selection_id").join(
        metrics, "selection_id", "left"
    )
    return all_selections.select("selection_id", *filled_cols)


def _assign_selection_bits(selections: DataFrame) -> DataFrame:
    """Assign each selection a word and bit, sorted by location so each fact matches few words."""
    numbered = number_rows(
        selections, [*LOCATION_COLUMNS, "selection_id"], "number", start=0
    )
    return numbered.selectExpr(
        "*", "number div 64 AS word", "shiftleft(1L, number % 64) AS bit"
    )


def _facts_with_bitmasks(star: Star, bits: DataFrame) -> DataFrame:
    """Join the selected facts to customers and dates, with one ``mask`` per matching word."""
    customers = star.customers.withColumn("place", F.struct(*LOCATION_COLUMNS))
    locations = _match_places(customers, bits).groupBy("place", "word")
    customers = join_skewed_to_aggregate(
        customers, locations.agg(F.bit_or("bit").alias("of_place")), ["place"]
    )

    start_year = F.coalesce(F.year("start_date"), F.lit(0))
    years = F.explode(
        F.sequence(_year_bucket(start_year), _year_bucket(F.year(_end_date())))
    )
    days = star.times.select(
        "order_date", _year_bucket(F.year("order_date")).alias("era")
    ).distinct()
    days = days.join(bits.withColumn("era", years), "era").filter(_in_date_range())
    days = days.groupBy("order_date", "word").agg(F.bit_or("bit").alias("of_date"))
    times = materialize(star.times.join(days, "order_date"))

    lines = star.facts.join(customers, "customer_id").join(times, ["time_id", "word"])
    return lines.withColumn("mask", F.expr("of_place & of_date")).filter("mask <> 0")


def _match_places(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each distinct ``place`` to the selections that match it.

    Each selection's most specific location filter is used as the equi-join key.
    """
    wildcard, location = F.lit(ALL), F.col("place")
    join_key = F.coalesce(
        *[F.nullif(F.col(name), wildcard) for name in LOCATION_COLUMNS[::-1]], wildcard
    )
    lookup_keys = F.explode(
        F.array_distinct(
            F.array(wildcard, *[location[name] for name in LOCATION_COLUMNS])
        )
    )
    locations = df.select(location).distinct().withColumn("filed_under", lookup_keys)
    candidates = locations.join(
        selections.withColumn("filed_under", join_key), "filed_under"
    )
    is_match = all_of(
        F.col(name).isin(wildcard, location[name]) for name in LOCATION_COLUMNS
    )
    return candidates.filter(is_match).drop(*LOCATION_COLUMNS)


def _year_bucket(year: Column) -> Column:
    """Clamp the year to [1970, 2100] for use as the join key between dates and date ranges."""
    return F.least(F.greatest(year, F.lit(1970)), F.lit(2100))


def _end_date() -> Column:
    return F.coalesce("end_date", F.lit(DEFAULT_END_DATE))


def _in_date_range() -> Column:
    return F.col("order_date").between(
        F.coalesce("start_date", "order_date"), _end_date()
    )


def _expand_bitmasks(masked_df: DataFrame, bits: DataFrame) -> DataFrame:
    joined = masked_df.join(bits.select("selection_id", "word", "bit"), "word")
    return joined.filter("mask & bit <> 0")
