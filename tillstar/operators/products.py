"""Product catalogue analysis: sales concentration and entity resolution of product ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.frames import join_skewed_to_aggregate
from tillstar.functions.numbers import safe_divide
from tillstar.operators.aggregates import sales_desc_order, sales_by, filter_not_null
from tillstar.operators.components import find_connected_components
from tillstar.operators.ordering import running_totals
from tillstar.sources.scratch import materialize
from tillstar.star import Star


def sales_concentration(star: Star) -> DataFrame:
    """Rank all products by sales and add their cumulative sales and cumulative share."""
    product_sales = star.products.join(
        sales_by(star.facts, "product_id"), "product_id", "left"
    )
    catalogue = product_sales.select(
        "product_id", F.coalesce("sales", F.lit(0)).alias("sales")
    )
    ranked_df = running_totals(
        catalogue,
        sales_desc_order("product_id"),
        {"cumulative_sales": "sales"},
        "sales_rank",
    )
    total_sales = ranked_df.agg(F.sum("sales")).scalar()
    return ranked_df.withColumn(
        "cumulative_share", safe_divide("cumulative_sales", total_sales)
    )


def link_aliases(product_records: DataFrame) -> DataFrame:
    """Group product ids that are transitively connected by shared names in (id, name) records.

    Each id is linked to the lowest id with the same name instead of pairwise, so the edge count is
    bounded by the number of records, however common a name is.
    """
    distinct_pairs = (
        filter_not_null(product_records, "product_id")
        .select("product_id", "product_name")
        .distinct()
    )
    pairs = materialize(distinct_pairs)
    grouped_by_name = filter_not_null(pairs, "product_name").groupBy("product_name")
    min_id_per_name = grouped_by_name.agg(F.min("product_id").alias("holder"))
    edges = materialize(
        join_skewed_to_aggregate(pairs, min_id_per_name, ["product_name"], "left").drop(
            "product_name"
        )
    )
    components = find_connected_components(edges).toDF("product_id", "group_id")

    # Count each name only at its lowest id, so that summing over a group does not double count.
    name_count = F.count_if(F.col("holder") == F.col("product_id")).alias("names")
    product_groups = (
        edges.groupBy("product_id")
        .agg(name_count)
        .join(components, "product_id", "left")
    )
    product_groups = product_groups.withColumn(
        "group_id", F.coalesce("group_id", "product_id")
    )
    group_stats = product_groups.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("names").alias("name_count")
    )
    return join_skewed_to_aggregate(product_groups, group_stats, ["group_id"]).select(
        "product_id", *group_stats.columns
    )
