"""Tests for the query plan properties needed to scale to large and skewed tables."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.support import (
    discover_queries,
    assert_matches_sql,
    get_data_folder,
    get_physical_plan,
)
from tillstar.frames import join_skewed_to_aggregate
from tillstar.operators.aggregates import sales_by
from tillstar.operators.dimensions import build_new_dimension_rows
from tillstar.operators.feed import cast_feed_types
from tillstar.operators.joins import mining_sums, wide_view
from tillstar.plans.loading import insert_lines
from tillstar.queries import analysis, export_steps, figures, forecasts, reports
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import open_star


def get_fact_scan_schemas(plan: str) -> list[str]:
    return re.findall(
        r"Location: [^\n]*fact_sales\.parquet.*?ReadSchema: (\S+)", plan, re.S
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.report_home,
        reports.report_sales_trends,
        reports.report_category_analysis,
        reports.report_product_analysis,
        reports.report_location_analysis,
        reports.selection_kpis,
        reports.selection_top_sellers,
        analysis.category_share_by_region,
        analysis.customer_cohort_retention,
        forecasts.forecast_linear_per_state,
    ],
)
def test_facts_are_scanned_once_and_use_only_equi_joins(
    spark, awkward, settings, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(query(spark, awkward))
    assert len(get_fact_scan_schemas(plan)) == 1
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|BatchEvalPython", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward):
    plan = get_physical_plan(
        reports.report_category_analysis(spark, awkward, reports.WEST_2021_TO_2023)
    )
    assert (
        "EqualTo(region,West)" in plan
        and "GreaterThanOrEqual(order_date,2021-01-01)" in plan
    )
    assert "GreaterThanOrEqual(time_id," in plan
    assert (
        "order_id" not in get_fact_scan_schemas(plan)[0] and "product_name" not in plan
    )


def get_fact_operators(df) -> list[str]:
    """Return inner join, aggregate and generate nodes above the fact scan, in execution order."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    nodes = [re.match(r"([ :+-]*)(.*)", line).groups() for line in lines]
    (scan_index,) = [
        i for i, (_, node) in enumerate(nodes) if node.startswith("Relation [sales_id")
    ]
    ancestors, depth = [], len(nodes[scan_index][0])
    for indent, node in reversed(nodes[:scan_index]):
        if len(indent) < depth:
            ancestors.append(node)
            depth = len(indent)
    return [
        node
        for node in ancestors
        if node.startswith(("Join Inner", "Aggregate", "Generate"))
    ]


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (reports.report_home, "product_id"),
        (reports.report_sales_trends, "product_id"),
        (reports.report_category_analysis, "product_id"),
        (reports.report_product_analysis, "product_id"),
        (reports.report_location_analysis, "product_id"),
        (figures.sales_by_city_product, "product_id"),
        (figures.sales_by_day, "product_id"),
        (reports.selection_kpis, "product_id|filed_under|bit"),
        (reports.selection_top_sellers, "product_id|filed_under|bit"),
        (figures.empty_selections, "product_id|filed_under|bit"),
        (lambda spark, folder: mining_sums(open_star(spark, folder)), "customer_id"),
    ],
)
def test_facts_are_aggregated_before_last_large_join(
    spark, awkward, settings, query, key
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    nodes = get_fact_operators(query(spark, awkward))
    pre_agg_nodes = nodes[
        : [node.startswith("Aggregate") for node in nodes].index(True)
    ]
    assert pre_agg_nodes and not any(
        re.search(f"Generate|{key}", node) for node in pre_agg_nodes
    )


def test_handles_selections_spanning_multiple_bitmask_words(spark, tmp_path):
    tables = shop.generate_edge_case_tables()
    selections = [
        selection
        | {"selection_id": 1000 * n, "start_date": date(2019, 1, 1) + timedelta(9 * n)}
        for n, selection in zip(range(150), tables["saved_selections"] * 150)
    ]
    folder = shop.write_tables(tmp_path, tables | {"saved_selections": selections})
    for name in ("selection_kpis", "selection_top_sellers"):
        query, sql = discover_queries()[name]
        assert_matches_sql(query(spark, folder), sql, folder)


def test_small_batch_does_not_shuffle_stored_dimensions(spark, warehouse, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    txn = warehouse.start_from(get_data_folder("sf0.1")).begin()
    lines = materialize(
        cast_feed_types(shop.make_staged_df(spark, shop.make_staged_line(1)))
    )
    new_rows = build_new_dimension_rows(
        lines, "dim_customer", ["line_id"], txn.read("dim_customer")
    )
    insert_lines(txn, lines)
    for df, dimension_count in ((new_rows, 1), (txn.broken_keys(), 3)):
        assert (
            get_physical_plan(df).count("BroadcastHashJoin LeftSemi") == dimension_count
        )


def test_cleaning_and_train_test_split_do_not_shuffle(spark, awkward):
    for query in (export_steps.clean_sales, forecasts.split_facts_train_test):
        assert "Exchange" not in get_physical_plan(query(spark, awkward))


def test_top_n_queries_apply_limit_before_shuffle(spark, awkward):
    assert "TakeOrderedAndProject" in get_physical_plan(
        figures.top_products(spark, awkward)
    )
    for query in (
        reports.report_product_analysis,
        analysis.top_products_per_state_year,
    ):
        assert re.search(
            r"row_number\(\), 10, Partial", get_physical_plan(query(spark, awkward))
        )


@pytest.fixture
def split_joins(settings):
    """Lower the AQE skew thresholds; return a function that runs a query and counts skew joins."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )

    def count_skew_joins(df) -> int:
        df.collect()
        return len(
            set(
                re.findall(
                    r"Join\(skew=true\) Inner.* \((\d+)\)", get_physical_plan(df)
                )
            )
        )

    return count_skew_joins


def test_skewed_partitions_are_split_in_all_dimension_joins(
    spark, awkward, split_joins
):
    star = open_star(spark, awkward)
    replicated_df = star.facts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(30)))
    )
    randomized_df = replicated_df.withColumn(
        "sales", (F.rand(1) * 1e9).cast("decimal(18,4)")
    )
    facts = materialize(randomized_df.drop("copy").repartition(8))
    assert (
        split_joins(sales_by(wide_view(star.with_facts(facts)), "region", "category"))
        == 3
    )


def test_skewed_partitions_are_split_in_hash_joins(
    spark, awkward, split_joins, monkeypatch
):
    monkeypatch.setattr("tillstar.sizing._MIN_TASK_ROWS", 10)
    star = open_star(spark, awkward)
    replicated_df = star.facts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(30)))
    )
    randomized_df = replicated_df.withColumn(
        "sales", (F.rand(1) * 1e9).cast("decimal(18,4)")
    )
    facts = materialize(randomized_df.drop("copy").repartition(8))
    totals_df = sales_by(wide_view(star.with_facts(facts)), "region", "category")
    assert split_joins(totals_df) == 3
    assert "SortMergeJoin" not in get_physical_plan(totals_df)


def test_join_skewed_to_aggregate_splits_skewed_partition(spark, split_joins):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(40_000))
    )
    counts = df.groupBy("key").count()
    assert split_joins(df.join(counts, "key").agg(F.sum("id"), F.max("count"))) == 0
    assert (
        split_joins(
            join_skewed_to_aggregate(df, counts, ["key"]).agg(
                F.sum("id"), F.max("count")
            )
        )
        == 1
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "backtest_daily_trend",
        "customer_recency_frequency_value",
        "describe_numeric_columns",
        "kpi_cube",
        "load_stored_warehouse",
        "product_sales_concentration",
        "read_export_files",
        "report_home",
        "selection_kpis",
    ],
)
def test_results_do_not_depend_on_broadcasts_or_single_partitions(spark, awkward, name):
    query, sql = discover_queries()[name]
    assert_matches_sql(query(spark, awkward), sql, awkward)
