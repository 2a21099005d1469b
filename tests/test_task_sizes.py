"""Tests for shuffle contents and task sizes when tables exceed Spark's thresholds."""

import re

import pytest

from tests import shop
from tests.support import discover_queries, assert_matches_sql, get_physical_plan, rows
from tillstar.frames import union_by_name
from tillstar.operators import joins
from tillstar.operators.joins import wide_view
from tillstar.operators.selections import Selection
from tillstar.plans import intake, maintenance, publishing
from tillstar.schemas import FACT_SALES
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import open_star
from tillstar.star import Star


def get_shuffle_columns(column: str, df) -> list[set[str]]:
    """Return the input columns of each shuffle that includes ``column``."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df))
    shuffles = [set(re.findall(r"(\w+)#", column_list)) for column_list in inputs]
    return [names for names in shuffles if column in names]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_export_with_only_new_rows_is_not_shuffled(
    spark, warehouse, tmp_path, monkeypatch
):
    shuffles, materialize = [], intake.materialize

    def materialize_spy(df):
        shuffles.extend(get_shuffle_columns("product_name", df))
        return materialize(df)

    monkeypatch.setattr(intake, "materialize", materialize_spy)
    export = shop.table(
        spark, "raw_order_lines", [shop.make_raw_line(1), shop.make_raw_line(2)]
    )
    intake.ingest_export(warehouse, export, str(tmp_path / "work"))
    assert warehouse.star().facts.count() == 2 and not shuffles


@pytest.mark.usefixtures("as_on_a_cluster")
def test_view_without_product_attributes_does_not_shuffle_product_ids(spark, awkward):
    star = open_star(spark, awkward)
    columns = ["city", "order_date"]
    assert not get_shuffle_columns(
        "product_id", wide_view(shop.star(spark, [shop.fact(1)]), columns)
    )
    assert rows(wide_view(star, columns)) == rows(wide_view(star), *columns)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write the edge-case tables with 20,000 extra customers in the West region."""
    tables = shop.generate_edge_case_tables()
    template = tables["dim_customer"][0] | {"region": "West"}
    extra_customers = [template | {"customer_id": f"W-{n}"} for n in range(20_000)]
    tables = tables | {"dim_customer": [*tables["dim_customer"], *extra_customers]}
    return shop.write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture
def too_many_customers(settings, monkeypatch):
    """Prevent automatic broadcasts and set the in-memory limit for small tables to 1 MiB."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr("tillstar.sizing._EXPANSION", 1 << 20)


def build_verified_query(spark, name: str, folder: str):
    """Return a query's unexecuted DataFrame after checking a copy against its reference SQL."""
    query, statement = discover_queries()[name]
    result = query(spark, folder)
    assert_matches_sql(result.select("*"), statement, folder)
    return result


@pytest.fixture
def tiny_tasks(settings, monkeypatch):
    """Target ten rows per task and disable broadcast joins."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tillstar.sizing._ROW_BYTES", 1 << 40)
    monkeypatch.setattr("tillstar.sizing._MIN_TASK_ROWS", 10)


@pytest.fixture
def busy(spark, tmp_path) -> str:
    """Write a star schema with 40 fact rows per core, each for a distinct customer."""
    base_star = shop.star(spark, [])
    tables = {
        name: [row.asDict() for row in base_star.table(name).collect()]
        for name in ("dim_product", "dim_customer", "dim_time")
    }
    ids = [f"W-{n}" for n in range(40 * spark.sparkContext.defaultParallelism)]
    tables["dim_customer"] = [
        tables["dim_customer"][0] | {"customer_id": key} for key in ids
    ]
    tables["fact_sales"] = [shop.fact(n, customer_id=key) for n, key in enumerate(ids)]
    return shop.write_tables(tmp_path / "busy", tables)


def get_max_rows_per_file(df) -> int:
    """Return the largest row count among the DataFrame's input files."""
    files_df = df.sparkSession.read.parquet(*df.inputFiles())
    return max(
        count for _, count in files_df.groupBy("_metadata.file_path").count().collect()
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_wide_view_is_written_by_small_tasks(spark, busy, store, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    original_conf = spark.conf.getAll
    points = read_table(spark, busy, "state_points")
    view = publishing.publish_wide_view(open_star(spark, busy), points, store)
    assert spark.conf.getAll == original_conf
    assert rows(view, "sales_id") == rows(open_star(spark, busy).facts, "sales_id")
    assert get_max_rows_per_file(view) < 30


@pytest.mark.usefixtures("tiny_tasks")
def test_extracts_are_written_by_small_tasks(spark, busy, store, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    filters = {"region": "All", "state": "All", "city": "All"}
    saved = shop.table(
        spark, "saved_selections", [filters | {"selection_id": n} for n in (7, 8)]
    )
    star = open_star(spark, busy)
    extracts = publishing.publish_extracts(star, saved, store)
    assert rows(extracts, "sales_id") == sorted(2 * rows(star.facts, "sales_id"))
    assert get_max_rows_per_file(extracts) < 30


def get_shuffle_partition_counts(df, *keys: str) -> list[int]:
    """Return the partition count of each shuffle that hash-partitions on ``keys``."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return [
        int(n)
        for n in re.findall(
            rf"hashpartitioning\({keys_pattern}(\d+)\)", get_physical_plan(df)
        )
    ]


@pytest.mark.usefixtures("tiny_tasks")
def test_state_year_product_aggregation_partitions_scale_with_fact_count(spark, busy):
    result = build_verified_query(spark, "top_products_per_state_year", busy)
    num_partitions = open_star(spark, busy).facts.count() // 10
    assert get_shuffle_partition_counts(result, "state", "year", "product_name") == [
        num_partitions
    ]


@pytest.mark.usefixtures("tiny_tasks")
def test_undo_reloads_uses_small_tasks(spark, busy, warehouse):
    facts = open_star(spark, busy).facts
    draft = warehouse.start_from(busy).begin()
    draft.insert(
        "fact_sales", facts.withColumn("sales_id", facts.sales_id + facts.count())
    )
    draft.publish()
    maintenance.undo_reloads(warehouse)
    assert rows(warehouse.star().facts) == rows(facts)
    assert get_max_rows_per_file(warehouse.star().facts) < 30


@pytest.mark.usefixtures("too_many_customers")
def test_selective_location_filter_prunes_facts_before_shuffle(spark, crowded):
    assert not get_shuffle_columns(
        "sales_id", build_verified_query(spark, "lines_of_region", crowded)
    )
    star = open_star(spark, crowded)
    unsold = spark.range(30_000).selectExpr("concat('unsold-', id) AS product_id")
    tables = {"dim_product": union_by_name([star.products, unsold])}
    larger_star = Star(lambda name: tables.get(name, star.table(name)))
    lines = Selection("East").lines_of(larger_star)
    assert get_shuffle_columns("sales_id", lines) == [set(FACT_SALES.names)]
    assert get_physical_plan(lines).count("BroadcastHashJoin LeftSemi") == 2
    assert rows(lines) == rows(Selection("East").lines_of(star))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name", ["report_location_analysis", "city_sales_for_display", "top_cities"]
)
def test_location_aggregations_do_not_shuffle_product_ids(spark, awkward, busy, name):
    build_verified_query(spark, name, awkward)
    query, _ = discover_queries()[name]
    assert not get_shuffle_columns("product_id", query(spark, busy))


@pytest.mark.usefixtures("tiny_tasks")
def test_product_day_aggregation_partitions_scale_with_fact_count(spark, busy):
    result = build_verified_query(spark, "report_sales_trends", busy)
    num_partitions = open_star(spark, busy).facts.count() // 10
    assert get_shuffle_partition_counts(
        result, "product_id", "order_date", "region"
    ) == [num_partitions]


def get_inner_join_strategies(join_key: str, df) -> set[str]:
    """Return the physical strategies used for inner joins on ``join_key``."""
    pattern = rf"\) (\w+Join)\nLeft keys \[1\]: \[{join_key}#.*\n.*\nJoin type: Inner"
    return set(re.findall(pattern, get_physical_plan(df)))


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("name", ["city_sales_for_display", "report_sales_trends"])
def test_large_fact_to_customer_join_uses_shuffled_hash_join(spark, awkward, name):
    assert get_inner_join_strategies(
        "customer_id", build_verified_query(spark, name, awkward)
    ) == {"ShuffledHashJoin"}


@pytest.fixture
def small_only_on_disk(settings, monkeypatch):
    """Set Spark's on-disk broadcast threshold and the in-memory small-table limit to 1 MiB."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    monkeypatch.setattr("tillstar.sizing._EXPANSION", 1)


@pytest.mark.usefixtures("tiny_tasks", "small_only_on_disk")
def test_top_cities_does_not_broadcast_highly_compressed_customer_table(spark, crowded):
    assert get_inner_join_strategies(
        "customer_id", build_verified_query(spark, "top_cities", crowded)
    ) == {"ShuffledHashJoin"}


def get_anti_join_strategies(df) -> set[str]:
    """Return the physical strategies used for left anti joins."""
    return set(re.findall(r"(\w+Join) LeftAnti", get_physical_plan(df)))


@pytest.fixture
def searches(monkeypatch) -> list:
    """Capture the DataFrames of unknown-product lookups that return at least one row."""
    captured, materialize = [], joins.materialize

    def materialize_spy(df):
        captured.append(df)
        return materialize(df)

    monkeypatch.setattr(joins, "materialize", materialize_spy)
    return captured


def write_tables_with_extra_products(folder, unsold: int, unknown: int) -> str:
    """Write the edge-case tables with ``unsold`` extra products and ``unknown`` orphan facts."""
    tables = shop.generate_edge_case_tables()
    product = tables["dim_product"][0]
    fact = tables["fact_sales"][0]
    extra = {
        "dim_product": [product | {"product_id": f"unsold-{n}"} for n in range(unsold)],
        "fact_sales": [
            fact | {"sales_id": 1_000_000 + n, "product_id": f"unknown-{n}"}
            for n in range(unknown)
        ],
    }
    return shop.write_tables(
        folder, tables | {name: [*tables[name], *extra[name]] for name in extra}
    )


@pytest.mark.usefixtures("small_only_on_disk")
@pytest.mark.parametrize(
    ("unsold", "method"), [(20, "BroadcastHashJoin"), (20_000, "ShuffledHashJoin")]
)
def test_product_dimension_is_broadcast_only_when_small_in_memory(
    spark, tmp_path, searches, unsold, method
):
    build_verified_query(
        spark,
        "top_cities",
        write_tables_with_extra_products(tmp_path, unsold, unknown=1),
    )
    assert [get_anti_join_strategies(df) for df in searches] == [{method}]


@pytest.mark.usefixtures("small_only_on_disk")
def test_product_ids_are_deduplicated_before_joining_large_dimension(
    spark, tmp_path, searches
):
    joins.filter_known_products(
        open_star(spark, write_tables_with_extra_products(tmp_path, 20_000, unknown=1))
    )
    nodes = re.findall(r"^\(\d+\) (\w+)", get_physical_plan(searches[0]), re.MULTILINE)
    assert (
        nodes.index("HashAggregate")
        < nodes.index("Exchange")
        < nodes.index("ShuffledHashJoin")
    )


@pytest.mark.usefixtures("small_only_on_disk")
@pytest.mark.parametrize(
    ("unknown", "method"), [(20, "BroadcastHashJoin"), (20_000, "ShuffledHashJoin")]
)
def test_unknown_product_set_is_broadcast_only_when_small(
    spark, tmp_path, unknown, method
):
    result = build_verified_query(
        spark, "top_cities", write_tables_with_extra_products(tmp_path, 0, unknown)
    )
    assert get_anti_join_strategies(result) == {method}
