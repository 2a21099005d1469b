"""Test product pairs and alias groups against brute-force results on adversarial inputs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, rows
from tillstar.frames import create_small_df
from tillstar.operators.baskets import find_frequent_pairs
from tillstar.operators.components import find_connected_components
from tillstar.operators.products import link_aliases
from tillstar.schemas import INT, TEXT, schema


@pytest.mark.parametrize("block_size", [4, 512])
def test_frequent_pairs_match_brute_force_counts(spark, block_size):
    rng = random.Random(2)
    product_ids = [f"P-{n}" for n in range(60)]
    sizes = [60, 40, 40, *rng.choices([1, 2, 2, 3, 7], k=150)]
    orders = {
        f"O-{n}": sorted(rng.sample(product_ids, size)) for n, size in enumerate(sizes)
    }
    lines = [(order, product) for order, basket in orders.items() for product in basket]
    lines += [*lines[::3], (None, "P-1"), ("O-new", None)]
    facts = create_small_df(spark, lines, schema(order_id=TEXT, product_id=TEXT))
    counts = Counter(
        pair for basket in orders.values() for pair in combinations(basket, 2)
    )
    actual = rows(
        find_frequent_pairs(facts, block_size), "product_a", "product_b", "pair_orders"
    )
    assert actual == sorted(
        (*pair, count) for pair, count in counts.items() if count > 1
    )


def test_small_basket_pairs_are_counted_without_join_on_order_id(spark):
    orders = {"1": "abc", "2": "baa", "3": "c", "4": "cd"}
    lines = [(order, product) for order, basket in orders.items() for product in basket]
    pairs = find_frequent_pairs(
        create_small_df(spark, lines, schema(order_id=TEXT, product_id=TEXT))
    )
    assert "order_id" not in get_physical_plan(pairs)
    assert rows(pairs) == [("a", "b", 2, 2, 2, 2.0)]


def test_large_basket_is_counted_without_enumerating_five_billion_pairs(spark):
    products = spark.range(100_000).select(
        F.col("id").cast(TEXT).alias("product_id"), "id"
    )
    large_order = products.withColumn("order_id", F.lit("giant"))
    two_item_orders = products.withColumn(
        "order_id", F.floor(F.col("id") / 2).cast(TEXT)
    )
    pairs = find_frequent_pairs(large_order.union(two_item_orders))
    assert rows(pairs.groupBy("pair_orders", "lift").count()) == [
        (2, 50_001 / 2, 50_000)
    ]


@pytest.mark.parametrize("shape", ["random", "chain", "shuffled chain"])
def test_connected_components_match_min_label_propagation(spark, shape):
    rng, nodes = random.Random(4), list(range(300))
    if shape != "chain":
        rng.shuffle(nodes)
    targets = rng.choices(nodes, k=170) if shape == "random" else nodes[1:]
    edges = list(zip(nodes, targets))
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components = find_connected_components(
        create_small_df(spark, [*edges, (5, None)], schema(a=INT, b=INT))
    )
    assert rows(components) == sorted(
        item for item in labels.items() if item[0] != item[1]
    )


def test_skewed_product_name_forms_single_alias_group(spark):
    product_names = spark.range(60_000).select(
        F.format_string("P-%05d", "id").alias("product_id"),
        F.when(F.col("id") > 0, "Generic").alias("product_name"),
    )
    groups = (
        link_aliases(product_names)
        .groupBy("group_id", "group_size", "name_count")
        .count()
    )
    assert rows(groups) == [("P-00000", 1, 0, 1), ("P-00001", 59_999, 1, 59_999)]
