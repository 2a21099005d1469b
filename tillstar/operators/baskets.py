"""Market basket analysis: products that are frequently ordered together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.frames import join_skewed_to_aggregate, union_by_name
from tillstar.functions.numbers import total
from tillstar.operators.aggregates import filter_not_null
from tillstar.sizing import spread
from tillstar.sources.scratch import materialize

# The products of a large order are hashed into blocks of about this size, and each pair of blocks
# gets its own join key.
BLOCK_SIZE = 512

_ITEM_COLUMNS = ("order_id", "product_id")
_PAIR_COLUMNS = ("product_a", "product_b")


def find_frequent_pairs(facts: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with their exact count and lift.

    An order of up to ``block_size`` lines is collected into one row and paired without a join.
    Most pairs occur only once and are filtered out before the joins to the product counts.
    """
    items = filter_not_null(facts, *_ITEM_COLUMNS).select(*_ITEM_COLUMNS)
    large_orders = materialize(
        items.groupBy("order_id").count().filter(F.col("count") > block_size)
    )
    small_order_items = spread(
        items.join(large_orders, "order_id", "left_anti"), facts.count(), "order_id"
    )
    basket = F.sort_array(F.collect_set("product_id")).alias("basket")
    baskets = materialize(
        small_order_items.groupBy("order_id").agg(basket).select("basket")
    )

    size = F.size("basket").cast("long")
    order_count, permutation_count = baskets.agg(
        F.count("*"), total(size * (size - 1))
    ).first()
    basket_items = baskets.select(
        "basket", F.posexplode("basket").alias("at", "product_id")
    )
    paired_product = F.explode(F.slice("basket", F.col("at") + 2, F.size("basket")))
    cooccurrences = basket_items.select("product_id", paired_product).toDF(
        *_PAIR_COLUMNS
    )
    pairs = (
        spread(cooccurrences, permutation_count // 2, *_PAIR_COLUMNS)
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    purchases = basket_items.select("product_id")

    if large_order_count := large_orders.count():
        large_order_items = items.join(large_orders, "order_id", "left_semi").distinct()
        order_sizes = large_order_items.groupBy("order_id").agg(
            F.count("*").alias("size")
        )
        items_with_size = materialize(
            join_skewed_to_aggregate(large_order_items, order_sizes, ["order_id"])
        )
        pairs = _add_large_order_counts(pairs, items_with_size, block_size)
        purchases = union_by_name([purchases, items_with_size.select("product_id")])
        order_count += large_order_count

    pair_count = F.col("count")
    product_counts = materialize(
        purchases.groupBy("product_id").count().filter(F.col("count") > 1)
    )
    pairs = pairs.filter(pair_count > 1)
    for side in "ab":
        pairs = pairs.join(
            product_counts.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}"
        )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        *_PAIR_COLUMNS,
        pair_count.alias("pair_orders"),
        "orders_a",
        "orders_b",
        (pair_count.cast("double") * order_count / lift_denominator).alias("lift"),
    )


def _add_large_order_counts(
    pairs: DataFrame, items: DataFrame, block_size: int
) -> DataFrame:
    """Add large orders to the ``count`` of every pair that occurs in at least two orders.

    Enumerating all pairs would be quadratic in the largest order's size. However, two products that
    share two orders must share one that is neither product's largest. Each product is therefore
    excluded from its own largest order (prefix filtering), and that order is checked afterwards for
    candidate pairs only. The largest order overall generates no pairs, and a product is paired in
    any other order only if it also appears in a larger one.
    """
    rank = F.struct("size", "order_id")
    largest_orders = materialize(
        items.groupBy("product_id").agg(F.max(rank).alias("largest"))
    )
    prefix_items = items.join(largest_orders, "product_id").filter(
        rank < F.col("largest")
    )
    candidates = union_by_name([pairs, _pair_counts(prefix_items, block_size)])
    candidates = candidates.groupBy(*_PAIR_COLUMNS).agg(F.sum("count").alias("count"))
    for side in "ab":
        lookup = largest_orders.toDF(f"product_{side}", f"largest_{side}")
        candidates = candidates.join(lookup, f"product_{side}", "left")
        candidates = candidates.filter(f"count > 1 OR largest_{side} IS NOT NULL")
    # Of the two products' largest orders, only the smaller can contain both products.
    largest_a = F.col("largest_a")
    largest_b = F.col("largest_b")
    probes = candidates.withColumns(
        {
            "order_id": F.least(largest_a, largest_b)["order_id"],
            "product_id": F.when(largest_a <= largest_b, F.col("product_b")).when(
                largest_a > largest_b, F.col("product_a")
            ),
        }
    )
    joined = probes.join(
        items.select(*_ITEM_COLUMNS, F.lit(1).alias("found")),
        list(_ITEM_COLUMNS),
        "left",
    )
    return joined.select(
        *_PAIR_COLUMNS, (F.col("count") + F.coalesce("found", F.lit(0))).alias("count")
    )


def _pair_counts(items: DataFrame, block_size: int) -> DataFrame:
    """Count orders per product pair, using a blocked self-join to split large orders over tasks."""
    num_blocks = F.ceil(F.col("size") / block_size)
    replicated = items.select(
        "order_id",
        "product_id",
        F.pmod(F.xxhash64("product_id"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    left = replicated.toDF("order_id", "product_a", "block_a", "block_b")
    right = replicated.toDF("order_id", "product_b", "block_b", "block_a")
    joined = left.join(right, ["order_id", "block_a", "block_b"])
    pairs = joined.filter(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").count()
