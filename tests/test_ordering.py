"""Test row numbering, running totals, order statistics and exact splits against plain Python."""

import hashlib
import math
import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillstar.errors import InputError
from tillstar.frames import create_small_df
from tillstar.operators import ordering, sampling
from tillstar.operators.keys import insert_if_absent, keep_first
from tillstar.queries.forecasts import split_facts_train_test
from tillstar.schemas import INT, LONG, MONEY, TEXT, schema

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("size", [0, 1, 3, 2000])
def test_running_totals_continue_across_range_partitions(spark, size):
    rng = random.Random(size)
    records = [
        (rng.choice([1, 1, 2, 7]), n, Decimal(rng.randint(-99, 99)) / 8)
        for n in range(size)
    ]
    df = create_small_df(
        spark, records, schema(batch=INT, line=LONG, sales=MONEY)
    ).repartition(5)
    result = ordering.running_totals(
        df, ["batch", "line"], {"sum": "sales"}, start=2**40
    )
    records.sort()
    sums = accumulate(sales for *_, sales in records)
    assert rows(result) == [
        (*row, 2**40 + n, s) for n, (row, s) in enumerate(zip(records, sums))
    ]


def test_row_numbering_spreads_skewed_batch_across_tasks(spark):
    lines = spark.range(8000).withColumn(
        "batch", F.when(F.col("id") < 7000, 1).otherwise(0)
    )
    numbered_df = ordering.number_rows(lines, ["batch", "id"])
    assert (
        numbered_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 2000
    )
    assert numbered_df.filter(
        F.col("position") != (F.col("id") + 1000) % 8000 + 1
    ).isEmpty()


@pytest.mark.parametrize(
    "margin",
    [ordering._MARGIN, 0.01, -0.2],
    ids=["as shipped", "wider", "narrowed wrongly"],
)
def test_order_statistics_with_heavy_ties(spark, monkeypatch, margin):
    monkeypatch.setattr(ordering, "_MARGIN", margin)
    rng = random.Random(1)
    tied_values = [rng.choice([5, rng.randrange(50)]) for _ in range(300)]
    series = {"b": tied_values, "a": [9, 3], "c": [4]}
    records = [(name, value) for name, values in series.items() for value in values]
    df = create_small_df(spark, records, schema(measure=TEXT, value=INT))
    ranks = {"b": range(0, 300, 13), "c": [0]}
    actual = ordering.compute_order_statistics(
        df, {name: len(v) for name, v in series.items()}, ranks
    )
    assert actual == {
        (name, rank): sorted(series[name])[rank]
        for name in ranks
        for rank in ranks[name]
    }


def test_top_n_overall_and_per_group(spark):
    records = [("x", 2, "b"), ("x", 2, "a"), ("x", 1, "c"), ("y", 0, "d")]
    df = create_small_df(spark, records, schema(group=TEXT, sales=INT, name=TEXT))
    order_by = [-F.col("sales"), "name"]
    assert rows(ordering.top_n_per_group(df, [], order_by, 2), "name", "rank") == [
        ("a", 1),
        ("b", 2),
    ]
    per_group_df = ordering.top_n_per_group(df, ["group"], order_by, 1)
    assert rows(per_group_df, "name", "rank") == [("a", 1), ("d", 1)]


def test_dedup_keeps_entire_first_row_and_insert_preserves_existing_rows(spark):
    row_schema = schema(key=TEXT, name=TEXT, line=INT)
    records = [("a", "later", 2), ("a", None, 1), ("b", "new", 3), (None, "keyless", 4)]
    incoming_df = create_small_df(spark, records, row_schema)
    assert ("a", None, 1) in rows(keep_first(incoming_df, ["key"], ["line"]))
    existing_df = create_small_df(spark, [("b", "old", 9)], row_schema)
    merged_df = insert_if_absent(existing_df, incoming_df, ["key"], ["line"])
    assert rows(merged_df) == [("a", None, 1), ("b", "old", 9)]


@pytest.mark.parametrize("size", [0, 1, 5, 6, 15, 20_001])
def test_split_holds_out_exactly_a_fifth_regardless_of_partitioning(spark, size):
    splits = [
        rows(sampling.train_test_split(df, "id").filter("subset = 'test'"))
        for df in (spark.range(size), spark.range(size).repartition(3))
    ]
    assert len(splits[0]) == (size + 4) // 5
    assert splits[0] == splits[1]


def test_split_is_exact_with_skewed_sampling_hashes(spark):
    df = spark.range(300_000)
    is_test = sampling.held_out(df, "id", F.floor((299_999 - F.col("id")) / 7))
    count, min_id = df.filter(is_test).agg(F.count("*"), F.min("id")).first()
    assert (count, min_id) == (60_000, 239_996)


def test_md5_sampling_is_reproducible_outside_spark(spark):
    df = spark.range(100)
    sampled_df = df.filter(
        sampling.held_out(df, "id", sampling.md5_sampling_hash("id", seed=7), 0.07)
    )
    expected_ids = sorted(
        range(100), key=lambda n: hashlib.md5(f"7:{n}".encode()).hexdigest()
    )[:7]
    assert rows(sampled_df) == [(n,) for n in sorted(expected_ids)]
    with pytest.raises(InputError):
        sampling.train_test_split(df, "id", share=20)


def test_fact_split_is_uniform_across_key_ranges(spark, awkward):
    subsets = [subset for *_, subset in rows(split_facts_train_test(spark, awkward))]
    assert subsets.count("test") == math.ceil(len(subsets) / 5)
    bin_size = len(subsets) // 10
    for start in range(0, 10 * bin_size, bin_size):
        assert (
            abs(subsets[start : start + bin_size].count("test") - bin_size / 5)
            <= 2 * bin_size**0.5 + 1
        )
