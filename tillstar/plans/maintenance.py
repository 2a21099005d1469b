"""Maintenance operations on a populated warehouse: validated appends and data repairs."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.errors import KeyViolation
from tillstar.frames import union_by_name
from tillstar.operators.dimensions import superseded_time_keys
from tillstar.operators.keys import (
    RELOAD_STRETCH,
    find_duplicates_and_reloads,
    validate_pending_facts,
)
from tillstar.plans.loading import union_with_new_flag
from tillstar.session import run_concurrently
from tillstar.sizing import tasks_sized_for
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.warehouse import Warehouse, star_from_snapshot


def append_valid_facts(warehouse: Warehouse, pending: DataFrame) -> DataFrame:
    """Append the pending facts that satisfy all key constraints. Return all facts with ``is_new``.

    Rejected rows overwrite ``refused_facts``, each with the constraint it violates. A previously
    accepted row is rejected as already stored if resubmitted, so nothing is inserted twice.
    """
    txn = warehouse.begin()
    existing_star = star_from_snapshot(txn)
    with scratch_scope():
        validated = materialize(validate_pending_facts(pending, existing_star))
        is_valid = F.isnull("broken_constraint")
        added, _ = run_concurrently(
            warehouse.spark,
            partial(txn.insert, "fact_sales", validated.filter(is_valid)),
            partial(txn.replace, "refused_facts", validated.filter(~is_valid)),
        )
    txn.publish()
    return union_with_new_flag(existing_star.facts, added, "fact_sales")


def compact_time_dimension(warehouse: Warehouse) -> DataFrame:
    """Deduplicate ``dim_time``, keeping the lowest key per date pair, and remap the facts to it.

    Both tables are rewritten copy-on-write and published atomically. Nothing is written if there
    are no duplicates. Return the facts with their previous key as ``old_time_id``.
    """
    txn = warehouse.begin()
    dim_time = txn.read("dim_time")
    facts = txn.read("fact_sales").withColumn("old_time_id", F.col("time_id"))
    with scratch_scope():
        key_mapping = materialize(superseded_time_keys(dim_time))
        if key_mapping.isEmpty():
            return facts
        remapped_facts = facts.join(key_mapping, "old_time_id", "left").withColumn(
            "time_id", F.coalesce("kept_time_id", "time_id")
        )
        deduplicated = dim_time.join(
            key_mapping, F.col("time_id") == F.col("old_time_id"), "left_anti"
        )
        deduplicated, facts = run_concurrently(
            warehouse.spark,
            partial(txn.rewrite, "dim_time", deduplicated),
            partial(txn.rewrite, "fact_sales", remapped_facts.select(facts.columns)),
        )
    removed = dim_time.join(deduplicated, "time_id", "left_anti")
    referenced_keys = facts.select("time_id").distinct()
    if not referenced_keys.join(removed, "time_id").isEmpty():
        raise KeyViolation(
            "Nothing was published, because facts would have lost their time row"
        )
    txn.publish()
    return facts


def undo_reloads(warehouse: Warehouse, min_stretch: int = RELOAD_STRETCH) -> DataFrame:
    """Atomically move the duplicate facts from reloaded exports to ``removed_facts``.

    Runs of fewer than ``min_stretch`` duplicate lines are retained. Return the facts written to
    both tables, with the ``first_sales_id`` of their duplicate group and a ``removed`` flag.
    """
    txn = warehouse.begin()
    is_reloaded = F.col("reloaded").eqNullSafe(True)
    with scratch_scope(), tasks_sized_for(txn.read("fact_sales")):
        duplicates, in_range = _with_reload_range_filter(
            find_duplicates_and_reloads(star_from_snapshot(txn), min_stretch)
        )
        facts = txn.read("fact_sales").join(duplicates, "sales_id", "left")
        facts = facts.withColumn(
            "first_sales_id", F.coalesce("first_sales_id", "sales_id")
        )
        retained = facts.filter(~is_reloaded)
        removed = facts.filter(is_reloaded & in_range)
        written = run_concurrently(
            warehouse.spark,
            partial(txn.rewrite, "fact_sales", retained.drop("reloaded")),
            partial(txn.append, "removed_facts", removed.drop("reloaded")),
        )
    txn.publish()
    return union_by_name(
        df.withColumn("removed", F.lit(flag))
        for df, flag in zip(written, (False, True))
    )


def _with_reload_range_filter(duplicates: DataFrame) -> tuple[DataFrame, Column]:
    """Return the materialized duplicates and a predicate for the reloaded ``sales_id`` range.

    Spark pushes the predicate down to the fact scan, excluding earlier and later loads from a join.
    """
    metrics = Observation()
    reloaded_id = F.when(F.col("reloaded"), F.col("sales_id"))
    duplicates = materialize(
        duplicates.observe(
            metrics, F.min(reloaded_id).alias("low"), F.max(reloaded_id).alias("high")
        )
    )
    return duplicates, F.col("sales_id").between(
        metrics.get["low"], metrics.get["high"]
    )
