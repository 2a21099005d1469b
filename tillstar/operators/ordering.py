"""Row numbers, running totals and top-N queries that avoid moving a table into a single partition."""

import json
from collections.abc import Sequence
from decimal import localcontext
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, any_of
from tillstar.sources.scratch import materialize, scratch_scope

# percentile_approx has a relative rank error of at most 1 / _ACCURACY; keep three times that on each side.
_ACCURACY = 5_000
_MARGIN = 3 / _ACCURACY
_RANGE, _SLOT, _SIZE = "_range", "_slot", "_size"


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str = "position",
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers from ``start``. ``order_by`` should have no ties.

    The table is range-partitioned and sorted once. A row's number is its position within its
    partition plus the row counts of all preceding partitions.
    """
    return running_totals(df, order_by, {}, name, start)


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: dict[str, str],
    position: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add row numbers as in :func:`number_rows`, along with cumulative sums.

    ``totals`` maps each output column to the non-null integer or decimal column that it sums.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        _RANGE: F.spark_partition_id(),
        _SLOT: F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled. Materialize so that both passes see the same partitions,
    # even if executors are lost in between.
    partitioned_df = materialize(sorted_df.withColumns(id_columns))
    sum_exprs = [
        F.sum(source_column).alias(name) for name, source_column in totals.items()
    ]
    stats_df = partitioned_df.groupBy(_RANGE).agg(
        F.count("*").alias(_SIZE), F.min(_SLOT).alias(_SLOT), *sum_exprs
    )
    partition_stats = sorted(stats_df.collect())

    def compute_offsets(name: str, initial: int = 0) -> dict[int, Any]:
        with localcontext(prec=38):
            prefix_sums = accumulate(
                (row[name] for row in partition_stats), initial=initial
            )
            return {
                row[_RANGE]: value for row, value in zip(partition_stats, prefix_sums)
            }

    start_positions = compute_offsets(_SIZE, start)
    id_offsets = {
        row[_RANGE]: start_positions[row[_RANGE]] - row[_SLOT]
        for row in partition_stats
    }
    new_columns = {position: F.col(_SLOT) + _lookup_by_partition(id_offsets, "bigint")}
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(_SLOT)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    dtypes = dict(stats_df.dtypes)
    for name, source_column in totals.items():
        new_columns[name] = F.sum(source_column).over(window) + _lookup_by_partition(
            compute_offsets(name), dtypes[name]
        )
    return partitioned_df.withColumns(new_columns).drop(_RANGE, _SLOT)


def _lookup_by_partition(values: dict[int, Any], kind: str) -> Column:
    """Look up a number by partition id, using a single literal regardless of the partition count."""
    serialized_values = [
        str(values.get(partition_id, 0))
        for partition_id in range(max(values, default=0) + 1)
    ]
    lookup_array = F.from_json(
        F.lit(json.dumps(serialized_values)), "array<string>"
    ).cast(f"array<{kind}>")
    return F.get(lookup_array, _RANGE)


def compute_order_statistics(
    measures: DataFrame, row_counts: dict[str, int], positions: dict[str, Sequence[int]]
) -> dict:
    """Compute exact order statistics for several measures, as ``{(measure, position): value}``.

    ``measures`` has the columns ``measure`` and ``value`` (not null), and ``row_counts`` gives the
    number of rows for every measure in it. Positions are zero-based, in ascending order.

    Approximate percentiles identify the candidate values near the requested positions. Only those
    are sorted; the values between them are just counted. If a position falls outside the
    candidates, the function falls back to a full sort.
    """
    if not any(positions.values()):
        return {}
    statistics = _lookup_positions(
        _mask_non_candidate_values(measures, row_counts, positions),
        row_counts,
        positions,
    )
    if None not in statistics.values():
        return statistics
    return _lookup_positions(
        measures.withColumn("zone", F.lit(0)), row_counts, positions
    )


def _mask_non_candidate_values(
    measures: DataFrame, row_counts: dict[str, int], positions: dict[str, Sequence[int]]
) -> DataFrame:
    """Split each measure into ascending buckets and null out values not near a requested position."""
    value = F.col("value")
    names = [name for name in positions if positions[name]]

    def estimate_bounds(name: str, margin: float) -> Column:
        percentiles = [
            min(max((pos + 0.5) / row_counts[name] + margin, 0.0), 1.0)
            for pos in positions[name]
        ]
        return F.percentile_approx(
            F.when(F.col("measure") == name, value), percentiles, _ACCURACY
        )

    bounds = [
        F.array(estimate_bounds(name, -_MARGIN), estimate_bounds(name, _MARGIN))
        for name in names
    ]
    bucket, is_candidate = F.lit(0), F.lit(False)
    for name, (lower_bounds, upper_bounds) in zip(names, measures.agg(*bounds).first()):
        is_measure, intervals = F.col("measure") == name, sorted(
            set(zip(lower_bounds, upper_bounds))
        )
        bound_checks = [
            check for low, high in intervals for check in (value >= low, value > high)
        ]
        bucket = F.when(
            is_measure, sum(check.cast("int") for check in bound_checks)
        ).otherwise(bucket)
        is_candidate |= is_measure & any_of(
            value.between(low, high) for low, high in intervals
        )
    return measures.select(
        "measure", bucket.alias("zone"), F.when(is_candidate, value).alias("value")
    )


def _lookup_positions(
    bucketed_df: DataFrame,
    row_counts: dict[str, int],
    positions: dict[str, Sequence[int]],
) -> dict:
    """Look up positions in the cumulative value counts, sorted by measure, bucket and value."""
    names = sorted(row_counts)
    sort_keys = ["measure", "zone", "value"]
    offsets = dict(
        zip(names, accumulate((row_counts[name] for name in names), initial=0))
    )
    global_positions = {
        (name, pos): offsets[name] + pos
        for name in positions
        for pos in positions[name]
    }
    end = F.col("end")
    start = end - F.col("count")
    contains_position = any_of(
        (start <= pos) & (end > pos) for pos in set(global_positions.values())
    )
    with scratch_scope():
        runs = running_totals(
            bucketed_df.groupBy(*sort_keys).count(), sort_keys, {"end": "count"}
        )
        matched_runs = (
            runs.filter(contains_position).select("value", start, end).collect()
        )
    return {
        key: next(
            value
            for value, run_start, run_end in matched_runs
            if run_start <= pos < run_end
        )
        for key, pos in global_positions.items()
    }


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group in ascending order, ranked from 1.

    Each task emits only its local top ``limit`` rows per group, so large groups are pruned before
    the shuffle. With no ``group_keys``, returns the first rows of the whole table.
    """
    if group_keys:
        rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
        return df.withColumn(name, rank).filter(F.col(name) <= limit)
    sortable_row = F.struct(
        F.struct(*order_by).alias("order"), F.struct("*").alias("row")
    )
    top_rows = (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("best"))
    )
    return top_rows.select(F.posexplode("best")).select(
        "col.row.*", (F.col("pos") + 1).alias(name)
    )
