"""KPI cube over every combination of the region, state and city filters."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.frames import create_small_df, union_by_name
from tillstar.functions.columns import all_of, explode_rows
from tillstar.functions.numbers import total
from tillstar.operators.aggregates import DISTINCT_COUNTS, filter_not_null
from tillstar.operators.selections import ALL
from tillstar.schemas import LOCATION_COLUMNS, TEXT, schema

CUBE_COLUMNS = (*LOCATION_COLUMNS, *DISTINCT_COUNTS.values(), "sales")

# All eight subsets of the three location columns.
_GROUPING_SETS = [
    subset
    for size in range(len(LOCATION_COLUMNS) + 1)
    for subset in combinations(LOCATION_COLUMNS, size)
]
# Every grouping set except the full one is a prefix of one of these sort orders.
_SORT_ORDERS = (("region", "state"), ("state", "city"), ("city", "region"))
_CELL_KEYS = ("filters", *LOCATION_COLUMNS)


def build_kpi_cube(lines: DataFrame) -> DataFrame:
    """Compute total sales and exact distinct counts for all eight location grouping sets.

    Distinct counts are not additive, and Spark's ``cube`` would shuffle every line 32 times to
    compute them. Instead, ids are deduplicated per location, and for each grouping set only an id's
    first row in each cell is flagged. Flags are additive, so the cube can be rolled up from
    per-location aggregates.
    """
    # Attach sales to only one id column. Using the customer id produces the fewest partial sums.
    sales_by_id_column = {"customer_id": F.col("sales")}
    unpivoted_ids = explode_rows(
        {
            "figure": kpi_index,
            "member": F.col(name),
            "sales": sales_by_id_column.get(name),
        }
        for kpi_index, name in enumerate(DISTINCT_COUNTS.values())
    )
    grouped = lines.select(*LOCATION_COLUMNS, unpivoted_ids).groupBy(
        *LOCATION_COLUMNS, "figure", "member"
    )
    id_locations = grouped.agg(F.sum("sales").alias("sales"))
    # Hashes do not compress, so add them after the shuffle that the window functions need.
    id_locations = id_locations.repartition("member", "figure").withColumn(
        "member_hash", F.xxhash64("member")
    )

    flags = {
        _grouping_set_name(subset): _first_in_cell(subset) for subset in _GROUPING_SETS
    }
    per_location = (
        id_locations.withColumns(
            {f"first:{name}": flag for name, flag in flags.items()}
        )
        .groupBy(*LOCATION_COLUMNS, "figure")
        .agg(
            F.sum("sales").alias("sales"),
            *[F.count_if(f"first:{name}").alias(f"members:{name}") for name in flags],
        )
    )
    cells = per_location.select(
        explode_rows(
            {
                "filters": _grouping_set_name(subset),
                **{
                    name: F.col(name) if name in subset else ALL
                    for name in LOCATION_COLUMNS
                },
                "members": F.col(f"members:{_grouping_set_name(subset)}"),
            }
            for subset in _GROUPING_SETS
        ),
        "figure",
        "sales",
    )
    grand_total_cell = create_small_df(
        lines.sparkSession,
        [(_grouping_set_name(()), ALL, ALL, ALL)],
        schema(**dict.fromkeys(_CELL_KEYS, TEXT)),
    )
    counts = [
        total(F.when(F.col("figure") == kpi_index, F.col("members"))).alias(name)
        for kpi_index, name in enumerate(DISTINCT_COUNTS)
    ]
    sales = total().alias("total_sales")
    return (
        filter_not_null(union_by_name([cells, grand_total_cell]), *LOCATION_COLUMNS)
        .groupBy(*_CELL_KEYS)
        .agg(sales, *counts)
    )


def _grouping_set_name(subset: tuple[str, ...]) -> str:
    return ",".join(subset) or "none"


def _first_in_cell(subset: tuple[str, ...]) -> Column:
    """Flag the first row of each non-null id within each cell of the grouping set."""
    if set(subset) == set(LOCATION_COLUMNS):
        return F.col("member").isNotNull()
    sort_keys = next(
        keys for keys in _SORT_ORDERS if set(keys[: len(subset)]) == set(subset)
    )
    # Ids share a common prefix. Sorting by a hash first avoids most string comparisons.
    window = Window.partitionBy("member_hash", "member", "figure").orderBy(*sort_keys)
    same_cell = all_of(
        F.lag(name).over(window).eqNullSafe(F.col(name)) for name in subset
    )
    return F.col("member").isNotNull() & (
        (F.row_number().over(window) == 1) | ~same_cell
    )
