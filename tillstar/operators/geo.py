"""State geocoding.

The legacy ``prefix`` mode uses the first two letters of a state's name as its code. This works for
California, but maps New York to Nebraska and leaves Texas unmatched. It remains the default so
that existing maps do not change. The ``name`` mode matches on the full name, and
:func:`audit_geocoding` compares the two.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InputError
from tillstar.functions.columns import ColumnOrName
from tillstar.operators.keys import keep_first

MatchMode = Literal["prefix", "name"]


def state_prefix(state: ColumnOrName = "state") -> Column:
    """Return the first two characters of the state name in upper case, without trimming."""
    return F.upper(F.substring(state, 1, 2))


def with_coordinates(
    df: DataFrame, points: DataFrame, match: MatchMode = "prefix"
) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` of each row's state, defaulting to 0 if unmatched."""
    return _join_state_points(df, points, match).drop("code")


def audit_geocoding(states: DataFrame, points: DataFrame) -> DataFrame:
    """Geocode states by full name and add a ``verdict`` on whether prefix matching agrees."""
    prefix_matches = _join_state_points(states, points, "prefix").select(
        *states.columns, F.col("code").alias("prefix_code")
    )
    verdict = (
        F.when(F.col("name_code").isNull(), "unknown_state")
        .when(F.col("prefix_code").isNull(), "unplaced")
        .when(F.col("prefix_code") != F.col("name_code"), "misplaced")
        .otherwise("correct")
    )
    name_matches = _join_state_points(prefix_matches, points, "name").withColumnRenamed(
        "code", "name_code"
    )
    return name_matches.withColumn("verdict", verdict)


def _join_state_points(df: DataFrame, points: DataFrame, match: MatchMode) -> DataFrame:
    if match == "prefix":
        condition = state_prefix() == F.col("code")
    elif match == "name":
        points = keep_first(points, ["state_name"], ["code"])
        condition = F.col("state") == F.col("state_name")
    else:
        raise InputError(f"States are matched by 'prefix' or 'name', not by {match!r}")
    coordinates = [
        F.coalesce(name, F.lit(0.0)).alias(name) for name in ("latitude", "longitude")
    ]
    return df.join(points, condition, "left").select(*df.columns, "code", *coordinates)
