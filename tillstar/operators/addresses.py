"""Customer address history, versioned with validity dates (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.frames import join_skewed_to_aggregate, union_by_name
from tillstar.functions.numbers import total
from tillstar.operators.ordering import number_rows, running_totals

ADDRESS_COLUMNS = ("country", "city", "state", "postal_code", "region")


def build_address_versions(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per run of consecutive identical addresses, starting with the stored address.

    Lines are ordered by date and id. Adjacent rows are matched by a self-join on the global row
    number instead of a window, so a customer with a third of the lines is still spread over tasks.
    """
    address = F.struct("customer_id", *ADDRESS_COLUMNS).alias("place")
    sort_keys = ["customer_id", "order_date", "line_id"]
    numbered = number_rows(
        union_by_name([customers, lines]).select(*sort_keys, address, "sales"),
        sort_keys,
    )
    previous = numbered.selectExpr("position + 1 AS position", "place AS place_before")
    flagged = numbered.join(previous, "position", "left").withColumn(
        "moved", F.expr("int(NOT place <=> place_before)")
    )
    flagged = flagged.drop("place_before").withColumnRenamed("position", "visit")
    runs = running_totals(flagged, ["visit"], {"stretch": "moved"})

    first_runs = runs.groupBy("customer_id").agg(
        F.min("stretch").alias("first_stretch")
    )
    run_starts = runs.filter("moved = 1")
    end_dates = run_starts.selectExpr(
        "customer_id", "stretch - 1 AS stretch", "order_date AS valid_to"
    )
    totals = runs.groupBy("stretch").agg(
        F.count("line_id").alias("lines"), total().alias("sum")
    )
    versions = run_starts.join(totals, "stretch").join(
        end_dates, ["customer_id", "stretch"], "left"
    )
    return join_skewed_to_aggregate(versions, first_runs, ["customer_id"]).select(
        "customer_id",
        F.expr("int(stretch - first_stretch + 1)").alias("version"),
        *[f"place.{name}" for name in ADDRESS_COLUMNS],
        F.col("order_date").alias("valid_from"),
        "valid_to",
        F.col("lines").alias("line_count"),
        F.col("sum").alias("sales"),
    )
