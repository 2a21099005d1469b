"""Running aggregates over the feed. Late lines update the totals for their day, customer or city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.frames import join_skewed_to_aggregate, union_by_name
from tillstar.functions.columns import explode_rows
from tillstar.functions.numbers import zero_if_null
from tillstar.operators.aggregates import (
    DISTINCT_COUNTS,
    sales_desc_order,
    filter_not_null,
)
from tillstar.operators.customers import totals_by_order_id
from tillstar.operators.daily_trend import daily_sales, trend_forecast
from tillstar.operators.feed import load_error_reason
from tillstar.operators.ordering import top_n_per_group
from tillstar.plans.incremental import accumulate, append_unseen
from tillstar.schemas import DATE, INT, LONG, MONEY_TOTAL, TEXT, schema
from tillstar.sources.scratch import materialize
from tillstar.sources.store import Draft, TableStore
from tillstar.star import Star
from tillstar.streaming.job import FeedJob


class DailySales(FeedJob):
    """Aggregates line counts and sales by order date and category."""

    _KEY = ("order_date", "category")

    def initialize(self, txn: Draft) -> None:
        table_schema = schema(
            order_date=DATE, category=TEXT, line_count=LONG, sales=MONEY_TOTAL
        )
        txn.create("daily_sales", table_schema, self._KEY)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return filter_not_null(feed, *self._KEY).select(
            "line_id", *self._KEY, zero_if_null().alias("sales")
        )

    def apply(self, txn: Draft, lines: DataFrame) -> None:
        accumulate(txn, "daily_sales", lines.withColumn("line_count", F.lit(1)))

    def result(self) -> DataFrame:
        return self.store.read("daily_sales")


class CustomerTotals(FeedJob):
    """Maintains customer totals for segmentation from the stored facts and incoming lines."""

    def __init__(self, store: TableStore, facts: DataFrame):
        super().__init__(store)
        self._facts = facts

    def initialize(self, txn: Draft) -> None:
        table_schema = schema(
            customer_id=TEXT, total_sales=MONEY_TOTAL, total_orders=LONG, new_lines=LONG
        )
        txn.create("customer_totals", table_schema, ["customer_id"])
        initial_totals_df = totals_by_order_id(self._facts)
        txn.append(
            "customer_totals", initial_totals_df.withColumn("new_lines", F.lit(0))
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return filter_not_null(feed, "customer_id").select(
            "line_id",
            "customer_id",
            zero_if_null().alias("total_sales"),
            F.col("order_id").isNotNull().cast(INT).alias("total_orders"),
        )

    def apply(self, txn: Draft, lines: DataFrame) -> None:
        accumulate(txn, "customer_totals", lines.withColumn("new_lines", F.lit(1)))

    def result(self) -> DataFrame:
        return self.store.read("customer_totals")


class RegionKpis(FeedJob):
    """Maintains sales and exact distinct counts of orders, products and customers per region.

    Each line uses its customer's stored region, or its own if the customer is not stored. The IDs
    seen in each region are tracked in ``region_members``, and only new IDs increment a count.
    """

    def __init__(self, store: TableStore, customers: DataFrame):
        super().__init__(store)
        self._addresses = customers.select(
            "customer_id", F.struct("region").alias("stored")
        )

    def initialize(self, txn: Draft) -> None:
        count_types = dict.fromkeys(DISTINCT_COUNTS, LONG)
        table_schema = schema(region=TEXT, total_sales=MONEY_TOTAL, **count_types)
        txn.create("region_figures", table_schema, ["region"])

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select("line_id", "region", *DISTINCT_COUNTS.values(), "sales")

    def apply(self, txn: Draft, lines: DataFrame) -> None:
        region = F.coalesce("stored", F.struct("region"))["region"]
        enriched_df = lines.join(self._addresses, "customer_id", "left").withColumn(
            "region", region
        )
        enriched_df = materialize(
            filter_not_null(enriched_df, "region").drop("line_id", "stored")
        )
        members = explode_rows(
            {"figure": metric, "id": F.col(id_col)}
            for metric, id_col in DISTINCT_COUNTS.items()
        )
        new_members_df = append_unseen(
            txn, "region_members", enriched_df.select("region", members).dropna()
        )
        count_exprs = {
            metric: F.col("figure").eqNullSafe(metric).cast(INT)
            for metric in DISTINCT_COUNTS
        }
        increments_df = union_by_name([enriched_df, new_members_df]).withColumns(
            {"total_sales": zero_if_null(), **count_exprs}
        )
        accumulate(txn, "region_figures", increments_df)

    def result(self) -> DataFrame:
        return self.store.read("region_figures")


class TopProductPerCity(FeedJob):
    """Tracks each city's best-selling product name.

    A refund can change the top product, so totals are kept for all products, and the cities
    affected by a delivery are re-ranked.
    """

    _KEY = ("city", "product_name")

    def initialize(self, txn: Draft) -> None:
        table_schema = schema(city=TEXT, product_name=TEXT, sales=MONEY_TOTAL)
        txn.create("city_product_sales", table_schema, self._KEY)
        txn.create("city_leaders", table_schema, ["city"])

    def prepare(self, feed: DataFrame) -> DataFrame:
        return filter_not_null(feed, *self._KEY).select(
            "line_id", *self._KEY, zero_if_null().alias("sales")
        )

    def apply(self, txn: Draft, lines: DataFrame) -> None:
        affected_cities_df = (
            accumulate(txn, "city_product_sales", lines).select("city").distinct()
        )
        candidates_df = join_skewed_to_aggregate(
            txn.read("city_product_sales"), affected_cities_df, ["city"], "left_semi"
        )
        txn.upsert(
            "city_leaders",
            top_n_per_group(
                candidates_df, ["city"], sales_desc_order("product_name"), 1
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read("city_leaders")


class IngestionMonitor(FeedJob):
    """Counts total, invalid and late lines by the date and hour of ``recorded_at``."""

    def initialize(self, txn: Draft) -> None:
        table_schema = schema(
            recorded_date=DATE,
            recorded_hour=INT,
            line_count=LONG,
            bad_lines=LONG,
            late_lines=LONG,
            max_lag_days=INT,
        )
        txn.create("intake_hours", table_schema, ["recorded_date", "recorded_hour"])

    def prepare(self, feed: DataFrame) -> DataFrame:
        recorded_date = F.col("recorded_at").cast(DATE)
        return feed.select(
            "line_id",
            recorded_date.alias("recorded_date"),
            F.hour("recorded_at").alias("recorded_hour"),
            F.when(
                load_error_reason().isNull(), F.datediff(recorded_date, "order_date")
            ).alias("lag"),
        )

    def apply(self, txn: Draft, lines: DataFrame) -> None:
        measures = {
            "line_count": F.lit(1),
            "bad_lines": F.col("lag").isNull().cast(INT),
            "late_lines": (zero_if_null("lag") > 0).cast(INT),
            "max_lag_days": F.col("lag"),
        }
        accumulate(txn, "intake_hours", lines.withColumns(measures), max_lag_days=F.max)

    def result(self) -> DataFrame:
        return self.store.read("intake_hours")


class TrendForecast(FeedJob):
    """Maintains a 30-day sales trend forecast from the stored history and incoming lines."""

    def __init__(self, store: TableStore, star: Star):
        super().__init__(store)
        self._star = star

    def initialize(self, txn: Draft) -> None:
        txn.create(
            "daily_history", schema(order_date=DATE, sales=MONEY_TOTAL), ["order_date"]
        )
        txn.append("daily_history", daily_sales(self._star))
        self._forecast(txn)

    def prepare(self, feed: DataFrame) -> DataFrame:
        valid_df = filter_not_null(feed, "order_date")
        return valid_df.select("line_id", "order_date", zero_if_null().alias("sales"))

    def apply(self, txn: Draft, lines: DataFrame) -> None:
        accumulate(txn, "daily_history", lines)
        self._forecast(txn)

    def result(self) -> DataFrame:
        return self.store.read("daily_forecast")

    def _forecast(self, txn: Draft) -> None:
        txn.replace("daily_forecast", trend_forecast(txn.read("daily_history")))
