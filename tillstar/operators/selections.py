"""Location and date filters for reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.frames import create_small_df, union_by_name
from tillstar.functions.columns import all_of, explode_rows
from tillstar.operators import aggregates
from tillstar.operators.joins import WIDE_COLUMNS, wide_view
from tillstar.schemas import LOCATION_COLUMNS, TEXT, schema
from tillstar.sources.scratch import materialize
from tillstar.star import Star

ALL = "All"
DEFAULT_END_DATE = date(2024, 12, 31)


@dataclass(frozen=True)
class Selection:
    """A filter on location and order date range.

    ``"All"`` disables a location filter; any other value must match exactly, and ``None`` matches
    nothing. Both date bounds are inclusive, and ``None`` means unbounded. A line with a null order
    date is selected only if both ends are unbounded.
    """

    region: str | None = ALL
    state: str | None = ALL
    city: str | None = ALL
    start_date: date | None = None
    end_date: date | None = DEFAULT_END_DATE

    def restrict(self, star: Star) -> Star:
        """Filter the customer and time dimensions, so that joining to them filters the facts.

        Facts have no date column, but time keys increase with each load. The minimum key in the
        date range is pushed down to the fact scan, which then skips the row groups of older loads.
        """
        facts = star.facts
        times = star.times.filter(self._in_dates())
        if self.start_date:
            facts = facts.filter(
                F.col("time_id") >= F.lit(times.agg(F.min("time_id")).first()[0])
            )
        customers = star.customers.filter(self._in_place())
        return Star.of(
            fact_sales=facts,
            dim_product=star.products,
            dim_customer=customers,
            dim_time=times,
        )

    def lines_of(self, star: Star, columns: Sequence[str] = WIDE_COLUMNS) -> DataFrame:
        """Return the given columns of the wide view, filtered by this selection."""
        return wide_view(self.restrict(star), columns)

    def apply(self, lines: DataFrame) -> DataFrame:
        """Filter order lines that already have location and date columns."""
        conditions = [self._in_place(), self._in_dates()]
        # Also filter on order_year to enable partition pruning on the published wide view.
        if "order_year" in lines.columns and self.start_date:
            conditions.append(F.col("order_year") >= self.start_date.year)
        if "order_year" in lines.columns and self.end_date:
            conditions.append(F.col("order_year") <= self.end_date.year)
        return lines.filter(all_of(conditions))

    def _in_place(self) -> Column:
        filters = {name: getattr(self, name) for name in LOCATION_COLUMNS}
        return all_of(
            F.col(name) == F.lit(value)
            for name, value in filters.items()
            if value != ALL
        )

    def _in_dates(self) -> Column:
        lower_bound = (
            [F.col("order_date") >= self.start_date] if self.start_date else []
        )
        upper_bound = [F.col("order_date") <= self.end_date] if self.end_date else []
        return all_of(lower_bound + upper_bound)


def filter_options(wide_df: DataFrame) -> DataFrame:
    """Return the available filter values as ``field`` and ``choice`` pairs, using a single scan.

    The three location lists are independent of each other and always include ``"All"``.
    """
    locations = materialize(
        wide_df.groupBy(*LOCATION_COLUMNS).agg(
            F.array(F.min("order_date"), F.max("order_date")).alias("ends")
        )
    )
    bounds = aggregates.date_bounds(
        locations.select(F.explode("ends").alias("order_date"))
    )
    dates = explode_rows(
        {"field": name, "choice": F.col(name).cast(TEXT)} for name in bounds.columns
    )
    wildcard_rows = [(name, ALL) for name in LOCATION_COLUMNS]
    options = [
        create_small_df(
            wide_df.sparkSession, wildcard_rows, schema(field=TEXT, choice=TEXT)
        ),
        locations.unpivot([], list(LOCATION_COLUMNS), "field", "choice"),
        bounds.select(dates),
    ]
    return union_by_name(options).dropna().distinct()
