"""Storage-independent access to the four tables of the star schema."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame


class Star:
    """A consistent snapshot of the warehouse. Tables are loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Star":
        """Build a star schema from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    def with_facts(self, facts: DataFrame) -> "Star":
        """Return a star schema with the same dimensions and the given fact table."""
        return Star(lambda name: facts if name == "fact_sales" else self.table(name))

    @property
    def facts(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def times(self) -> DataFrame:
        return self.table("dim_time")
