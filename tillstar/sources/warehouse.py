"""The star schema as versioned Parquet tables, with key constraints validated on every commit."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstar.errors import KeyViolation
from tillstar.frames import union_by_name
from tillstar.schemas import FEED_SORT_KEYS, LONG, PRIMARY_KEYS, STAR_TABLES
from tillstar.sources.store import Draft, Snapshot, TableStore
from tillstar.sources.tables import read_table, get_table_path
from tillstar.star import Star

SURROGATE_KEY_TABLES = ("dim_time", "fact_sales")


def get_storage_schema(table: str) -> StructType:
    """Return a table's schema plus lineage columns: the source batch and, for facts, the line."""
    lineage_cols = FEED_SORT_KEYS if table == "fact_sales" else ("batch_id",)
    return StructType(
        [*STAR_TABLES[table], *(StructField(name, LONG) for name in lineage_cols)]
    )


def star_from_snapshot(snapshot: Snapshot) -> Star:
    """Return the four tables of a warehouse snapshot without their lineage columns."""
    return Star(lambda table: snapshot.read(table).select(STAR_TABLES[table].names))


class WarehouseTransaction(Draft):
    """A warehouse transaction that commits only if inserted rows satisfy all key constraints."""

    def __init__(self, base: Snapshot):
        super().__init__(base)
        for table in STAR_TABLES:
            self.create(table, get_storage_schema(table))
        self._highest: dict[str, int | None] = self.notes.setdefault("highest_keys", {})
        self._inserted: dict[str, list[DataFrame]] = {}
        self._may_reuse_fact_keys = False

    def next_key(self, table: str) -> int:
        """Return a table's next surrogate key, or 1 if the table is empty."""
        max_key = self._highest_key(table)
        return 1 if max_key is None else max_key + 1

    def insert(self, table: str, df: DataFrame) -> DataFrame:
        """Insert rows into one of the four tables and return the written rows."""
        df = _with_lineage_columns(df)
        if table in SURROGATE_KEY_TABLES:
            written_df = self._append_numbered(table, df)
        else:
            written_df = self.append(table, df)
        self._inserted.setdefault(table, []).append(written_df)
        return written_df

    def check_keys(self) -> None:
        """Raise if rows inserted since the last check violate a primary or foreign key."""
        if self._inserted and (violations := self.broken_keys().take(5)):
            examples = "; ".join(
                f"{row.rows} rows {row.key!r} in {row.table}" for row in violations
            )
            raise KeyViolation(
                f"Nothing was published, because keys would break: {examples}"
            )
        self._inserted = {}

    def broken_keys(self) -> DataFrame:
        """Return primary and foreign keys of unvalidated rows that do not match exactly one row.

        Existing rows are filtered with a semi join, so a small change never shuffles them. Existing
        facts are not read if all new keys exceed the high-water mark. Existing violations on other
        keys do not block the commit.
        """
        key_refs = union_by_name(
            keys for table in STAR_TABLES for keys in self._mentions(table)
        )
        key_counts = key_refs.groupBy("table", "key").agg(F.sum("rows").alias("rows"))
        return key_counts.filter((F.col("rows") != 1) | F.col("key").isNull())

    def publish(self) -> Snapshot:
        """Validate key constraints, then commit all changes atomically."""
        self.check_keys()
        return super().publish()

    def _highest_key(self, table: str) -> int | None:
        # The high-water mark persists across versions, so each table is scanned for it only once.
        if table not in self._highest:
            max_key_df = self.read(table).agg(F.max(PRIMARY_KEYS[table]))
            self._highest[table] = (
                max_key_df.first()[0] if self.has_files(table) else None
            )
        return self._highest[table]

    def _append_numbered(self, table: str, df: DataFrame) -> DataFrame:
        key = PRIMARY_KEYS[table]
        prev_max = self._highest_key(table)
        observation = Observation()
        written_df = self.append(
            table,
            df.observe(observation, F.min(key).alias("low"), F.max(key).alias("high")),
        )
        min_key = observation.get["low"]
        max_key = observation.get["high"]
        if max_key is not None:
            self._highest[table] = (
                max_key if prev_max is None else max(prev_max, max_key)
            )
            if table == "fact_sales" and prev_max is not None and min_key <= prev_max:
                self._may_reuse_fact_keys = True
        return written_df

    def _mentions(self, table: str) -> list[DataFrame]:
        """Return a table's keys used by this change (``rows`` = 0) and their matching rows (1)."""
        key = PRIMARY_KEYS[table]
        is_fact_table = table == "fact_sales"
        key_dfs = [df.select(key) for df in self._inserted.get(table, [])]
        if not is_fact_table:
            key_dfs += [
                df.select(key).dropna() for df in self._inserted.get("fact_sales", [])
            ]
        if not key_dfs:
            return []
        if is_fact_table and not self._may_reuse_fact_keys:
            keys_by_count = {1: union_by_name(key_dfs)}
        else:
            used_keys = union_by_name(key_dfs).distinct()
            keys_by_count = {
                0: used_keys,
                1: self.read(table).join(used_keys, key, "left_semi"),
            }
        id_cols = F.lit(table).alias("table"), F.col(key).cast("string").alias("key")
        return [
            df.select(*id_cols, F.lit(n).alias("rows"))
            for n, df in keys_by_count.items()
        ]


def _with_lineage_columns(df: DataFrame) -> DataFrame:
    missing_cols = [name for name in FEED_SORT_KEYS if name not in df.columns]
    return df.withColumns({name: F.lit(None).cast(LONG) for name in missing_cols})


class Warehouse(TableStore):
    """A table store for the star schema. The four tables are created on the first commit."""

    def begin(self) -> WarehouseTransaction:
        return WarehouseTransaction(self.snapshot())

    def star(self) -> Star:
        """Return the latest snapshot of the four tables, isolated from later loads."""
        return star_from_snapshot(self.snapshot())

    def create(self) -> "Warehouse":
        """Create the warehouse with four empty tables if it does not exist."""
        if self.latest_version() == 0:
            self.begin().publish()
        return self

    def start_from(
        self, folder: str, *tables: str, copy: tuple[str, ...] = ()
    ) -> "Warehouse":
        """Bootstrap the warehouse, if absent, from a folder's Parquet tables (default: all four).

        The source folder is never modified. Its files are referenced in place at no cost regardless
        of size; only the tables listed in ``copy`` are copied.
        """
        txn = self.begin()
        if txn.base.version == 0:
            for table in tables or STAR_TABLES:
                if table in copy:
                    txn.append(
                        table,
                        _with_lineage_columns(read_table(self.spark, folder, table)),
                    )
                else:
                    txn.attach(table, get_table_path(folder, table))
            txn.publish()
        return self


def open_star(spark: SparkSession, location: Star | str) -> Star:
    """Open the star schema from a published warehouse or a folder of Parquet tables."""
    if isinstance(location, Star):
        return location
    snapshot = Warehouse(spark, location).snapshot()
    return (
        star_from_snapshot(snapshot)
        if snapshot.version
        else Star(partial(read_table, spark, location))
    )
