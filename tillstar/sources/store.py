"""Atomic commits across multiple Parquet tables.

Spark commits one write at a time, but a load must update four tables atomically. Each change is
therefore written to a new folder, and a small JSON manifest lists the folders that make up each
table::

    <location>/_versions/00000007.json
    <location>/<table>/<random name>/part-*.parquet

Renaming the manifest into place is the only step visible to readers. Nothing is overwritten or
deleted, so a running report keeps its snapshot and an interrupted job leaves only orphan folders.
Each location supports a single writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.errors import ConcurrentWrite, InputError
from tillstar.frames import conform_to_schema
from tillstar.schemas import LONG
from tillstar.session import run_concurrently
from tillstar.sources.files import SharedPath

# Each small write adds a folder; compact a table once it has more than this many.
MAX_FOLDERS = 32

_UPSERT_NUMBER = "_upsert_number"


@dataclass
class _TableManifest:
    schema: dict[str, Any]
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)


@dataclass
class Snapshot:
    """The tables and job metadata (``notes``) at one version. Version 0 is empty."""

    store: "TableStore"
    version: int = 0
    tables: dict[str, _TableManifest] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def schema(self, name: str) -> StructType:
        if name not in self.tables:
            raise InputError(
                f"No table {name} has been published at {self.store.location}"
            )
        return StructType.fromJson(self.tables[name].schema)

    def key(self, name: str) -> list[str]:
        return self.tables[name].key

    def has_files(self, name: str) -> bool:
        """Return whether the table has been written to; if not, it is known to be empty."""
        return bool(self.tables[name].folders or self.tables[name].upserts)

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version, merging any upserts on read."""
        schema = self.schema(name)
        manifest = self.tables[name]
        rows = self._scan(manifest.folders, schema)
        if manifest.upserts:
            upserts = self._scan(
                manifest.upserts, self.schema(name).add(_UPSERT_NUMBER, LONG)
            )
            latest_record = F.max_by(F.struct(*schema.names), _UPSERT_NUMBER).alias(
                "last"
            )
            latest_df = (
                upserts.groupBy(*manifest.key).agg(latest_record).select("last.*")
            )
            rows = latest_df.unionByName(rows.join(upserts, manifest.key, "left_anti"))
        return rows.select(schema.names) if manifest.partition_by else rows

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.store.spark
        if not folders:
            null_cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            return spark.range(0).select(null_cols).limit(0)
        paths = [
            name if ":" in name else f"{self.store.location}/{name}" for name in folders
        ]
        return spark.read.schema(schema).parquet(*paths)


class Draft(Snapshot):
    """An uncommitted version. It reads its own writes, which others cannot see until published."""

    def __init__(self, base: Snapshot):
        tables, metadata = copy.deepcopy((base.tables, base.notes))
        super().__init__(base.store, base.version + 1, tables, metadata)
        self.base = base

    def create(self, name: str, schema: StructType, key: Sequence[str] = ()) -> None:
        """Create an empty table if it does not exist. Upserts require a ``key``."""
        self.tables.setdefault(name, _TableManifest(schema.jsonValue(), list(key)))

    def drop(self, *names: str) -> None:
        """Drop tables from this version, retaining their files for readers of earlier versions."""
        for name in names:
            self.tables.pop(name, None)

    def attach(self, name: str, path: str) -> None:
        """Register existing Parquet files with a table without copying or modifying them."""
        self.tables[name].folders.append(SharedPath(self.store.spark, path).absolute())

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows."""
        self.create(name, rows.schema)
        manifest = self.tables[name]
        if manifest.partition_by:
            raise InputError(f"{name} is partitioned and can only be replaced")
        folder, written_df = self._write(
            name, conform_to_schema(rows, self.schema(name))
        )
        manifest.folders.append(folder)
        return written_df

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's data and schema, and return the written rows."""
        folder, _ = self._write(name, rows, partition_by)
        self.tables[name] = _TableManifest(
            rows.schema.jsonValue(), [], list(partition_by), [folder]
        )
        return self.read(name)

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Like :meth:`replace`, but keep the schema; extra columns appear only in the result."""
        folder, written_df = self._write(name, rows, self.tables[name].partition_by)
        self.tables[name].folders, self.tables[name].upserts = [folder], []
        return written_df

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables, writing them concurrently."""
        writes = [partial(self.replace, name, rows) for name, rows in tables.items()]
        run_concurrently(self.store.spark, *writes)

    def upsert(self, name: str, rows: DataFrame) -> DataFrame:
        """Upsert rows, writing and returning only those rows. Keys must be unique and non-null."""
        schema = self.schema(name)
        manifest = self.tables[name]
        if not manifest.key:
            raise InputError(f"{name} has no key to upsert by")
        if not self.has_files(name):
            return self.append(name, rows)
        sequenced_df = conform_to_schema(rows, schema).withColumn(
            _UPSERT_NUMBER, F.lit(len(manifest.upserts)).cast(LONG)
        )
        folder, written_df = self._write(name, sequenced_df)
        manifest.upserts.append(folder)
        self.compact_if_scattered(name)
        return written_df.drop(_UPSERT_NUMBER)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by many small writes into appropriately sized files.

        Rows are sorted by the first column so scans can still skip files using min/max statistics.
        """
        rows = self.read(name)
        partitioned_df = rows.repartitionByRange(
            rows.columns[0], F.xxhash64(*rows.columns)
        )
        self.rewrite(name, partitioned_df.sortWithinPartitions(rows.columns[0]))

    def compact_if_scattered(self, name: str) -> None:
        if (
            len(self.tables[name].folders) + len(self.tables[name].upserts)
            > MAX_FOLDERS
        ):
            self.compact(name)

    def publish(self) -> Snapshot:
        """Commit all changes atomically. No new version is created if nothing changed."""
        if (self.tables, self.notes) == (self.base.tables, self.base.notes):
            return self.base
        tables = {name: asdict(manifest) for name, manifest in self.tables.items()}
        pending_file = self.store.path(f"_versions/{uuid.uuid4().hex}.pending")
        pending_file.create_text(json.dumps({"tables": tables, "notes": self.notes}))
        if not pending_file.move_to(self.store.version_file(self.version)):
            raise ConcurrentWrite(
                f"Version {self.version} of {self.store.location} was published by another job"
            )
        return Snapshot(
            self.store, self.version, *copy.deepcopy((self.tables, self.notes))
        )

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> tuple[str, DataFrame]:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(
            f"{self.store.location}/{folder}", partitionBy=partition_by or None
        )
        return folder, self._scan([folder], rows.schema)


class TableStore:
    """A set of versioned tables stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def version_file(self, version: int) -> SharedPath:
        return self.path(f"_versions/{version:08d}.json")

    def latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list them all.
        """
        version, stride = 0, 1
        while stride:
            if self.version_file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load a snapshot of all tables at ``version``, defaulting to the latest."""
        if version is None:
            version = self.latest_version()
        elif not self.version_file(version).exists():
            raise InputError(f"{self.location} has no version {version}")
        if version == 0:
            return Snapshot(self)
        manifest = json.loads(self.version_file(version).read_text())
        tables = {
            name: _TableManifest(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    def begin(self) -> Draft:
        """Begin a transaction on the latest snapshot."""
        return Draft(self.snapshot())

    def publish(self, **tables: DataFrame) -> Snapshot:
        """Replace the given tables in a single transaction."""
        txn = self.begin()
        txn.replace_all(tables)
        return txn.publish()

    def unused_folders(self) -> list[str]:
        """List folders the latest version does not reference, for cleanup by a retention policy."""
        tables = self.snapshot().tables
        used = {
            folder
            for table in tables.values()
            for folder in (*table.folders, *table.upserts)
        }
        folders = [
            f"{name}/{entry}" for name in tables for entry in self.path(name).names()
        ]
        return [f"{self.location}/{folder}" for folder in folders if folder not in used]
