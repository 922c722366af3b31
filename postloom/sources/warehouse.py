"""A directory of Parquet tables with atomic multi-table commits.

Spark commits one write at a time, but an import must publish ten tables atomically. Each write
therefore goes to a new directory, and a small versioned manifest, written last, lists the
directories of each table. Readers use the latest manifest. Nothing is overwritten or deleted, so
an interrupted job leaves only unreferenced directories. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.operators.frames import conform_to_schema, create_empty_df
from postloom.scratch import new_scratch_path
from postloom.sources import files

# Directories are named as partitions of this column, so partition discovery finds nested ones.
_WRITE = "write"
# Minimum number of small directories that triggers compaction.
MERGED_FOLDERS = 8

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ManifestEntry:
    """Table metadata. ``folders`` are relative to the table path; ``sizes`` is None if partitioned."""

    schema: dict[str, Any]
    folders: list[str]
    sizes: list[int] | None


class Warehouse:
    """The tables under ``root``, a path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        file_names = files.list_names(spark, f"{self.root}/_manifests")
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        self._last_seen = max(versions, default=0)

    def manifest_path(self, version: int) -> str:
        """Return the manifest path for a version."""
        return f"{self.root}/_manifests/{version:012d}.json"

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        while files.exists(self.spark, self.manifest_path(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, isolated from later commits."""
        return Snapshot(self)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def begin(self) -> Transaction:
        """Begin a transaction whose writes are invisible to other readers until committed."""
        return Transaction(self)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Return a new, empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def copy_to_scratch_warehouse(name: str, rows: DataFrame, schema: str) -> Warehouse:
    """Copy a table into a scratch warehouse, so that a merge does not modify the original."""
    warehouse = create_scratch_warehouse(rows.sparkSession)
    txn = warehouse.begin()
    txn.create(name, schema)
    txn.append(name, rows)
    txn.commit()
    return warehouse


class Snapshot:
    """The tables at one version, and the job ``progress`` metadata committed with them."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.version = warehouse.version
        self._warehouse = warehouse
        manifest = {"tables": {}, "progress": {}}
        if self.version:
            path = warehouse.manifest_path(self.version)
            manifest = json.loads(files.read_text(self.spark, path))
        self.progress: dict[str, Any] = manifest["progress"]
        self._tables = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }

    @property
    def names(self) -> list[str]:
        """The names of all tables."""
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the Parquet directories that make up a table."""
        return [f"{self._home(name)}/{folder}" for folder in self._tables[name].folders]

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories of these tables: superseded, orphaned or uncommitted.

        They are safe to delete once no job is writing or reading an older snapshot.
        """
        unreferenced = []
        for name, entry in sorted(self._tables.items()):
            referenced = {folder.partition("/")[0] for folder in entry.folders}
            listing = files.list_names(self.spark, self._home(name))
            unreferenced += [
                f"{self._home(name)}/{folder}"
                for folder in listing
                if folder not in referenced
            ]
        return unreferenced

    def read(self, name: str) -> DataFrame:
        """Read a table. Raise ``LookupError`` if it does not exist."""
        if name not in self._tables:
            raise LookupError(
                f"the warehouse at {self._warehouse.root} has no table {name}"
            )
        return self._scan(name, self._tables[name].folders).drop(_WRITE)

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.names:
            self.read(name).createOrReplaceTempView(name)

    def row_count(self, name: str) -> int:
        """Return the row count of a table, from the manifest if it was recorded."""
        row_counts = self._tables[name].sizes
        return self.read(name).count() if row_counts is None else sum(row_counts)

    def _home(self, name: str) -> str:
        return f"{self._warehouse.root}/{name}"

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name].schema)

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        table_path = self._home(name)
        schema = self._schema(name).add(_WRITE, "string")
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", table_path)
        return reader.parquet(*(f"{table_path}/{folder}" for folder in folders))


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


class Transaction(Snapshot):
    """A writable snapshot with read-your-writes semantics.

    Different tables may be written from different threads.
    """

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table unless it exists."""
        if name not in self._tables:
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._tables[name] = _ManifestEntry(
                struct_type.toNullable().jsonValue(), [], []
            )

    def create_as(self, name: str, rows: DataFrame) -> DataFrame:
        """Create a table from ``rows`` unless it exists, and return the table."""
        return self.read(name) if name in self._tables else self.append(name, rows)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them, read back from storage.

        Columns are matched by name and cast to the table's types. Missing columns become null,
        and extra columns raise ``ValueError``. The table is created if it does not exist.
        """
        folder, n_rows = self._write(name, rows)
        entry = self._tables[name]
        if n_rows:
            self._tables[name] = _ManifestEntry(
                entry.schema, [*entry.folders, folder], [*entry.sizes, n_rows]
            )
        return self._scan(name, [folder]).drop(_WRITE)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, using the same schema handling as ``append``."""
        folder, n_rows = self._write(name, rows)
        self._tables[name] = _ManifestEntry(
            self._tables[name].schema, [folder], [n_rows]
        )
        return self.read(name)

    def remove(self, name: str, ids_df: DataFrame, among: Column) -> None:
        """Delete rows by ``id``, rewriting only the affected directories.

        ``among`` is a predicate that all rows to delete must satisfy. It enables file skipping.
        """
        candidates_df = self._scan(name, self._tables[name].folders).filter(among)
        affected_writes = (
            candidates_df.join(ids_df.select("id"), "id", "left_semi")
            .select(_WRITE)
            .distinct()
            .collect()
        )
        folders = [f"{_WRITE}={row[_WRITE]}" for row in affected_writes]
        if folders:
            self._rewrite(
                name,
                folders,
                lambda df: df.join(ids_df.select("id"), "id", "left_anti"),
            )

    def compact(self, name: str) -> None:
        """Compact a table built from multiple appends into one directory of evenly sized files."""
        entry = self._tables[name]
        if len(entry.sizes or []) > 1:
            self._rewrite(name, entry.folders, _rebalance)

    def merge_small_folders(
        self, name: str, transform: Callable[[DataFrame], DataFrame] = _rebalance
    ) -> None:
        """Run size-tiered compaction on the most recent directories of a table.

        At least ``MERGED_FOLDERS`` are merged, once the oldest of them has no more rows than the
        rest combined. Called after every append, this keeps the directory count and write
        amplification logarithmic in the size of the table.
        """
        row_counts = self._tables[name].sizes or []
        for start in range(len(row_counts) - MERGED_FOLDERS + 1):
            if row_counts[start] <= sum(row_counts[start + 1 :]):
                self._rewrite(name, self._tables[name].folders[start:], transform)
                return

    def _rewrite(
        self, name: str, folders: list[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.append(name, transform(self._scan(name, folders).drop(_WRITE)))
        entry = self._tables[name]
        retained = {
            folder: n_rows
            for folder, n_rows in zip(entry.folders, entry.sizes)
            if folder not in folders
        }
        self._tables[name] = _ManifestEntry(
            entry.schema, list(retained), list(retained.values())
        )

    def replace_partitions(self, name: str, rows: DataFrame, column: str) -> None:
        """Write ``rows`` partitioned by ``column``, overwriting only the partitions they contain."""
        folder, _ = self._write(name, rows, column)
        listing = files.list_names(self.spark, f"{self._home(name)}/{folder}")
        partitions = [child for child in listing if child.startswith(f"{column}=")]
        entry = self._tables[name]
        retained = [
            path for path in entry.folders if path.rpartition("/")[2] not in partitions
        ]
        added = [f"{folder}/{partition}" for partition in partitions]
        self._tables[name] = _ManifestEntry(entry.schema, retained + added, None)

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> tuple[str, int]:
        self.create(name, rows.schema)
        if extra_columns := sorted(set(rows.columns) - set(self._schema(name).names)):
            raise ValueError(
                f"the table {name} has no column {', '.join(extra_columns)}"
            )
        folder = f"{_WRITE}={uuid.uuid4().hex}"
        observation = Observation()
        observed_df = conform_to_schema(rows, self._schema(name)).observe(
            observation, F.count("*").alias("n_rows")
        )
        observed_df.write.parquet(
            f"{self._home(name)}/{folder}", partitionBy=partition_by or None
        )
        n_rows = observation.get["n_rows"]
        logger.info("wrote %d rows to %s", n_rows, name)
        return folder, n_rows

    def commit_batch(self) -> None:
        """Compact small directories and commit, limiting manifest size and file count."""
        for name in self.names:
            self.merge_small_folders(name)
        self.commit()

    def commit(self) -> None:
        """Commit all changes atomically. Raise ``FileExistsError`` if another job committed first."""
        tables = {name: asdict(entry) for name, entry in sorted(self._tables.items())}
        manifest = json.dumps({"tables": tables, "progress": self.progress})
        files.create_text_file(
            self.spark, self._warehouse.manifest_path(self.version + 1), manifest
        )
        self.version += 1
        logger.info("committed version %d of %s", self.version, self._warehouse.root)
