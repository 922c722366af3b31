"""Warehouse tables that receive small, incremental upserts by key."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.sources.warehouse import Snapshot, Transaction


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: writes append without reading, and reads merge the rows of each key.

    A column takes its latest value, unless ``merges`` defines a SQL aggregate for it, such as a sum
    of deltas. Small folders are compacted with the same merge logic as they accumulate.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    merges: Mapping[str, str] = field(default_factory=dict)

    def upsert(self, txn: Transaction, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key. Call once per commit."""
        txn.create(self.name, f"{self.schema}, version bigint")
        txn.append(self.name, updates_df.withColumn("version", F.lit(txn.version + 1)))
        txn.merge_small_folders(self.name, self._merged)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(snapshot.read(self.name)).drop("version")

    def _merged(self, versioned_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(self.merges.get(name, f"max_by({name}, version)")).alias(name)
            for name in versioned_df.columns
            if name not in self.keys
        )
        return versioned_df.groupBy(*self.keys).agg(*agg_exprs)
