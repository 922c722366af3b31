"""An equi-join that salts hot keys to handle skew on the left side.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
The right side here is usually deduplicated or aggregated first, which prevents that optimization.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.operators.frames import can_broadcast
from postloom.operators.sketches import estimate_frequent_values
from postloom.scratch import materialize_with_metric

MAX_HOT_KEYS = 1_000
MIN_HOT_ROWS = 1_000
# A hot key is split into salt buckets this many times smaller than an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 8
_CACHED_ROWS_PER_TASK = 2_000_000


def lookup_join(
    rows: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``rows.join(parents, on, how)`` for an inner, left, left_semi or left_anti join.

    If a side can be broadcast, a plain join is used. Otherwise one pass detects the hot keys; their
    rows are salted across tasks and only their parent rows are replicated. The salt is a hash of
    the ``salt_by`` columns (all columns by default), which should distinguish the rows. If ``rows``
    is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``keys_from``. Join
    key types must match on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(parents) or (how == "inner" and can_broadcast(rows)):
        return rows.join(parents, keys, how)
    salter = KeySalter.fit(rows if keys_from is None else keys_from, keys)
    return salter.join(salter.scatter(rows, salt_by), parents, how)


@dataclass(frozen=True)
class KeySalter:
    """Salts hot join keys. ``pieces`` is the salt bucket count per key, or None if no key is hot."""

    keys: list[str]
    pieces: Column | None

    @classmethod
    def fit(cls, rows: DataFrame, keys: list[str]) -> KeySalter:
        """Detect hot keys that would each fill over half of an average shuffle partition."""
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_hash = F.xxhash64(*keys)
        bucket_counts = {}
        for hash_value, n_rows, n_total in estimate_frequent_values(
            rows, key_hash, MAX_HOT_KEYS
        ).collect():
            partitions_filled = n_partitions * n_rows / n_total
            if n_rows >= MIN_HOT_ROWS and partitions_filled > 0.5:
                bucket_counts[hash_value] = math.ceil(
                    SALT_BUCKETS_PER_PARTITION * partitions_filled
                )
        if not bucket_counts:
            return cls(keys, None)
        buckets_by_hash = F.expr(
            f"map({', '.join(f'{hash_value}L, {n}' for hash_value, n in bucket_counts.items())})"
        )
        return cls(
            keys,
            F.when(key_hash.isin(*bucket_counts), buckets_by_hash[key_hash]).otherwise(
                1
            ),
        )

    @property
    def join_keys(self) -> list[str]:
        """The join keys, including the salt column if any key is hot."""
        return self.keys if self.pieces is None else [*self.keys, "_salt"]

    def scatter(self, rows: DataFrame, salt_by: Sequence[str] = ()) -> DataFrame:
        """Assign each row a salt bucket by hashing the ``salt_by`` columns (all by default)."""
        if self.pieces is None:
            return rows
        return rows.withColumn(
            "_salt", F.pmod(F.hash(*(salt_by or rows.columns)), self.pieces)
        )

    @contextmanager
    def laid_out(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize, salt, partition and cache narrow rows so repeated joins do not reshuffle them."""
        materialized_df, n_rows = materialize_with_metric(rows, F.count("*"))
        cores = rows.sparkSession.sparkContext.defaultParallelism
        keys = self.join_keys
        partitioned_df = self.scatter(materialized_df).repartition(
            max(cores, n_rows // _CACHED_ROWS_PER_TASK), *keys
        )
        cached_df = partitioned_df.sortWithinPartitions(*keys).persist()
        try:
            yield cached_df
        finally:
            cached_df.unpersist()

    def join(self, salted_df: DataFrame, parents: DataFrame, how: str) -> DataFrame:
        """Join salted rows to ``parents``, replicating each parent row once per salt bucket."""
        if self.pieces is not None:
            parents = parents.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), self.pieces - 1))
            )
        return salted_df.join(parents, self.join_keys, how).drop("_salt")
