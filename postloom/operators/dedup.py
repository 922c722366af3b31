"""Deduplicate rows by key in load order.

All operators here reduce each key to one row per task on the map side, before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.operators.frames import can_broadcast
from postloom.operators.joins import lookup_join
from postloom.operators.ranking import top_k_per_group


def deduplicate(
    df: DataFrame, *keys: str, order: Sequence[Column | str] = ("seq",)
) -> DataFrame:
    """Keep the entire first row per key according to ``order``, which must have no ties.

    ``dropDuplicates`` would keep an arbitrary row, and ``min_by`` is slower on wide rows.
    """
    return top_k_per_group(df, keys, order, 1).drop("rank")


def deduplicate_by_first_occurrence(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, ordered by ``seq`` and then ``pos`` if present.

    Suited to tables with few distinct rows and many duplicates. Identical rows are first collapsed
    by a hash aggregation, which avoids sorting every occurrence.
    """
    group_columns = [name for name in df.columns if name != "seq"]
    distinct_df = df.groupBy(*group_columns).agg(F.min("seq").alias("seq"))
    return deduplicate(
        distinct_df, key, order=["seq", "pos"] if "pos" in group_columns else ["seq"]
    )


def find_duplicate_keys(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Return each duplicated non-null key with ``n_rows`` and its minimum ``order`` as ``first_row``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"), F.min(order).alias("first_row"))
        .filter(F.col("n_rows") > 1)
    )


def find_duplicate_rows(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Return the rows that ``deduplicate`` drops, each with the ``kept`` row and ``n_copies``."""
    first_occurrences = find_duplicate_keys(df, key, order).select(
        F.col("first_row").alias(order), F.col("n_rows").alias("n_copies")
    )
    row_struct = F.struct(*df.columns).alias("kept")
    retained_df = df.join(first_occurrences, order).select(key, row_struct, "n_copies")
    return lookup_join(df, retained_df, key).filter(
        F.col(order) != F.col("kept")[order]
    )


def merge_duplicate_rows(df: DataFrame) -> DataFrame:
    """Merge rows that differ only in ``id``, keeping the minimum id and adding ``n_rows``."""
    value_columns = [name for name in df.columns if name != "id"]
    return (
        df.groupBy(*value_columns)
        .agg(F.min("id").alias("id"), F.count("*").alias("n_rows"))
        .select(*df.columns, "n_rows")
    )


def new_rows(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``existing``. Incoming keys must be unique.

    The keys of a small batch are broadcast to avoid shuffling a large existing table.
    """
    existing_keys = existing.select(key)
    incoming_keys = incoming.select(key)
    if not can_broadcast(existing_keys) and can_broadcast(incoming_keys):
        existing_keys = existing_keys.join(incoming_keys, key, "left_semi")
    return incoming.join(existing_keys.distinct(), key, "left_anti")
