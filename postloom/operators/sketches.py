"""Mergeable, bounded-size sketches built in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tracking this many items keeps the estimation error below 0.05% of the total count.
_MAX_ITEMS_TRACKED = 6_000
_NUM_MERGE_TASKS = 64


def estimate_frequent_values(df: DataFrame, value: Column, top: int) -> DataFrame:
    """Estimate the ``top`` most frequent non-null values as ``value, n_rows, n_total``.

    Only sketches are shuffled. They are merged in two stages so that no task receives one from
    every input partition. ``n_total``, the number of non-null values, is exact.
    """
    sketches = (
        df.select(value.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(F.pmod(F.spark_partition_id(), _NUM_MERGE_TASKS))
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED})").alias(
                "sketch"
            ),
            F.count("*").alias("n_total"),
        )
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})").alias("sketch"),
        F.sum("n_total").alias("n_total"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top})) AS (value, n_rows)", "n_total"
    )
