"""Gapless row numbering in load order, without a global sort.

Rows are partitioned into blocks of consecutive order values. The order column is unique, so a block
holds at most ``2 ** BLOCK_BITS`` rows regardless of the value distribution. Each block is numbered
independently and offset by the total of the preceding blocks. The result does not depend on
sampling or physical partitioning, so it is deterministic across task retries and reruns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.scratch import materialize, materialize_with_metric

BLOCK_BITS = 13
# Maximum block totals to accumulate in one task and broadcast. Above this, blocking is recursive.
MAX_TOP_BLOCKS = 2**BLOCK_BITS


def _block(order: str) -> Column:
    return F.shiftright(order, BLOCK_BITS).alias(f"{order}_block")


def compute_block_offsets(
    rows: DataFrame, order: str, weights: Mapping[str, Column]
) -> DataFrame:
    """For each block, sum every weight over the preceding blocks, in one pass over ``rows``."""
    sums = [F.sum(weight).alias(f"{name}_total") for name, weight in weights.items()]
    totals, n_blocks = materialize_with_metric(
        rows.groupBy(_block(order)).agg(*sums), F.count("*")
    )
    block_column = totals.columns[0]
    block_weights = {f"{name}_offset": F.col(f"{name}_total") for name in weights}
    if n_blocks > MAX_TOP_BLOCKS:
        offsets_df = add_prefix_sums(totals, block_column, block_weights)
        return materialize(offsets_df.select(block_column, *block_weights))
    running_window = Window.orderBy(block_column).rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = [
        (F.sum(total).over(running_window) - total).alias(name)
        for name, total in block_weights.items()
    ]
    return F.broadcast(totals.coalesce(1).select(block_column, *offsets))


def add_prefix_sums(
    rows: DataFrame,
    order: str,
    weights: Mapping[str, Column],
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum column per weight, ordered by the unique integer ``order``.

    Calls can share one ``compute_block_offsets`` result and may then omit zero-weight rows.
    """
    if offsets is None:
        offsets = compute_block_offsets(rows, order, weights)
    block_column = offsets.columns[0]
    running_window = (
        Window.partitionBy(block_column)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = [
        (F.col(f"{name}_offset") + F.sum(weight).over(running_window) - weight).alias(
            name
        )
        for name, weight in weights.items()
    ]
    return (
        rows.select("*", _block(order))
        .join(offsets, block_column)
        .select(*rows.columns, *prefix_sums)
    )


def add_row_number(rows: DataFrame, order: str, name: str) -> DataFrame:
    """Add a 1-based row number column ``name``, ordered by the unique integer ``order``."""
    return add_prefix_sums(rows, order, {name: F.lit(1)}).withColumn(
        name, F.col(name) + 1
    )


def add_prefix_max(rows: DataFrame, order: str, value: Column, name: str) -> DataFrame:
    """Add the column ``name``: the maximum ``value`` over preceding rows by the unique ``order``."""
    block_maxima = rows.groupBy(_block(order)).agg(F.max(value).alias("peak"))
    block_maxima, n_blocks = materialize_with_metric(block_maxima, F.count("*"))
    block_column = block_maxima.columns[0]
    carry_column = f"{name}_carried"
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    if n_blocks > MAX_TOP_BLOCKS:
        carry_df = materialize(
            add_prefix_max(block_maxima, block_column, F.col("peak"), carry_column)
        )
    else:
        preceding_blocks_max = F.max("peak").over(
            preceding_window.orderBy(block_column)
        )
        carry_df = F.broadcast(
            block_maxima.coalesce(1).withColumn(carry_column, preceding_blocks_max)
        )
    within_block_max = F.max(value).over(
        preceding_window.partitionBy(block_column).orderBy(order)
    )
    return (
        rows.select("*", _block(order))
        .join(carry_df.select(block_column, carry_column), block_column)
        .select(*rows.columns, F.greatest(carry_column, within_block_max).alias(name))
    )
