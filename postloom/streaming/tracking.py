"""Provide each micro-batch with the accumulated state of its keys.

A streaming aggregation keeps a few values per key in Spark's state store and, in update mode,
emits them only for keys in the current batch. These are unioned with the batch's input rows. As a
result, per-batch cost does not grow with history, wide rows never enter the state, and hot keys
are aggregated before the shuffle. There is no watermark, so late duplicates are always detected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postloom.operators.frames import union_all
from postloom.scratch import materialize_with_metric
from postloom.sources.warehouse import Transaction, Warehouse
from postloom.streaming.sink import start_transactional_stream


class StatefulBatch(NamedTuple):
    """The ``rows`` of a micro-batch, and the ``state`` of each non-null key among them.

    ``state`` has the key, ``first`` (its minimum order value so far), the requested aggregates,
    and ``is_new``, which is true only in the batch containing that first row.
    """

    rows: DataFrame
    state: DataFrame


def start_stateful_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, StatefulBatch], object],
    *,
    key: str,
    order: str,
    aggregates: Sequence[Column] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Like ``start_transactional_stream``, but pass ``apply_batch`` the state of each key too.

    Batches must arrive in increasing order of the unique column ``order``; an out-of-order batch
    fails the stream. A row with a null ``order`` acts only as a state lookup for its key.
    """
    grouped = stream_df.filter(F.col(key).isNotNull()).groupBy(key)
    state_df = grouped.agg(F.min(order).alias("first"), *aggregates)
    row_columns = stream_df.columns
    state_columns = state_df.columns
    progress_key = f"last_{order}_of_{name}"

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        order_range = F.array(F.min(order), F.max(order))
        materialized_df, (min_order, max_order) = materialize_with_metric(
            batch_df, order_range, txn.spark
        )
        high_water_mark = txn.progress.get(progress_key)
        if min_order is not None:
            if high_water_mark is not None and min_order <= high_water_mark:
                raise ValueError(f"{order} {min_order} arrived after {high_water_mark}")
            txn.progress[progress_key] = max_order
        is_new = (
            F.col("first").isNotNull()
            if high_water_mark is None
            else F.col("first") > high_water_mark
        )
        stateful_batch = StatefulBatch(
            rows=materialized_df.filter("is_state IS NULL").select(*row_columns),
            state=materialized_df.filter("is_state").select(
                *state_columns, is_new.alias("is_new")
            ),
        )
        apply_batch(txn, stateful_batch)

    combined_df = union_all([stream_df, state_df.withColumn("is_state", F.lit(True))])
    return start_transactional_stream(
        combined_df, warehouse, name, process_batch, every
    )
