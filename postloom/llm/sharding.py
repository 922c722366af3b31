"""Shuffle a corpus into shards with equal row counts using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in a task's memory. The
second applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform
permutation of the corpus, which is split into shards. Texts are sent over the network only once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.llm.columns import let, null_to_empty, pack_columns, unpack_columns
from postloom.operators.numbering import add_prefix_sums
from postloom.scratch import materialize

BUCKET_BYTES = 2**26
ID_BYTES = 8

# Per-row memory overhead, counted so that buckets of very small rows also fit in memory.
_ROW_OVERHEAD_BYTES = 256
_USUAL_MOVES = 24


def record_size(text: Column | str) -> Column:
    """Return a record's size in bytes: its UTF-8 text (zero if null) plus its id."""
    return F.octet_length(null_to_empty(text)).cast("long") + ID_BYTES


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard row counts differ by at most one. The order depends on the rows, ``seed`` and
    ``bucket_bytes``, but not on file layout, partitioning or retries. Duplicate texts are
    distributed like any other rows. Each output partition is one bucket, sorted by shard and slot.

    Every row gets a slot, including duplicates and rows with null ids or null, empty or long texts.
    The relative order of rows with the same id and text is nondeterministic. If such duplicates
    would overflow a bucket, every row's hash is also salted with its input position. Empty input
    yields no rows. Other columns pass through, but existing ``shard`` and ``slot`` are overwritten.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError("n_shards and bucket_bytes must be positive")
    records = pack_columns(
        docs,
        draw=F.xxhash64(F.lit(seed), id_column, text_column),
        size=record_size(text_column) + _ROW_OVERHEAD_BYTES,
    )
    shuffle_keys = materialize(records.drop("row"))
    n_rows, n_bytes, max_duplicate_bytes = _compute_size_stats(shuffle_keys)
    if max_duplicate_bytes > bucket_bytes:
        salted_key = F.xxhash64("draw", F.monotonically_increasing_id())
        records = shuffle_keys = materialize(records.withColumn("draw", salted_key))
    n_buckets = max(math.ceil(n_bytes / bucket_bytes), 1)
    bucket = F.pmod("draw", F.lit(n_buckets)).cast("int").alias("bucket")

    bucket_counts = materialize(
        shuffle_keys.groupBy(bucket).agg(F.count("*").alias("n_rows"))
    )
    positions = fisher_yates_positions(
        F.col("n_rows"), F.xxhash64(F.lit(seed), "bucket")
    )
    permutations = (
        add_prefix_sums(bucket_counts, "bucket", {"n_before": F.col("n_rows")})
        .repartitionById(n_buckets, "bucket")
        .select("bucket", "n_before", positions.alias("places"))
    )
    numbered = (
        records.select("row", "draw", bucket)
        .repartitionById(n_buckets, "bucket")
        .withColumn(
            "arrival", F.row_number().over(Window.partitionBy("bucket").orderBy("draw"))
        )
    )
    assigned = (
        permutations.join(numbered.hint("merge"), "bucket")
        .select(
            "row",
            (F.col("n_before") + F.element_at("places", F.col("arrival"))).alias("at"),
        )
        .withColumn("shard", F.expr(f"int(at * {n_shards} div {max(n_rows, 1)}L)"))
        .withColumn(
            "slot", F.expr(f"at - (shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
        )
    )
    sharded = unpack_columns(assigned, shard=F.col("shard"), slot=F.col("slot"))
    return sharded.sortWithinPartitions("shard", "slot")


def _compute_size_stats(shuffle_keys: DataFrame) -> list[int]:
    """Return the row count, total bytes, and maximum bytes of duplicates for any shuffle key."""
    key_stats = shuffle_keys.groupBy("draw").agg(
        F.count("*").alias("n"), F.max("size").alias("size")
    )
    totals = key_stats.selectExpr(
        "sum(n)", "sum(n * size)", "max((n - 1) * size)"
    ).first()
    return [total or 0 for total in totals]


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to a new directory and read it back.

    Each shard is a ``shard=N`` partition directory. Its files, ordered by part number, contain the
    rows in slot order, so a training job can read them sequentially.
    """
    sharded.write.partitionBy("shard").parquet(folder, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def fisher_yates_positions(n: Column, seed: Column) -> Column:
    """Return the final position of each of ``n >= 1`` items after a Fisher-Yates shuffle.

    Step ``i`` swaps item ``i`` with the item at a seeded position from 0 to ``i``. Spark arrays are
    immutable, so applying the swaps would copy ``n`` items ``n`` times. Instead, each item is
    traced separately: it starts at the position chosen by its own step, and moves to position ``j``
    whenever a later step ``j`` chooses its current position. Items move less than once on average.
    Each move is found by binary search over the swaps, encoded as ``position * n + step``.
    """
    n = n.cast("long")
    steps = F.sequence(F.lit(0).cast("long"), n - 1)
    swaps = F.transform(
        steps, lambda step: F.pmod(F.xxhash64(seed, step), step + 1) * n + step
    )

    def trace_item(sorted_swaps: Column, initial_swap: Column) -> Column:
        # The state encodes position and step like a swap, or is ``-1 - position`` once final.
        def move(state: Column, _: Column) -> Column:
            position = F.call_function("div", state, n)

            def apply_swap(swap: Column) -> Column:
                return F.when(swap < (position + 1) * n, swap % n * (n + 1)).otherwise(
                    -1 - position
                )

            return F.when(state < 0, state).otherwise(
                let(_first_greater_than(sorted_swaps, state), apply_swap)
            )

        def run_moves(state: Column, n_moves: Column) -> Column:
            next_state = F.aggregate(F.sequence(F.lit(1), n_moves), state, move)
            return F.when(state < 0, state).otherwise(next_state)

        return -1 - F.aggregate(
            F.array(F.lit(_USUAL_MOVES), n), initial_swap, run_moves
        )

    def trace_all_items(swaps_by_step: Column) -> Column:
        return let(
            F.sort_array(swaps_by_step),
            lambda sorted_swaps: F.transform(
                swaps_by_step, lambda swap: trace_item(sorted_swaps, swap)
            ),
        )

    return let(swaps, trace_all_items)


def _first_greater_than(sorted_values: Column, value: Column) -> Column:
    """Return the first element of a sorted array that exceeds ``value``, or null."""

    def advance(offset: Column, stride: Column) -> Column:
        can_advance = F.get(sorted_values, offset + stride - 1) <= value
        return F.when(can_advance, offset + stride).otherwise(offset)

    strides = F.lit([2**power for power in range(29, -1, -1)])
    return F.get(sorted_values, F.aggregate(strides, F.lit(0), advance))
