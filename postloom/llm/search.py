"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Vectors are hash-partitioned into blocks. Each block has one posting list per dimension, made up of
segments of equal quantized magnitude in descending order. A query reads segments across all
dimensions by descending impact (the segment's magnitude times that of the query component). It
terminates early once an upper bound on the unread contributions leaves only a few top-k candidates,
which are rescored exactly. Each pair of query batch and index block is searched independently, and
the per-block results are merged.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.batches import flatten_with_offsets
from postloom.operators.ranking import top_k_per_group
from postloom.scratch import materialize, materialize_with_metric

BLOCK_VECTORS = 2**14
BLOCK_QUERIES = 2**14

_MIN_BATCH_QUERIES = 2**9
_CELLS_PER_TASK = 8
_QUANTIZATION_LEVELS = 255
# Stop traversal once at most this fraction of a block remains as candidates. Results are unchanged.
_RESCORE_FRACTION = 1 / 16


def quantize_embedding(embedding: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or not finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class ImpactIndex:
    """A reusable search index, materialized as a table of ``block, postings``.

    Indexed vectors and queries both have an integer ``id`` and an integer array ``vector``. Rows
    with a null id, vector or component are skipped, and other columns are not read. Duplicate ids
    keep the lexicographically largest vector. Shorter vectors are zero-padded. Components large
    enough to overflow a 64-bit score raise ``ValueError``.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, vectors: DataFrame, block_vectors: int = BLOCK_VECTORS
    ) -> ImpactIndex:
        """Build the index. Blocks are assigned by id hash, so identical vectors cause no skew."""
        valid_vectors, n_vectors = _materialize_valid_vectors(vectors)
        n_blocks = max(math.ceil(n_vectors / block_vectors), 1)
        partitioned = _assign_hash_partition(valid_vectors, "block", n_blocks)
        blocks = partitioned.groupBy("block").applyInArrow(
            _index_block, "block int, postings binary"
        )
        return cls(materialize(blocks), n_blocks)

    def search(
        self, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` inner products.

        The vector with the query's own id is excluded, and ties are broken by ascending id. A query
        with fewer than ``k`` candidates returns them all. An empty index or query set yields no rows.
        """
        if k < 1:
            raise ValueError("k must be positive")
        valid_queries, n_queries = _materialize_valid_vectors(queries)
        n_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_batches = count_query_batches(
            n_queries, self.n_blocks, n_tasks, block_queries
        )

        def replicate_to_cells(
            rows: DataFrame, replica_column: str, n_replicas: int
        ) -> DataFrame:
            replicated = rows.withColumn(
                replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            cell = F.col("block").cast("long") * n_batches + F.col("batch")
            return replicated.withColumn("cell", cell).repartition(n_tasks, "cell")

        blocks = replicate_to_cells(self.blocks, "batch", n_batches).groupBy("cell")
        batches = replicate_to_cells(
            _assign_hash_partition(valid_queries, "batch", n_batches),
            "block",
            self.n_blocks,
        )
        block_top_k = blocks.cogroup(batches.groupBy("cell")).applyInArrow(
            lambda block, batch: _search_block(block, batch, k),
            "query_id long, vec_id long, score long",
        )
        ranked = top_k_per_group(
            block_top_k, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def count_query_batches(
    n_queries: int, n_blocks: int, n_tasks: int, block_queries: int
) -> int:
    """Return the number of query batches, each holding up to roughly ``block_queries`` queries.

    The whole index is shuffled once per batch, so batches are kept as large as possible and only
    shrink as needed to keep all tasks busy.
    """
    batches_for_parallelism = min(
        _CELLS_PER_TASK * n_tasks / n_blocks, n_queries / _MIN_BATCH_QUERIES
    )
    return math.ceil(max(n_queries / block_queries, batches_for_parallelism, 1))


def _assign_hash_partition(
    vectors: DataFrame, column: str, n_partitions: int
) -> DataFrame:
    return vectors.withColumn(
        column, F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")
    )


def _materialize_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one valid vector per id and return the result with its row count."""
    valid_vectors = (
        vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    materialized, (n_rows, max_squared_norm) = materialize_with_metric(
        valid_vectors, F.array(F.count("*"), F.max(squared_norm))
    )
    if (max_squared_norm or 0) >= 2**62:
        raise ValueError("inner products of these vectors may not fit 64 bits")
    return materialized, int(n_rows)


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    values, offsets = flatten_with_offsets(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    postings = Postings.of(rows["id"].to_numpy(), _to_matrix(rows["vector"]))
    np.savez(buffer := io.BytesIO(), **vars(postings))
    return pa.table({"block": rows["block"][:1], "postings": [buffer.getvalue()]})


def _search_block(block: pa.Table, batch: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(batch):
        postings = Postings(**np.load(io.BytesIO(block["postings"][0].as_py())))
        width = postings.vectors.shape[1]
        for query_id, query in zip(
            batch["id"].to_numpy(), _to_matrix(batch["vector"], width)
        ):
            ids, scores = postings.top(query[:width], k, query_id)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


@dataclass(frozen=True)
class Postings:
    """One index block: ``vectors`` sorted by ascending ``ids``, plus a posting list per dimension.

    For dimension ``d``, ``rows[d]`` holds row indices sorted by descending magnitude of
    ``levels[d]``, the components quantized in units of ``step``. ``ends[d, m]`` is the end offset
    of the segments with magnitude at least ``m``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    step: np.ndarray
    rows: np.ndarray
    levels: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Postings:
        """Build the posting lists for a block."""
        max_magnitude = int(np.abs(vectors).max())
        step = max(-(-max_magnitude // _QUANTIZATION_LEVELS), 1)
        levels = np.ascontiguousarray((vectors.T + step // 2) // step, np.int16)
        rows = np.argsort(-np.abs(levels), axis=1, kind="stable")
        levels = np.take_along_axis(levels, rows, axis=1)
        magnitudes = np.arange(_QUANTIZATION_LEVELS + 2)
        ends = np.stack(
            [
                np.searchsorted(-np.abs(dim_levels), -magnitudes, "right")
                for dim_levels in levels
            ]
        )
        downcast_vectors = vectors.astype(np.min_scalar_type(-max_magnitude - 1))
        downcast_rows = rows.astype(np.min_scalar_type(len(ids)))
        return cls(ids, downcast_vectors, np.array(step), downcast_rows, levels, ends)

    def top(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors, excluding ``query_id``."""
        candidates = self.possible_members(query, k, query_id)
        scores = self.vectors[candidates] @ query
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def possible_members(self, query: np.ndarray, k: int, query_id: int) -> np.ndarray:
        """Traverse segments until few top-k candidates remain, and return their row indices.

        Each iteration halves the minimum impact to read. The lowest exact score among the current
        top ``k`` is the threshold, and a row is pruned if its score upper bound falls below it.
        """
        is_eligible = self.ids != query_id
        if np.count_nonzero(is_eligible) <= k:
            return np.flatnonzero(is_eligible)
        partial_scores = np.where(is_eligible, 0.0, -np.inf)
        dimensions = np.flatnonzero(query)
        weights = np.abs(query[dimensions])
        n_rows = len(partial_scores)
        step = int(self.step)
        max_rounding_error = int(weights.sum()) * (step // 2)
        cursors = np.zeros_like(dimensions)
        impacts = weights * np.abs(self.levels[dimensions, 0])
        while True:
            min_impact = int(impacts.max(initial=0)) // 2 + 1
            ends = self.ends[
                dimensions,
                np.minimum(-(-min_impact // weights), _QUANTIZATION_LEVELS + 1),
            ]
            self._accumulate(partial_scores, query, dimensions, cursors, ends)
            cursors = ends
            next_magnitudes = np.abs(
                self.levels[dimensions, np.minimum(cursors, n_rows - 1)]
            )
            impacts = weights * next_magnitudes * (cursors < n_rows)
            threshold = int(
                (self.vectors[np.argpartition(partial_scores, -k)[-k:]] @ query).min()
            )
            is_candidate = partial_scores >= (
                threshold - max_rounding_error
            ) // step - int(impacts.sum())
            if (
                np.count_nonzero(is_candidate) <= k + n_rows * _RESCORE_FRACTION
                or not impacts.any()
            ):
                return np.flatnonzero(is_candidate)

    def _accumulate(
        self,
        partial_scores: np.ndarray,
        query: np.ndarray,
        dimensions: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        spans = list(
            zip(dimensions.tolist(), map(slice, starts.tolist(), ends.tolist()))
        )
        if spans:
            contributions = np.repeat(query[dimensions].astype(float), ends - starts)
            contributions *= np.concatenate([self.levels[span] for span in spans])
            rows = np.concatenate([self.rows[span] for span in spans])
            partial_scores += np.bincount(rows, contributions, len(partial_scores))
