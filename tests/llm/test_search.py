"""Tests that early termination in the search never changes the top-k results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from postloom.llm import queries
from postloom.llm.search import (
    BLOCK_QUERIES,
    ImpactIndex,
    Postings,
    count_query_batches,
    quantize_embedding,
)
from tests.datasets import collect_sorted_rows
from tests.llm.samples import run_reference_sql, table, with_conflicting_columns

VECTORS_SCHEMA = "id long, vector array<long>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_id: int, k: int
) -> list[tuple[int, int]]:
    query = vectors[query_id]
    scores = {
        vector_id: sum(a * b for a, b in zip(query, vector))
        for vector_id, vector in vectors.items()
    }
    del scores[query_id]
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]


@pytest.mark.parametrize("spread", [0.7, 30, 400, 10**7])
@pytest.mark.parametrize("density", [1, 0.15])
def test_block_top_k_is_exact_with_ties_negatives_and_rounding(spread, density):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(0, spread, (400, 12)) * (rng.random((400, 12)) < density)
    ).astype(int)
    matrix[::3], matrix[1], matrix[2] = matrix[0], 0, -np.abs(matrix[2])
    ids = np.arange(400) * 3 - 50
    postings = Postings.of(ids, matrix)
    vectors = dict(zip(ids.tolist(), matrix.tolist()))
    for query_id, query in zip(ids[:40].tolist(), matrix):
        assert list(zip(*postings.top(query, 5, query_id))) == brute_force_top_k(
            vectors, query_id, 5
        )


def test_prunes_most_candidates_without_reading_all_postings(monkeypatch):
    original_accumulate = Postings._accumulate
    read_counts = []

    def accumulate_spy(postings, sums, query, dimensions, starts, ends):
        read_counts.append((ends - starts).sum())
        original_accumulate(postings, sums, query, dimensions, starts, ends)

    monkeypatch.setattr(Postings, "_accumulate", accumulate_spy)
    matrix = np.random.default_rng(2).normal(0, 32, (5_000, 64)).astype(int)
    candidates = Postings.of(np.arange(5_000), matrix).possible_members(matrix[0], 5, 0)
    assert len(candidates) < 400 and sum(read_counts) < 0.85 * matrix.size


def test_edge_case_vectors_across_multiple_blocks_and_batches(spark):
    rng = np.random.default_rng(3)
    vectors = {n: rng.integers(-3, 4, 6).tolist() for n in range(-5, 55)}
    vectors |= {60: [], 61: [9], 62: [1] * 2_000, 63: [0] * 6, 2**63 - 1: vectors[0]}
    ignored_rows = [
        (None, [9] * 6),
        (70, None),
        (71, [9, None]),
        (0, vectors[0]),
        (61, [8, 99]),
    ]
    df = with_conflicting_columns(
        table(spark, [*vectors.items(), *ignored_rows], VECTORS_SCHEMA),
        "block",
        "score",
    )
    index = ImpactIndex.build(df, block_vectors=9)
    assert collect_sorted_rows(index.search(df, 4, block_queries=30)) == [
        (query_id, rank, *entry)
        for query_id in sorted(vectors)
        for rank, entry in enumerate(brute_force_top_k(vectors, query_id, 4), 1)
    ]
    assert collect_sorted_rows(index.search(df.limit(0), 4)) == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [2])], []), ([(1, [2]), (2, [-3])], [(1, 1, 2, -6)])],
)
def test_fewer_than_k_candidates(spark, rows, expected):
    index = ImpactIndex.build(table(spark, rows, VECTORS_SCHEMA))
    assert (
        collect_sorted_rows(index.search(table(spark, [(1, [2])], VECTORS_SCHEMA), 5))
        == expected
    )


@pytest.mark.parametrize(
    ("n_queries", "n_blocks", "n_batches"),
    [(0, 1, 1), (2_000, 7, 4), (2**20, 3_200, 64)],
)
def test_uses_smaller_query_batches_only_to_increase_parallelism(
    n_queries, n_blocks, n_batches
):
    assert count_query_batches(n_queries, n_blocks, 200, BLOCK_QUERIES) == n_batches


def test_quantization_floors_components_and_invalid_vectors_are_rejected(spark):
    rows = [[0.999, -0.001, 0.0], [math.nan], [-math.inf], [1.0, None], None]
    embeddings_df = table(spark, [(row,) for row in rows], "embedding array<float>")
    quantized = [
        row[0]
        for row in embeddings_df.select(quantize_embedding("embedding")).collect()
    ]
    assert quantized == [[255, -1, 0], None, None, None, None]
    with pytest.raises(ValueError, match="64 bits"):
        ImpactIndex.build(table(spark, [(1, [2**40])], VECTORS_SCHEMA))


def test_full_table_matches_reference_sql(spark, large_dir):
    expected = collect_sorted_rows(run_reference_sql(large_dir, "exact_top_k"))
    assert collect_sorted_rows(queries.exact_top_k(spark, large_dir)) == expected != []
