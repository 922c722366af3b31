"""Tests that shards form a balanced, seeded permutation of all rows and are written in slot order."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postloom.llm import queries, sharding
from tests.datasets import collect_sorted_rows
from tests.llm.samples import (
    documents,
    prose,
    stored,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]


@pytest.mark.parametrize("usual_moves", [1, 24])
def test_positions_match_in_place_fisher_yates_shuffle(spark, monkeypatch, usual_moves):
    monkeypatch.setattr(sharding, "_USUAL_MOVES", usual_moves)
    buckets_df = table(
        spark, [(1, 7), (2, 7), (5, 8), (1_500, 9)], "n long, seed long"
    ).select(
        F.expr(
            "transform(sequence(0L, n - 1), step -> pmod(xxhash64(seed, step), step + 1))"
        ),
        sharding.fisher_yates_positions(F.col("n"), F.col("seed")),
    )
    for swap_indices, positions in buckets_df.collect():
        items = list(range(len(swap_indices)))
        for step, swap_index in enumerate(swap_indices):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert [items[position] for position in positions] == list(
            range(len(swap_indices))
        )


def test_permutations_are_uniformly_distributed(spark):
    by_permutation = spark.range(4_800).groupBy(
        sharding.fisher_yates_positions(F.lit(4), F.col("id"))
    )
    counts = np.array([count for _, count in by_permutation.count().collect()])
    assert len(counts) == 24 and ((counts - 200) ** 2 / 200).sum() < 50


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(spark, tmp_path):
    def collect_sharded_rows(df, seed: int) -> list[tuple]:
        sharded_df = sharding.shuffle_into_shards(df, 7, seed=seed, bucket_bytes=40_000)
        return collect_sorted_rows(
            sharded_df.select("shard", "slot", "doc_id", "text", "bucket")
        )

    rows = with_edge_case_rows([prose(n % 3 and n, 10) for n in range(300)])
    docs_df = with_conflicting_columns(documents(spark, rows), "draw", "bucket", "slot")
    actual = collect_sharded_rows(docs_df, seed=1)
    assert Counter(row[2:] for row in actual) == Counter((*row, "mine") for row in rows)
    assert_shards_balanced_and_contiguous([row[:2] for row in actual], 7)
    assert len({row[0] for row in actual if row[3] == rows[0][1]}) == 7
    assert (
        collect_sharded_rows(docs_df.repartition(3), seed=1)
        == actual
        != collect_sharded_rows(docs_df, seed=2)
    )

    sharded_df = sharding.shuffle_into_shards(docs_df, 7, seed=1, bucket_bytes=40_000)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards").glob("shard=*/part-*"))
    ids = [
        doc_id
        for path in part_files
        for doc_id in pq.ParquetFile(path).read()["doc_id"].to_pylist()
    ]
    assert len(part_files) > 7 and ids == [row[2] for row in actual]


def test_duplicate_rows_do_not_skew_buckets(spark):
    docs_df = documents(
        spark, [(None, "same")] * 2_000 + [(n, "own") for n in range(1_000)]
    )
    sharded_df = sharding.shuffle_into_shards(docs_df, 3, bucket_bytes=100_000)
    actual = collect_sorted_rows(
        sharded_df.select("shard", "slot", F.spark_partition_id())
    )
    assert_shards_balanced_and_contiguous([row[:2] for row in actual], 3)
    assert max(Counter(row[2] for row in actual).values()) < 450


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    sharded_df = sharding.shuffle_into_shards(documents(spark, [(1, None)] * n_rows), 5)
    assignments = collect_sorted_rows(
        sharding.write_shards(sharded_df, str(tmp_path / "out")).select("shard", "slot")
    )
    assert len(assignments) == n_rows
    assert_shards_balanced_and_contiguous(assignments, 5)


def test_text_column_is_shuffled_once(spark, typical_dir):
    docs_df = spark.read.parquet(f"{typical_dir}/documents.parquet")
    sharded_df = sharding.shuffle_into_shards(docs_df, 4, bucket_bytes=500_000)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    text_branch = [
        line for line in plan.splitlines() if not line.lstrip().startswith(":")
    ]
    assert (
        "text:string" in text_branch[-1] and "".join(text_branch).count("Exchange") == 1
    )


def test_full_corpus_is_written_in_random_order(spark, typical_dir):
    actual = collect_sorted_rows(queries.shuffled_shards(spark, typical_dir))
    docs = stored(typical_dir, "documents")
    texts = sorted((doc["doc_id"], doc["text"].encode()) for doc in docs)
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert [(*row[:4], row[6]) for row in actual] == expected
    assert_shards_balanced_and_contiguous([row[4:6] for row in actual], 24)
    correlations = np.corrcoef(np.array([(row[0], *row[4:6]) for row in actual]).T)[
        0, 1:
    ]
    assert np.abs(correlations).max() < 0.12
