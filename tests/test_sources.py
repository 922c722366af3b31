"""Test JSONL line ordering, atomic warehouse commits, scratch tables and file summaries."""

from __future__ import annotations

import datetime
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postloom import scratch
from postloom.model.tables import AUTHORS, CONVERSATIONS, LINKS
from postloom.sources import jsonl, outlines
from postloom.sources.warehouse import Warehouse
from tests.datasets import collect_sorted_rows
from tests.samples import make_author_line, post, tags, make_url_of_length, write_lines


@pytest.mark.parametrize(
    ("split_bytes", "open_cost"), [(700, 0), (1 << 27, 0), (1 << 27, 1 << 22)]
)
def test_line_numbers_are_independent_of_input_splits(
    spark, configure, tmp_path, split_bytes, open_cost
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", open_cost)
    lines = [["", "same", f"line {n} \r é"][n % 3] for n in range(1_500)]
    end_offsets = {
        "a.jsonl.gz": 3,
        "b.jsonl": 900,
        "c.jsonl": 900,
        "d.jsonl.gz": 1_400,
        "e.jsonl": 1_500,
    }
    for (file_name, end), start in zip(end_offsets.items(), [0, *end_offsets.values()]):
        write_lines(tmp_path / file_name, lines[start:end])
    assert collect_sorted_rows(jsonl.read_lines(spark, str(tmp_path))) == list(
        enumerate(lines, 1)
    )


def test_repartitioning_single_gzip_file_preserves_line_numbers(
    spark, tmp_path, at_scale, monkeypatch
):
    monkeypatch.setattr(jsonl, "MAX_BROADCAST_SPLITS", 0)
    lines = [str(n) for n in range(500)]
    lines_df = jsonl.read_lines(spark, write_lines(tmp_path / "all.jsonl.gz", lines))
    assert collect_sorted_rows(lines_df) == list(enumerate(lines, 1))


def test_changes_are_visible_only_after_commit(spark, warehouse):
    txn = warehouse.begin()
    txn.append("a", spark.range(2))
    txn.append("b", spark.range(1))
    assert collect_sorted_rows(txn.read("a")) == [(0,), (1,)]
    assert warehouse.snapshot().names == []
    txn.commit()

    old_snapshot = warehouse.snapshot()
    txn.replace("a", spark.range(5, 6))
    txn.append("b", spark.range(1))
    txn.commit()
    new_snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert [collect_sorted_rows(old_snapshot.read(name)) for name in "ab"] == [
        [(0,), (1,)],
        [(0,)],
    ]
    assert [collect_sorted_rows(new_snapshot.read(name)) for name in "ab"] == [
        [(5,)],
        [(0,), (0,)],
    ]
    assert [new_snapshot.row_count(name) for name in "ab"] == [1, 2]
    assert new_snapshot.unused_folders() == old_snapshot.folders("a")


def test_second_concurrent_commit_fails(spark, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.create("a", "id bigint")
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert collect_sorted_rows(warehouse.read("a")) == []


def test_existing_table_retains_schema_and_rows(spark, warehouse):
    txn = warehouse.begin()
    txn.create("a", "note string, id int")
    txn.append("a", spark.range(1))
    with pytest.raises(ValueError, match="no column notte"):
        txn.append("a", spark.range(1).selectExpr("id", "'misspelt' AS notte"))
    txn.create("a", "other date")
    existing_df = txn.create_as("a", spark.range(9))
    assert (existing_df.dtypes, collect_sorted_rows(existing_df)) == (
        [("note", "string"), ("id", "int")],
        [(None, 0)],
    )


def test_compacts_small_commits_without_rewriting_large_folders(spark, warehouse):
    txn = warehouse.begin()
    txn.append("a", spark.range(100, numPartitions=1))
    large_folders = txn.folders("a")
    for row_id in range(100, 116):
        txn.append("a", spark.range(row_id, row_id + 1, numPartitions=1))
        txn.commit_batch()
        assert txn.folders("a")[:1] == large_folders and len(txn.folders("a")) < 10
    assert collect_sorted_rows(warehouse.read("a")) == [
        (row_id,) for row_id in range(116)
    ]

    txn.remove("a", spark.range(110, 200), among=F.lit(True))
    assert txn.folders("a")[:1] == large_folders and txn.row_count("a") == 110
    assert collect_sorted_rows(txn.read("a")) == [(row_id,) for row_id in range(110)]


def is_on_disk(table) -> bool:
    return os.path.exists(table.inputFiles()[0].removeprefix("file:"))


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.temporary_tables(spark):
        inner_df = scratch.materialize(spark.range(1))
        assert is_on_disk(inner_df)
    assert is_on_disk(outer_df) and not is_on_disk(inner_df)


def test_checkpointer_retains_only_input_and_latest_iterations(spark):
    tables = [scratch.materialize(spark.range(1))]
    checkpointer = scratch.IterationCheckpointer(keep=2)
    with scratch.temporary_tables(spark):
        for _ in range(4):
            tables.append(checkpointer.store(tables[-1].selectExpr("id + 1 AS id")))
        assert list(map(is_on_disk, tables)) == [True, False, False, True, True]
        assert collect_sorted_rows(tables[-1]) == [(4,)]
    assert list(map(is_on_disk, tables)) == [True, False, False, False, False]


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    scratch_path = Path(scratch.new_scratch_path(spark, "x"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.parent == Path(checkpoint_dir)


def _make_related_tables(spark, link_post_id: int) -> dict:
    created_at = datetime.datetime(2024, 3, 1, 6, 0, 0, 123_456, datetime.UTC)
    rows_by_table = {
        AUTHORS: [(1, "\U0001f600" * 255, None, None, 1, None, 3, 4)],
        CONVERSATIONS: [
            (2**63 - 1, 1, "é\n" * 50_000, True, "en ", "", 1, 2, None, 4, created_at)
        ],
        LINKS: [(1, link_post_id, make_url_of_length(2048), None, "")],
    }
    return {
        table.name: spark.createDataFrame(rows_by_table[table], table.schema)
        for table in rows_by_table
    }


def test_file_summaries_report_raw_values_for_every_line(spark, tmp_path):
    lines = [
        make_author_line(id=7, name="A\x00", description=None),
        "[1]",
        '{"public_metrics": 3}',
    ]
    authors_df = outlines.summarize_author_files(
        spark, write_lines(tmp_path / "a.jsonl.gz", lines)
    )
    assert collect_sorted_rows(authors_df) == [
        (1, True, "7", "A\x00", "al", None, 10),
        (2, False, None, None, None, None, None),
        (3, True, None, None, None, None, None),
    ]
    entities = {"hashtags": tags("a", None), "urls": []}
    lines = ["", post(created_at="soon", entities=entities, referenced_tweets=None)]
    posts_df = outlines.summarize_post_files(
        spark, write_lines(tmp_path / "p.jsonl", lines)
    )
    assert collect_sorted_rows(posts_df) == [
        (1, False, None, None, None, None, None, None, None),
        (2, True, "100", "soon", None, 2, None, 0, None),
    ]
