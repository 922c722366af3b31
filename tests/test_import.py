"""Test that every import mode produces the same ten tables, even after an interruption."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postloom.cli import main, named_queries
from postloom.model.documents import AUTHOR_INPUT
from postloom.model.tables import CHILD_COUNT_COLUMNS
from postloom.plans import loading
from postloom.sources import jsonl
from tests.datasets import collect_sorted_rows
from tests.delivery import (
    AUTHOR_LINES,
    POST_LINES,
    EXPECTED_PUBLISHED_ROWS,
    read_published_rows,
)
from tests.faults import stopped_at_commit
from tests.samples import make_author_line, make_lines_df, post, write_lines


@pytest.fixture
def archives(tmp_path) -> tuple[str, str]:
    write_lines(tmp_path / "posts" / "1.jsonl.gz", POST_LINES[:2])
    write_lines(tmp_path / "posts" / "2.jsonl", POST_LINES[2:])
    return write_lines(tmp_path / "authors.jsonl.gz", AUTHOR_LINES), str(
        tmp_path / "posts"
    )


def test_batched_load_resumes_without_losing_or_renumbering_rows(archives, warehouse):
    authors_path, posts_path = archives
    with stopped_at_commit(3):
        loading.load_conversations_in_batches(posts_path, warehouse, batch_lines=2)
    first_batch_folders = warehouse.snapshot().folders("staged_conversations")
    assert collect_sorted_rows(
        warehouse.read("staged_conversations").select("seq")
    ) == [(1,), (2,)]

    resumed_snapshot = loading.load_conversations_in_batches(
        posts_path, warehouse, batch_lines=3
    )
    assert resumed_snapshot.folders("staged_conversations")[:1] == first_batch_folders
    assert (
        loading.load_conversations(posts_path, warehouse).version
        == resumed_snapshot.version
    )
    with pytest.raises(ValueError, match="other posts"):
        loading.load_conversations(authors_path, warehouse)

    for _ in range(2):
        assert (
            collect_sorted_rows(loading.load_authors(authors_path, warehouse))
            == EXPECTED_PUBLISHED_ROWS["authors"][:3]
        )
    main(["compact", warehouse.root])
    main(["repair", warehouse.root])
    assert len(warehouse.snapshot().folders("staged_conversations")) == 1
    assert read_published_rows(warehouse.snapshot()) == EXPECTED_PUBLISHED_ROWS


def test_resumed_load_accepts_resplit_files_but_rejects_reordered_files(
    warehouse, tmp_path
):
    def write_archive(name: str, *ids_per_file: list[int]) -> str:
        for file_index, post_ids in enumerate(ids_per_file):
            write_lines(
                tmp_path / name / f"{file_index}.jsonl",
                [post(id=post_id) for post_id in post_ids],
            )
        return str(tmp_path / name)

    with stopped_at_commit(3):
        loading.load_conversations_in_batches(
            write_archive("first", [1, 2], [3, 4]), warehouse, 2
        )
    with pytest.raises(ValueError, match="changed or moved"):
        loading.load_conversations_in_batches(
            write_archive("reordered", [3, 4], [1, 2]), warehouse, 2
        )
    resumed_snapshot = loading.load_conversations(
        write_archive("cut", [1], [2, 3, 4]), warehouse
    )
    staged_df = resumed_snapshot.read("staged_conversations").select("seq", "id")
    assert collect_sorted_rows(staged_df) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_initial_load_scans_archive_once_and_reports_staged_rows_per_line(
    archives, warehouse, monkeypatch
):
    scan_calls = []
    original_scan_lines = jsonl.scan_lines
    monkeypatch.setattr(
        jsonl,
        "scan_lines",
        lambda *args: scan_calls.append(1) or original_scan_lines(*args),
    )
    snapshot = loading.load_conversations(archives[1], warehouse)
    assert len(scan_calls) == 1
    assert collect_sorted_rows(
        loading.summarize_staged_posts(snapshot).select(
            "seq", "id", *CHILD_COUNT_COLUMNS.values()
        )
    ) == [
        (1, 100, 1, 1, 2, 1, 4),
        (2, 101, 0, 0, 0, 0, 0),
        (4, 100, 0, 0, 1, 1, 3),
        (5, 102, 1, 1, 1, 0, 0),
    ]
    seqs_by_table = {
        "annotations": [1, 5],
        "context_annotations": [1, 4],
        "conversation_hashtags": [1, 1, 1, 1, 4, 4, 4],
        "conversation_references": [1, 1, 4, 5],
        "links": [1, 5],
    }
    assert collect_sorted_rows(loading.list_staged_child_rows(snapshot)) == [
        (table_name, serial_id, 102 if seq == 5 else 100, seq)
        for table_name, seqs in seqs_by_table.items()
        for serial_id, seq in enumerate(seqs, 1)
    ]


def test_batched_author_load_resumes_without_overwriting_existing_authors(
    spark, warehouse
):
    lines = ["{", *AUTHOR_LINES, "["]
    with stopped_at_commit(3):
        loading.load_authors_in_batches(make_lines_df(spark, lines), warehouse, 2)
    assert collect_sorted_rows(warehouse.read("staged_authors").select("id")) == [(1,)]
    with pytest.raises(ValueError, match="changed or moved"):
        loading.load_authors_in_batches(make_lines_df(spark, lines[1:]), warehouse, 2)
    authors_df = loading.load_authors_in_batches(
        make_lines_df(spark, lines), warehouse, 3
    )
    assert collect_sorted_rows(authors_df) == EXPECTED_PUBLISHED_ROWS["authors"][:3]
    assert collect_sorted_rows(
        warehouse.read(AUTHOR_INPUT.quarantine).select("seq")
    ) == [(1,), (6,)]


def test_cli_lists_every_query(capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *named_queries()
    ]
