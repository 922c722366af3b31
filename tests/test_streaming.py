"""Test that streaming results match batch results despite crashes before and after a commit."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postloom.functions.dates import utc_hour
from postloom.model.documents import AUTHOR_INPUT, POST_INPUT
from postloom.operators.dictionary import build_dictionary, encode
from postloom.plans.loading import get_first_profiles, load_authors, rejects
from postloom.sources.dataset import SCHEMAS, Dataset
from postloom.sources.warehouse import Snapshot
from postloom.streaming import authors, hashtags, posts, references
from postloom.streaming.upserts import UpsertTable
from tests.datasets import collect_sorted_rows
from tests.delivery import (
    AUTHOR_LINES,
    INVALID_POST_LINE,
    POST_LINES,
    EXPECTED_PUBLISHED_ROWS,
    read_published_rows,
)
from tests.faults import stopped_at_commit
from tests.samples import make_author_line, make_lines_df, write_lines


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def stream(spark, awkward_dir, tmp_path: Path) -> Callable[..., DataFrame]:
    def stream_in_three_batches(
        table_name: str, sort_order: str = "ascending"
    ) -> DataFrame:
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        table = table.sort_by([(table.column_names[0], sort_order)])
        batch_size = table.num_rows // 3 + 1
        (tmp_path / table_name).mkdir()
        for batch_id in range(3):
            path = tmp_path / table_name / f"{batch_id}.parquet"
            pq.write_table(table.slice(batch_id * batch_size, batch_size), path)
            os.utime(path, (batch_id, batch_id))
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(tmp_path / table_name))

    return stream_in_three_batches


@pytest.fixture
def tables_read(monkeypatch) -> list[str]:
    table_names, original_read = [], Snapshot.read
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda self, name: table_names.append(name) or original_read(self, name),
    )
    return table_names


def run_with_crashes(start_query: Callable[[], StreamingQuery]) -> StreamingQuery:
    with stopped_at_commit(1, committed=True):
        start_query().awaitTermination()
    with stopped_at_commit(2):
        start_query().awaitTermination()
    (final_query := start_query()).awaitTermination()
    return final_query


def test_streaming_import_matches_batch_import(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    for batch_id, lines in enumerate([POST_LINES[:1], POST_LINES[1:4], POST_LINES[4:]]):
        os.utime(
            write_lines(input_dir / f"{batch_id}.jsonl.gz", lines), (batch_id, batch_id)
        )
    run_with_crashes(partial(posts.stage_arriving_posts, str(input_dir), warehouse, 1))
    snapshot = posts.publish_staged_posts(make_lines_df(spark, AUTHOR_LINES), warehouse)
    assert read_published_rows(snapshot) == EXPECTED_PUBLISHED_ROWS
    assert collect_sorted_rows(snapshot.read(POST_INPUT.quarantine)) == [
        (3, "null_value", INVALID_POST_LINE, None)
    ]
    assert collect_sorted_rows(
        posts.summarize_published_posts(snapshot).drop("created_at")
    ) == [
        (100, 1, False, 2, 1, 1, 2, 2, 7),
        (101, 9, True, 1, 0, 0, 0, 0, 0),
        (102, 2, False, 1, 1, 1, 1, 0, 0),
    ]


def test_dedup_posts_keeps_first_occurrence(data, stream, warehouse):
    run_with_crashes(
        partial(posts.dedup_posts, stream("staged_conversations"), warehouse)
    )
    assert collect_sorted_rows(
        warehouse.read(posts.FIRST_COPIES).drop("seq")
    ) == collect_sorted_rows(data.posts())


def test_out_of_order_batch_fails_stream(stream, warehouse):
    reversed_stream = stream("staged_conversations", "descending")
    with pytest.raises(Exception, match="arrived after"):
        posts.dedup_posts(reversed_stream, warehouse).awaitTermination()
    assert warehouse.version == 1


def test_inserted_authors_match_batch_result(data, stream, warehouse, tables_read):
    run_with_crashes(partial(authors.insert_authors, stream("author_lines"), warehouse))
    assert tables_read == ["staged_authors"]
    parsed_df = data.parsed(AUTHOR_INPUT)
    assert collect_sorted_rows(warehouse.read("staged_authors")) == collect_sorted_rows(
        get_first_profiles(parsed_df)
    )
    assert collect_sorted_rows(
        warehouse.read(AUTHOR_INPUT.quarantine)
    ) == collect_sorted_rows(rejects(parsed_df, None))


def test_insert_skips_authors_loaded_before_or_between_runs(spark, stream, warehouse):
    start_query = partial(authors.insert_authors, stream("author_lines"), warehouse)
    load_authors(
        make_lines_df(spark, [make_author_line(id=1, name="Stored")]), warehouse
    )
    with stopped_at_commit(2):
        start_query().awaitTermination()
    load_authors(
        make_lines_df(spark, [make_author_line(id=2, name="Stored")]), warehouse
    )
    start_query().awaitTermination()
    existing_authors_df = (
        warehouse.read("staged_authors").filter("id IN (1, 2)").select("id", "name")
    )
    assert collect_sorted_rows(existing_authors_df) == [(1, "Stored"), (2, "Stored")]


def test_aggregates_author_totals_without_reading_tables(
    data, stream, warehouse, tables_read
):
    run_with_crashes(
        partial(authors.total_by_author, stream("staged_conversations"), warehouse)
    )
    assert tables_read == []
    staged_rows = collect_sorted_rows(
        data.table("staged_conversations").select("seq", "id", "like_count")
    )
    latest_likes = {
        post_id: like_count
        for _, post_id, like_count in staged_rows
        if like_count is not None
    }
    totals = {}
    for created_at, post_id, author_id in collect_sorted_rows(
        data.posts().select("created_at", "id", "author_id")
    ):
        _, n_posts, total_likes, _ = totals.get(author_id, (None, 0, 0, None))
        totals[author_id] = (
            author_id,
            n_posts + 1,
            total_likes + latest_likes.get(post_id, 0),
            created_at,
        )
    assert collect_sorted_rows(authors.author_totals(warehouse.snapshot())) == sorted(
        totals.values()
    )


def test_incremental_dictionary_encoding_matches_batch_result(data, stream, warehouse):
    table_name = "staged_conversation_hashtags"
    run_with_crashes(partial(hashtags.grow_dictionary, stream(table_name), warehouse))
    dictionary_df = build_dictionary(data.table(table_name))
    assert collect_sorted_rows(warehouse.read("hashtags")) == collect_sorted_rows(
        dictionary_df
    )
    encoded_df = encode(data.table(table_name), dictionary_df)
    assert collect_sorted_rows(
        warehouse.read("conversation_hashtags")
    ) == collect_sorted_rows(encoded_df)


def test_hourly_counts_handle_reverse_arrival_order(data, stream, warehouse):
    lines_stream = stream("conversation_lines", "descending")
    query = run_with_crashes(partial(hashtags.count_by_hour, lines_stream, warehouse))
    post_tags_df = data.documents(POST_INPUT).withColumn(
        "tag", F.explode("entities.hashtags.tag")
    )
    hourly_groups = post_tags_df.dropna(subset="tag").groupBy(
        utc_hour("created_at"), "tag"
    )
    expected_df = hourly_groups.agg(F.count_distinct("id"), F.count("*"))
    assert collect_sorted_rows(
        hashtags.HASHTAG_HOURS.read(warehouse.snapshot())
    ) == collect_sorted_rows(expected_df)
    n_state_rows = sum(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )
    assert n_state_rows == sum(
        n_posts + 1 for _, _, n_posts, _ in collect_sorted_rows(expected_df)
    )


def test_references_stay_pending_until_parent_arrives(
    data, stream, warehouse, at_scale
):
    streams = stream("staged_conversation_references"), stream("staged_conversations")
    run_with_crashes(partial(references.resolve_references, *streams, warehouse))
    parents_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_rows(data.posts()["id", "author_id", "created_at"])
    }
    expected = [
        (
            (*edge, "resolved", *parents_by_id[edge[2]])
            if edge[2] in parents_by_id
            else (*edge, "pending", None, None)
        )
        for edge in collect_sorted_rows(
            data.table("staged_conversation_references").drop("type")
        )
    ]
    snapshot = warehouse.snapshot()
    assert collect_sorted_rows(references.get_reference_status(snapshot)) == expected
    assert (
        snapshot.row_count(references.EARLY_REFERENCES)
        == sum(row[3] == "pending" for row in expected)
        > 0
    )


def test_upsert_compaction_preserves_table_contents(spark, warehouse, monkeypatch):
    monkeypatch.setattr("postloom.sources.warehouse.MERGED_FOLDERS", 3)
    table = UpsertTable("t", "id bigint, step int", keys=("id",))
    txn = warehouse.begin()
    for step in range(4):
        table.upsert(txn, spark.range(step, step + 2).withColumn("step", F.lit(step)))
        txn.commit()
    assert collect_sorted_rows(table.read(txn)) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert len(txn.folders("t")) == 2
