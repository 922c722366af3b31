"""Stage and deduplicate posts as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postloom.model.documents import POST
from postloom.model.tables import AUTHORS, CHILD_TABLES, CONVERSATIONS
from postloom.operators.joins import lookup_join
from postloom.operators.parsing import parse_lines
from postloom.operators.shredding import add_child_counts
from postloom.plans import loading
from postloom.plans.repair import repair
from postloom.sources import jsonl
from postloom.sources.archive import Archive
from postloom.sources.warehouse import Snapshot, Transaction, Warehouse
from postloom.streaming.sink import start_transactional_stream
from postloom.streaming.tracking import StatefulBatch, start_stateful_stream

FIRST_COPIES = "first_copies"


def stage_arriving_posts(
    inbox: str,
    warehouse: Warehouse,
    files_per_batch: int = 1_000,
    every: str | None = None,
) -> StreamingQuery:
    """Stage new JSON Lines files from ``inbox``, committing all eight tables atomically.

    Line numbers and serial ids continue across batches. If files arrive in filename order, the
    staged tables match those of a batch load of the directory.
    """
    spark = warehouse.spark

    def stage_batch(txn: Transaction, lines_df: DataFrame) -> None:
        parse = partial(parse_lines, shape=POST)
        needs_repartition = (
            lines_df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism / 2
        )
        seq_offset = loading.count_loaded_post_lines(txn)
        parsed_df = jsonl.number_lines(lines_df, parse, needs_repartition, seq_offset)
        loading.stage_posts(txn, parsed_df, delivery=None)

    stream_df = jsonl.stream_lines(spark, inbox, files_per_batch)
    return start_transactional_stream(
        stream_df, warehouse, "post_files", stage_batch, every
    )


def publish_staged_posts(author_archive: Archive, warehouse: Warehouse) -> Snapshot:
    """Load the authors, then repair and publish all staged data."""
    loading.load_authors(author_archive, warehouse)
    return repair(loading.staged_tables(warehouse.snapshot()), warehouse)


def summarize_published_posts(snapshot: Snapshot) -> DataFrame:
    """Return each published post's occurrence count, child row counts and stub author flag."""
    counts_df = (
        snapshot.read(CONVERSATIONS.staged_name)
        .groupBy("id")
        .count()
        .toDF("id", "n_copies")
    )
    authors_df = snapshot.read(AUTHORS.name).selectExpr(
        "id AS author_id", "name IS NULL AS author_is_stub"
    )
    posts_df = snapshot.read(CONVERSATIONS.name).select("id", "author_id", "created_at")
    return add_child_counts(
        lookup_join(posts_df, authors_df, "author_id").join(counts_df, "id"),
        {table: snapshot.read(table.name) for table in CHILD_TABLES},
    )


def dedup_posts(
    copies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate posts by ``id``, appending the lowest-``seq`` record to ``first_copies``.

    ``dropDuplicates`` would keep an arbitrary record among duplicates in the same micro-batch.
    """

    def append_first_records(txn: Transaction, batch: StatefulBatch) -> None:
        first_seqs_df = batch.state.selectExpr("first AS seq")
        txn.append(FIRST_COPIES, batch.rows.join(first_seqs_df, "seq", "left_semi"))

    return start_stateful_stream(
        copies,
        warehouse,
        FIRST_COPIES,
        append_first_records,
        key="id",
        order="seq",
        every=every,
    )
