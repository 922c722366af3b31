"""Incrementally update author profiles and totals without scanning either table per batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postloom.model.documents import AUTHOR, AUTHOR_INPUT
from postloom.model.tables import AUTHORS
from postloom.operators.dedup import new_rows
from postloom.operators.frames import union_all
from postloom.operators.parsing import parse_lines, get_valid_documents
from postloom.operators.shredding import flatten_documents
from postloom.plans.loading import create_staging_tables, rejects
from postloom.session import run_in_parallel
from postloom.sources import files
from postloom.sources.warehouse import Snapshot, Transaction, Warehouse
from postloom.streaming.tracking import StatefulBatch, start_stateful_stream
from postloom.streaming.upserts import UpsertTable

# Each author has one row aggregating first occurrences, plus a correction row per duplicated post.
AUTHOR_TOTALS = UpsertTable(
    "author_totals",
    "author_id bigint, repeated_id bigint, n_posts bigint, likes bigint, last_at timestamp",
    keys=("author_id", "repeated_id"),
    merges={
        "n_posts": "sum(n_posts)",
        "likes": "IF(repeated_id IS NULL, sum(likes), max_by(likes, version))",
        "last_at": "max(last_at)",
    },
)


def insert_authors(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Insert new authors from an ordered stream of ``seq, line`` rows into ``staged_authors``.

    The first batch seeds the state with the ids that exist when the stream first starts. Batches
    are also deduplicated against the table only if another job has inserted authors since then.
    """
    spark = warehouse.spark
    table_name = AUTHORS.staged_name
    progress_key = "authors_in_state"
    initial_ids_path = _snapshot_staged_author_ids(warehouse)
    n_initial_ids = spark.read.schema("id bigint").parquet(initial_ids_path).count()

    def insert_batch(change: Transaction, batch: StatefulBatch) -> None:
        create_staging_tables(change, AUTHOR_INPUT)
        first_seqs_df = batch.state.filter("is_new AND NOT was_stored").selectExpr(
            "first AS seq"
        )
        new_authors_df = flatten_documents(
            get_valid_documents(batch.rows), AUTHORS
        ).join(first_seqs_df, "seq", "left_semi")
        n_external_rows = change.row_count(table_name) - change.progress.get(
            progress_key, n_initial_ids
        )
        if n_external_rows:
            new_authors_df = new_rows(change.read(table_name), new_authors_df, "id")
        run_in_parallel(
            spark,
            partial(change.append, table_name, new_authors_df),
            partial(
                change.append,
                AUTHOR_INPUT.quarantine,
                rejects(batch.rows, delivery=None),
            ),
        )
        change.progress[progress_key] = change.row_count(table_name) - n_external_rows

    parsed_df = parse_lines(lines, AUTHOR).withColumn("id", F.col("doc.id"))
    return start_stateful_stream(
        union_all(
            [parsed_df, spark.readStream.schema("id bigint").parquet(initial_ids_path)]
        ),
        warehouse,
        AUTHOR_INPUT.name,
        insert_batch,
        key="id",
        order="seq",
        aggregates=[F.expr("max(seq IS NULL) AS was_stored")],
        every=every,
    )


def _snapshot_staged_author_ids(warehouse: Warehouse) -> str:
    """Write the staged author ids to a directory, unless already written, and return its path."""
    path = f"{warehouse.root}/_checkpoints/stored_author_ids"
    if not files.exists(warehouse.spark, f"{path}/_SUCCESS"):
        txn = warehouse.begin()
        create_staging_tables(txn, AUTHOR_INPUT)
        txn.read(AUTHORS.staged_name).select("id").write.mode("append").parquet(path)
    return path


def total_by_author(
    copies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update ``author_totals`` from a stream of post records in ``seq`` order.

    Each post takes the author of its first record and the latest non-null like count. A duplicate
    only replaces the post's correction row, which holds the delta from the first like count.
    """
    return start_stateful_stream(
        copies.select("seq", "id", "author_id", "created_at", "like_count"),
        warehouse,
        AUTHOR_TOTALS.name,
        _update_totals,
        key="id",
        order="seq",
        aggregates=[
            F.expr("min_by(author_id, seq) AS author_id"),
            F.expr("min_by(created_at, seq) AS created_at"),
            F.expr("coalesce(min_by(like_count, seq), 0L) AS first_likes"),
            F.expr(
                "coalesce(max_by(like_count, IF(like_count IS NULL, NULL, seq)), 0L) AS likes"
            ),
            F.expr("count(*) > 1 AS is_repeated"),
        ],
        every=every,
    )


def _update_totals(change: Transaction, batch: StatefulBatch) -> None:
    new_posts_df = batch.state.filter("is_new").selectExpr(
        "author_id", "1L AS n_posts", "first_likes AS likes", "created_at AS last_at"
    )
    corrections_df = batch.state.filter("is_repeated").selectExpr(
        "author_id", "id AS repeated_id", "likes - first_likes AS likes"
    )
    AUTHOR_TOTALS.upsert(
        change, union_all([_aggregate_by_author(new_posts_df), corrections_df])
    )


def author_totals(snapshot: Snapshot) -> DataFrame:
    """Return each author's ``n_posts``, ``likes`` and ``last_at`` as of a snapshot."""
    return _aggregate_by_author(AUTHOR_TOTALS.read(snapshot))


def _aggregate_by_author(df: DataFrame) -> DataFrame:
    return df.groupBy("author_id").agg(
        F.sum("n_posts").alias("n_posts"),
        F.sum("likes").alias("likes"),
        F.max("last_at").alias("last_at"),
    )
