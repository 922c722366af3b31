"""Incrementally update the hashtag dictionary and hourly hashtag counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postloom.functions.dates import utc_hour
from postloom.model.documents import POST
from postloom.model.tables import CONVERSATION_HASHTAGS, HASHTAGS
from postloom.operators.joins import lookup_join
from postloom.operators.parsing import parse_lines, get_valid_documents
from postloom.session import run_in_parallel
from postloom.sources.warehouse import Transaction, Warehouse
from postloom.streaming.sink import start_transactional_stream
from postloom.streaming.tracking import StatefulBatch, start_stateful_stream
from postloom.streaming.upserts import UpsertTable

HASHTAG_HOURS = UpsertTable(
    "hashtag_hours",
    "hour_start timestamp, tag string, n_posts bigint, n_uses bigint",
    keys=("hour_start", "tag"),
    merges={"n_posts": "sum(n_posts)"},
)


def grow_dictionary(
    uses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Build ``hashtags`` and ``conversation_hashtags`` from hashtag occurrences in ``id`` order.

    Both tables are committed atomically, so readers never see a dangling foreign key.
    """
    stream_df = uses.select("id", "conversation_id", "tag")
    return start_stateful_stream(
        stream_df,
        warehouse,
        HASHTAGS.name,
        _append_hashtag_rows,
        key="tag",
        order="id",
        every=every,
    )


def _append_hashtag_rows(change: Transaction, batch: StatefulBatch) -> None:
    new_tags_df = batch.state.filter("is_new").selectExpr("first AS id", "tag")
    entries_df = new_tags_df.unionByName(
        batch.rows.filter("tag IS NULL").select("id", "tag")
    )
    bridge_df = lookup_join(
        batch.rows, batch.state.selectExpr("tag", "first AS hashtag_id"), "tag", "left"
    )
    run_in_parallel(
        change.spark,
        partial(change.append, HASHTAGS.name, entries_df),
        partial(change.append, CONVERSATION_HASHTAGS.name, bridge_df.drop("tag")),
    )


def count_by_hour(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update ``HASHTAG_HOURS`` from a stream of ``seq, line`` rows of posts, in any order.

    One aggregation counts occurrences per hour, tag and post, with a subtotal per hour and tag
    where ``post`` is null. A post is new when its first and latest batch timestamps are equal.
    """
    occurrences_df = get_valid_documents(parse_lines(lines, POST)).select(
        "id",
        utc_hour("created_at").alias("hour_start"),
        F.explode("entities.hashtags.tag").alias("tag"),
        F.current_timestamp().alias("batch_time"),
    )
    state_df = (
        occurrences_df.filter("tag IS NOT NULL")
        .selectExpr("*", "stack(2, id, NULL) AS post")
        .groupBy("hour_start", "tag", "post")
        .agg(
            F.count("*").alias("n_uses"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
    )
    return start_transactional_stream(
        state_df, warehouse, HASHTAG_HOURS.name, _update_hourly_counts, every
    )


def _update_hourly_counts(change: Transaction, changed: DataFrame) -> None:
    updates_df = changed.groupBy("hour_start", "tag").agg(
        F.expr("count_if(is_new AND post IS NOT NULL) AS n_posts"),
        F.max("n_uses").alias("n_uses"),
    )
    HASHTAG_HOURS.upsert(change, updates_df)
