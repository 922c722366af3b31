"""Queries that run a warehouse write operation on a dataset and read back the result."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postloom.model.documents import POST_INPUT
from postloom.model.tables import (
    CONVERSATION_HASHTAGS,
    HASHTAGS,
    POST_TABLES,
    STAGED_TABLES,
    Table,
)
from postloom.operators.frames import add_label_columns, union_all
from postloom.plans.loading import load_conversations
from postloom.session import run_in_parallel
from postloom.sources.dataset import Dataset
from postloom.sources.warehouse import Snapshot, create_scratch_warehouse


def _summarize_staged_tables(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    agg_exprs = ["count(*) AS row_count", "min(id) AS min_id", "max(id) AS max_id"]
    return union_all(
        add_label_columns(
            snapshot.read(table.staged_name).selectExpr(*agg_exprs),
            table_name=table.name,
        )
        for table in tables
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the nine typed staged tables, and return their row counts and id ranges."""
    dataset = Dataset(spark, data_dir)
    txn = create_scratch_warehouse(spark).begin()
    for table in STAGED_TABLES:
        txn.create(table.staged_name, table.staged_schema)
    run_in_parallel(
        spark,
        *(partial(txn.append, t.staged_name, dataset.staged(t)) for t in STAGED_TABLES),
    )
    txn.commit()
    return _summarize_staged_tables(txn, STAGED_TABLES)


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hashtag occurrences by column name; the omitted ``hashtag_id`` becomes null."""
    table = CONVERSATION_HASHTAGS
    txn = create_scratch_warehouse(spark).begin()
    txn.create(table.staged_name, table.staged_schema)
    txn.append(
        table.staged_name, Dataset(spark, data_dir).staged(table).drop("hashtag_id")
    )
    txn.commit()
    return txn.read(table.staged_name).drop("seq")


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a hashtags table from the id and tag of every staged occurrence, unless it exists."""
    occurrences_df = Dataset(spark, data_dir).staged(CONVERSATION_HASHTAGS)
    txn = create_scratch_warehouse(spark).begin()
    hashtags_df = txn.create_as(HASHTAGS.name, occurrences_df.select(*HASHTAGS.columns))
    txn.commit()
    return hashtags_df


def fanout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse posts once into eight staged tables, and return their row counts and id ranges."""
    lines_df = Dataset(spark, data_dir).lines(POST_INPUT)
    return _summarize_staged_tables(
        load_conversations(lines_df, create_scratch_warehouse(spark)), POST_TABLES
    )
