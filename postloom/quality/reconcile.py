"""Reconcile the row counts of an import and report its dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.model.tables import (
    AUTHORS,
    CHILD_TABLES,
    CONTEXT_DICTIONARIES,
    CONVERSATION_HASHTAGS,
    CONVERSATIONS,
    HASHTAGS,
    REFERENCES,
    Table,
)
from postloom.operators.dedup import deduplicate
from postloom.operators.frames import union_all
from postloom.operators.integrity import find_missing_parents, build_stub_parents
from postloom.operators.shredding import (
    count_elements,
    elements,
    select_table_arrays,
    unnest,
)

_COUNT_COLUMNS = ("n_offered", "n_dropped", "n_added")


def _build_count_row(table: Table, df: DataFrame, **agg_exprs: str) -> DataFrame:
    """Return one row of reconciliation counts from SQL aggregates over ``df``."""
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        *(f"{sql} AS {name}" for name, sql in agg_exprs.items()),
    )


def _count_deduplicated_rows(table: Table, df: DataFrame, key_col: str) -> DataFrame:
    return _build_count_row(
        table,
        df,
        n_offered="count(*)",
        n_dropped=f"count({key_col}) - count(DISTINCT {key_col})",
    )


def _count_array_elements(table: Table, posts_df: DataFrame) -> DataFrame:
    sizes_df = posts_df.select(
        count_elements(table.path_of(table.source_fields[0])).alias("offered"),
        count_elements(elements(table)).alias("kept"),
    )
    return _build_count_row(
        table, sizes_df, n_offered="sum(offered)", n_dropped="sum(offered - kept)"
    )


def compute_expected_row_counts(
    authors_df: DataFrame, posts_df: DataFrame
) -> DataFrame:
    """Compute each table's expected row count from valid documents: input - dropped + added.

    No serial ids are assigned, so the counts validate an import without rerunning it.
    The documents are scanned repeatedly, a few columns at a time, so pass materialized DataFrames.
    """
    arrays_df = select_table_arrays(
        posts_df, [REFERENCES, CONVERSATION_HASHTAGS, *CONTEXT_DICTIONARIES]
    )
    stubs_df = build_stub_parents(deduplicate(posts_df, "id"), "author_id", authors_df)
    missing_parents_df = find_missing_parents(
        unnest(arrays_df, REFERENCES), "parent_id", posts_df
    )
    count_dfs = [
        _count_deduplicated_rows(AUTHORS, authors_df, "id"),
        _build_count_row(AUTHORS, stubs_df, n_added="count(*)"),
        _count_deduplicated_rows(CONVERSATIONS, posts_df, "id"),
        *(
            _count_deduplicated_rows(table, unnest(arrays_df, table), "id")
            for table in CONTEXT_DICTIONARIES
        ),
        _count_deduplicated_rows(
            HASHTAGS, unnest(arrays_df, CONVERSATION_HASHTAGS), "tag"
        ),
        *(_count_array_elements(table, posts_df) for table in CHILD_TABLES),
        _build_count_row(REFERENCES, missing_parents_df, n_dropped="sum(n_rows)"),
    ]
    return (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS)
        )
        .withColumn("n_loaded", F.expr("n_offered - n_dropped + n_added"))
    )


def find_missing_parent_posts(
    references_df: DataFrame, posts_df: DataFrame, delivery_df: DataFrame
) -> DataFrame:
    """List the posts that are referenced but not loaded, and whether the delivery contains them."""
    referenced_df = references_df.groupBy("parent_id").agg(
        F.count("*").alias("n_references"),
        F.count_distinct("conversation_id").alias("n_posts"),
        F.min("id").alias("first_reference_id"),
    )
    loaded_ids_df = posts_df.selectExpr("id AS parent_id").distinct()
    delivery_ids_df = delivery_df.selectExpr(
        "id AS parent_id", "true AS in_delivery"
    ).distinct()
    return (
        referenced_df.join(loaded_ids_df, "parent_id", "left_anti")
        .join(delivery_ids_df, "parent_id", "left")
        .fillna({"in_delivery": False})
    )
