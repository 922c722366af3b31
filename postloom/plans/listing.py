"""Union all ten tables into one narrow schema for searching or diffing published versions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.model.tables import POST_TABLES, ALL_TABLES
from postloom.operators.frames import union_all
from postloom.operators.integrity import find_orphans
from postloom.sources.warehouse import Snapshot

# Source columns for conversation_id, ref_id and label, by table.
_LISTING_COLUMNS = {
    "authors": (None, None, "name"),
    "conversations": (None, "author_id", "content"),
    "annotations": ("conversation_id", None, "value"),
    "links": ("conversation_id", None, "url"),
    "conversation_references": ("conversation_id", "parent_id", "type"),
    "context_annotations": ("conversation_id", "context_entity_id", None),
    "context_domains": (None, None, "name"),
    "context_entities": (None, None, "name"),
    "conversation_hashtags": ("conversation_id", "hashtag_id", None),
    "hashtags": (None, None, "tag"),
}


def list_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row's table name, id, post id, main foreign key and main text value."""
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            "id",
            f"bigint({post_id_col or 'NULL'}) AS conversation_id",
            f"bigint({ref_id_col or 'NULL'}) AS ref_id",
            f"string({label_col or 'NULL'}) AS label",
        )
        for name, (post_id_col, ref_id_col, label_col) in _LISTING_COLUMNS.items()
    )


def list_rows_with_orphan_flag(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``list_rows`` with an ``orphan`` flag, true if any foreign key has no parent row."""
    orphans = union_all(
        find_orphans(
            tables[table.name].select("id", field.name),
            field.name,
            tables[field.references],
        ).select(
            F.lit(table.name).alias("table_name"), "id", F.lit(True).alias("orphan")
        )
        for table in ALL_TABLES
        for field in table.published_fields
        if field.references
    )
    flagged = list_rows(tables).join(orphans.distinct(), ["table_name", "id"], "left")
    return flagged.fillna({"orphan": False})


def list_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """List the rows of ``after`` with a ``status``: added, filled (a former stub author) or kept."""
    previous_rows = list_rows(before).selectExpr(
        "table_name", "id", "table_name = 'authors' AND label IS NULL AS was_stub"
    )
    status = (
        F.when(F.col("was_stub").isNull(), "added")
        .when(F.col("was_stub") & F.col("label").isNotNull(), "filled")
        .otherwise("kept")
    )
    joined = list_rows(after).join(previous_rows, ["table_name", "id"], "left")
    return joined.withColumn("status", status).drop("was_stub")


def count_staged_row_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count existing (``old_rows``) and added (``new_rows``) rows per id in staged post tables."""
    staged_rows = union_all(
        snapshot.read(table.staged_name).selectExpr(
            f"'{table.name}' AS table_name",
            "id",
            f"bigint({'conversation_id' if table.is_serial else 'NULL'}) AS conversation_id",
            f"{snapshot is before} AS is_before",
        )
        for snapshot in (before, after)
        for table in POST_TABLES
    )
    return staged_rows.groupBy("table_name", "id", "conversation_id").agg(
        F.expr("count_if(is_before) AS old_rows"),
        F.expr("count_if(NOT is_before) - count_if(is_before) AS new_rows"),
    )
