"""Shred nested documents into flat relational tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.model.tables import CHILD_COUNT_COLUMNS, Field, Table
from postloom.operators.frames import conform_to_schema, union_all
from postloom.operators.numbering import compute_block_offsets, add_prefix_sums
from postloom.scratch import materialize


def flatten_documents(documents: DataFrame, table: Table) -> DataFrame:
    """Return one flat row per document, with its ``seq``."""
    return documents.selectExpr(
        *(f"{field.source} AS {field.name}" for field in table.source_fields), "seq"
    )


def elements(table: Table) -> Column:
    """Return a document's rows for ``table`` as an array of structs, or null if absent.

    Zipping one array per leaf field, unlike mapping over the elements, allows Parquet nested
    column pruning.
    """
    items = F.arrays_zip(
        *(
            F.col(table.path_of(field)).alias(field.name)
            for field in table.source_fields
        )
    )
    for field in table.source_fields:
        if field.drops_long_rows:
            items = _filter_by_max_length(items, field)
    return items


def _filter_by_max_length(items: Column, field: Field) -> Column:
    return F.filter(items, lambda item: F.length(item[field.name]) <= field.max_chars)


def count_elements(items: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(items), F.lit(0))


def select_table_arrays(documents: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Project documents to ``seq``, ``conversation_id`` and one array column per table."""
    return documents.select(
        "seq",
        F.col("id").alias("conversation_id"),
        *(elements(table).alias(table.name) for table in tables),
    )


def unnest(arrays_df: DataFrame, table: Table, *passthrough_cols: str) -> DataFrame:
    """Explode a table's array into one row per element, with ``seq`` and a 1-based ``pos``."""
    return arrays_df.select(
        "seq", *passthrough_cols, F.posexplode(table.name)
    ).selectExpr("seq", "pos + 1 AS pos", *passthrough_cols, "col.*")


def unnest_tables(
    arrays_df: DataFrame,
    tables: Sequence[Table],
    last_ids: Mapping[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Unnest several tables, assigning ids to serial tables after ``last_ids`` (default 0).

    A single pass counts the elements of all tables. Each table then shuffles only its own
    non-empty arrays. ``arrays_df`` is scanned repeatedly, so it should be materialized.
    """
    counts = {f"before_{t.name}": count_elements(t.name) for t in tables if t.is_serial}
    offsets = compute_block_offsets(arrays_df, "seq", counts) if counts else None

    def unnest_with_serial_ids(table: Table) -> DataFrame:
        offset_col = f"before_{table.name}"
        non_empty = arrays_df.select("seq", "conversation_id", table.name).filter(
            counts[offset_col] > 0
        )
        with_offsets = add_prefix_sums(
            non_empty, "seq", {offset_col: counts[offset_col]}, offsets
        )
        serial_id = (
            F.col(offset_col) + F.col("pos") + (last_ids or {}).get(table.name, 0)
        )
        exploded = unnest(
            with_offsets, table, "conversation_id", offset_col
        ).withColumn("id", serial_id)
        return conform_to_schema(exploded, table.staged_schema)

    return {
        t.name: unnest_with_serial_ids(t) if t.is_serial else unnest(arrays_df, t)
        for t in tables
    }


def shred_documents(
    documents: DataFrame,
    tables: Sequence[Table],
    last_ids: Mapping[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Return the staged rows of every table, keyed by table name. Duplicates are kept."""
    nested_tables = [table for table in tables if table.array]
    flat_dfs = {
        table.name: flatten_documents(documents, table)
        for table in tables
        if not table.array
    }
    return flat_dfs | unnest_tables(
        select_table_arrays(documents, nested_tables), nested_tables, last_ids
    )


def extract_tables(
    documents: DataFrame, tables: Sequence[Table]
) -> dict[str, DataFrame]:
    """Like ``shred_documents`` for unmaterialized input; materializes only the needed arrays."""
    return unnest_tables(materialize(select_table_arrays(documents, tables)), tables)


def add_child_counts(
    posts: DataFrame,
    children: Mapping[Table, DataFrame],
    key: str = "id",
    child_key: str = "conversation_id",
) -> DataFrame:
    """Add each post's row count in every child table, using a single join."""
    count_cols = [CHILD_COUNT_COLUMNS[table] for table in children]
    child_rows = union_all(
        child.select(F.col(child_key).alias(key), F.lit(1).alias(name))
        for name, child in zip(count_cols, children.values())
    )
    counts = child_rows.groupBy(key).agg(
        *(F.count(name).alias(name) for name in count_cols)
    )
    return posts.join(counts, key, "left").fillna(0, count_cols)
