"""Validate the key and column constraints that tables declare, and find and repair violations."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postloom.model.tables import Table
from postloom.operators.dedup import find_duplicate_keys
from postloom.operators.frames import add_label_columns, union_all
from postloom.operators.joins import lookup_join


class IntegrityError(Exception):
    """Raised when constraints are violated. ``violations`` has one row per failed constraint."""

    def __init__(self, violations: Sequence[Row]) -> None:
        self.violations = sorted(violations)
        super().__init__(
            "; ".join(
                f"{row.constraint} fails for {row.n_ids} ids, such as {row.example_id}"
                for row in self.violations
            )
        )


def _select_parent_keys(parents: DataFrame, foreign_key: str) -> DataFrame:
    return parents.select(F.col("id").alias(foreign_key)).distinct()


def find_missing_parents(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return each non-null ``foreign_key`` value with no matching parent, with its ``n_rows``."""
    return (
        children.filter(F.col(foreign_key).isNotNull())
        .groupBy(foreign_key)
        .agg(F.count("*").alias("n_rows"))
        .join(_select_parent_keys(parents, foreign_key), foreign_key, "left_anti")
    )


def build_stub_parents(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return the ``id`` of every parent that must be added to satisfy the foreign key."""
    return find_missing_parents(children, foreign_key, parents).select(
        F.col(foreign_key).alias("id")
    )


def is_stub(table: Table) -> Column:
    """Return a condition that is true when every column except ``id`` is null."""
    return F.expr(
        " AND ".join(f"{name} IS NULL" for name in table.columns if name != "id")
    )


def prune_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Keep the child rows whose ``foreign_key`` matches a parent id."""
    return lookup_join(
        children, _select_parent_keys(parents, foreign_key), foreign_key, "left_semi"
    ).select(*children.columns)


def flag_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Add ``is_orphan``, which is true unless ``foreign_key`` matches a parent id."""
    parent_keys = _select_parent_keys(parents, foreign_key).withColumn(
        "is_orphan", F.lit(False)
    )
    is_orphan = F.col("is_orphan").isNull().alias("is_orphan")
    return lookup_join(children, parent_keys, foreign_key, "left").select(
        *children.columns, is_orphan
    )


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return the child rows whose ``foreign_key`` is non-null but matches no parent id."""
    non_null_df = children.filter(F.col(foreign_key).isNotNull())
    orphans = lookup_join(
        non_null_df, _select_parent_keys(parents, foreign_key), foreign_key, "left_anti"
    )
    return orphans.select(*children.columns)


def _build_row_violation_conditions(table: Table) -> dict[str, str]:
    """Map each row-level constraint to the SQL condition that detects a violation."""
    conditions = {}
    for field in table.published_fields:
        qualified_name = f"{table.name}.{field.name}"
        if field.required:
            conditions[f"not null {qualified_name}"] = f"{field.name} IS NULL"
        if field.max_chars:
            conditions[f"max length {qualified_name}"] = (
                f"length({field.name}) > {field.max_chars}"
            )
    return conditions


def _find_constraint_violations(
    dfs: Mapping[str, DataFrame], table: Table
) -> Iterator[tuple[str, DataFrame]]:
    df = dfs[table.name]
    yield f"primary key {table.name}.id", find_duplicate_keys(df, "id", "id").select(
        "id"
    )
    for constraint, condition in _build_row_violation_conditions(table).items():
        yield constraint, df.filter(condition).select("id")
    for field in table.published_fields:
        qualified_name = f"{table.name}.{field.name}"
        if field.unique:
            yield f"unique {qualified_name}", find_duplicate_keys(
                df, field.name, "id"
            ).select("first_row")
        if field.references in dfs:
            missing_parents = find_missing_parents(
                df, field.name, dfs[field.references]
            )
            yield f"foreign key {qualified_name}", missing_parents.select(field.name)


def violations(dfs: Mapping[str, DataFrame], tables: Sequence[Table]) -> DataFrame:
    """Return ``constraint, n_ids, example_id`` for every violated constraint of ``tables``.

    The reported ids are the duplicated ids for a primary key, the missing parent ids for a foreign
    key, and otherwise the ids of the violating rows.
    """
    violating_ids = union_all(
        add_label_columns(ids.toDF("id"), constraint=constraint)
        for table in tables
        for constraint, ids in _find_constraint_violations(dfs, table)
    )
    return violating_ids.groupBy("constraint").agg(
        F.count("*").alias("n_ids"), F.min("id").alias("example_id")
    )


def find_suspect_ids(
    dfs: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Return a non-empty result if and only if ``violations`` would, at a fraction of the cost.

    A valid row scores 1 for its own id, an invalid row 2, and a foreign key 0 for its parent's id.
    All key constraints hold if every id totals exactly 1, which takes a single aggregation.
    """
    scores = union_all(
        _score_ids(dfs[table.name], table, list(dfs)) for table in tables
    )
    totals = scores.groupBy("table_no", "id").agg(F.sum("score").alias("score"))
    unique_violations = [
        find_duplicate_keys(dfs[table.name], field.name, "id").selectExpr(
            "first_row AS id"
        )
        for table in tables
        for field in table.published_fields
        if field.unique
    ]
    return union_all([totals.filter("score <> 1").select("id"), *unique_violations])


def _score_ids(df: DataFrame, table: Table, table_names: list[str]) -> DataFrame:
    is_invalid = " OR ".join(_build_row_violation_conditions(table).values())
    score_exprs = [f"{table_names.index(table.name)}, id, IF({is_invalid}, 2, 1)"] + [
        f"{table_names.index(field.references)}, {field.name}, IF({field.name} IS NULL, NULL, 0)"
        for field in table.published_fields
        if field.references in table_names
    ]
    return df.selectExpr(
        f"stack({len(score_exprs)}, {', '.join(score_exprs)}) (table_no, id, score)"
    )


def validate_integrity(dfs: Mapping[str, DataFrame], tables: Sequence[Table]) -> None:
    """Raise ``IntegrityError`` if any constraint of ``tables`` is violated."""
    if find_suspect_ids(dfs, tables).count():
        raise IntegrityError(violations(dfs, tables).collect())
