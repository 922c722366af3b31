"""Data quality checks that run against a dataset directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.model.documents import AUTHOR_INPUT, INPUTS, POST_INPUT, InputSpec
from postloom.model.tables import (
    AUTHORS,
    CONTEXT_DICTIONARIES,
    CONVERSATION_HASHTAGS,
    CONVERSATIONS,
    HASHTAGS,
    REFERENCES,
    STAGED_TABLES,
)
from postloom.operators.dedup import find_duplicate_keys
from postloom.operators.frames import add_label_columns, union_all
from postloom.operators.integrity import find_missing_parents
from postloom.operators.parsing import get_rejected_lines
from postloom.plans.loading import rejects
from postloom.quality import census, lines, profile, reconcile
from postloom.scratch import materialize
from postloom.session import run_in_parallel
from postloom.sources.dataset import STORED_HASHTAGS, Dataset
from postloom.sources.warehouse import create_scratch_warehouse


def _quarantine_invalid_lines(dataset: Dataset, input_spec: InputSpec) -> DataFrame:
    txn = create_scratch_warehouse(dataset.spark).begin()
    rejected_df = txn.append(
        input_spec.quarantine, rejects(dataset.parsed(input_spec), delivery=1)
    )
    txn.commit()
    return rejected_df.select("seq", "reason")


def validate_author_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid author lines and return the rejection reason for each."""
    return _quarantine_invalid_lines(Dataset(spark, data_dir), AUTHOR_INPUT)


def validate_conversation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine post lines that are invalid at any nesting level and return the reason for each."""
    return _quarantine_invalid_lines(Dataset(spark, data_dir), POST_INPUT)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every raw value that would violate a NOT NULL constraint."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        lines.find_missing_required_values(dataset.decoded(spec), spec)
        for spec in INPUTS
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every raw string over its column's length limit and report how loading handles it."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        lines.find_length_violations(dataset.decoded(spec), spec) for spec in INPUTS
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values that would violate a primary key or unique constraint."""
    dataset = Dataset(spark, data_dir)
    key_specs = [
        (table.staged_name, "id", "seq")
        for table in (CONVERSATIONS, *CONTEXT_DICTIONARIES)
    ]
    key_specs += [
        (name, "tag", "id")
        for name in (CONVERSATION_HASHTAGS.staged_name, STORED_HASHTAGS)
    ]
    return union_all(
        find_duplicate_keys(dataset.table(name), key_col, order_col).select(
            F.lit(name).alias("table_name"),
            F.col(key_col).cast("string").alias("key_value"),
            "n_rows",
            "first_row",
        )
        for name, key_col, order_col in key_specs
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate any of the ten foreign keys before the repair step."""
    dataset = Dataset(spark, data_dir)
    table_dfs = dataset.staged_tables() | {
        HASHTAGS.name: dataset.table(STORED_HASHTAGS)
    }
    return union_all(
        add_label_columns(
            find_missing_parents(
                table_dfs[table.name], field.name, table_dfs[field.references]
            ),
            table_name=table.staged_name,
            column_name=field.name,
        ).withColumnRenamed(field.name, "missing_id")
        for table in STAGED_TABLES
        for field in table.fields
        if field.references
    )


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid lines of both inputs with their reason and text, without writing anything."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        add_label_columns(
            get_rejected_lines(dataset.parsed(spec)), input_name=spec.name
        )
        for spec in INPUTS
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate author and post ids among the valid lines of the new delivery."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        add_label_columns(
            find_duplicate_keys(dataset.documents(spec), "id"), input_name=spec.name
        )
        for spec in INPUTS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate usernames among staged authors. Nulls do not count as duplicates."""
    return find_duplicate_keys(
        Dataset(spark, data_dir).staged(AUTHORS), "username", "id"
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author ids on valid post lines that are missing from both the new delivery and staging."""
    dataset = Dataset(spark, data_dir)
    author_ids_df = (
        dataset.documents(AUTHOR_INPUT)
        .select("id")
        .union(dataset.staged(AUTHORS).select("id"))
    )
    return find_missing_parents(
        dataset.documents(POST_INPUT), "author_id", author_ids_df
    )


def reconcile_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an import's input, dropped, added and loaded rows per target table."""
    dataset = Dataset(spark, data_dir)
    return reconcile.compute_expected_row_counts(
        *run_in_parallel(
            spark, *(partial(materialize, dataset.documents(spec)) for spec in INPUTS)
        )
    )


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every JSON key path in both inputs and flag those defined in the import schema."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        add_label_columns(
            census.profile_json_keys(dataset.lines(spec), spec.shape),
            input_name=spec.name,
        )
        for spec in INPUTS
    )


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and distinct counts and the maximum string length per staged column."""
    dataset = Dataset(spark, data_dir)
    return profile.profile_columns(
        {t.staged_name: dataset.staged(t) for t in STAGED_TABLES}
    )


def missing_parent_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts that are referenced but not staged, and whether the new delivery has them."""
    dataset = Dataset(spark, data_dir)
    return reconcile.find_missing_parent_posts(
        dataset.staged(REFERENCES),
        dataset.staged(CONVERSATIONS),
        dataset.documents(POST_INPUT),
    )
