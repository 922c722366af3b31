"""Batch jobs that read a dataset directory and write any output to a new scratch warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.model.documents import AUTHOR_INPUT, INPUTS, POST_INPUT
from postloom.model.tables import (
    ANNOTATIONS,
    AUTHORS,
    CHILD_TABLES,
    CONTEXT_ANNOTATIONS,
    CONTEXT_DICTIONARIES,
    CONTEXT_DOMAINS,
    CONTEXT_ENTITIES,
    CONVERSATION_HASHTAGS,
    CONVERSATIONS,
    ENGAGEMENT_COUNT_COLUMNS,
    HASHTAGS,
    LINKS,
    REFERENCES,
    ALL_TABLES,
    Table,
)
from postloom.operators.dedup import merge_duplicate_rows, find_duplicate_rows
from postloom.operators.dictionary import build_dictionary, decode, resolve_ids
from postloom.operators.frames import union_all
from postloom.operators.integrity import (
    IntegrityError,
    prune_orphans,
    validate_integrity,
    build_stub_parents,
)
from postloom.operators.joins import lookup_join
from postloom.operators.shredding import (
    add_child_counts,
    extract_tables,
    select_table_arrays,
    unnest_tables,
)
from postloom.plans import (
    erasure,
    exports,
    history,
    listing,
    loading,
)
from postloom.scratch import materialize, new_scratch_path
from postloom.session import run_in_parallel
from postloom.sources.archive import parse_archive
from postloom.sources.dataset import ERASURE_REQUESTS, STORED_HASHTAGS, Dataset
from postloom.sources.warehouse import (
    create_scratch_warehouse,
    copy_to_scratch_warehouse,
)

_CONTEXT_TABLES = {"domain": CONTEXT_DOMAINS, "entity": CONTEXT_ENTITIES}


def _read_post_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).documents(POST_INPUT)


def import_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the named-entity annotations table, with serial ids and rounded probabilities."""
    return extract_tables(_read_post_documents(spark, data_dir), [ANNOTATIONS])[
        ANNOTATIONS.name
    ].drop("seq")


def import_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the links table. Overlong URLs are dropped before id assignment, so ids have no gaps."""
    return extract_tables(_read_post_documents(spark, data_dir), [LINKS])[
        LINKS.name
    ].drop("seq")


def import_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the references table. References to missing posts are dropped after id assignment."""
    arrays_df = materialize(
        select_table_arrays(_read_post_documents(spark, data_dir), [REFERENCES])
    )
    references_df = unnest_tables(arrays_df, [REFERENCES])[REFERENCES.name].drop("seq")
    return prune_orphans(
        references_df, "parent_id", arrays_df.selectExpr("conversation_id AS id")
    )


def insert_new_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a delivery's new authors to the stored ones and label each row with its ``origin``."""
    dataset = Dataset(spark, data_dir)
    warehouse = copy_to_scratch_warehouse(
        AUTHORS.staged_name, dataset.staged(AUTHORS), AUTHORS.staged_schema
    )
    loading.load_authors(dataset.lines(AUTHOR_INPUT), warehouse)
    origin = F.when(F.col("seq").isNull(), "stored").otherwise("inserted")
    return warehouse.read(AUTHORS.staged_name).select(
        *AUTHORS.columns, origin.alias("origin")
    )


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each author's profile version history from the staged row and a new delivery."""
    dataset = Dataset(spark, data_dir)
    return history.write_profile_history(
        dataset.staged(AUTHORS),
        dataset.lines(AUTHOR_INPUT),
        create_scratch_warehouse(spark),
    )


def dedup_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts, keeping the entire first loaded row for each id."""
    return Dataset(spark, data_dir).posts()


def find_surplus_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that deduplication drops and the columns that differ from the kept row."""
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.col(f"kept.{name}")), name)
        for name in CONVERSATIONS.columns
    ]
    return find_duplicate_rows(
        Dataset(spark, data_dir).staged(CONVERSATIONS), "id"
    ).select(
        "seq",
        "id",
        F.col("kept.seq").alias("kept_seq"),
        "n_copies",
        F.concat_ws(",", *changed_columns).alias("changed"),
    )


def backfill_stub_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an id-only stub row for every author who has a post but was never loaded."""
    dataset = Dataset(spark, data_dir)
    authors_df = dataset.staged(AUTHORS)
    stubs_df = build_stub_parents(dataset.posts(), "author_id", authors_df).withColumn(
        "is_stub", F.lit(True)
    )
    return union_all([authors_df.withColumn("is_stub", F.lit(False)), stubs_df])


def prune_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the references to posts that were never loaded."""
    dataset = Dataset(spark, data_dir)
    return prune_orphans(
        dataset.staged(REFERENCES), "parent_id", dataset.staged(CONVERSATIONS)
    )


def dedup_context_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first mention of each domain and entity, counting mentions and distinct names."""
    dataset = Dataset(spark, data_dir)
    mentions_df = union_all(
        dataset.staged(table).withColumn("kind", F.lit(kind))
        for kind, table in _CONTEXT_TABLES.items()
    )
    variants_df = mentions_df.groupBy("kind", "id", "name", "description").agg(
        F.min("seq").alias("seq"), F.count("*").alias("n_mentions")
    )
    return variants_df.groupBy("kind", "id").agg(
        F.min_by("name", "seq").alias("name"),
        F.min_by("description", "seq").alias("description"),
        F.sum("n_mentions").alias("n_mentions"),
        F.count_distinct("name").alias("n_names"),
    )


def build_hashtag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and validate the hashtags table, giving each tag the id of its first occurrence."""
    occurrences_df = Dataset(spark, data_dir).staged(CONVERSATION_HASHTAGS)
    txn = create_scratch_warehouse(spark).begin()
    dictionary_df = txn.create_as(HASHTAGS.name, build_dictionary(occurrences_df))
    validate_integrity({HASHTAGS.name: dictionary_df}, [HASHTAGS])
    txn.commit()
    return dictionary_df


def resolve_hashtag_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace staged tags with ids from the stored dictionary, keeping unmatched rows."""
    dataset = Dataset(spark, data_dir)
    return resolve_ids(
        dataset.staged(CONVERSATION_HASHTAGS), dataset.table(STORED_HASHTAGS)
    )


def dedup_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the child tables, merging and counting the duplicate rows caused by duplicate posts."""
    dataset = Dataset(spark, data_dir)
    txn = create_scratch_warehouse(spark).begin()

    def deduplicate_table(table: Table) -> DataFrame:
        deduped_df = txn.replace(
            table.name, merge_duplicate_rows(dataset.staged(table))
        )
        return deduped_df.select(
            F.lit(table.name).alias("table_name"), "id", "conversation_id", "n_rows"
        )

    deduped_dfs = run_in_parallel(
        spark, *(partial(deduplicate_table, table) for table in CHILD_TABLES)
    )
    txn.commit()
    return union_all(deduped_dfs)


def publish_daily_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish posts partitioned by day, republish the latest day, and summarize each partition."""
    posts_df = Dataset(spark, data_dir).posts()
    warehouse = create_scratch_warehouse(spark)
    exports.publish_daily_partitions(posts_df, warehouse)
    for latest_day in exports.list_published_days(warehouse)[-1:]:
        exports.publish_daily_partitions(posts_df, warehouse, only=latest_day)
    return (
        warehouse.read(exports.POSTS_BY_DAY)
        .groupBy("day")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def export_conversation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested document per post as gzipped JSON Lines, and read the files back."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "documents")
    exports.write_documents(
        exports.build_nested_documents(dataset.posts(), dataset.staged_tables()),
        output_dir,
    )
    return exports.read_documents(spark, output_dir)


def sample_related_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of posts with all rows they reference, and count child rows per post."""
    staged_dfs = Dataset(spark, data_dir).staged_tables()
    sample = exports.write_sample(staged_dfs, create_scratch_warehouse(spark))
    posts_df = sample.read(CONVERSATIONS.name).select("id", "author_id")
    return add_child_counts(
        posts_df, {table: sample.read(table.name) for table in CHILD_TABLES}
    )
