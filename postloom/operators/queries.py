"""Individual load and repair steps, each run on a dataset directory to inspect its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.model.documents import AUTHOR_INPUT, POST_INPUT
from postloom.model.tables import (
    ANNOTATIONS,
    AUTHORS,
    CONTEXT_ANNOTATIONS,
    CONTEXT_DOMAINS,
    CONTEXT_ENTITIES,
    CONVERSATION_HASHTAGS,
    CONVERSATIONS,
    LINKS,
    REFERENCES,
    Table,
)
from postloom.operators import dedup, dictionary, integrity, numbering, shredding
from postloom.operators.frames import union_all
from postloom.sources.dataset import Dataset


def _unnest_post_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    arrays_df = shredding.select_table_arrays(
        Dataset(spark, data_dir).documents(POST_INPUT), [table]
    )
    return shredding.unnest(arrays_df, table, "conversation_id")


def _build_staged_dictionary(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return dedup.deduplicate_by_first_occurrence(
        Dataset(spark, data_dir).staged(table), "id"
    ).drop("seq")


def project_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and clean every valid author record, keeping duplicate ids."""
    return shredding.flatten_documents(
        Dataset(spark, data_dir).documents(AUTHOR_INPUT), AUTHORS
    )


def project_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid post record, keeping duplicate ids."""
    return shredding.flatten_documents(
        Dataset(spark, data_dir).documents(POST_INPUT), CONVERSATIONS
    )


def unnest_context_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per (domain, entity) pair in the input posts."""
    return _unnest_post_table(spark, data_dir, CONTEXT_ANNOTATIONS)


def unnest_context_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per domain occurrence, with that occurrence's name and description."""
    return _unnest_post_table(spark, data_dir, CONTEXT_DOMAINS)


def unnest_context_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entity occurrence, with that occurrence's name and description."""
    return _unnest_post_table(spark, data_dir, CONTEXT_ENTITIES)


def unnest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence in the input posts."""
    return _unnest_post_table(spark, data_dir, CONVERSATION_HASHTAGS)


def unnest_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per named-entity annotation in the input posts."""
    return _unnest_post_table(spark, data_dir, ANNOTATIONS)


def unnest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per link within the URL length limit; ``pos`` is assigned after filtering."""
    return _unnest_post_table(spark, data_dir, LINKS)


def unnest_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reference in the input posts, whether or not its parent exists."""
    return _unnest_post_table(spark, data_dir, REFERENCES)


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the input posts whose optional references array is non-null, even if it is empty."""
    documents = Dataset(spark, data_dir).documents(POST_INPUT)
    return documents.filter(F.col(REFERENCES.array).isNotNull()).select("seq", "id")


def filter_url_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links kept and dropped by the URL length limit, per input post with links."""
    n_total = F.array_size(LINKS.array)
    n_kept = F.array_size(shredding.elements(LINKS))
    posts_with_links = (
        Dataset(spark, data_dir).documents(POST_INPUT).filter(n_total > 0)
    )
    return posts_with_links.select(
        "seq", n_kept.alias("n_kept"), (n_total - n_kept).alias("n_dropped")
    )


def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids from 1 to the staged post rows in load (``seq``) order."""
    staged_posts = Dataset(spark, data_dir).staged(CONVERSATIONS).select("seq", "id")
    return numbering.add_row_number(staged_posts, "seq", "serial_id")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate post ids in staging, with the ``seq`` of each id's first occurrence."""
    return dedup.find_duplicate_keys(
        Dataset(spark, data_dir).staged(CONVERSATIONS), "id"
    )


def find_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity rows dropped by deduplication, each with the retained row's name."""
    duplicates = dedup.find_duplicate_rows(
        Dataset(spark, data_dir).staged(CONTEXT_ENTITIES), "id"
    )
    return duplicates.selectExpr("seq", "id", "name", "kept.name AS kept_name")


def dedup_context_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the domain dictionary from the first staged occurrence of each id."""
    return _build_staged_dictionary(spark, data_dir, CONTEXT_DOMAINS)


def dedup_context_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entity dictionary from the first staged occurrence of each id."""
    return _build_staged_dictionary(spark, data_dir, CONTEXT_ENTITIES)


def dedup_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hashtag dictionary from the input posts."""
    documents = Dataset(spark, data_dir).documents(POST_INPUT)
    post_hashtags = shredding.extract_tables(documents, [CONVERSATION_HASHTAGS])[
        CONVERSATION_HASHTAGS.name
    ]
    return dictionary.build_dictionary(post_hashtags)


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the staged hashtag rows, replacing the tag text with an id."""
    post_hashtags = Dataset(spark, data_dir).staged(CONVERSATION_HASHTAGS)
    return dictionary.encode(post_hashtags, dictionary.build_dictionary(post_hashtags))


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the input posts' entities into the staged dictionary, skipping existing ids."""
    existing = _build_staged_dictionary(spark, data_dir, CONTEXT_ENTITIES)
    incoming = dedup.deduplicate_by_first_occurrence(
        _unnest_post_table(spark, data_dir, CONTEXT_ENTITIES).drop("conversation_id"),
        "id",
    )
    return union_all([existing, dedup.new_rows(existing, incoming, "id")]).select(
        *existing.columns
    )


def find_missing_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan posts whose author was never loaded."""
    dataset = Dataset(spark, data_dir)
    posts = dataset.posts().select("id", "author_id")
    return integrity.find_orphans(posts, "author_id", dataset.staged(AUTHORS))


def distinct_author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of missing authors, with the number of posts referencing each."""
    dataset = Dataset(spark, data_dir)
    return integrity.find_missing_parents(
        dataset.posts(), "author_id", dataset.staged(AUTHORS)
    )
