"""Export tables as daily partitions, nested documents or a referentially consistent sample."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.dates import utc_day
from postloom.model.tables import (
    ANNOTATIONS,
    AUTHORS,
    CHILD_TABLES,
    CONTEXT_ANNOTATIONS,
    CONTEXT_DOMAINS,
    CONTEXT_ENTITIES,
    CONVERSATION_HASHTAGS,
    CONVERSATIONS,
    LINKS,
    REFERENCES,
    Table,
)
from postloom.operators.dedup import deduplicate_by_first_occurrence, deduplicate
from postloom.operators.frames import union_all
from postloom.operators.integrity import prune_orphans
from postloom.operators.joins import lookup_join
from postloom.session import run_in_parallel
from postloom.sources.warehouse import Snapshot, Warehouse

POSTS_BY_DAY = "conversations_by_day"

# Maps each array field of an exported document to its source child table and column.
_DOCUMENT_ARRAYS = {
    "tags": (CONVERSATION_HASHTAGS, "tag"),
    "urls": (LINKS, "url"),
    "annotation_values": (ANNOTATIONS, "value"),
    "entity_ids": (CONTEXT_ANNOTATIONS, "context_entity_id"),
    "parent_ids": (REFERENCES, "parent_id"),
}
DOCUMENT_SCHEMA = (
    "id bigint, username string, content string, created_at timestamp, tags array<string>, "
    "urls array<string>, annotation_values array<string>, entity_ids array<bigint>, "
    "parent_ids array<bigint>"
)
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def publish_daily_partitions(
    posts: DataFrame, warehouse: Warehouse, only: datetime.date | None = None
) -> None:
    """Publish posts partitioned by UTC creation date, restricted to the date ``only`` if given.

    Partitions are overwritten atomically in a single commit. Partitions that receive no rows are
    left untouched.
    """
    daily_posts = posts.select(
        *CONVERSATIONS.columns, utc_day("created_at").alias("day")
    )
    if only:
        daily_posts = daily_posts.filter(F.col("day") == only)
    txn = warehouse.begin()
    txn.replace_partitions(
        POSTS_BY_DAY, daily_posts.repartitionByRange("day", "id"), "day"
    )
    txn.commit()


def list_published_days(warehouse: Warehouse) -> list[datetime.date]:
    """Return the published partition dates in ascending order."""
    partition_dirs = warehouse.snapshot().folders(POSTS_BY_DAY)
    return sorted(
        datetime.date.fromisoformat(path.rpartition("=")[2]) for path in partition_dirs
    )


def build_nested_documents(
    posts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Denormalize posts with the author's username and an array of distinct values per child table.

    Values are ordered by the id of their first child row and deduplicated before being collected.
    All five tables share one aggregation and one join.
    """
    children = union_all(
        tables[table.name].select("conversation_id", "id", F.col(column).alias(name))
        for name, (table, column) in _DOCUMENT_ARRAYS.items()
    )
    arrays_df = (
        children.groupBy("conversation_id", *_DOCUMENT_ARRAYS)
        .agg(F.min("id").alias("first_id"))
        .groupBy(F.col("conversation_id").alias("id"))
        .agg(
            F.sort_array(F.collect_list(F.struct("first_id", *_DOCUMENT_ARRAYS))).alias(
                "all"
            )
        )
        .select(
            "id",
            *(F.array_compact(f"all.{name}").alias(name) for name in _DOCUMENT_ARRAYS),
        )
    )
    usernames = tables[AUTHORS.name].select(F.col("id").alias("author_id"), "username")
    nested_posts = posts.select("id", "author_id", "content", "created_at").join(
        arrays_df, "id", "left"
    )
    return lookup_join(
        nested_posts, usernames, "author_id", "left", keys_from=posts
    ).select(
        "id",
        "username",
        "content",
        "created_at",
        *(F.coalesce(name, F.array()).alias(name) for name in _DOCUMENT_ARRAYS),
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write nested documents to a new directory as gzipped JSON Lines files."""
    writer = documents.write.option("timeZone", "UTC")
    writer.json(
        path,
        compression="gzip",
        timestampFormat=_MICROSECOND_TIMESTAMP_FORMAT,
        ignoreNullFields=False,
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the nested documents written by ``write_documents``."""
    return spark.read.json(path, DOCUMENT_SCHEMA, mode="FAILFAST")


def is_sampled(post_id: Column | str, fraction: float, seed: int = 0) -> Column:
    """Sample an id with probability ``fraction``, using a deterministic hash of id and seed."""
    uniform = F.shiftrightunsigned(F.xxhash64(post_id, F.lit(seed)), 11) / 2**53
    return uniform < fraction


def write_sample(
    staged: Mapping[str, DataFrame],
    target: Warehouse,
    fraction: float = 0.1,
    seed: int = 0,
) -> Snapshot:
    """Write a deterministic sample of posts, their child rows and the rows they reference.

    Child tables apply the same sampling predicate to their ``conversation_id``, so they are also
    filtered at scan time.
    """
    in_sample = partial(is_sampled, fraction=fraction, seed=seed)
    txn = target.begin()
    sampled_posts = staged[CONVERSATIONS.name].filter(in_sample("id"))
    posts = txn.replace(
        CONVERSATIONS.name, deduplicate(sampled_posts, "id").drop("seq")
    )

    def write_child_table(table: Table) -> None:
        foreign_keys = [
            field.name
            for field in table.fields
            if field.references == CONVERSATIONS.name
        ]
        df = staged[table.name]
        for foreign_key in foreign_keys:
            df = prune_orphans(df.filter(in_sample(foreign_key)), foreign_key, posts)
        txn.replace(table.name, df)

    def write_referenced_rows(
        table: Table,
        source_df: DataFrame,
        child_table: Table,
        foreign_key: str,
        how: str,
    ) -> None:
        referenced_ids = (
            txn.read(child_table.name).select(F.col(foreign_key).alias("id")).distinct()
        )
        txn.replace(
            table.name, referenced_ids.join(source_df, "id", how).select(*table.columns)
        )

    def write_dictionary(table: Table, foreign_key: str) -> None:
        entries = deduplicate_by_first_occurrence(staged[table.name], "id")
        write_referenced_rows(table, entries, CONTEXT_ANNOTATIONS, foreign_key, "inner")

    run_in_parallel(
        target.spark, *(partial(write_child_table, table) for table in CHILD_TABLES)
    )
    run_in_parallel(
        target.spark,
        partial(
            write_referenced_rows,
            AUTHORS,
            staged[AUTHORS.name],
            CONVERSATIONS,
            "author_id",
            "left",
        ),
        partial(write_dictionary, CONTEXT_DOMAINS, "context_domain_id"),
        partial(write_dictionary, CONTEXT_ENTITIES, "context_entity_id"),
    )
    txn.commit()
    return txn
