"""Reports on posts. Throughout this package, ``posts`` has one row per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.dates import utc_day
from postloom.model.tables import ENGAGEMENT_COUNT_COLUMNS, REPOST
from postloom.operators.joins import lookup_join
from postloom.operators.numbering import add_prefix_max
from postloom.operators.ranking import top_k_per_group
from postloom.scratch import materialize


def join_post_columns(
    children: DataFrame, posts: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join ``columns`` from the parent post onto each child row, dropping unmatched rows."""
    parents = posts.select(F.col("id").alias("conversation_id"), *columns)
    return lookup_join(children, parents, "conversation_id")


def count_or_zero(name: str) -> Column:
    """Cast an engagement count to bigint to avoid overflow in sums, replacing null with 0."""
    return F.coalesce(F.col(name).cast("bigint"), F.lit(0))


def activity_rollup(posts: DataFrame) -> DataFrame:
    """Roll up posts by day, language and source. ``level`` is the number of grouping columns."""
    dimensions = ["day", "language", "source"]
    return (
        posts.withColumn("day", utc_day("created_at"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            F.count_if("possibly_sensitive").alias("n_sensitive"),
            F.sum(count_or_zero("like_count")).alias("likes"),
        )
        .select("level", *dimensions, "n_posts", "n_authors", "n_sensitive", "likes")
    )


def top_posts_per_author(
    posts: DataFrame, references: DataFrame, k: int = 3
) -> DataFrame:
    """Return each author's top ``k`` posts by total engagement, excluding reposts."""
    reposts = (
        references.filter(F.col("type") == REPOST).select("conversation_id").distinct()
    )
    original_posts = posts.select(
        "author_id",
        F.col("id").alias("conversation_id"),
        sum(count_or_zero(name) for name in ENGAGEMENT_COUNT_COLUMNS).alias(
            "engagement"
        ),
    ).join(reposts, "conversation_id", "left_anti")
    top_posts = top_k_per_group(
        original_posts, ["author_id"], [F.desc("engagement"), "conversation_id"], k
    )
    return top_posts.select("author_id", "rank", "conversation_id", "engagement")


def late_arrivals(staged_posts: DataFrame) -> DataFrame:
    """Compute each staged row's lateness against the event-time high-water mark of earlier rows.

    Only the first occurrence of an id advances the mark, so a duplicate with a different timestamp
    cannot make other rows appear late.
    """
    first_seen = staged_posts.groupBy("id").agg(
        F.min("seq").alias("seq"), F.lit(False).alias("is_repeat")
    )
    flagged = staged_posts.select("seq", "id", "created_at").join(
        first_seen.drop("id"), "seq", "left"
    )
    first_created_at = F.when(~F.col("is_repeat"), F.col("created_at"))
    with_running_max = add_prefix_max(
        materialize(flagged), "seq", first_created_at, "latest_before"
    )
    return with_running_max.selectExpr(
        "seq",
        "id",
        "created_at",
        "latest_before",
        "greatest(unix_seconds(latest_before) - unix_seconds(created_at), 0) AS late_seconds",
        "coalesce(is_repeat, true) AS is_repeat",
    )
