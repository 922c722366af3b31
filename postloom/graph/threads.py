"""Threads, cascades and connected components of the post graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.analytics.references import join_reference_posts
from postloom.graph.components import find_connected_components
from postloom.graph.paths import find_roots, find_sinks
from postloom.model.tables import REPLY
from postloom.operators.dedup import deduplicate
from postloom.operators.joins import lookup_join
from postloom.scratch import materialize


def _build_reference_edges(posts: DataFrame, references: DataFrame) -> DataFrame:
    joined = join_reference_posts(references.drop("type"), posts)
    return joined.selectExpr("id", "conversation_id AS node", "parent_id AS target")


def thread_roots(posts: DataFrame, references: DataFrame) -> DataFrame:
    """Return each post's thread root and depth, or nulls if its reply chain leads into a cycle.

    A post's parent is given by its first reply reference to a loaded post.
    """
    posts = materialize(posts.select("id"))
    replies = _build_reference_edges(posts, references.filter(F.col("type") == REPLY))
    parents = materialize(deduplicate(replies, "node", order=["id"]).drop("id"))
    return (
        posts.selectExpr("id AS node")
        .join(parents, "node", "left")
        .join(find_roots(parents), "node", "left")
        .selectExpr(
            "node AS conversation_id",
            "IF(target IS NULL, node, root) AS root_id",
            "int(IF(target IS NULL, 0, depth)) AS depth",
        )
    )


def cascade_sizes(posts: DataFrame, references: DataFrame) -> DataFrame:
    """Return the post count, author count and depth of each origin post's cascade.

    An origin post has incoming references but no outgoing ones.
    """
    edges = materialize(_build_reference_edges(posts, references).drop("id").distinct())
    return (
        lookup_join(
            find_sinks(edges), posts.selectExpr("id AS node", "author_id"), "node"
        )
        .groupBy(F.col("sink").alias("origin_id"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            F.max("distance").cast("int").alias("depth"),
        )
    )


def label_discussions(posts: DataFrame, references: DataFrame) -> DataFrame:
    """Label every post with the lowest id and the size of its connected component."""
    roots = find_connected_components(_build_reference_edges(posts, references))
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    labelled = (
        posts.selectExpr("id AS node")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    return lookup_join(labelled, sizes, "root", "left", keys_from=roots).selectExpr(
        "node AS conversation_id",
        "root AS component_id",
        "coalesce(size, 1) AS component_size",
    )
