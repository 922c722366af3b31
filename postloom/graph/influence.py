"""Influence ranking and community detection on the author graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.analytics.references import join_reference_posts
from postloom.graph.communities import symmetrize_edges, find_communities
from postloom.graph.pagerank import pagerank
from postloom.operators.joins import lookup_join
from postloom.scratch import materialize


def _build_author_edges(posts: DataFrame, references: DataFrame) -> DataFrame:
    """Build edges between authors, weighted by the distinct post pairs linked by a reference."""
    return (
        join_reference_posts(references.drop("type"), posts, "author_id")
        .filter("author_id <> parent_author_id")
        .drop("id")
        .distinct()
        .groupBy(
            F.col("author_id").alias("node"), F.col("parent_author_id").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )


def author_pagerank(
    posts: DataFrame, references: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over the author reference graph for every author who has posted."""
    authors = posts.selectExpr("author_id AS node").distinct()
    scores = pagerank(
        authors, materialize(_build_author_edges(posts, references)), iterations
    )
    return scores.withColumnRenamed("node", "author_id")


def author_communities(posts: DataFrame, references: DataFrame) -> DataFrame:
    """Assign each author who interacts with another to a community, labelled by its lowest id.

    ``n_interactions`` counts the author's incoming and outgoing references, and ``n_internal``
    counts those within the community.
    """
    edges = materialize(symmetrize_edges(_build_author_edges(posts, references)))
    assignment = materialize(find_communities(edges))
    communities = assignment.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    community_edges = lookup_join(edges, assignment.toDF("target", "reached"), "target")
    author_stats = (
        lookup_join(community_edges, assignment, "node", keys_from=edges)
        .groupBy(F.col("node").alias("author_id"), "community")
        .agg(
            F.sum("weight").alias("n_interactions"),
            F.expr("sum(IF(reached = community, weight, 0)) AS n_internal"),
        )
    )
    return lookup_join(
        author_stats, communities, "community", keys_from=assignment
    ).select(
        "author_id", "community_id", "community_size", "n_interactions", "n_internal"
    )
