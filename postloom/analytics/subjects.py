"""Reports on post subjects: context entities and named-entity annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.analytics.posts import join_post_columns
from postloom.operators.ranking import top_k_per_group

_DOMAIN = "context_domain_id"
_ENTITY = "context_entity_id"


def top_entities_per_domain(
    contexts: DataFrame, domains: DataFrame, entities: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` entities by post count in each domain.

    The ``domains`` and ``entities`` lookup tables must have one row per id.
    """
    n_posts = F.count_distinct("conversation_id")
    entity_counts = contexts.groupBy(_DOMAIN, _ENTITY).agg(n_posts.alias("n_posts"))
    return (
        top_k_per_group(entity_counts, [_DOMAIN], [F.desc("n_posts"), _ENTITY], k)
        .join(contexts.groupBy(_DOMAIN).agg(n_posts.alias("domain_posts")), _DOMAIN)
        .join(
            domains.select("id", "name").toDF(_DOMAIN, "domain_name"), _DOMAIN, "left"
        )
        .join(
            entities.select("id", "name").toDF(_ENTITY, "entity_name"), _ENTITY, "left"
        )
        .withColumn("share", F.col("n_posts") / F.col("domain_posts"))
        .select(
            _DOMAIN, "rank", "domain_name", _ENTITY, "entity_name", "n_posts", "share"
        )
    )


def annotation_summary(posts: DataFrame, annotations: DataFrame) -> DataFrame:
    """Summarize each named entity, counting each post once with its highest probability."""
    return (
        join_post_columns(annotations, posts, "author_id", "created_at")
        .groupBy("type", "value", "conversation_id", "author_id", "created_at")
        .agg(F.max("probability").alias("probability"))
        .groupBy("type", "value")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            (F.sum("probability").cast("double") / F.count("*")).alias(
                "mean_probability"
            ),
            F.min("created_at").alias("first_at"),
        )
    )
