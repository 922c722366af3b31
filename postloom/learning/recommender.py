"""Recommend hashtags from the tags that co-occur with those an author already uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.analytics.hashtags import drop_null_tags
from postloom.analytics.posts import join_post_columns
from postloom.learning.common import to_fixed_point
from postloom.operators.frames import union_all
from postloom.operators.joins import lookup_join
from postloom.operators.numbering import add_row_number
from postloom.operators.ranking import top_k_per_group
from postloom.scratch import materialize, materialize_with_metric

# Pseudo-count added to the total uses of a tag or theme, so that rare ones get lower confidence.
_SHRINKAGE = 5


def recommend_hashtags(
    posts: DataFrame, tag_uses: DataFrame, k: int = 5, min_confidence: float = 0.02
) -> DataFrame:
    """Recommend up to ``k`` unused tags to every author who has used at least one tag.

    A post's theme is its most popular tag. Candidates are scored with tag-to-theme and theme-to-tag
    association rules that reach ``min_confidence``. The model thus has at most one row per tag use
    and needs no self-join of tags. Unscored tags rank after scored ones, by their number of authors.
    """
    author_tags = materialize(
        join_post_columns(drop_null_tags(tag_uses), posts, "author_id")
        .groupBy("conversation_id", "author_id", "tag")
        .agg(F.min("id").alias("id"))
    )
    tags, n_tags = _rank_tags_by_popularity(author_tags)
    ranked_uses = materialize(
        lookup_join(author_tags, tags.select("tag", "place"), "tag").drop("tag", "id")
    )
    author_tag_counts = materialize(
        ranked_uses.groupBy("author_id", "place").agg(F.count("*").alias("n_own"))
    )
    themes = ranked_uses.groupBy("conversation_id").agg(F.min("place").alias("theme"))
    cooccurrences = materialize(
        lookup_join(ranked_uses, themes, "conversation_id")
        .groupBy("theme", "place")
        .count()
    )
    interests = materialize(
        lookup_join(
            author_tag_counts,
            _build_association_rules(cooccurrences, "place", min_confidence),
            "place",
        )
        .groupBy("author_id", "theme")
        .agg(F.sum(F.col("n_own") * F.col("strength")).alias("interest"))
    )
    scored = lookup_join(
        interests,
        _build_association_rules(cooccurrences, "theme", min_confidence),
        "theme",
    ).selectExpr("author_id", "place", "floor(interest / 1000 * strength) AS score")
    candidates = (
        union_all(
            [
                scored,
                _get_popular_candidates(author_tag_counts, k).filter(
                    F.col("place") <= n_tags
                ),
                author_tag_counts,
            ]
        )
        .groupBy("author_id", "place")
        .agg(F.sum("score").alias("score"), F.count("n_own").alias("used"))
        .filter("used = 0")
    )
    top_k = top_k_per_group(
        candidates, ["author_id"], [F.desc_nulls_last("score"), "place"], k
    )
    recommendations = lookup_join(
        materialize(top_k), tags.select("place", "tag"), "place"
    )
    return recommendations.select("author_id", "rank", "tag")


def _rank_tags_by_popularity(author_tags: DataFrame) -> tuple[DataFrame, int]:
    """Return each tag's 1-based rank (``place``) by author count, then first use, and the tag count."""
    tag_stats = author_tags.groupBy("tag").agg(
        F.count_distinct("author_id").alias("n_authors"), F.min("id").alias("id")
    )
    tags, n_tags = materialize_with_metric(tag_stats, F.count("*"))
    sort_key = F.col("age") - F.col("n_authors") * n_tags
    with_sort_key = add_row_number(tags, "id", "age").withColumn("standing", sort_key)
    ranked = add_row_number(with_sort_key, "standing", "place")
    return materialize(ranked.select("tag", "place")), n_tags


def _build_association_rules(
    cooccurrences: DataFrame, antecedent: str, min_confidence: float
) -> DataFrame:
    """Return ``theme, place, strength``, where strength is the confidence given ``antecedent``."""
    totals = cooccurrences.groupBy(antecedent).agg(F.sum("count").alias("total"))
    confidence = F.col("count") / (F.col("total") + _SHRINKAGE)
    rules = lookup_join(cooccurrences, totals, antecedent).filter(
        confidence >= min_confidence
    )
    strength = to_fixed_point(confidence).alias("strength")
    return materialize(rules.select("theme", "place", strength))


def _get_popular_candidates(author_tag_counts: DataFrame, k: int) -> DataFrame:
    """Return a small superset of each author's ``k`` most popular unused tags, as ranks.

    Those lie within the top ``n_used + k``, at most ``k`` after the start or after a used rank.
    """
    authors = author_tag_counts.groupBy("author_id").agg(F.count("*").alias("n_used"))
    used_top_tags = lookup_join(author_tag_counts, authors, "author_id").filter(
        F.col("place") < F.col("n_used") + k
    )
    range_starts = union_all([used_top_tags, authors.withColumn("place", F.lit(0))])
    return range_starts.selectExpr(
        "author_id", f"explode(sequence(place + 1, place + {k})) AS place"
    )
