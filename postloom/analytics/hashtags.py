"""Reports on hashtags.

``post_tags`` has the columns ``id, conversation_id, tag`` and may contain duplicate and null tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.analytics.posts import join_post_columns
from postloom.functions.dates import utc_day
from postloom.functions.text import fold_case
from postloom.operators.cooccurrence import find_cooccurring_pairs
from postloom.operators.joins import lookup_join
from postloom.operators.ranking import top_k_overall, top_k_per_group
from postloom.scratch import materialize


def drop_null_tags(post_tags: DataFrame) -> DataFrame:
    """Drop rows with a null tag."""
    return post_tags.filter(F.col("tag").isNotNull()).select(
        "id", "conversation_id", "tag"
    )


def top_hashtags(post_tags: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags by post count, each with the id of its first occurrence."""
    by_tag = drop_null_tags(post_tags).groupBy("tag")
    tag_counts = by_tag.agg(
        F.min("id").alias("hashtag_id"),
        F.count_distinct("conversation_id").alias("n_posts"),
    )
    top_tags = top_k_overall(tag_counts, [F.desc("n_posts"), "tag"], k)
    return top_tags.select("rank", "hashtag_id", "tag", "n_posts")


def daily_trending(
    posts: DataFrame,
    post_tags: DataFrame,
    k: int = 10,
    prior_days: int = 7,
    min_posts: int = 2,
) -> DataFrame:
    """Rank each day's tags by post count / (1 + daily mean over the preceding ``prior_days``)."""
    prior_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    scored = (
        join_post_columns(
            drop_null_tags(post_tags), posts, utc_day("created_at").alias("day")
        )
        .groupBy("day", "tag")
        .agg(F.count_distinct("conversation_id").alias("n_posts"))
        .withColumn(
            "n_prior", F.coalesce(F.sum("n_posts").over(prior_window), F.lit(0))
        )
        .filter(F.col("n_posts") >= min_posts)
        .withColumn(
            "score", prior_days * F.col("n_posts") / (prior_days + F.col("n_prior"))
        )
    )
    top_tags = top_k_per_group(
        scored, ["day"], [F.desc("score"), F.desc("n_posts"), "tag"], k
    )
    return top_tags.select("day", "rank", "tag", "n_posts", "n_prior", "score")


def hashtag_pairs(post_tags: DataFrame) -> DataFrame:
    """Find tag pairs that co-occur in at least two posts and compute their lift."""
    basket_items = materialize(
        drop_null_tags(post_tags).drop("id").distinct().toDF("basket", "item")
    )
    n_tagged_posts = basket_items.select("basket").distinct().count()
    posts_per_tag = basket_items.groupBy("item").agg(F.count("*").cast("double"))
    enriched = pairs = materialize(
        find_cooccurring_pairs(basket_items).toDF("tag_a", "tag_b", "n_posts")
    )
    for side in "ab":
        counts = posts_per_tag.toDF(f"tag_{side}", f"n_{side}")
        enriched = lookup_join(enriched, counts, f"tag_{side}", keys_from=pairs)
    lift = F.col("n_posts") * float(n_tagged_posts) / (F.col("n_a") * F.col("n_b"))
    return enriched.select(*pairs.columns, lift.alias("lift"))


def hashtag_spellings(post_tags: DataFrame) -> DataFrame:
    """Map each tag to its canonical spelling, the case variant used in the most posts."""
    case_folded = drop_null_tags(post_tags).withColumn(
        "folded", fold_case(F.col("tag"))
    )
    n_posts = F.count_distinct("conversation_id")
    spellings = case_folded.groupBy("folded", "tag").agg(n_posts.alias("n_posts"))
    canonical = (
        spellings.groupBy("folded")
        .agg(F.min_by("tag", F.struct(-F.col("n_posts"), "tag")).alias("canonical"))
        .join(case_folded.groupBy("folded").agg(n_posts.alias("group_posts")), "folded")
    )
    return lookup_join(spellings, canonical, "folded").select(
        "tag", "canonical", "n_posts", "group_posts"
    )
