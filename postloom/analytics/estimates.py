"""Approximate reports that shuffle small mergeable sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.analytics.hashtags import drop_null_tags
from postloom.analytics.posts import join_post_columns
from postloom.functions.dates import utc_day
from postloom.operators.sketches import estimate_frequent_values

# HyperLogLog with 2 ** 14 registers: at most 16 kB, with a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def hashtag_reach(posts: DataFrame, post_tags: DataFrame) -> DataFrame:
    """Estimate the number of distinct authors per tag."""
    sketch = F.hll_sketch_agg("author_id", _HLL_BITS)
    tag_authors = join_post_columns(drop_null_tags(post_tags), posts, "author_id")
    return tag_authors.groupBy("tag").agg(
        F.hll_sketch_estimate(sketch).alias("n_authors")
    )


def daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Compute the post count and an HLL sketch of ``authors`` per day and language."""
    return posts.groupBy(utc_day("created_at").alias("day"), "language").agg(
        F.count("*").alias("n_posts"),
        F.hll_sketch_agg("author_id", _HLL_BITS).alias("authors"),
    )


def rolling_authors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Merge daily sketches to estimate distinct authors per language over the trailing ``days``."""
    exploded = sketches.withColumn("age", F.explode(F.lit(list(range(days)))))
    return (
        exploded.groupBy(F.date_add("day", "age").alias("day"), "language")
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("n_posts"))).alias("n_posts"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias(f"authors_{days}d"),
        )
        .filter(F.col("n_posts").isNotNull())
    )


def like_percentiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the non-null like counts per language."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        posts.filter(F.col("like_count").isNotNull())
        .groupBy("language")
        .agg(
            F.count("*").alias("n_posts"),
            F.lit(list(percentiles)).alias("percent"),
            F.percentile_approx("like_count", quantiles, _PERCENTILE_ACCURACY).alias(
                "likes"
            ),
        )
        .select("language", "n_posts", F.inline(F.arrays_zip("percent", "likes")))
        .select("language", "percent", "n_posts", "likes")
    )


def find_hot_keys(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Return every value of ``column`` whose relative frequency is at least ``min_share``.

    The threshold is lowered to 75% of ``min_share``, so false positives are possible. This margin
    covers the sketch error for any ``min_share`` of 0.002 or more.
    """
    threshold = 0.75 * min_share
    return (
        estimate_frequent_values(df, F.col(column), top=int(2 / threshold))
        .filter(F.col("n_rows") >= threshold * F.col("n_total"))
        .select(
            F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("key_value"),
            "n_rows",
            "n_total",
        )
    )
