"""Reports on author activity, sessions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.analytics.posts import count_or_zero
from postloom.analytics.references import REFERENCE_COUNTS, build_reference_flags
from postloom.functions.dates import MICROS_PER_SECOND, time_slot, utc_week


def author_activity(
    authors: DataFrame, posts: DataFrame, references: DataFrame
) -> DataFrame:
    """Aggregate post counts, likes and active period for every author with a profile or a post."""
    activity = (
        posts.join(build_reference_flags(references), "id", "left")
        .groupBy("author_id")
        .agg(
            F.count("*").alias("n_posts"),
            *(
                F.count_if(ref_type).alias(name)
                for name, ref_type in REFERENCE_COUNTS.items()
            ),
            F.sum(count_or_zero("like_count")).alias("likes"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    profiles = authors.select(F.col("id").alias("author_id"), "username")
    all_authors = profiles.join(activity, "author_id", "full")
    return all_authors.fillna(0, ["n_posts", *REFERENCE_COUNTS, "likes"])


def author_sessions(posts: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Sessionize each author's posts, starting a new session after a gap over ``gap_seconds``.

    Posts are pre-aggregated into time slots of ``gap_seconds``, since a session boundary cannot
    fall inside one. This limits each window partition to one row per slot, even for skewed authors.
    """
    slots = posts.groupBy(
        "author_id", time_slot("created_at", gap_seconds).alias("slot")
    ).agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count("*").alias("n_posts"),
    )
    author_window = Window.partitionBy("author_id").orderBy("slot")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(author_window)
    )
    return (
        slots.withColumn("is_break", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("session_no", F.count_if("is_break").over(author_window) + 1)
        .groupBy("author_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_posts").alias("n_posts"),
        )
    )


def author_retention(posts: DataFrame) -> DataFrame:
    """Compute weekly retention for author cohorts defined by the week of their first post."""
    active_weeks = posts.select(
        "author_id", utc_week("created_at").alias("week")
    ).distinct()
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("author_id"))
        )
        .groupBy(
            "cohort_week", F.expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(F.count("*").alias("n_authors"))
        .withColumn(
            "share",
            F.col("n_authors")
            / F.max("n_authors").over(Window.partitionBy("cohort_week")),
        )
    )
