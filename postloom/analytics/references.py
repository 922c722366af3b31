"""Reports on reposts, replies and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.dates import utc_day
from postloom.model.tables import QUOTE, REPLY, REPOST
from postloom.operators.joins import lookup_join
from postloom.operators.ranking import compute_exact_percentiles
from postloom.scratch import materialize

REFERENCE_COUNTS = {"n_reposts": REPOST, "n_replies": REPLY, "n_quotes": QUOTE}
_REPORTED_COUNTS = {REPOST: "retweet_count", REPLY: "reply_count", QUOTE: "quote_count"}


def build_reference_flags(references: DataFrame) -> DataFrame:
    """Return each referencing post's ``id`` with a boolean column named for each reference type."""
    return references.groupBy(F.col("conversation_id").alias("id")).agg(
        *(
            F.bool_or(F.col("type") == ref_type).alias(ref_type)
            for ref_type in REFERENCE_COUNTS.values()
        )
    )


def join_reference_posts(
    references: DataFrame, posts: DataFrame, *columns: str
) -> DataFrame:
    """Join references to their child and parent posts, dropping self-references and unmatched rows.

    Adds ``columns`` from both posts, with a ``parent_`` prefix on the parent's.
    """
    edges = references.filter("conversation_id <> parent_id")
    vertices = posts.select("id", *columns)
    parents = vertices.toDF(*(f"parent_{name}" for name in vertices.columns))
    children = vertices.withColumnRenamed("id", "conversation_id")
    return lookup_join(
        lookup_join(edges, parents, "parent_id"),
        children,
        "conversation_id",
        keys_from=edges,
    )


def author_interactions(posts: DataFrame, references: DataFrame) -> DataFrame:
    """Count references per directed author pair and flag reciprocal pairs as ``mutual``."""
    pair_window = Window.partitionBy(
        F.least("from_author", "to_author"), F.greatest("from_author", "to_author")
    )
    return (
        join_reference_posts(references, posts, "author_id")
        .filter("author_id <> parent_author_id")
        .drop("id")
        .distinct()
        .withColumnsRenamed(
            {"author_id": "from_author", "parent_author_id": "to_author"}
        )
        .groupBy("from_author", "to_author")
        .agg(
            F.count("*").alias("n_references"),
            *(
                F.count_if(F.col("type") == ref_type).alias(name)
                for name, ref_type in REFERENCE_COUNTS.items()
            ),
        )
        .withColumn("mutual", F.count("*").over(pair_window) == 2)
    )


def reference_coverage(posts: DataFrame, references: DataFrame) -> DataFrame:
    """Compare platform-reported and observed reference counts per post and reference type."""
    observed_counts = (
        references.filter("conversation_id <> parent_id")
        .select(F.col("parent_id").alias("id"), "conversation_id", "type")
        .distinct()
        .groupBy("id")
        .agg(
            *(
                F.count_if(F.col("type") == ref_type).alias(ref_type)
                for ref_type in _REPORTED_COUNTS
            )
        )
    )
    stack_args = ", ".join(
        f"'{ref_type}', {reported_col}, coalesce({ref_type}, 0)"
        for ref_type, reported_col in _REPORTED_COUNTS.items()
    )
    return (
        posts.join(observed_counts, "id", "left")
        .selectExpr(
            "id AS conversation_id",
            f"stack({len(_REPORTED_COUNTS)}, {stack_args}) AS (type, reported, found)",
        )
        .filter("reported > 0 OR found > 0")
        .withColumn("missing", F.col("reported") - F.col("found"))
    )


def response_delays(posts: DataFrame, references: DataFrame) -> DataFrame:
    """Compute the exact median and p90 response delay in seconds per day and reference type."""
    group_keys = ["day", "type"]
    histogram = materialize(
        join_reference_posts(references, posts, "created_at")
        .drop("id")
        .distinct()
        .groupBy(
            utc_day("parent_created_at").alias("day"),
            "type",
            (F.unix_seconds("created_at") - F.unix_seconds("parent_created_at")).alias(
                "delay"
            ),
        )
        .count()
    )
    totals = histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("n_references"),
        F.sum(F.when(F.col("delay") < 0, F.col("count")).otherwise(0)).alias(
            "n_negative"
        ),
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    return totals.join(
        compute_exact_percentiles(histogram, group_keys, "delay", percentiles),
        group_keys,
    )
