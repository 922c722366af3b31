"""Reports on links shared in posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.analytics.posts import join_post_columns
from postloom.functions.dates import MICROS_PER_SECOND, time_slot
from postloom.functions.text import url_host
from postloom.operators.joins import lookup_join
from postloom.scratch import materialize

_AUTHOR_PAIR_COLUMNS = ["author_a", "author_b"]


def link_hosts(posts: DataFrame, links: DataFrame) -> DataFrame:
    """Count distinct posts, authors and URLs per host."""
    return (
        join_post_columns(
            links.select("id", "conversation_id", "url"), posts, "author_id"
        )
        .withColumn("host", url_host(F.col("url")))
        .groupBy("host")
        .agg(
            F.count_distinct("conversation_id").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            F.count_distinct("url").alias("n_urls"),
        )
    )


def coordinated_sharing(
    posts: DataFrame, links: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find author pairs who co-share at least two URLs, each within ``within_seconds``.

    A self-join on a viral URL produces a quadratic number of pairs. Since a qualifying pair must
    also match on a second URL, each author's most popular URL is held out of candidate generation
    and checked only for the candidate pairs. The result is exact.
    """
    shares = materialize(_aggregate_url_shares(posts, links, within_seconds))
    authors = materialize(_get_multi_url_authors(shares))
    non_held_shares = (
        lookup_join(shares, authors, "author_id")
        .filter("url <> held.url")
        .select(*shares.columns)
    )
    candidates = materialize(
        _find_co_shares(materialize(non_held_shares), within_seconds)
    )
    return (
        candidates.unionByName(
            _find_co_shares_on_held_url(candidates, shares, authors, within_seconds)
        )
        .groupBy(*_AUTHOR_PAIR_COLUMNS)
        .agg(
            F.sum("n_urls").alias("n_urls"),
            F.floor(F.min("gap") / MICROS_PER_SECOND).alias("min_gap_seconds"),
        )
        .filter(F.col("n_urls") >= 2)
    )


def _aggregate_url_shares(
    posts: DataFrame, links: DataFrame, slot_seconds: int
) -> DataFrame:
    """Aggregate posts by URL, author and epoch second into a ``span`` of min and max timestamps."""
    micros = F.unix_micros("created_at")
    return (
        join_post_columns(
            links.select("id", "conversation_id", "url"),
            posts,
            "author_id",
            "created_at",
        )
        .withColumn("slot", time_slot("created_at", slot_seconds))
        .groupBy(
            "url", "author_id", "slot", F.unix_seconds("created_at").alias("second")
        )
        .agg(
            F.struct(F.min(micros).alias("first"), F.max(micros).alias("last")).alias(
                "span"
            )
        )
        .drop("second")
    )


def _get_multi_url_authors(shares: DataFrame) -> DataFrame:
    """Return authors with at least two URLs that others also shared.

    ``held`` is the author's most popular URL, which is held out of candidate generation.
    """
    share_counts = shares.groupBy("url", "author_id").agg(
        F.count("*").alias("n_shares")
    )
    url_reach = share_counts.groupBy("url").agg(F.count("*").alias("reach"))
    return (
        lookup_join(share_counts, url_reach, "url", keys_from=shares)
        .groupBy("author_id")
        .agg(
            F.max(F.struct("reach", "url")).alias("held"),
            F.sum("n_shares").alias("n_shares"),
            F.count_if(F.col("reach") > 1).alias("n_common"),
        )
        .filter("n_common >= 2")
        .drop("n_common")
    )


def _span_gap_micros() -> Column:
    """Return the microseconds between ``span`` and ``other_span``, or 0 if they overlap."""
    return F.expr(
        "greatest(span.first - other_span.last, other_span.first - span.last, 0)"
    )


def _join_within_window(
    left: DataFrame, right: DataFrame, keys: list[str], seconds: int
) -> DataFrame:
    """Join shares on ``keys`` across the same and adjacent slots, at most ``seconds`` apart."""
    exploded = left.withColumn(
        "slot", F.expr("explode(array(slot - 1, slot, slot + 1))")
    )
    matched = lookup_join(exploded, right, [*keys, "slot"]).withColumn(
        "gap", _span_gap_micros()
    )
    return matched.filter(F.col("gap") <= seconds * MICROS_PER_SECOND)


def _rename_as_other(shares: DataFrame) -> DataFrame:
    return shares.withColumnsRenamed({"author_id": "other_id", "span": "other_span"})


def _find_co_shares(shares: DataFrame, seconds: int) -> DataFrame:
    return (
        _join_within_window(shares, _rename_as_other(shares), ["url"], seconds)
        .filter("author_id < other_id")
        .groupBy(
            F.col("author_id").alias("author_a"), F.col("other_id").alias("author_b")
        )
        .agg(F.count_distinct("url").alias("n_urls"), F.min("gap").alias("gap"))
    )


def _find_co_shares_on_held_url(
    candidates: DataFrame, shares: DataFrame, authors: DataFrame, seconds: int
) -> DataFrame:
    """Check each candidate pair for a co-share of a held-out URL.

    Only the less popular of the two held-out URLs can be common to both authors. The join starts
    from the author with fewer shares.
    """
    pairs = candidates.select(*_AUTHOR_PAIR_COLUMNS)
    for side in "ab":
        author_stats = authors.toDF(f"author_{side}", f"held_{side}", f"n_{side}")
        pairs = lookup_join(pairs, author_stats, f"author_{side}", keys_from=candidates)
    probe_keys = pairs.selectExpr(
        *_AUTHOR_PAIR_COLUMNS,
        "least(held_a, held_b).url AS url",
        "IF(n_a <= n_b, author_a, author_b) AS author_id",
        "IF(n_a <= n_b, author_b, author_a) AS other_id",
    )
    probe_shares = lookup_join(probe_keys, shares, ["url", "author_id"])
    return (
        _join_within_window(
            probe_shares, _rename_as_other(shares), ["url", "other_id"], seconds
        )
        .groupBy(*_AUTHOR_PAIR_COLUMNS)
        .agg(F.lit(1).alias("n_urls"), F.min("gap").alias("gap"))
    )
