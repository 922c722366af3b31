"""Compute exact co-occurrence counts for item pairs that share at least two baskets.

Generating all pairs in a basket is infeasible if the basket is very large. A qualifying pair also
occurs in a second basket, so each item's largest basket can be excluded from pair generation
without missing a pair (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). A very large
basket then generates no pairs and is only probed for the candidate pairs found in other baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import lookup_join
from postloom.scratch import materialize, materialize_with_metric

# Baskets with more items are treated as large. This affects the query plan, never the result.
TILE_ITEMS = 64

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_cooccurring_pairs(basket_items: DataFrame) -> DataFrame:
    """Return ``item_a < item_b`` and ``n_baskets`` from materialized, distinct ``basket, item`` rows."""
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets, n_large = materialize_with_metric(
        basket_sizes.filter(F.col("size") > TILE_ITEMS), F.count("*")
    )
    pair_counts = (
        _count_pairs_with_large_baskets(basket_items, large_baskets)
        if n_large
        else _count_pairs(_build_small_basket_tiles(basket_items))
    )
    return pair_counts.filter(F.col("n_baskets") >= 2)


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    small_basket_items = lookup_join(basket_items, large_baskets, "basket", "left_anti")
    large_basket_items = materialize(lookup_join(basket_items, large_baskets, "basket"))
    largest_per_item = large_basket_items.groupBy("item").agg(
        F.max(F.struct("size", "basket")).alias("held")
    )
    prefix_items = lookup_join(large_basket_items, largest_per_item, "item").filter(
        "basket <> held.basket"
    )
    pair_counts = materialize(
        _count_pairs(
            _build_small_basket_tiles(small_basket_items).unionByName(
                _build_large_basket_tiles(prefix_items)
            )
        )
    )

    # Probe only the smaller excluded basket: if the larger held both items, it would be the largest for both.
    candidates = pair_counts
    for side in "ab":
        excluded_baskets = largest_per_item.toDF(f"item_{side}", f"held_{side}")
        candidates = lookup_join(
            candidates, excluded_baskets, f"item_{side}", keys_from=pair_counts
        )
    candidates = candidates.selectExpr(
        *_PAIR_COLUMNS,
        "least(held_a, held_b).basket AS basket",
        "IF(held_a < held_b, item_b, item_a) item",
    )
    matched_pairs = lookup_join(
        candidates, large_basket_items.drop("size"), ["basket", "item"], "left_semi"
    )
    return (
        pair_counts.unionByName(
            matched_pairs.select(*_PAIR_COLUMNS, F.lit(1).alias("n_baskets"))
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("n_baskets").alias("n_baskets"))
    )


def _build_small_basket_tiles(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(F.collect_list("item").alias("items"))
    return baskets.selectExpr("items AS down", "items AS across", "true AS diagonal")


def _build_large_basket_tiles(basket_items: DataFrame) -> DataFrame:
    """Hash each basket into buckets of about ``TILE_ITEMS`` and return one row per bucket pair."""
    buckets = (
        basket_items.withColumn("n_strips", F.ceil(F.col("size") / TILE_ITEMS))
        .groupBy(
            "basket", "n_strips", F.pmod(F.xxhash64("item"), "n_strips").alias("strip")
        )
        .agg(F.collect_list("item").alias("items"))
    )
    left = buckets.selectExpr(
        "basket",
        "strip AS i",
        "explode(sequence(strip, n_strips - 1)) AS j",
        "items AS down",
    )
    right = buckets.selectExpr(
        "basket", "explode(sequence(0, strip)) AS i", "strip AS j", "items AS across"
    )
    return left.join(right, ["basket", "i", "j"]).selectExpr(
        "down", "across", "i = j AS diagonal"
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    return (
        tiles.selectExpr("explode(down) AS x", "across", "diagonal")
        .selectExpr("x", "explode(across) AS y", "diagonal")
        .filter("x < y OR NOT diagonal")
        .groupBy(
            F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")
        )
        .agg(F.count("*").alias("n_baskets"))
    )
