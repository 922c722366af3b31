"""Test the generic operators against plain Python, including code paths used only at scale."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postloom.model.tables import (
    AUTHORS,
    CONTEXT_DOMAINS,
    CONVERSATION_HASHTAGS,
    CONVERSATIONS,
    HASHTAGS,
    REFERENCES,
)
from postloom.operators import cooccurrence, numbering
from postloom.operators.dedup import deduplicate_by_first_occurrence, deduplicate
from postloom.operators.frames import conform_to_schema
from postloom.operators.integrity import IntegrityError, validate_integrity, violations
from postloom.operators.joins import lookup_join
from postloom.operators.ranking import compute_exact_percentiles
from postloom.scratch import materialize
from tests.datasets import collect_sorted_rows


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), st.integers(0, 2**40), min_size=50
    )
)
def test_prefix_sums_support_arbitrary_sort_keys(spark, weights):
    df = spark.createDataFrame(list(weights.items()), "seq bigint, weight bigint")
    result_df = numbering.add_prefix_sums(df, "seq", {"before": F.col("weight")})
    assert collect_sorted_rows(result_df) == [
        (
            seq,
            weights[seq],
            sum(weights[other_seq] for other_seq in weights if other_seq < seq),
        )
        for seq in sorted(weights)
    ]


def test_row_numbers_are_correct_when_blocks_exceed_single_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "MAX_TOP_BLOCKS", 4)
    seqs = sorted(
        {sign * 3**k + n for sign in (-1, 1) for k in range(39) for n in range(5)}
    )
    df = spark.createDataFrame([(seq,) for seq in reversed(seqs)], "seq bigint")
    assert collect_sorted_rows(numbering.add_row_number(df, "seq", "n")) == list(
        zip(seqs, itertools.count(1))
    )


def test_deduplicate_does_not_fill_nulls_from_other_duplicates(spark):
    duplicates = [(1, 5, "a", None), (1, 2, None, "b"), (1, 3, "c", "d")]
    df = spark.createDataFrame(duplicates, "id int, seq int, x string, y string")
    assert collect_sorted_rows(deduplicate(df, "id")) == [(1, 2, None, "b")]
    assert collect_sorted_rows(deduplicate(df, "id", order=[F.desc("seq")])) == [
        (1, 5, "a", None)
    ]


def test_first_occurrence_breaks_seq_ties_by_position(spark):
    rows = [(1, "late", 7, 3), (1, "early", 7, 2), (1, "late", 8, 1)]
    occurrences_df = spark.createDataFrame(
        rows, "id int, name string, seq int, pos int"
    )
    assert collect_sorted_rows(
        deduplicate_by_first_occurrence(occurrences_df, "id").select("name")
    ) == [("early",)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, at_scale, how):
    skewed_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(600).selectExpr("id div 2 AS key", "id AS parent")
    assert collect_sorted_rows(
        lookup_join(skewed_df, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_lookup_join_distributes_skewed_key_across_partitions(
    spark, at_scale, configure
):
    def get_max_partition_fraction(joined_df) -> float:
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
        return max(partition_sizes) / sum(partition_sizes)

    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    lookup_df = spark.range(90_000).toDF("key")
    assert get_max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.4
    assert get_max_partition_fraction(lookup_join(skewed_df, lookup_df, "key")) < 0.2


def test_percentiles_are_exact_across_value_buckets(spark):
    rng = random.Random(1)
    groups = {
        n: [int(rng.gauss(0, 9_000)) // 50 for _ in range(n)] for n in (1, 2, 10, 333)
    }
    groups[0] = [rng.randrange(-(10**6), 10**6) for _ in range(500)] + [4_096] * 250
    value_counts = [
        (g, value, n) for g in groups for value, n in Counter(groups[g]).items()
    ]
    histogram_df = spark.createDataFrame(
        value_counts, "g int, value bigint, count bigint"
    )
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    assert collect_sorted_rows(
        compute_exact_percentiles(histogram_df, ["g"], "value", percentiles)
    ) == [
        (
            g,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for g, values in sorted(groups.items())
    ]


def test_cooccurrence_counts_are_exact_with_multiple_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 4)
    rng = random.Random(2)
    baskets = [
        rng.sample(range(60), size)
        for size in [55, 20, 20, 9, 5, 4, 4, *[3, 2, 1] * 15]
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = materialize(
        spark.createDataFrame(basket_items, "basket int, item int")
    )
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    expected = sorted((*pair, n) for pair, n in pair_counts.items() if n >= 2)
    assert (
        collect_sorted_rows(cooccurrence.find_cooccurring_pairs(basket_items_df))
        == expected
    )


def test_cooccurrence_avoids_pair_explosion_on_huge_basket(spark):
    huge_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(1_000).selectExpr("id div 2 AS basket", "id AS item")
    pairs_df = cooccurrence.find_cooccurring_pairs(
        materialize(huge_basket_df.union(small_baskets_df))
    )
    assert collect_sorted_rows(pairs_df) == [
        (item, item + 1, 2) for item in range(0, 1_000, 2)
    ]


@pytest.mark.parametrize(
    ("table", "extra_row", "expected"),
    [
        (HASHTAGS, (9, None), None),
        (CONVERSATION_HASHTAGS, (9, 1, None), None),
        (HASHTAGS, (5, "b"), ("primary key hashtags.id", 1, 5)),
        (HASHTAGS, (9, "a"), ("unique hashtags.tag", 1, 5)),
        (HASHTAGS, (None, "b"), ("not null hashtags.id", 1, None)),
        (CONTEXT_DOMAINS, (9, None, ""), ("not null context_domains.name", 1, 9)),
        (
            CONTEXT_DOMAINS,
            (9, "n" * 256, ""),
            ("max length context_domains.name", 1, 9),
        ),
        (
            CONVERSATION_HASHTAGS,
            (9, 1, 7),
            ("foreign key conversation_hashtags.hashtag_id", 1, 7),
        ),
    ],
)
def test_validate_integrity_reports_single_invalid_row(
    spark, table, extra_row, expected
):
    rows_by_table = {
        HASHTAGS: [(5, "a"), (6, None)],
        CONVERSATION_HASHTAGS: [(5, 1, 5), (6, 1, 5), (7, 1, None)],
        CONTEXT_DOMAINS: [(7, "n" * 255, None)],
    }
    rows_by_table[table].append(extra_row)
    table_dfs = {
        model.name: spark.createDataFrame(rows_by_table[model], model.schema)
        for model in rows_by_table
    }
    if expected is None:
        validate_integrity(table_dfs, list(rows_by_table))
        return
    with pytest.raises(IntegrityError) as exc_info:
        validate_integrity(table_dfs, list(rows_by_table))
    assert exc_info.value.violations == [expected]


def test_reports_violations_for_every_constraint_type(spark):
    def make_table_df(model, rows, columns):
        return conform_to_schema(spark.createDataFrame(rows, columns), model.schema)

    post_rows = [
        (1, 1, "en"),
        (1, 1, "en"),
        (2, 8, "long"),
        (3, 9, "en"),
        (4, None, "en"),
    ]
    table_dfs = {
        AUTHORS.name: make_table_df(AUTHORS, [(1,), (None,)], "id int"),
        HASHTAGS.name: make_table_df(
            HASHTAGS, [(5, "a"), (6, "a"), (7, None), (8, None)], ["id", "tag"]
        ),
        CONVERSATIONS.name: make_table_df(
            CONVERSATIONS, post_rows, ["id", "author_id", "language"]
        )
        .fillna({"content": "", "source": "", "possibly_sensitive": False})
        .withColumn("created_at", F.timestamp_seconds("id")),
        REFERENCES.name: make_table_df(
            REFERENCES, [(1, 2, 5, "quoted")], REFERENCES.columns
        ),
    }
    assert collect_sorted_rows(
        violations(table_dfs, [AUTHORS, HASHTAGS, CONVERSATIONS, REFERENCES])
    ) == [
        ("foreign key conversation_references.parent_id", 1, 5),
        ("foreign key conversations.author_id", 2, 8),
        ("max length conversations.language", 1, 2),
        ("not null authors.id", 1, None),
        ("not null conversations.author_id", 1, 4),
        ("primary key conversations.id", 1, 1),
        ("unique hashtags.tag", 1, 5),
    ]
