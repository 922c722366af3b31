"""Test weighted budget allocation, shortfall redistribution and seeded sampling per leaf."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postloom.llm import queries, recipe
from postloom.llm.mixing import Level, allocate_budget, sample_mixture
from tests.datasets import collect_sorted_rows
from tests.llm.samples import split_words, stored, table, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, source string, length long"
LEVELS = [
    Level("domain", {"web": 3, "spam": 0}),
    Level("lang"),
    Level("source", {"b": 2}),
]


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (80, {"web/en/a": 10, "web/en/b": 20, "web/de/a": 30, "books/en/a": 20}),
        # One source is exhausted, and only its sibling absorbs the shortfall.
        (400, {"web/en/a": 110, "web/en/b": 40, "web/de/a": 150, "books/en/a": 100}),
        # An entire language is exhausted, but the ratio between domains is preserved.
        (800, {"web/en/a": 200, "web/en/b": 40, "web/de/a": 360, "books/en/a": 200}),
        (
            2_000,
            {"web/en/a": 200, "web/en/b": 40, "web/de/a": 600, "books/en/a": 1_160},
        ),
        (
            9_999,
            {"web/en/a": 200, "web/en/b": 40, "web/de/a": 600, "books/en/a": 2_000},
        ),
        (7, {"web/en/a": 1, "web/en/b": 1, "web/de/a": 3, "books/en/a": 2}),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, budget, expected
):
    available_tokens = {
        "web/en/a": 100,
        "web/en/b": 20,
        "web/de/a": 300,
        "books/en/a": 1_000,
        "spam/en/a": 9,
    }
    rows = [(path.split("/"), n_tokens) for path, n_tokens in available_tokens.items()]
    leaves_df = allocate_budget(
        table(spark, rows, "path array<string>, n_tokens long"), LEVELS, budget, 2
    )
    actual = dict(
        collect_sorted_rows(leaves_df.select(F.array_join("path", "/"), "budget"))
    )
    assert actual == expected | {"spam/en/a": 0}


def test_each_leaf_samples_full_epochs_then_a_partial_epoch(spark, at_scale):
    rows = [
        (n, ["hot", "hot", "hot", "small", None][n % 5], 1 + n * n % 23)
        for n in range(600)
    ]
    rows += [
        (600, "one", 4_000),
        (601, "hot", 0),
        (602, "hot", None),
        (None, "hot", 5),
        rows[3],
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "path", "identity", "epoch"
    )
    mixture = sample_mixture(
        docs_df, [Level("source")], F.col("length"), budget=8_000, max_epochs=3, seed=5
    )
    sampled_df = mixture.docs.select("doc_id", "source", "n_tokens", "epoch", "path")
    assert [row[0] for row in collect_sorted_rows(mixture.leaves.select("budget"))] == [
        2_000
    ] * 4

    doc_hash = F.xxhash64(F.lit(5), "doc_id", "length")
    doc_epochs_df = docs_df.filter("length > 0").withColumn(
        "epoch", F.explode(F.expr("array(0L, 1L, 2L)"))
    )
    sort_key = F.shiftrightunsigned(F.xxhash64(doc_hash, "epoch"), 1)
    ordered_counts = Counter(
        collect_sorted_rows(
            doc_epochs_df.select("epoch", sort_key, "doc_id", "source", "length")
        )
    )
    expected, cumulative_tokens = Counter(), Counter()
    for (epoch, _, doc_id, source, length), n_copies in ordered_counts.items():
        if cumulative_tokens[source] + n_copies * length / 2 <= 2_000:
            expected[doc_id, source, length, epoch, "mine"] = n_copies
        cumulative_tokens[source] += n_copies * length
    assert Counter(collect_sorted_rows(sampled_df)) == expected
    assert {(source, epoch) for _, source, _, epoch, _ in expected} >= {
        ("small", 1),
        (None, 1),
    }


@pytest.mark.parametrize(("rows", "budget"), [([], None), ([(1, "a", 5)], 0)])
def test_empty_input_or_zero_budget_returns_no_rows(spark, rows, budget):
    mixture = sample_mixture(
        table(spark, rows, DOCS_SCHEMA),
        [Level("source")],
        F.col("length"),
        budget=budget,
    )
    assert collect_sorted_rows(mixture.docs) == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        Level("source", {"a": -1})


def test_full_corpus_mixture_matches_domain_weights(spark, large_dir):
    token_counts = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in stored(large_dir, "documents")
    }
    tokens_by_domain = Counter()
    epochs_by_doc = defaultdict(list)
    for doc_id, domain, _, _, epoch, n_tokens in collect_sorted_rows(
        queries.source_mixing(spark, large_dir)
    ):
        assert n_tokens == token_counts[doc_id]
        tokens_by_domain[domain] += n_tokens
        epochs_by_doc[doc_id].append(epoch)
    assert {tuple(epochs) for epochs in epochs_by_doc.values()} == {
        (0,),
        (0, 1),
    } and len(epochs_by_doc) < len(token_counts)
    budget = recipe.BUDGET_SHARE * sum(token_counts.values())
    targets = {
        domain: weight * budget for domain, weight in recipe.LEVELS[0].weights.items()
    }
    assert tokens_by_domain == pytest.approx(targets, rel=0.03)
