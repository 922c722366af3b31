"""Test that quality metrics match a reference and cutoffs bound the false rejection rate."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from postloom.llm import quality, queries, risk
from tests.datasets import collect_sorted_rows
from tests.llm.samples import (
    documents,
    prose,
    split_words,
    stored,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
HOLDOUT_SCHEMA = "stratum string, score double, is_good boolean"


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_edge_case_metrics_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    rng = random.Random(2)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "<#> "], k=40)) for _ in range(40)
    ]
    boundary_text = f"v w x y z {prose(1, 40)} v w x y z"
    rows = with_edge_case_rows(
        [boundary_text, "ab c d e f a bc d e f", "x\n \n \nx\nx \nx", *repetitive_texts]
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "lang", "stratum", "kept"
    )
    evaluated_df = quality.evaluate_quality(
        docs_df, table(spark, [], "doc_id long, quality int")
    ).docs
    actual = collect_sorted_rows(
        evaluated_df.select(
            "doc_id", "text", *BASE_METRIC_COLUMNS, "kept", "cutoff", "stratum"
        )
    )
    expected_metrics = [(*row, *reference_base_metrics(row[1])) for row in rows]
    assert Counter(actual) == Counter(
        (*row, not row[-1], None, "mine") for row in expected_metrics
    )
    assert reference_base_metrics(boundary_text)[-2:] == (10, False)


def test_cutoffs_are_calibrated_per_stratum(spark, at_scale):
    def make_text(doc_id: int, n_symbols: int) -> str:
        return f"{prose(doc_id, 100)} {'#' * n_symbols}"

    doc_specs = [("code", 40, 1), ("code", 150, 0), (None, 0, 1), (None, 40, 0)]
    rows = [
        (n, make_text(n, doc_specs[n % 4][1]), doc_specs[n % 4][0]) for n in range(480)
    ]
    label_rows = [(n, doc_specs[n % 4][2]) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    rows.append((480, make_text(0, 150), "new"))
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    result = quality.evaluate_quality(
        docs_df, table(spark, label_rows, "doc_id long, quality int")
    )
    assert collect_sorted_rows(result.docs.select("doc_id", "kept")) == [
        (n, n % 2 == 0) for n in range(481)
    ]
    calibration_stats_df = result.cutoffs.select(
        "pooled", "n_good", "n_good_rejected", "n_bad_rejected"
    )
    assert collect_sorted_rows(calibration_stats_df) == [(False, 100, 0, 100)] * 2


def test_empty_input_returns_no_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, []), "lang")
    assert (
        collect_sorted_rows(
            quality.evaluate_quality(
                docs_df, table(spark, [], "doc_id long, quality int")
            ).docs
        )
        == []
    )


def test_binomial_tails_are_exact(spark):
    cases = [
        (0, 1),
        (0, 59),
        (1, 21),
        (3, 200),
        (21, 600),
        (420, 10_000),
        (499, 10_000),
    ]
    tails_df = table(spark, cases, "k long, n long").withColumn(
        "tail", risk.binomial_tail(F.col("k"), F.col("n"), 0.05)
    )
    for k, n, tail in collect_sorted_rows(tails_df):
        exact = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert tail == pytest.approx(float(exact), rel=1e-9)


def test_risk_bound_holds_in_every_stratum_when_good_and_bad_scores_overlap(spark):
    rng = random.Random(4)
    good_rows = [(str(n % 40), rng.random(), True) for n in range(12_000)]
    bad_rows = [(str(n % 40), 0.7 + 0.4 * rng.random(), False) for n in range(12_000)]
    candidate_cutoffs = [step / 100 for step in range(70, 101)]
    cutoffs_df = risk.calibrate_cutoffs(
        table(spark, good_rows + bad_rows, HOLDOUT_SCHEMA), candidate_cutoffs, 0.1, 0.95
    )
    true_risks = [
        1 - cutoff for (cutoff,) in collect_sorted_rows(cutoffs_df.select("cutoff"))
    ]
    assert len(true_risks) == 40 and 0.03 < max(true_risks) <= 0.1


def test_small_strata_are_pooled_for_calibration(spark):
    rows = [
        (stratum, 0.0, True)
        for stratum, n in {"a": 90, "b": 50, "c": 40}.items()
        for _ in range(n)
    ]
    holdout_df = table(
        spark, [*rows, ("a", 9.0, False), ("b", 3.5, False)], HOLDOUT_SCHEMA
    )
    cutoffs_df = risk.calibrate_cutoffs(holdout_df, [1, 2, 3, 4, 5], 0.05, 0.95)
    assert collect_sorted_rows(
        cutoffs_df.select("stratum", "pooled", "cutoff", "n_good")
    ) == [
        ("a", False, 3.0, 90),
        ("b", True, 2.0, 90),
        ("c", True, 2.0, 90),
    ]


def test_full_corpus_metrics_match_reference_and_low_quality_docs_are_rejected(
    spark, typical_dir
):
    actual = collect_sorted_rows(
        queries.quality_rules(spark, typical_dir).select(
            "doc_id", *BASE_METRIC_COLUMNS, "kept"
        )
    )
    expected_metrics = [
        (doc["doc_id"], *reference_base_metrics(doc["text"]))
        for doc in stored(typical_dir, "documents")
    ]
    assert [row[:-1] for row in actual] == sorted(expected_metrics)
    labels = {row["doc_id"]: row["quality"] for row in stored(typical_dir, "labels")}
    confusion_matrix = Counter(
        (labels.get(row[0]), row[-1]) for row in actual if not row[-2]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 10
    )
