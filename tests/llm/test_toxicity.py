"""Tests that the toxicity classifier learns from positive and unlabelled data and generalizes to unseen texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postloom.llm import positive_unlabelled, queries, toxicity
from postloom.llm.positive_unlabelled import Examples
from tests.datasets import collect_sorted_rows
from tests.llm.samples import (
    documents,
    prose,
    stored,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def collect_scores(docs_df, model) -> list[tuple]:
    return collect_sorted_rows(docs_df.select("doc_id", model.score("text")))


def test_flags_unlabelled_toxic_documents_from_few_positives(spark):
    # The insult is made up for the test.
    texts = [prose(n, 30) + " You GRUMBLEFINK!" * (n % 5 == 0) for n in range(500)]
    rows = [*with_edge_case_rows(texts), (1_000, f"{prose(1, 3_000)} grumblefinks")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "id", "version", "hashes", "toxic"
    )
    labels = [(n, 1) for n in range(0, 200, 5)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9_999, 1),
    ]
    train_params = {"prior": 0.2, "max_positives": 35, "max_unlabelled": 450}
    model = toxicity.train(docs_df, table(spark, labels, LABELS_SCHEMA), **train_params)
    scores = collect_scores(docs_df, model)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    flagged_ids = {doc_id for doc_id, score in scores if score >= 0.5}
    assert flagged_ids - {1_000} == {None, *range(0, 500, 5)}
    assert dict(scores)[1_000] > 10 * dict(scores)[509]
    assert dict(scores)[500] == dict(scores)[501]

    retrained_model = toxicity.train(
        docs_df.repartition(3), table(spark, labels, LABELS_SCHEMA), **train_params
    )
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize("texts", [[], [None, "a few words"]])
def test_flags_nothing_without_positive_labels(spark, texts):
    docs_df = documents(spark, list(enumerate(texts)))
    scores = collect_scores(
        docs_df, toxicity.train(docs_df, table(spark, [(0, 0)], LABELS_SCHEMA))
    )
    assert [round(score, 6) for _, score in scores] == [0] * len(texts)


def test_predicts_prior_when_training_texts_are_empty(spark):
    docs_df = documents(spark, [(0, None), (1, ""), (2, " ")])
    scores = collect_scores(
        docs_df,
        toxicity.train(docs_df, table(spark, [(0, 1), (1, 0), (2, 0)], LABELS_SCHEMA)),
    )
    assert [score for _, score in scores] == pytest.approx([1 / 3] * 3, abs=0.01)


def test_risk_stays_non_negative_when_overfitting_positives():
    n_examples, prior = 220, 0.3
    feature_indices = np.arange(n_examples)
    constant_feature = np.ones((n_examples, 1))
    examples = Examples(
        feature_indices, np.arange(n_examples + 1), constant_feature, n_examples
    )
    is_positive = feature_indices < 20
    weights = positive_unlabelled.fit(examples, is_positive, ~is_positive, prior)
    negative_class_loss = np.logaddexp(0, examples.margins(weights))
    assert (
        negative_class_loss[~is_positive].mean()
        - prior * negative_class_loss[is_positive].mean()
        > -0.01
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir)
    actual = collect_sorted_rows(
        scored_df.withColumn("agrees", F.expr("predicted = int(score >= 0.5)"))
    )
    ids = sorted(doc["doc_id"] for doc in stored(large_dir, "documents"))
    expected = [(doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0, True) for doc_id in ids]
    assert [(row[0], row[1], row[4]) for row in actual] == expected
    labels = {row["doc_id"]: row["toxic"] for row in stored(large_dir, "labels")}
    held_out_pairs = [
        (labels[row[0]], row[3]) for row in actual if row[1] and row[0] in labels
    ]
    y_true, y_pred = np.array(held_out_pairs, bool).T
    assert y_pred[y_true].mean() >= 0.85 and y_true[y_pred].mean() >= 0.9
