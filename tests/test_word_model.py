"""Word models compute exact scores and materialize few rows per post, regardless of class count."""

from __future__ import annotations

import random
from collections import Counter

from postloom.learning import classifiers
from postloom.scratch import materialize
from tests.datasets import collect_sorted_rows


def test_word_shared_by_all_domains_does_not_materialize_post_domain_cross_product(
    spark, monkeypatch, tmp_path
):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(classifiers, "materialize", materialize_and_count)
    base_df = spark.range(600).selectExpr("id", "id div 10 AS domain")
    posts_df = base_df.selectExpr("id", "concat('about w', domain) AS content")
    contexts_df = base_df.selectExpr(
        "id AS conversation_id", "domain AS context_domain_id"
    )
    predictions_df = classifiers.predict_domain(
        posts_df, contexts_df, str(tmp_path / "model")
    )
    assert collect_sorted_rows(predictions_df) == [
        (n, True, n // 10) for n in range(0, 600, 5)
    ]
    assert max(row_counts) <= 600


def test_scores_match_reference_sums_across_blocks_and_layers(
    spark, at_scale, monkeypatch, tmp_path
):
    monkeypatch.setattr("postloom.learning.blocks.MAX_BLOCK_BYTES", 600)
    monkeypatch.setattr("postloom.learning.blocks.TEXTS_AT_ONCE", 7)
    rng = random.Random(1)

    def generate_text(vocab_size: int) -> str:
        return " ".join(
            f"w{rng.randrange(vocab_size)}" for _ in range(rng.randrange(6))
        )

    training_rows = [
        (rng.randrange(-70, 70) << 40, generate_text(30)) for _ in range(400)
    ]
    test_rows = [(n, generate_text(40)) for n in range(80)]
    test_rows += [
        (80, None),
        (81, "unseen"),
        (82, "w1 w2"),
        (82, "w2 w3"),
        (None, "w1"),
    ]
    training_df = spark.createDataFrame(training_rows, "label long, content string")
    model = classifiers.WordModel.train(training_df, str(tmp_path / "model"))
    priors = dict(collect_sorted_rows(model.priors))
    expected_sums = Counter()
    for word, label, weight in collect_sorted_rows(model.weights):
        for post_id, content in test_rows:
            if post_id is not None and word in (content or "").split():
                expected_sums[post_id, label] += weight

    test_df = spark.createDataFrame(test_rows, "id long, content string")
    assert collect_sorted_rows(model.evidence(test_df)) == sorted(
        (*key, total) for key, total in expected_sums.items()
    )
    assert collect_sorted_rows(model.predict(test_df).dropna(subset="id")) == [
        (
            n,
            min(
                (-expected_sums[n, label] - prior, label)
                for label, prior in priors.items()
            )[1],
        )
        for n in range(83)
    ]
