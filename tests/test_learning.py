"""Test that models beat baselines on held-out posts, avoid leakage and handle small datasets."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postloom.learning import classifiers, likes, queries, recommender, segments, topics
from postloom.learning.common import is_held_out
from postloom.model.tables import AUTHORS, PROFILE_COUNT_COLUMNS, REFERENCES
from postloom.sources.dataset import Dataset
from tests.datasets import collect_sorted_rows, run_sql


def read_domains_by_post(data_dir: str) -> dict[int, list[int]]:
    sql = """SELECT conversation_id, list(DISTINCT context_domain_id)
             FROM staged_context_annotations
             WHERE conversation_id IN (SELECT id FROM staged_conversations) GROUP BY 1"""
    return dict(collect_sorted_rows(run_sql(data_dir, sql)))


def read_post_ids(data_dir: str) -> list[int]:
    return sorted(
        set(run_sql(data_dir, "SELECT id FROM staged_conversations")[0].to_pylist())
    )


def split_tags_by_author(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    sql = """SELECT author_id, tag, posts.id % 5 = 0 FROM staged_conversation_hashtags
             JOIN (SELECT id, arg_min(author_id, seq) AS author_id FROM staged_conversations
                   GROUP BY id) posts ON posts.id = conversation_id WHERE tag IS NOT NULL"""
    train_tags = defaultdict(set)
    held_out_tags = defaultdict(set)
    for author_id, tag, in_holdout in collect_sorted_rows(run_sql(data_dir, sql)):
        (held_out_tags if in_holdout else train_tags)[author_id].add(tag)
    return train_tags, held_out_tags


def test_sensitive_posts_score_higher_without_label_leakage(
    spark, typical_dir, tmp_path
):
    predictions = collect_sorted_rows(queries.predict_sensitive(spark, typical_dir))
    assert [row[0] for row in predictions] == [
        n for n in read_post_ids(typical_dir) if n % 5 == 0
    ]
    positive_scores, negative_scores = (
        [row[2] for row in predictions if row[1] is label] for label in (True, False)
    )
    assert np.mean(np.subtract.outer(positive_scores, negative_scores) > 0) >= 0.8

    flipped_label = F.col("possibly_sensitive") != is_held_out()
    posts_df = (
        Dataset(spark, typical_dir)
        .posts()
        .withColumn("possibly_sensitive", flipped_label)
    )
    rescored_df = classifiers.predict_sensitive(
        posts_df.repartition(5), str(tmp_path / "model")
    )
    assert collect_sorted_rows(rescored_df) == [
        (post_id, not label, score) for post_id, label, score in predictions
    ]


def test_single_class_training_set_predicts_base_rate(spark, tmp_path):
    posts_df = spark.range(11).selectExpr(
        "id", "'' AS content", "id <> 5 AS possibly_sensitive"
    )
    predictions_df = classifiers.predict_sensitive(posts_df, str(tmp_path / "model"))
    assert collect_sorted_rows(predictions_df) == [
        (0, True, 1.0),
        (5, False, 1.0),
        (10, True, 1.0),
    ]


def test_posts_without_shared_words_get_base_rate(spark, tmp_path):
    posts_df = spark.range(6).selectExpr(
        "id", "string(id) AS content", "id < 3 AS possibly_sensitive"
    )
    predictions_df = classifiers.predict_sensitive(posts_df, str(tmp_path / "model"))
    assert collect_sorted_rows(predictions_df) == [(0, True, 0.5), (5, False, 0.5)]


def test_domain_predictions_beat_most_frequent_class_baseline(spark, typical_dir):
    domains_by_post = read_domains_by_post(typical_dir)
    train_ids = {post_id for post_id in domains_by_post if post_id % 5}
    predictions = collect_sorted_rows(
        queries.predict_context_domain(spark, typical_dir)
    )
    expected_posts = [
        (n, n in domains_by_post)
        for n in read_post_ids(typical_dir)
        if n not in train_ids
    ]
    assert [row[:2] for row in predictions] == expected_posts
    domain_counts = Counter(
        itertools.chain(*(domains_by_post[post_id] for post_id in train_ids))
    )
    assert {row[2] for row in predictions} <= domain_counts.keys()
    eval_pairs = [
        (domains_by_post[post_id], predicted)
        for post_id, held_out, predicted in predictions
        if held_out
    ]
    baseline_hits = sum(
        domain_counts.most_common(1)[0][0] in labels for labels, _ in eval_pairs
    )
    assert (
        sum(predicted in labels for labels, predicted in eval_pairs)
        >= 1.5 * baseline_hits
    )


def test_predicts_rarest_of_many_domains(spark, tmp_path):
    base_df = spark.range(3_000).selectExpr("id", "id div 10 AS domain")
    posts_df = base_df.selectExpr("id", "concat('about w', domain) AS content")
    contexts_df = base_df.selectExpr(
        "id AS conversation_id", "domain AS context_domain_id"
    )
    predictions_df = classifiers.predict_domain(
        posts_df, contexts_df.filter("id < 2995"), str(tmp_path / "model")
    )
    assert {(row[0] // 10, row[2]) for row in collect_sorted_rows(predictions_df)} == {
        (n, n) for n in range(300)
    }


def test_rare_word_in_large_vocabulary_affects_score(spark, tmp_path):
    common_words_sql = (
        "array_join(transform(sequence(1, 40000), n -> concat('w', n)), ' ')"
    )
    content_sql = f"IF(id % 5 = 0, '', {common_words_sql}) || IF(id < 2, ' zzz', '')"
    posts_df = spark.range(6).selectExpr(
        "id", f"{content_sql} AS content", "id < 3 AS possibly_sensitive"
    )
    with_word, without_word = collect_sorted_rows(
        classifiers.predict_sensitive(posts_df, str(tmp_path / "model"))
    )
    assert with_word[2] > without_word[2] == 0.5


def test_like_predictions_beat_mean_baseline_without_label_leakage(
    spark, typical_dir, tmp_path
):
    dataset = Dataset(spark, typical_dir)
    _, actual, predicted = np.array(
        collect_sorted_rows(queries.predict_likes(spark, typical_dir))
    ).T
    train_df = dataset.posts().filter("like_count >= 0").filter(~is_held_out())
    train_mean = train_df.agg(F.avg(F.log1p("like_count"))).first()[0]
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).mean() <= 0.6 * np.abs(train_mean - actual).mean()

    masked_like_count = F.when(is_held_out() & (F.col("like_count") > 0), 0).otherwise(
        F.col("like_count")
    )
    posts_df = dataset.posts().withColumn("like_count", masked_like_count)
    other_args = (
        dataset.staged(AUTHORS),
        dataset.staged(REFERENCES),
        str(tmp_path / "model"),
    )
    masked_predictions = [
        row[2]
        for row in collect_sorted_rows(likes.predict_likes(posts_df, *other_args))
    ]
    assert masked_predictions == pytest.approx(predicted)


def test_author_clusters_are_compact_and_deterministic(spark, typical_dir):
    assignments = collect_sorted_rows(queries.cluster_authors(spark, typical_dir))
    assert assignments == collect_sorted_rows(
        queries.cluster_authors(spark, typical_dir)
    )
    sql = f"SELECT id, {', '.join(PROFILE_COUNT_COLUMNS)} FROM staged_authors"
    counts_by_author = {
        row[0]: row[1:] for row in collect_sorted_rows(run_sql(typical_dir, sql))
    }
    validity_by_author = {
        author_id: None not in counts and min(counts) >= 0
        for author_id, counts in counts_by_author.items()
    }
    assert [(*row[:2], row[2] is not None) for row in assignments] == [
        (author_id, is_valid, is_valid)
        for author_id, is_valid in validity_by_author.items()
    ]
    features = np.log1p([counts_by_author[row[0]] for row in assignments if row[1]])
    cluster_ids = np.array([row[2] for row in assignments if row[1]])
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    nearest_cluster_ids = (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert np.mean(nearest_cluster_ids == cluster_ids) >= 0.98
    assert ((features - centroids[cluster_ids]) ** 2).mean() <= 0.35 * features.var(
        axis=0
    ).mean()


def test_segments_and_topics_are_independent_of_parallelism(
    spark, typical_dir, configure, monkeypatch, tmp_path
):
    dataset, results = Dataset(spark, typical_dir), []
    for parallelism in (4, 8, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        configure("spark.sql.shuffle.partitions", parallelism)
        segments_df = segments.segment_authors(
            dataset.staged(AUTHORS).repartition(parallelism)
        )
        posts_df = dataset.posts().repartition(parallelism)
        model_dir = str(tmp_path / str(parallelism))
        topics_df = topics.discover_topics(posts_df, model_dir, k=3, iterations=2)
        results.append(
            (collect_sorted_rows(segments_df), collect_sorted_rows(topics_df))
        )
    assert results[0] == results[1] == results[2]


def run_and_check_recommender(spark, data_dir: str) -> dict[int, list[str]]:
    """Return recommendations by author, asserting each gets five unused tags or all that remain."""
    train_tags, _ = split_tags_by_author(data_dir)
    known_tags = set().union(*train_tags.values())
    recommendations = {author_id: [] for author_id in train_tags}
    for author_id, rank, tag in collect_sorted_rows(
        queries.recommend_hashtags(spark, data_dir)
    ):
        recommendations[author_id].append(tag)
        assert rank == len(recommendations[author_id])
    for author_id, used_tags in train_tags.items():
        assert len(recommendations[author_id]) == min(
            5, len(known_tags) - len(used_tags)
        )
        assert len(recommendations[author_id]) == len(
            known_tags.intersection(recommendations[author_id]) - used_tags
        )
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train_tags, held_out_tags = split_tags_by_author(large_dir)
    tag_counts = Counter(itertools.chain(*train_tags.values()))
    ranked_tags = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))
    hits = baseline_hits = 0
    for author_id, recommended_tags in run_and_check_recommender(
        spark, large_dir
    ).items():
        popular_tags = itertools.islice(
            (tag for tag in ranked_tags if tag not in train_tags[author_id]), 5
        )
        hits += not held_out_tags[author_id].isdisjoint(recommended_tags)
        baseline_hits += not held_out_tags[author_id].isdisjoint(popular_tags)
    assert hits > 1.2 * baseline_hits


def test_returns_fewer_recommendations_when_candidates_are_exhausted(
    spark, awkward_dir, at_scale
):
    assert min(map(len, run_and_check_recommender(spark, awkward_dir).values())) < 5


def test_recommender_avoids_pair_explosion_on_posts_with_many_shared_tags(spark):
    posts_df = spark.range(3).selectExpr("id", "id AS author_id")
    post_tags_df = spark.range(100_001).selectExpr(
        "id", "id div 50000 AS conversation_id", "string(id % 50000) AS tag"
    )
    recommendations = collect_sorted_rows(
        recommender.recommend_hashtags(posts_df, post_tags_df)
    )
    assert recommendations == [(2, rank, str(rank)) for rank in range(1, 6)]


def test_unsupervised_topics_align_with_context_domains(spark, large_dir):
    assignments = collect_sorted_rows(queries.discover_topics(spark, large_dir))
    domains_by_post = read_domains_by_post(large_dir)
    assert [row[0] for row in assignments] == read_post_ids(large_dir)
    assert all(
        len(words) == 10 and 0 < weight <= 1
        for _, _, weight, words in assignments
        if words
    )
    domain_counts_by_topic = defaultdict(Counter)
    for post_id, topic, _, _ in assignments:
        domain_counts_by_topic[topic].update(domains_by_post.get(post_id, []))
    top_domain_hits = sum(
        max(counts.values(), default=0) for counts in domain_counts_by_topic.values()
    )
    assert top_domain_hits > 1.5 * max(
        sum(domain_counts_by_topic.values(), Counter()).values()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_sensitive,
        queries.predict_context_domain,
        queries.predict_likes,
        queries.cluster_authors,
        queries.discover_topics,
    ],
)
def test_returns_unique_ids_for_edge_cases_and_no_rows_for_empty_input(
    spark, awkward_dir, empty_dir, query
):
    ids = [row[0] for row in collect_sorted_rows(query(spark, awkward_dir))]
    assert len(ids) == len(set(ids)) > 0
    assert collect_sorted_rows(query(spark, empty_dir)) == []
