"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import bisect
import datetime

import pytest

from postloom.analytics import estimates, queries
from tests.datasets import collect_sorted_rows, run_sql

DEDUPLICATED_POSTS_SQL = (
    "(FROM staged_conversations QUALIFY seq = min(seq) OVER (PARTITION BY id)) posts"
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_hashtag_reach(spark, data_dir):
    sql = f"""SELECT tag, count(DISTINCT author_id) FROM staged_conversation_hashtags
              JOIN {DEDUPLICATED_POSTS_SQL} ON posts.id = conversation_id WHERE tag IS NOT NULL GROUP BY tag"""
    exact = dict(collect_sorted_rows(run_sql(data_dir, sql)))
    estimated = dict(collect_sorted_rows(queries.approx_hashtag_reach(spark, data_dir)))
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_rolling_authors(spark, data_dir):
    sql = f"""SELECT timezone('UTC', created_at)::DATE, language, list(author_id)
              FROM {DEDUPLICATED_POSTS_SQL} GROUP BY ALL"""
    daily_authors = {
        row[:2]: row[2] for row in collect_sorted_rows(run_sql(data_dir, sql))
    }
    estimated = collect_sorted_rows(queries.approx_rolling_authors(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (*key, len(ids)) for key, ids in daily_authors.items()
    ]
    for day, language, _, estimate in estimated:
        window_authors = [
            daily_authors.get((day - datetime.timedelta(lag), language), [])
            for lag in range(7)
        ]
        assert estimate == pytest.approx(
            len(set().union(*window_authors)), rel=0.03, abs=1
        )


def test_like_percentiles(spark, data_dir):
    sql = f"SELECT language, list(like_count) FROM {DEDUPLICATED_POSTS_SQL} WHERE like_count IS NOT NULL GROUP BY 1"
    likes = {
        language: sorted(counts)
        for language, counts in collect_sorted_rows(run_sql(data_dir, sql))
    }
    estimated = collect_sorted_rows(queries.approx_like_quantiles(spark, data_dir))
    expected_groups = [
        (language, p, len(likes[language])) for language in likes for p in (50, 90, 99)
    ]
    assert [row[:3] for row in estimated] == expected_groups
    for language, percentile, n, value in estimated:
        min_rank = likes[language].index(value) + 1
        max_rank = bisect.bisect(likes[language], value)
        tolerance = 0.001 * n + 1
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_hot_keys(spark, data_dir):
    sql = """
        SELECT name, value, count(*), (sum(count(*)) OVER (PARTITION BY name))::BIGINT FROM (
            SELECT 'author_id' AS name, author_id::VARCHAR AS value FROM staged_conversations
            UNION ALL SELECT 'parent_id', parent_id FROM staged_conversation_references
            UNION ALL SELECT 'context_entity_id', context_entity_id FROM staged_context_annotations
            UNION ALL SELECT 'tag', tag FROM staged_conversation_hashtags WHERE tag IS NOT NULL
        ) GROUP BY name, value"""
    hot_keys = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_hot_keys(spark, data_dir))
    }
    for name, value, n_rows, n_total in collect_sorted_rows(run_sql(data_dir, sql)):
        if (name, value) in hot_keys:
            assert n_rows >= 0.005 * n_total
            expected_count = pytest.approx(n_rows, abs=0.0005 * n_total)
            assert hot_keys.pop((name, value)) == (expected_count, n_total)
        else:
            assert n_rows < 0.01 * n_total
    assert not hot_keys


def test_hot_keys_when_cardinality_far_exceeds_counter_capacity(spark):
    df = spark.range(1_000_000, numPartitions=100).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
    )
    assert collect_sorted_rows(estimates.find_hot_keys(df, "key")) == [
        ("key", "-1", pytest.approx(10_000, abs=500), 1_000_000)
    ]
