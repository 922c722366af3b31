"""Topic training avoids token-level shuffles and gives the same results for any block size."""

from __future__ import annotations

import re

from postloom.learning.topics import discover_topics
from postloom.scratch import IterationCheckpointer
from tests.datasets import collect_sorted_rows


def make_topic_posts(spark, n_posts: int):
    words_expr = "transform(sequence(1, 10), n -> concat('s', id % 20, 'w', n))"
    return spark.range(n_posts).selectExpr(
        "id", "string(id % 3) AS language", f"array_join({words_expr}, ' ') AS content"
    )


def test_training_iteration_does_not_shuffle_a_row_per_token(
    spark, at_scale, monkeypatch, capsys, tmp_path
):
    original_store_measured = IterationCheckpointer.store_measured

    def explain_and_store(checkpointer, df, metric):
        df.collect()
        df.explain("formatted")
        return original_store_measured(checkpointer, df, metric)

    monkeypatch.setattr(IterationCheckpointer, "store_measured", explain_and_store)
    posts_df = make_topic_posts(spark, 3_000)
    topics_df = discover_topics(posts_df, str(tmp_path / "model"), k=3, iterations=2)
    assert topics_df.dropna().count() == 3_000
    shuffle_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_counts)) <= 3_000


def test_topics_are_independent_of_block_size(spark, monkeypatch, tmp_path):
    edge_cases = [
        (-1, "0", None),
        (-2, "0", ""),
        (-3, "0", "@al"),
        (None, "0", "s1w1"),
        (7, "0", "s2w1"),
    ]
    posts_df = make_topic_posts(spark, 300)
    posts_df = posts_df.union(
        spark.createDataFrame(edge_cases, "id long, language string, content string")
    )
    single_block_rows = collect_sorted_rows(
        discover_topics(posts_df, str(tmp_path / "whole"), k=3, iterations=2)
    )
    assert len(single_block_rows) == 305
    assert {row[0] for row in single_block_rows if row[1] is None} == {-1, -2, -3, None}

    monkeypatch.setattr("postloom.learning.blocks.MAX_BLOCK_BYTES", 4_000)
    monkeypatch.setattr("postloom.learning.blocks.TEXTS_AT_ONCE", 7)
    assert (
        collect_sorted_rows(
            discover_topics(posts_df, str(tmp_path / "cut"), k=3, iterations=2)
        )
        == single_block_rows
    )
