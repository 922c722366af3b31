"""Discover topics in the text of posts with a mixture-of-unigrams model.

Posts are short, so each is assumed to have a single topic (Nigam et al., 2000). Training uses
expectation-maximization, alternating between per-post topic probabilities and per-topic word counts.
Both are distributed, so no posts or words are sampled out at any scale, and all sums are exact. Posts
stay in their blocks: an iteration shuffles only the weights and counts of each block's distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.learning.blocks import WordBlocks, flatten_to_numpy, iter_word_occurrences
from postloom.learning.common import MICROS_PER_UNIT, explode_words, word_weight
from postloom.operators.frames import repartition_if_few_files
from postloom.operators.joins import lookup_join
from postloom.operators.ranking import top_k_per_group
from postloom.scratch import IterationCheckpointer, materialize, materialize_with_metric

N_TOP_WORDS = 10
# A stop word is either frequent across all posts, or fairly frequent in the posts of one language
# while most of its occurrences are in that language.
_STOP_WORD_CONDITION = (
    "overall_share > 0.1 OR (language_share > 0.005 AND concentration > 0.9)"
)
_SMOOTHING = 40


def discover_topics(
    posts: DataFrame, model_path: str, k: int = 20, iterations: int = 10, seed: int = 1
) -> DataFrame:
    """Return each post's main ``topic``, its probability (``weight``) and its ``leading_words``.

    All three are null for a post that has only stop words and user names. The model is saved as
    a table of each ``word`` and its count per topic, in fixed-point millionths.
    """
    texts = posts.select("id", "language", "content")
    texts, n_posts = materialize_with_metric(texts, F.count("*"))
    blocks = WordBlocks.of(texts)
    blocks = replace(
        blocks,
        words=materialize(_filter_informative_words(blocks.words, texts, n_posts)),
    )
    topic_columns = [f"topic_{index}" for index in range(k)]
    blocks.texts.persist()
    try:
        counts, weighted_blocks = _train(blocks, topic_columns, iterations, seed)
        assignments = weighted_blocks.apply(
            _assign_main_topics, f"{blocks.id_field}, topic int, weight double"
        )
        post_topics = materialize(texts.select("id").join(assignments, "id", "left"))
    finally:
        blocks.texts.unpersist()
    counts.write.parquet(model_path)
    with_top_words = lookup_join(
        post_topics, materialize(_get_top_words(counts, topic_columns)), "topic", "left"
    )
    return with_top_words.select("id", "topic", "weight", "leading_words")


def _filter_informative_words(
    words: DataFrame, texts: DataFrame, n_posts: int
) -> DataFrame:
    """Keep the rows whose ``word`` is neither a user name nor a stop word of ``texts``."""
    occurrences = repartition_if_few_files(texts, "id").select(
        "language", explode_words()
    )
    language_counts = texts.groupBy("language").agg(
        F.count("*").alias("language_posts")
    )
    stop_words = (
        lookup_join(
            occurrences.groupBy("language", "word").count(),
            language_counts,
            "language",
            keys_from=texts,
        )
        .groupBy("word")
        .agg(
            (F.sum("count") / max(n_posts, 1)).alias("overall_share"),
            F.max(F.col("count") / F.col("language_posts")).alias("language_share"),
            (F.max("count") / F.sum("count")).alias("concentration"),
        )
        .filter(_STOP_WORD_CONDITION)
    )
    return lookup_join(
        words.filter("word NOT LIKE '@%'"), materialize(stop_words), "word", "left_anti"
    )


def _train(
    blocks: WordBlocks, topic_columns: list[str], iterations: int, seed: int
) -> tuple[DataFrame, WordBlocks]:
    """Return the final word counts by topic, and the blocks with the resulting word ``weights``."""
    initial_scores = (
        F.expr(f"pmod(xxhash64(id, {seed}, '{topic}'), {3 * MICROS_PER_UNIT})")
        for topic in topic_columns
    )
    weighted_blocks = replace(
        blocks, texts=blocks.texts.withColumn("drawn", F.array(*initial_scores))
    )
    schema = ", ".join(["word string", *(f"{topic} long" for topic in topic_columns)])
    sums = [F.sum(topic).alias(topic) for topic in topic_columns]
    checkpointer = IterationCheckpointer()
    for _ in range(iterations):
        block_counts = weighted_blocks.apply(
            partial(_count_words_by_topic, k=len(topic_columns)), schema
        )
        word_counts = block_counts.groupBy("word").agg(*sums)
        counts, totals = checkpointer.store_measured(
            word_counts, F.array(*map(F.sum, topic_columns))
        )
        topic_sizes = [(total or 0) + 1 for total in totals]
        weights = [
            word_weight(
                F.col(topic) / MICROS_PER_UNIT, size / sum(topic_sizes), _SMOOTHING
            ).cast("int")
            for topic, size in zip(topic_columns, topic_sizes)
        ]
        weighted_blocks = blocks.knowing(
            counts.select("word", F.array(*weights).alias("weights")), "word"
        )
    return counts, weighted_blocks


def _count_words_by_topic(texts: pa.Table, words: pa.Table, k: int) -> Iterator[list]:
    """Count a block's words by topic, using the random initial scores until words have weights."""
    weights = (
        _to_topic_matrix(words["weights"]) if "weights" in words.column_names else None
    )
    counts = np.zeros((k, len(words)), np.int64)
    for occurrences in iter_word_occurrences(texts, words):
        if weights is None:
            topic_probs = (
                _softmax_fixed_point(_to_topic_matrix(occurrences.texts["drawn"]))
                * occurrences.texts["copies"].to_numpy()
            )
        else:
            topic_probs = _softmax_fixed_point(occurrences.sum_by_text(weights))
        occurrences.add_by_word(topic_probs, counts)
    yield [words["word"], *counts]


def _assign_main_topics(texts: pa.Table, words: pa.Table) -> Iterator[list]:
    """Yield each post's most likely topic and its probability. Ties go to the lowest topic index."""
    weights = _to_topic_matrix(words["weights"])
    for occurrences in iter_word_occurrences(texts, words):
        topic_probs = _softmax_fixed_point(occurrences.sum_by_text(weights))
        yield [
            occurrences.texts["id"],
            topic_probs.argmax(axis=0),
            topic_probs.max(axis=0) / MICROS_PER_UNIT,
        ]


def _to_topic_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert lists of one number per topic into a matrix with a row per topic."""
    return np.ascontiguousarray(flatten_to_numpy(lists).reshape(len(lists) or 1, -1).T)


def _softmax_fixed_point(scores: np.ndarray) -> np.ndarray:
    """Apply softmax to each post's column of log scores. Input and output are in millionths."""
    exp_scores = np.exp((scores - scores.max(axis=0)) / MICROS_PER_UNIT)
    return np.floor(exp_scores / sum(exp_scores) * MICROS_PER_UNIT).astype(np.int64)


def _get_top_words(counts: DataFrame, topic_columns: list[str]) -> DataFrame:
    """Return each topic's top words, ranked by both frequency in the topic and specificity to it."""
    topic_word_counts = counts.selectExpr(
        "word",
        f"{' + '.join(topic_columns)} AS overall",
        f"posexplode(array({', '.join(topic_columns)})) AS (topic, own)",
    )
    order = [F.expr("own / overall * own").desc(), "word"]
    ranked = top_k_per_group(topic_word_counts, ["topic"], order, N_TOP_WORDS).groupBy(
        "topic"
    )
    return ranked.agg(
        F.expr("sort_array(collect_list(struct(rank, word))).word AS leading_words")
    )
