"""Naive Bayes text classifiers for posts.

The model is a table with one weight per observed word and class pair. It is joined to the distinct
words of each block of posts, so it scales to any number of words and classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.learning.blocks import (
    WordBlocks,
    flatten_to_numpy,
    get_parent_indices,
    iter_word_occurrences,
)
from postloom.learning.common import (
    MICROS_PER_UNIT,
    explode_words,
    to_fixed_point,
    is_held_out,
    word_weight,
)
from postloom.operators.frames import repartition_if_few_files, union_all
from postloom.operators.joins import lookup_join
from postloom.scratch import materialize, materialize_with_metric

_SMOOTHING = 100
_CLASSES_PER_LAYER = 64


@dataclass(frozen=True)
class WordModel:
    """Log priors (``label, prior``) and log weights (``word, label, weight``), in millionths."""

    priors: DataFrame
    weights: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, folder: str) -> WordModel:
        """Train on ``content`` and an integer ``label``, then save and reload the model."""
        word_counts = (
            examples.select("label", explode_words()).groupBy("word", "label").count()
        )
        counts, total_count = materialize_with_metric(word_counts, F.sum("count"))
        class_shares = counts.groupBy("label").agg(
            (F.sum("count") / (total_count or 1)).alias("share")
        )
        weight = word_weight(F.col("count"), F.col("share"), _SMOOTHING).alias("weight")
        weights = lookup_join(counts, class_shares, "label").select(
            "word", "label", weight
        )
        weights.write.parquet(f"{folder}/weights")
        priors = examples.groupBy("label").agg(
            to_fixed_point(F.log(F.count("*"))).alias("prior")
        )
        priors.write.parquet(f"{folder}/priors")
        return cls.load(examples.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WordModel:
        """Load a saved model."""
        return cls(
            spark.read.parquet(f"{folder}/priors"),
            spark.read.parquet(f"{folder}/weights"),
        )

    def evidence(self, texts: DataFrame, leaders_only: bool = False) -> DataFrame:
        """Return ``id, label, weight``: the sum of each text's word weights per class.

        Classes are sharded into layers so that no task has to hold them all. With
        ``leaders_only``, only the most likely class per text and layer is returned.
        """
        n_layers = max(math.ceil(self.priors.count() / _CLASSES_PER_LAYER), 1)
        class_struct = (
            "struct(bigint(label) AS label, int(prior) AS prior, int(weight) AS weight)"
        )
        weights_by_word = (
            lookup_join(self.weights, self.priors, "label")
            .groupBy("word", F.pmod(F.hash("label"), n_layers).alias("layer"))
            .agg(F.expr(f"sort_array(collect_list({class_struct})) AS classes"))
            .select("word", "layer", "classes.label", "classes.prior", "classes.weight")
        )
        blocks = WordBlocks.of(texts, n_layers).knowing(
            weights_by_word, "word", "layer"
        )
        score_fn = partial(_score_block, leaders_only=leaders_only)
        return blocks.apply(score_fn, f"{blocks.id_field}, label long, weight long")

    def predict(self, texts: DataFrame) -> DataFrame:
        """Return each text's ``id`` and most likely ``label``, or no rows if there are no classes.

        A class with no word evidence can be predicted only if it has the highest prior.
        """
        majority_labels = [
            row.label for row in self.priors.orderBy(F.desc("prior"), "label").take(1)
        ]
        fallback = texts.select(
            "id", F.explode(F.lit(majority_labels).cast("array<long>")).alias("label")
        )
        top_classes = self.evidence(texts, leaders_only=True)
        candidates = materialize(
            union_all([top_classes, fallback.withColumn("weight", F.lit(0))])
            .groupBy("id", "label")
            .agg(F.sum("weight").alias("weight"))
        )
        sort_key = F.struct(-F.col("weight") - F.col("prior"), "label")
        grouped = lookup_join(candidates, self.priors, "label").groupBy("id")
        return grouped.agg(F.min_by("label", sort_key).alias("label"))


def _score_block(
    texts: pa.Table, words: pa.Table, leaders_only: bool
) -> Iterator[list]:
    """Sum a block's word weights by text and class. Ties for top class go to the lowest label."""
    flat_labels = flatten_to_numpy(words["label"])
    labels, first_indices = np.unique(flat_labels, return_index=True)
    priors = flatten_to_numpy(words["prior"])[first_indices, None]
    weights = np.zeros((len(labels), len(words)), np.int32)
    weights[labels.searchsorted(flat_labels), get_parent_indices(words["label"])] = (
        flatten_to_numpy(words["weight"])
    )
    for batch in iter_word_occurrences(texts, words):
        sums = batch.sum_by_text(weights)
        if leaders_only:
            class_indices = np.where(sums > 0, sums + priors, -1).argmax(axis=0)
            text_indices = np.arange(len(class_indices))
        else:
            class_indices, text_indices = sums.nonzero()
        yield [
            batch.texts["id"].take(text_indices),
            labels[class_indices],
            sums[class_indices, text_indices],
        ]


def predict_sensitive(posts: DataFrame, model_dir: str) -> DataFrame:
    """Return each held-out post's true ``label`` and a sensitivity ``score`` from 0 to 1."""
    labelled = materialize(
        posts.selectExpr("id", "content", "int(possibly_sensitive) AS label")
    )
    labelled = repartition_if_few_files(labelled, "id")
    model = WordModel.train(labelled.filter(~is_held_out()), model_dir)
    priors = dict(model.priors.collect())
    test_df = labelled.filter(is_held_out())
    if len(priors) < 2:
        score = F.lit(float(1 in priors))
    else:
        log_likelihood_ratio = F.expr("sum(IF(label = 1, weight, -weight)) AS balance")
        test_df = test_df.join(
            model.evidence(test_df).groupBy("id").agg(log_likelihood_ratio),
            "id",
            "left",
        )
        log_odds = (
            F.coalesce("balance", F.lit(0)) + (priors[1] - priors[0])
        ) / MICROS_PER_UNIT
        score = 1 / (1 + F.exp(-log_odds))
    return test_df.select("id", F.col("label").cast("boolean"), score.alias("score"))


def predict_domain(posts: DataFrame, contexts: DataFrame, model_dir: str) -> DataFrame:
    """Predict a context domain for every post that is unannotated or ``held_out``."""
    domains = contexts.selectExpr(
        "conversation_id AS id", "context_domain_id AS label"
    ).distinct()
    annotated = domains.selectExpr("id", "true AS annotated").distinct()
    texts = (
        posts.select("id", "content")
        .join(annotated, "id", "left")
        .fillna({"annotated": False})
    )
    texts = repartition_if_few_files(materialize(texts), "id")
    is_training = F.col("annotated") & ~is_held_out()
    train_df = materialize(lookup_join(domains, texts.filter(is_training), "id"))
    inference_df = texts.filter(~is_training)
    predictions = WordModel.train(train_df, model_dir).predict(inference_df)
    return inference_df.join(predictions, "id", "left").selectExpr(
        "id", "annotated AS held_out", "label AS predicted_domain_id"
    )
