"""Score texts for toxicity using positive-unlabelled (PU) learning.

Spark hashes words and their stems into features and selects those significantly more frequent in
toxic examples, leaving a small sparse problem for ``positive_unlabelled.fit``. Scoring is a single
pass with no shuffle and reads only the text column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm import positive_unlabelled
from postloom.llm.batches import (
    get_list_offsets,
    flatten_with_offsets,
    build_list_array,
)
from postloom.llm.columns import let, extract_terms
from postloom.llm.positive_unlabelled import Examples, sigmoid
from postloom.scratch import materialize

N_FEATURES = 2**22
STEM_LENGTH = 6
# A feature is selected if it is at least MIN_ENRICHMENT times as likely in toxic text as in clean
# text, and its likelihood-ratio statistic reaches MIN_EVIDENCE (a p-value of about 1e-4).
MIN_ENRICHMENT = 3.0
MIN_EVIDENCE = 15.0

_TYPICAL_FEATURE_COUNT = 256


def features(text: Column | str) -> Column:
    """Return the distinct feature hashes of all words in a text and their prefix stems."""

    def hash_terms(terms: Column) -> Column:
        stems = F.transform(terms, lambda term: F.substring(term, 1, STEM_LENGTH))
        hashes = F.transform(
            F.concat(terms, stems), lambda term: F.pmod(F.hash(term), N_FEATURES)
        )
        return F.array_distinct(hashes)

    return let(extract_terms(text), hash_terms)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with ``weights`` for the ``selected`` features, then text length and bias."""

    selected: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def toxicity(hashes: pa.Array) -> pa.Array:
            indices = _index_selected_features(hashes, self.selected)
            sizes = np.diff(get_list_offsets(hashes))
            examples = _build_examples(indices, sizes, len(self.selected))
            return pa.array(sigmoid(examples.margins(self.weights)))

        return toxicity(features(text))


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float | None = None,
    max_positives: int = 20_000,
    max_unlabelled: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model with documents labelled 1 as positives and all ``docs`` as unlabelled data.

    No document is treated as a known negative. ``prior`` is the fraction of toxic texts. It defaults
    to the fraction among labelled texts, so set it explicitly if only toxic texts are labelled.
    Training uses a uniform sample of at most ``max_positives`` and ``max_unlabelled`` texts, without
    truncating them. Sampling is based on the text hash, so reruns produce the same model.

    Duplicate texts and rows count once, and a toxic label takes precedence over others. Null
    labels, labels for unknown ids and rows with a null id are ignored. Null and empty texts have no
    features. If there are no toxic examples, as with empty input, every text scores almost zero.
    Other columns are not read.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("version"),
        F.col(text_column).alias("text"),
    ).filter("id IS NOT NULL")
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    )
    doc_labels = doc_labels.groupBy("id").agg(
        F.max(F.col("label").cast("int") == 1).alias("is_toxic")
    )
    texts = materialize(
        rows.join(doc_labels, "id", "left")
        .groupBy("version")
        .agg(F.min("id").alias("id"), F.max("is_toxic").alias("is_toxic"))
    )
    n_toxic, n_labelled = texts.agg(F.count_if("is_toxic"), F.count("is_toxic")).first()
    if not n_toxic:
        return ToxicityModel(np.empty(0, np.int32), np.array([0.0, math.log(1e-9)]))
    prior = n_toxic / n_labelled if prior is None else prior
    if not 0 < prior <= 1:
        raise ValueError("the prior must be above 0 and at most 1")

    sample = materialize(
        rows.join(
            F.broadcast(_sample_training_texts(texts, max_positives, max_unlabelled)),
            ["id", "version"],
        )
        .select(
            "version", "is_positive", "is_unlabelled", features("text").alias("hashes")
        )
        .dropDuplicates(["version"])
    )
    selected = _select_features(sample, prior)

    @F.arrow_udf("array<int>")
    def index_features(hashes: pa.Array) -> pa.Array:
        return _index_selected_features(hashes, selected)

    feature_columns = {"columns": index_features("hashes"), "size": F.size("hashes")}
    table = (
        sample.withColumns(feature_columns).drop("hashes").toArrow().sort_by("version")
    )
    weights = positive_unlabelled.fit(
        _build_examples(
            table["columns"].combine_chunks(), table["size"].to_numpy(), len(selected)
        ),
        table["is_positive"].to_numpy(),
        table["is_unlabelled"].to_numpy(),
        prior,
    )
    return ToxicityModel(selected, weights)


def _sample_training_texts(
    texts: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    """Sample positives from toxic texts and unlabelled examples from all texts, by lowest hash."""
    positives = texts.filter("is_toxic").orderBy("version").limit(max_positives)
    unlabelled = texts.orderBy("version").limit(max_unlabelled)
    return (
        positives.withColumn("is_positive", F.lit(True))
        .unionByName(unlabelled.withColumn("is_positive", F.lit(False)))
        .groupBy("id", "version")
        .agg(
            F.max("is_positive").alias("is_positive"),
            F.max(~F.col("is_positive")).alias("is_unlabelled"),
        )
    )


def _select_features(sample: DataFrame, prior: float) -> np.ndarray:
    """Return the sorted hashes of features associated with toxicity (at most ``N_FEATURES``)."""

    def sum_by_group(value: Column) -> list[Column]:
        conditions = {
            "toxic": "is_positive",
            "other": "NOT is_positive",
            "any": "is_unlabelled",
        }
        return [
            F.sum(value * F.expr(f"int({condition})")).alias(name)
            for name, condition in conditions.items()
        ]

    totals = sample.agg(*sum_by_group(F.size("hashes"))).first()
    if not all(totals):
        return np.empty(0, np.int32)

    def g_test_term(group: str) -> Column:
        expected = (F.col("toxic") + F.col("other")) * (
            totals[group] / (totals.toxic + totals.other)
        )
        return 2 * F.col(group) * F.log(F.greatest(group, F.lit(1)) / expected)

    toxic_rate = F.col("toxic") / totals.toxic
    weighted_clean_rate = F.col("any") / totals.any - prior * toxic_rate
    selected_features = (
        sample.withColumn("hash", F.explode("hashes"))
        .groupBy("hash")
        .agg(*sum_by_group(F.lit(1)))
        .filter((1 - prior) * toxic_rate >= MIN_ENRICHMENT * weighted_clean_rate)
        .filter(g_test_term("toxic") + g_test_term("other") >= MIN_EVIDENCE)
    )
    return np.sort(selected_features.select("hash").toArrow()["hash"].to_numpy())


def _index_selected_features(
    hashes: pa.ListArray, selected: np.ndarray
) -> pa.ListArray:
    """Map each text's feature hashes to their indices in ``selected``, dropping unselected ones."""
    indices = pc.index_in(hashes.flatten(), pa.array(selected))
    cumulative_matches = np.append(0, np.cumsum(indices.is_valid()))
    return build_list_array(
        indices.drop_null(), cumulative_matches[get_list_offsets(hashes)]
    )


def _build_examples(
    indices: pa.ListArray, sizes: np.ndarray, n_features: int
) -> Examples:
    """Build examples with a length feature, since long texts match selected features by chance."""
    dense = np.column_stack(
        [np.log1p(sizes / _TYPICAL_FEATURE_COUNT), np.ones(len(sizes))]
    )
    return Examples(*flatten_with_offsets(indices), dense, n_features)
