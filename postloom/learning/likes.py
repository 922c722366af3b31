"""Predict a post's like count from features available at posting time."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.analytics.references import build_reference_flags
from postloom.learning.common import is_held_out, save_and_reload
from postloom.model.tables import PROFILE_COUNT_COLUMNS, QUOTE, REPLY, REPOST
from postloom.operators.joins import lookup_join
from postloom.scratch import materialize_with_metric

_BASE_FEATURES = {
    **{f"log_{name}": f"log1p(greatest({name}, 0))" for name in PROFILE_COUNT_COLUMNS},
    "unknown_audience": "IF(follower_count >= 0, 0, 1)",
    "log_length": "log1p(n_chars)",
    "has_tag": "int(has_tag)",
}
# Audience size matters less for replies and not at all for reposts, so each reference type gets
# its own interaction terms.
_FEATURES = _BASE_FEATURES | {
    f"{ref_type}_{name}": f"IF({ref_type}, {sql}, 0)"
    for ref_type in (REPOST, REPLY, QUOTE)
    for name, sql in (_BASE_FEATURES | {"level": "1"}).items()
}


def predict_likes(
    posts: DataFrame, authors: DataFrame, references: DataFrame, model_dir: str
) -> DataFrame:
    """Return ``actual`` and ``predicted`` ln(1 + likes) for held-out posts with a known like count.

    Fits a ridge regression using the normal equations, which need only one pass over the data.
    """
    labelled = posts.filter("like_count >= 0").selectExpr(
        "id",
        "author_id",
        "log1p(like_count) AS actual",
        "length(content) AS n_chars",
        "contains(content, '#') AS has_tag",
    )
    profiles = authors.select(F.col("id").alias("author_id"), *PROFILE_COUNT_COLUMNS)
    with_flags = labelled.join(build_reference_flags(references), "id", "left")
    with_profiles = lookup_join(
        with_flags, profiles, "author_id", "left", keys_from=posts
    )
    raw_features, n_training = materialize_with_metric(
        with_profiles, F.count_if(~is_held_out())
    )
    examples = raw_features.selectExpr(
        "id", "actual", *(f"double({sql}) AS {name}" for name, sql in _FEATURES.items())
    )
    test_df = examples.filter(is_held_out())
    if not n_training:
        return test_df.select("id", "actual", F.lit(0.0).alias("predicted"))
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LinearRegression(labelCol="actual", solver="normal", regParam=0.001),
    ]
    fitted_model = Pipeline(stages=stages).fit(examples.filter(~is_held_out()))
    model = save_and_reload(fitted_model, model_dir)
    return model.transform(test_df).selectExpr(
        "id", "actual", "greatest(prediction, 0) AS predicted"
    )
