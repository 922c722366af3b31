"""Shared model helpers: holdout split, tokenization, fixed-point arithmetic and persistence."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql import functions as F

HOLD_OUT_ONE_IN = 5
MICROS_PER_UNIT = 1_000_000


def is_held_out(id_col: str = "id") -> Column:
    """Return whether a post is held out from training for evaluation."""
    return F.col(id_col) % HOLD_OUT_ONE_IN == 0


def distinct_words() -> Column:
    """Tokenize ``content`` into distinct lowercase words, keeping any leading # or @."""
    words = F.regexp_extract_all(
        F.lower("content"), F.lit(r"[#@]?[\p{L}\p{M}\p{N}_]+"), 0
    )
    return F.array_distinct(words)


def explode_words() -> Column:
    """Explode ``content`` into one row per distinct ``word``."""
    return F.explode(distinct_words()).alias("word")


def to_fixed_point(value: Column) -> Column:
    """Convert to integer millionths so that sums do not depend on partitioning or task order."""
    return F.floor(value * MICROS_PER_UNIT)


def word_weight(count: Column, class_share: Column | float, smoothing: float) -> Column:
    """Return the smoothed log weight, in millionths, of a word seen ``count`` times in a class.

    Each word gets ``smoothing`` pseudo-counts, distributed by ``class_share``, the class's fraction
    of all word occurrences. Rare words thus get a small weight, and words unseen in a class get 0.
    """
    return to_fixed_point(F.log1p(count / (smoothing * class_share)))


def save_and_reload(model: PipelineModel, model_dir: str) -> PipelineModel:
    """Save a model to a new directory and return it reloaded, as other jobs would see it."""
    model.save(model_dir)
    return PipelineModel.load(model_dir)
