"""Calibrate score cutoffs on labelled examples to bound the false rejection rate.

A cutoff is certified for a stratum if an exact binomial test rejects the null hypothesis that its
false rejection rate exceeds the limit. The significance level is split equally across strata
(Bonferroni correction). Within a stratum, fixed-sequence testing from the most lenient cutoff to
the strictest needs no further correction. The guarantees hold simultaneously, so the same labels
can also be used to select among the certified cutoffs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.operators.joins import lookup_join
from postloom.scratch import materialize


def calibrate_cutoffs(
    holdout: DataFrame,
    candidates: Sequence[float],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Select a cutoff from ``candidates`` for each ``stratum``. Scores above it are rejected.

    ``holdout`` contains independent examples with columns ``stratum, score, is_good``. At the given
    ``confidence``, no cutoff rejects more than ``max_false_rejection`` of its stratum's good
    population. The certified cutoff with the fewest holdout errors is selected, using the median
    cutoff to break ties. Strata too small to certify alone are ``pooled`` and tested together.
    A stratum is omitted if no cutoff is certified, or if none improves on rejecting nothing.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    cutoffs = F.lit(sorted(map(float, candidates)))
    n_exceeded = F.size(F.filter(cutoffs, lambda cutoff: F.col("score") > cutoff))
    counts = materialize(
        holdout.groupBy("stratum", n_exceeded.alias("n_exceeded")).agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )
    alpha = (1 - confidence) / max(counts.select("stratum").distinct().count(), 1)
    min_sample_size = math.log(alpha) / math.log1p(-max_false_rejection)
    is_pooled = F.sum("good").over(Window.partitionBy("stratum")) < min_sample_size
    family = F.struct(
        is_pooled.alias("pooled"), F.when(~is_pooled, F.col("stratum")).alias("stratum")
    )
    counts = counts.withColumn("family", family)

    def count_rejected(column: str) -> Column:
        return F.sum(
            F.when(F.col("n_exceeded") > F.col("step"), F.col(column)).otherwise(0)
        )

    # Rejections never decrease as the cutoff drops, so this filter matches fixed-sequence testing.
    certified = (
        counts.select("*", F.posexplode(cutoffs).alias("step", "cutoff"))
        .groupBy("family", "cutoff")
        .agg(
            F.sum("good").alias("n_good"),
            count_rejected("good").alias("n_good_rejected"),
            count_rejected("bad").alias("n_bad_rejected"),
        )
        .withColumn(
            "p_value",
            binomial_tail(
                F.col("n_good_rejected"), F.col("n_good"), max_false_rejection
            ),
        )
        .filter(F.col("p_value") <= alpha)
    )
    family_window = Window.partitionBy("family")
    gain = F.col("n_bad_rejected") - F.col("n_good_rejected")
    median_rank = F.floor(F.count("*").over(family_window) / 2) + 1
    selected = (
        certified.withColumn(
            "is_best", (gain > 0) & (gain == F.max(gain).over(family_window))
        )
        .filter("is_best")
        .withColumn(
            "is_middle",
            F.row_number().over(family_window.orderBy("cutoff")) == median_rank,
        )
        .filter("is_middle")
    )
    strata = counts.select("stratum", "family").distinct()
    return lookup_join(strata, materialize(selected), "family").select(
        "stratum",
        "family.pooled",
        "cutoff",
        "n_good",
        "n_good_rejected",
        "n_bad_rejected",
        "p_value",
    )


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Return the binomial CDF at ``k`` for ``n`` trials if ``k < n * rate``, otherwise 1.

    Terms decay quickly below ``k``, so summing a few standard deviations reaches double precision.
    """
    k, n = k.cast("long"), n.cast("long")
    log_pmf = (
        _log_factorial(n)
        - _log_factorial(k)
        - _log_factorial(n - k)
        + k * math.log(rate)
        + (n - k) * math.log1p(-rate)
    )
    start = F.greatest(k - F.ceil(12 * F.sqrt(k)) - 50, F.lit(0))
    cdf_to_pmf_ratio = F.aggregate(
        F.sequence(start, k),
        F.lit(0.0),
        lambda acc, i: 1 + acc * i / (n - i + 1) * ((1 - rate) / rate),
    )
    return F.when(k < n * rate, F.exp(log_pmf) * cdf_to_pmf_ratio).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Return ``log(n!)``, using Stirling's series (error < 1e-12) when ``n!`` overflows 64 bits."""
    x = n.cast("double")
    series = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)
