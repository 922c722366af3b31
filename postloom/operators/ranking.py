"""Top-k rows and exact percentiles per group, designed for skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BAND_BITS = 12


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group and add their ``rank``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so each task sends at
    most ``k`` rows per group to the window, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Keep the first ``k`` rows and add their ``rank``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def compute_exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one column per percentile with the value at rank ``ceil(n * percent / 100)``.

    ``histogram`` has one row per group and integer ``value_col``, with its ``count``. To avoid
    sorting an entire group, counts per band of 4,096 consecutive values locate the band that
    contains the target rank, and only that band is sorted.
    """
    banded = histogram.withColumn("band", F.shiftright(value_col, _BAND_BITS))
    group_window = Window.partitionBy(*group_cols)
    target_bands = (
        banded.groupBy(*group_cols, "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumn("n", F.sum("in_band").over(group_window))
        .withColumn(
            "before",
            F.sum("in_band").over(group_window.orderBy("band")) - F.col("in_band"),
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("place", F.expr("greatest((n * percent + 99) div 100, 1) - before"))
        .filter("place BETWEEN 1 AND in_band")
    )
    cumulative_window = Window.partitionBy(*group_cols, "band", "percent").orderBy(
        value_col
    )
    return (
        banded.join(target_bands, [*group_cols, "band"])
        .withColumn("reached", F.sum("count").over(cumulative_window) >= F.col("place"))
        .filter("reached")
        .groupBy(*group_cols)
        .agg(
            *(
                F.min(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
