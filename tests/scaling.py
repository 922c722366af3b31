"""Force small test tables through the code paths used for large tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from postloom.operators import joins

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins and lower the hot-key row threshold."""
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(joins, "MIN_HOT_ROWS", 2)
            yield
    finally:
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)
