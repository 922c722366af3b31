"""Test that results computed over all preceding rows are independent of block boundaries."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from postloom.model.tables import AUTHORS
from postloom.operators import numbering
from postloom.operators.frames import conform_to_schema
from postloom.plans import history
from tests.datasets import collect_sorted_rows


def test_prefix_max_propagates_across_multiple_block_levels(spark, monkeypatch):
    monkeypatch.setattr(numbering, "BLOCK_BITS", 3)
    monkeypatch.setattr(numbering, "MAX_TOP_BLOCKS", 4)
    rng = random.Random(1)
    seqs = sorted(rng.sample(range(-300, 300), 200))
    rows = [(seq, rng.choice([None, seq + rng.randrange(90)])) for seq in seqs]
    df = spark.createDataFrame(rows, "seq long, value long")
    result_df = numbering.add_prefix_max(df, "seq", F.col("value"), "before")
    prefixes = (
        [value for _, value in rows[:index] if value is not None]
        for index in range(200)
    )
    assert collect_sorted_rows(result_df) == [
        (*row, max(prefix, default=None)) for row, prefix in zip(rows, prefixes)
    ]


def test_profile_versions_span_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(history, "BLOCK_BITS", 2)
    rng = random.Random(2)
    updates = [
        (rng.choice([1, 1, 1, 2]), rng.choice(["a", "a", "a", None]), n)
        for n in range(150)
    ]
    profiles = [(1, "a", None), (3, None, None), *updates]
    df = spark.createDataFrame(profiles, "id long, name string, seq long")
    df = conform_to_schema(df, AUTHORS.staged_schema)
    versions_df = history.build_profile_versions(
        df.filter("seq IS NULL"), df.filter("seq IS NOT NULL")
    )
    expected = []
    for author_id in (1, 2, 3):
        author_rows = [row for row in profiles if row[0] == author_id]
        start_rows = [
            next(run)
            for _, run in itertools.groupby(author_rows, key=lambda row: row[1])
        ]
        end_seqs = [row[2] for row in start_rows[1:]] + [None]
        for version, ((_, name, from_seq), to_seq) in enumerate(
            zip(start_rows, end_seqs), 1
        ):
            expected.append((author_id, version, name, from_seq, to_seq))
    assert (
        collect_sorted_rows(
            versions_df.select("id", "version", "name", "from_seq", "to_seq")
        )
        == expected
    )
