"""Tests that daily partitions are overwritten independently and samples preserve referential integrity."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from postloom.model.tables import CHILD_TABLES, REFERENCES, STAGED_TABLES
from postloom.operators.integrity import violations
from postloom.plans import exports
from postloom.plans.queries import sample_related_tables
from postloom.sources.dataset import Dataset
from tests.datasets import collect_sorted_rows, run_sql


def test_publishing_one_day_does_not_rewrite_other_partitions(
    spark, awkward_dir, warehouse
):
    def collect_files_and_sources() -> list[tuple]:
        published_df = warehouse.read(exports.POSTS_BY_DAY)
        return collect_sorted_rows(
            published_df.select("day", "id", F.input_file_name(), "source")
        )

    posts_df = Dataset(spark, awkward_dir).posts()
    exports.publish_daily_partitions(posts_df, warehouse)
    day = exports.list_published_days(warehouse)[1]
    rows_before = collect_files_and_sources()
    exports.publish_daily_partitions(
        posts_df.withColumn("source", F.lit("corrected")), warehouse, only=day
    )
    for old, new in zip(rows_before, collect_files_and_sources(), strict=True):
        assert new[:2] == old[:2]
        assert new[3] == "corrected" if old[0] == day else new == old
    assert warehouse.snapshot().unused_folders() == []


def test_samples_ten_percent_of_each_day_with_child_rows(spark, typical_dir):
    sample = collect_sorted_rows(sample_related_tables(spark, typical_dir))
    sampled_ids = {row[0] for row in sample}
    posts_sql = """SELECT id, arg_min(author_id, seq), arg_min(created_at, seq)
                FROM staged_conversations GROUP BY id"""
    posts = collect_sorted_rows(run_sql(typical_dir, posts_sql))
    for day in {None, *(created_at.date() for _, _, created_at in posts)}:
        ids = {
            post_id
            for post_id, _, created_at in posts
            if day in (None, created_at.date())
        }
        assert (
            abs(len(ids & sampled_ids) - len(ids) / 10) <= 1.5 * math.sqrt(len(ids)) + 2
        )

    child_counts = []
    for table in CHILD_TABLES:
        foreign_key = (
            "parent_id" if table is REFERENCES else "conversation_id AS needed"
        )
        rows = run_sql(
            typical_dir,
            f"SELECT conversation_id, {foreign_key} FROM {table.staged_name}",
        )
        child_counts.append(
            Counter(
                post_id
                for post_id, ref_id in collect_sorted_rows(rows)
                if ref_id in sampled_ids
            )
        )
    assert sample == [
        (post_id, author_id, *(counts[post_id] for counts in child_counts))
        for post_id, author_id, _ in posts
        if post_id in sampled_ids
    ]


def test_sample_preserves_referential_integrity_and_is_deterministic_per_id(
    spark, typical_dir, warehouse
):
    staged = Dataset(spark, typical_dir).staged_tables()
    all_posts_df = staged["conversations"]
    staged["conversations"] = all_posts_df.filter("language = 'en'")
    sample = exports.write_sample(staged, warehouse, fraction=0.3)
    tables = {table.name: sample.read(table.name) for table in STAGED_TABLES}
    assert collect_sorted_rows(violations(tables, STAGED_TABLES)) == []
    referenced_authors_df = tables["conversations"].select("author_id").distinct()
    assert collect_sorted_rows(tables["authors"].select("id")) == collect_sorted_rows(
        referenced_authors_df
    )
    expected_df = all_posts_df.filter(exports.is_sampled("id", 0.3)).filter(
        "language = 'en'"
    )
    assert collect_sorted_rows(
        tables["conversations"].select("id")
    ) == collect_sorted_rows(expected_df.select("id").distinct())
