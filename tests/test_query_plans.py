"""Test that physical plans prune columns and avoid redundant parsing, scans and shuffles."""

from __future__ import annotations

import re

import pytest

from postloom.analytics import queries as reports
from postloom.model.documents import POST, POST_INPUT
from postloom.model.tables import CONTEXT_ANNOTATIONS, POST_TABLES, STAGED_TABLES
from postloom.operators.integrity import find_suspect_ids
from postloom.operators.parsing import get_valid_documents
from postloom.operators.shredding import shred_documents
from postloom.sources.archive import parse_archive
from postloom.sources.dataset import Dataset


@pytest.fixture
def data(spark, typical_dir, at_scale) -> Dataset:
    return Dataset(spark, typical_dir)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_filters_do_not_duplicate_json_parsing(data, plan_of):
    documents_df = data.documents(POST_INPUT).filter("id > 0 AND lang = 'en'")
    assert plan_of(documents_df).count("from_json(") == 1


def test_child_table_prunes_nested_columns_and_shuffles_once(spark, data, plan_of):
    documents_df = get_valid_documents(
        parse_archive(spark, data.lines(POST_INPUT), POST)
    )
    plan = plan_of(shred_documents(documents_df, POST_TABLES)[CONTEXT_ANNOTATIONS.name])
    pruned_schema = "array<struct<domain:struct<id:bigint>,entity:struct<id:bigint>>>"
    assert f"doc:struct<id:bigint,context_annotations:{pruned_schema}>" in plan
    assert count_shuffles(plan) == 1


def test_reports_prune_columns_before_deduplication(spark, data, plan_of):
    plan = plan_of(reports.author_sessions(spark, data.folder))
    assert (
        "ReadSchema: struct<seq:bigint,id:bigint,author_id:bigint,created_at:timestamp>"
        in plan
    )


@pytest.mark.parametrize("group", ["id", "author_id"])
def test_deduplication_and_top_n_apply_group_limit_before_shuffle(
    spark, data, plan_of, group
):
    plan = plan_of(reports.top_posts_per_author(spark, data.folder))
    assert re.search(
        rf"Exchange hashpartitioning\({group}#.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_key_validation_scans_each_table_once_without_joins(data, plan_of):
    plan = plan_of(find_suspect_ids(data.staged_tables(), STAGED_TABLES))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (len(STAGED_TABLES), 1)
    assert "Join" not in plan
