"""Test that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from postloom.llm.tables import DOCUMENT_COLUMNS
from tests.datasets import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "This footer stands under many made-up pages"


def write_inputs(
    spark, data_dir: Path, doc_rows: list[tuple], label_rows: list[tuple]
) -> str:
    docs_df = with_conflicting_columns(
        table(spark, doc_rows, DOCUMENTS_SCHEMA), "kept", "n_dropped", "domain", "ids"
    )
    docs_df.coalesce(1).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = table(spark, label_rows, "doc_id long, quality int")
    labels_df.coalesce(1).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch) -> dict[str, list[tuple]]:
    """Record the input rows of each pipeline stage."""
    inputs_by_stage = {}

    def wrap_stage(name, stage):
        def record_and_run(spark, docs_df, data_dir):
            assert not inputs_by_stage or tuple(docs_df.columns) == DOCUMENT_COLUMNS
            inputs_by_stage[name] = collect_sorted_rows(docs_df)
            return stage(spark, docs_df, data_dir)

        return name, record_and_run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return inputs_by_stage


def test_pipeline_filters_deduplicates_and_encodes_documents(
    spark, tmp_path, stage_inputs
):
    clean_texts = {n: prose(n) for n in range(1, 121)}
    texts = {
        n: f"{text}\n{FOOTER}" if n % 2 else text for n, text in clean_texts.items()
    }
    texts |= {n: prose(n).replace(" ", "$$$ ") for n in range(200, 210)}
    texts |= {
        300: clean_texts[1],
        301: clean_texts[2].replace("k", "K"),
        999: f"{prose(999)}\n{FOOTER}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 400))
    rows = [(n, text, "en", "src1", len(text or "")) for n, text in texts.items()]
    rows += [rows[3], (None, prose(500), None, None, None)]
    label_rows = [(n, 1) for n in clean_texts] + [(n, 0) for n in range(200, 205)]
    encoded_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, rows, label_rows)
    )

    def count_input_ids(stage: str) -> Counter:
        return Counter(row[0] for row in stage_inputs[stage])

    unique_ids = Counter([*clean_texts, 409, 999, None])
    assert (
        count_input_ids("line_dedup")
        == count_input_ids("simhash_near_dedup")
        == unique_ids + Counter([4, 300, 301])
    )
    assert count_input_ids("source_mixing") == unique_ids
    deduped_docs = {row[0]: (row[1], row[4]) for row in stage_inputs["source_mixing"]}
    assert all(
        deduped_docs[n] == (text, len(text))
        for n, text in (clean_texts | {999: texts[999]}).items()
    )
    assert (
        count_input_ids("byte_bpe").keys() <= unique_ids.keys()
        and count_input_ids("byte_bpe")[None] == 2
    )
    digests = [
        (r[0], hashlib.sha256(r[1].encode()).hexdigest())
        for r in stage_inputs["byte_bpe"]
    ]
    assert collect_sorted_rows(encoded_df.select("doc_id", "decoded_sha256")) == digests


def test_empty_corpus_runs_through_all_stages(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], []))
        )
        == []
    )


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        ("line_dedup", 6),
        ("simhash_near_dedup", 3),
        ("source_mixing", 2),
        ("byte_bpe", 6),
    ],
)
def test_downstream_stages_handle_rows_that_quality_rules_would_reject(
    spark, tmp_path, stage, n_rows
):
    rows = [
        (None,) * 5,
        (1, None, "en", "src1", 0),
        (2, "", None, None, None),
        (4, " ", "", "", 1),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, *[(3, "a b", None, None, 3)] * 2], DOCUMENTS_SCHEMA),
        "epoch",
    )
    assert (
        len(
            collect_sorted_rows(
                dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path))
            )
        )
        == n_rows
    )
