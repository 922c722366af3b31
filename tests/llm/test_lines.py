"""Test that frequent lines are kept only in the last document, for any batch and run layout."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from postloom.llm import queries
from postloom.llm.line_runs import LineRuns
from postloom.llm.lines import dedup_lines
from postloom.scratch import materialize
from tests.datasets import collect_sorted_rows
from tests.llm.samples import (
    ascii_lower,
    documents,
    prose,
    run_reference_sql,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)

FOOTER = "Subscribe to our Éxample letter"
LINE_IN_TWO_DOCS = "only two documents have this line"
BOUNDARY_LENGTH_LINE = "\U0001f600" * 20
TEXTS = [
    f"{FOOTER}\nown words\n{FOOTER}\n",
    f" \t{ascii_lower(FOOTER)}\r\n{LINE_IN_TWO_DOCS}\n{LINE_IN_TWO_DOCS}\n{LINE_IN_TWO_DOCS}",
    f"{FOOTER.lower()}\n{LINE_IN_TWO_DOCS}",
    FOOTER,
    *(
        f"{prose(n, 9)}\n{BOUNDARY_LENGTH_LINE}\n{BOUNDARY_LENGTH_LINE[1:]}\n\n{FOOTER}\n{prose(n % 7, 8)}"
        for n in range(16)
    ),
    "\n".join([BOUNDARY_LENGTH_LINE] * 5_000),
    BOUNDARY_LENGTH_LINE,
]


def brute_force(rows, min_documents: int = 3) -> Counter:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize_line(line)) >= 20:
                doc_ids_by_line[normalize_line(line)].add(doc_id)
    owner_by_line = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(doc_ids) >= min_documents
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, owner_by_line.get(normalize_line(line), doc_id))
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize(("n_batches", "min_documents"), [(1, 2), (5, 3)])
def test_edge_cases_match_brute_force(spark, at_scale, n_batches, min_documents):
    rows = [
        *with_edge_case_rows(TEXTS),
        (1, f"another text of the same id\n{BOUNDARY_LENGTH_LINE}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "doc", "dropped", "n_lines"
    )
    result = dedup_lines(
        docs_df, n_batches=n_batches, min_documents=min_documents
    ).toArrow()
    actual = collect_sorted_rows(
        result.select(["doc_id", "text", "n_lines", "n_dropped"])
    )
    assert Counter(actual) == brute_force(rows, min_documents)
    assert set(
        collect_sorted_rows(result.select(["row", "a.b", "doc", "dropped"]))
    ) == {("mine",) * 4}


def test_skewed_duplicate_rows_are_spread_across_partitions(spark, at_scale, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1.5)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    docs_df = spark.range(0, 4_000, 1, 8).selectExpr(
        "IF(id < 3998, 0, id) AS doc_id", f"'own words\n{LINE_IN_TWO_DOCS}' AS text"
    )
    deduped_df = dedup_lines(materialize(docs_df), n_batches=1).selectExpr(
        "text", "spark_partition_id()"
    )
    rows_per_partition = Counter(
        partition_id
        for text, partition_id in collect_sorted_rows(deduped_df)
        if text == "own words"
    )
    assert (
        rows_per_partition.total() == 3_999
        and max(rows_per_partition.values()) <= 1_000
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(dedup_lines(documents(spark, []))) == []


def test_runs_are_compacted_by_level_and_merged_without_a_shuffle(spark, tmp_path):
    def make_batch(batch_id: int):
        rows = [(key, -key, batch_id) for key in range(2 * batch_id + 2)]
        return table(spark, rows, "high long, low long, doc long")

    (tmp_path / "level-0-batches-0-0-buckets-3-unfinished").mkdir()
    for batch_id in range(4):
        inserted_df = LineRuns(spark, str(tmp_path)).admit(make_batch(batch_id))
        assert collect_sorted_rows(inserted_df) == [
            (key, -key, batch_id) for key in (2 * batch_id, 2 * batch_id + 1)
        ]
    runs = LineRuns(spark, str(tmp_path))
    layout = [(run.level, run.first, run.last) for run in runs.runs()]
    assert layout == [(1, 0, 1), (0, 2, 2), (0, 3, 3)]
    plan = runs.unseen(make_batch(9))._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (3, 1)
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if not catalog_table.isTemporary
    ]


def test_incremental_dedup_drops_lines_seen_in_earlier_deliveries(spark, tmp_path):
    def dedup_delivery(*doc_ids: int) -> list[tuple]:
        docs_df = documents(
            spark, [(doc_id, f"{doc_id}\n{FOOTER}") for doc_id in doc_ids]
        )
        deduped_df = dedup_lines(
            docs_df, n_batches=1, runs=LineRuns(spark, str(tmp_path))
        )
        return collect_sorted_rows(deduped_df.select("text"))

    assert dedup_delivery(1) == [(f"1\n{FOOTER}",)]
    assert dedup_delivery(2, 3) == [("2",), ("3",)]


def test_full_corpus_matches_reference_sql(spark, typical_dir):
    expected = collect_sorted_rows(run_reference_sql(typical_dir, "line_dedup"))
    assert collect_sorted_rows(queries.line_dedup(spark, typical_dir)) == expected
    assert any(n_dropped for _, _, n_dropped, _ in expected)
