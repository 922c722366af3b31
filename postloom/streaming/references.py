"""Join a stream of references to a stream of parent posts, regardless of which arrives first."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postloom.operators.frames import add_label_columns, union_all
from postloom.operators.joins import lookup_join
from postloom.scratch import materialize
from postloom.session import run_in_parallel
from postloom.sources.warehouse import Snapshot, Transaction, Warehouse
from postloom.streaming.tracking import StatefulBatch, start_stateful_stream

RESOLVED_REFERENCES = "resolved_references"
EARLY_REFERENCES = "early_references"

_REFERENCE_COLUMNS = ["id", "conversation_id", "parent_id"]
_PARENT_COLUMNS = ["parent_author_id", "parent_created_at"]


def resolve_references(
    references: DataFrame,
    copies: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Write each reference to ``resolved_references`` as soon as its parent has arrived.

    Post records must arrive in ``seq`` order. References that precede their parent are buffered in
    ``early_references``. A post is new in exactly one batch, which resolves all its pending
    references. The state tracks each post's lowest reference id, so the scan skips older rows.
    """
    parents_df = copies.select("seq", "id", "author_id", "created_at")
    return start_stateful_stream(
        union_all(
            [
                references.select(*_REFERENCE_COLUMNS),
                parents_df.toDF("seq", "parent_id", *_PARENT_COLUMNS),
            ]
        ),
        warehouse,
        RESOLVED_REFERENCES,
        _resolve_references,
        key="parent_id",
        order="seq",
        aggregates=[
            *(F.min_by(name, "seq").alias(name) for name in _PARENT_COLUMNS),
            F.min("id").alias("first_asked"),
        ],
        every=every,
    )


def _resolve_references(change: Transaction, batch: StatefulBatch) -> None:
    references_df = batch.rows.filter("seq IS NULL").select(*_REFERENCE_COLUMNS)
    change.create(EARLY_REFERENCES, references_df.schema)
    parents_df = batch.state.filter("first IS NOT NULL")
    resolved_df = lookup_join(references_df, parents_df, "parent_id")
    new_parents_df = parents_df.filter("is_new")
    (min_reference_id,) = new_parents_df.agg(F.min("first_asked")).first()
    if min_reference_id is not None and change.row_count(EARLY_REFERENCES):
        is_candidate = F.col("id") >= min_reference_id
        matched_df = materialize(
            lookup_join(
                change.read(EARLY_REFERENCES).filter(is_candidate),
                new_parents_df,
                "parent_id",
            )
        )
        change.remove(EARLY_REFERENCES, matched_df, among=is_candidate)
        resolved_df = union_all([resolved_df, matched_df])
    run_in_parallel(
        change.spark,
        partial(
            change.append,
            RESOLVED_REFERENCES,
            resolved_df.select(*_REFERENCE_COLUMNS, *_PARENT_COLUMNS),
        ),
        partial(
            change.append,
            EARLY_REFERENCES,
            lookup_join(references_df, parents_df, "parent_id", "left_anti"),
        ),
    )


def get_reference_status(snapshot: Snapshot) -> DataFrame:
    """Return every reference in the snapshot with its ``status``: resolved or pending."""
    resolved_df = snapshot.read(RESOLVED_REFERENCES)
    pending_df = snapshot.read(EARLY_REFERENCES)
    combined_df = union_all(
        [
            add_label_columns(resolved_df, status="resolved"),
            add_label_columns(pending_df, status="pending"),
        ]
    )
    return combined_df.select(*_REFERENCE_COLUMNS, "status", *_PARENT_COLUMNS)
