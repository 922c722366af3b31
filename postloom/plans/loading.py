"""Load archives into the staging tables of a warehouse. Invalid lines go to a quarantine table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.model.documents import AUTHOR_INPUT, POST_INPUT, InputSpec
from postloom.model.tables import AUTHORS, CHILD_TABLES, CONVERSATIONS, POST_TABLES
from postloom.operators.dedup import deduplicate, new_rows
from postloom.operators.frames import add_label_columns, create_empty_df, union_all
from postloom.operators.parsing import get_rejected_lines, get_valid_documents
from postloom.operators.shredding import (
    add_child_counts,
    flatten_documents,
    shred_documents,
)
from postloom.scratch import materialize_partitions, temporary_tables
from postloom.session import run_in_parallel
from postloom.sources.archive import (
    Archive,
    Fingerprint,
    read_numbered_lines,
    parse_archive,
    with_line_hash,
)
from postloom.sources.warehouse import Snapshot, Transaction, Warehouse

BATCH_LINES = 10_000
QUARANTINE_SCHEMA = "seq bigint, reason string, line string, delivery int"


def rejects(parsed: DataFrame, delivery: int | None) -> DataFrame:
    """Return the invalid lines in the quarantine table's schema.

    ``delivery`` is the archive's 1-based number within the warehouse, and ``seq`` is the line's
    position in that archive. Streamed lines have a null ``delivery``.
    """
    return get_rejected_lines(parsed).withColumn(
        "delivery", F.lit(delivery).cast("int")
    )


def allocate_delivery_number(change: Transaction, *input_specs: InputSpec) -> int:
    """Allocate the next delivery number, one above the highest used by any of these inputs."""
    latest_by_input = change.progress.setdefault("latest_delivery", {})
    next_number = max(latest_by_input.get(spec.name, 0) for spec in input_specs) + 1
    latest_by_input |= {spec.name: next_number for spec in input_specs}
    return next_number


def highest(tables: Mapping[str, DataFrame], column: str) -> dict[str, int]:
    """Return the maximum of ``column`` per table, omitting tables with no non-null values."""
    values_df = union_all(
        add_label_columns(df.select(column), table=name) for name, df in tables.items()
    )
    return dict(values_df.dropna().groupBy("table").agg(F.max(column)).collect())


def get_first_profiles(parsed: DataFrame) -> DataFrame:
    """Return one author row per id, taken from its first valid line and including ``seq``."""
    return deduplicate(flatten_documents(get_valid_documents(parsed), AUTHORS), "id")


def create_staging_tables(change: Transaction, kind: InputSpec) -> None:
    """Create an input's staging and quarantine tables if they do not exist."""
    for table in kind.tables:
        change.create(table.staged_name, table.staged_schema)
    change.create(kind.quarantine, QUARANTINE_SCHEMA)


def stage_authors(change: Transaction, parsed: DataFrame, delivery: int | None) -> None:
    """Insert the authors whose ids are not staged yet. Existing rows are never updated."""
    create_staging_tables(change, AUTHOR_INPUT)
    new_authors_df = new_rows(
        change.read(AUTHORS.staged_name), get_first_profiles(parsed), "id"
    )
    run_in_parallel(
        change.spark,
        partial(change.append, AUTHORS.staged_name, new_authors_df),
        partial(change.append, AUTHOR_INPUT.quarantine, rejects(parsed, delivery)),
    )


def stage_posts(change: Transaction, parsed: DataFrame, delivery: int | None) -> None:
    """Append posts and their child rows, duplicates included, continuing each table's serial ids.

    The lines must come after all previously staged lines of the same archive.
    """
    create_staging_tables(change, POST_INPUT)
    id_gaps = change.progress.get("gaps_in_ids", {})
    last_ids = {
        t.name: change.row_count(t.staged_name) + id_gaps.get(t.name, 0)
        for t in CHILD_TABLES
    }
    shifted_seq = F.col("seq") + change.progress.get("shift_of_seq", 0)
    table_dfs = shred_documents(
        get_valid_documents(parsed).withColumn("seq", shifted_seq),
        POST_TABLES,
        last_ids,
    )
    run_in_parallel(
        change.spark,
        partial(change.append, POST_INPUT.quarantine, rejects(parsed, delivery)),
        *(
            partial(change.append, table.staged_name, table_dfs[table.name])
            for table in POST_TABLES
        ),
    )


def _record_append_offsets(change: Transaction, lines_df: DataFrame) -> None:
    """Record the offsets that make a new archive's ids and ``seq`` continue after staged rows."""
    staged_dfs = {table.name: change.read(table.staged_name) for table in POST_TABLES}
    last_ids, last_seqs, (first_seq,) = run_in_parallel(
        change.spark,
        partial(
            highest,
            {table.name: staged_dfs[table.name] for table in CHILD_TABLES},
            "id",
        ),
        partial(
            highest,
            {t.name: staged_dfs[t.name] for t in POST_TABLES if not t.is_serial},
            "seq",
        ),
        lines_df.agg(F.min("seq")).first,
    )
    change.progress["gaps_in_ids"] = {
        t.name: last_ids.get(t.name, 0) - change.row_count(t.staged_name)
        for t in CHILD_TABLES
    }
    change.progress["shift_of_seq"] = (
        max(last_seqs.values(), default=0) + 1 - (first_seq or 0)
    )


def count_loaded_post_lines(snapshot: Snapshot) -> int:
    """Count the post lines that were staged or quarantined."""
    table_names = {CONVERSATIONS.staged_name, POST_INPUT.quarantine}.intersection(
        snapshot.names
    )
    return sum(snapshot.row_count(name) for name in table_names)


def staged_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return all nine staging tables, keyed by target table name.

    A missing authors table is treated as empty. The post tables must exist, because a repair
    would otherwise publish empty tables.
    """
    authors_df = create_empty_df(snapshot.spark, AUTHORS.staged_schema)
    if AUTHORS.staged_name in snapshot.names:
        authors_df = snapshot.read(AUTHORS.staged_name)
    return {AUTHORS.name: authors_df} | {
        t.name: snapshot.read(t.staged_name) for t in POST_TABLES
    }


def summarize_staged_posts(snapshot: Snapshot) -> DataFrame:
    """Return every staged post, duplicates included, with child row counts for its source line."""
    child_dfs = {table: snapshot.read(table.staged_name) for table in CHILD_TABLES}
    return add_child_counts(
        snapshot.read(CONVERSATIONS.staged_name), child_dfs, "seq", "seq"
    )


def list_staged_child_rows(snapshot: Snapshot) -> DataFrame:
    """Return the table name, id, conversation id and ``seq`` of every staged child row."""
    child_dfs = (
        add_label_columns(snapshot.read(t.staged_name), table_name=t.name)
        for t in CHILD_TABLES
    )
    return union_all(child_dfs).select("table_name", "id", "conversation_id", "seq")


def load_authors(archive: Archive, warehouse: Warehouse) -> DataFrame:
    """Insert an archive's new authors and return the full table. The load is idempotent."""
    return _read_staged_authors(
        _ArchiveLoader(warehouse, AUTHOR_INPUT, further=True).at_once(archive)
    )


def load_authors_in_batches(
    archive: Archive, warehouse: Warehouse, batch_lines: int = BATCH_LINES
) -> DataFrame:
    """Like ``load_authors``, but commit every ``batch_lines`` lines and resume from the last commit."""
    return _read_staged_authors(
        _ArchiveLoader(warehouse, AUTHOR_INPUT, further=True).in_batches(
            archive, batch_lines
        )
    )


def _read_staged_authors(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(AUTHORS.staged_name).select(*AUTHORS.columns)


def load_conversations(
    archive: Archive, warehouse: Warehouse, further: bool = False
) -> Snapshot:
    """Stage a post archive in one commit, reading it once. The load is idempotent.

    Staging does not deduplicate, so appending to already staged posts requires ``further=True``.
    The new rows then continue the existing ``seq`` and serial ids, and no earlier row is rewritten.
    """
    return _ArchiveLoader(warehouse, POST_INPUT, further).at_once(archive)


def load_conversations_in_batches(
    archive: Archive,
    warehouse: Warehouse,
    batch_lines: int = BATCH_LINES,
    further: bool = False,
) -> Snapshot:
    """Stage a post archive, committing every ``batch_lines`` lines and resuming from the last commit.

    An interruption never loses, duplicates or renumbers rows. The archive is partitioned once and
    each batch reads only its own lines. Choose a batch size large enough to saturate the cluster.
    """
    return _ArchiveLoader(warehouse, POST_INPUT, further).in_batches(
        archive, batch_lines
    )


class _ArchiveLoader:
    """Loads one archive, resuming an earlier incomplete load if there is one.

    Each commit records the fingerprint of the lines loaded so far. A later run resumes only if
    its archive starts with exactly those lines at the same positions.
    """

    def __init__(self, warehouse: Warehouse, kind: InputSpec, further: bool) -> None:
        self.change = warehouse.begin()
        self.kind = kind
        self.further = further
        self.notes = self.change.progress.setdefault(
            kind.name, {"finished": [], "open": None}
        )

    def at_once(self, archive: Archive) -> Snapshot:
        spark = self.change.spark
        with temporary_tables(spark):
            pending_df = self._begin(parse_archive(spark, archive, self.kind.shape))
            if pending_df is not None:
                self._stage(pending_df)
                self._finish()
        return self.change

    def in_batches(self, archive: Archive, batch_lines: int) -> Snapshot:
        if batch_lines < 1:
            raise ValueError("batch_lines must be positive")
        spark = self.change.spark
        with temporary_tables(spark):
            pending_df = self._begin(
                with_line_hash(read_numbered_lines(spark, archive))
            )
            if pending_df is None:
                return self.change
            self.change.commit()
            batch_index = F.expr(
                f"(line_no - {self._loaded.n_lines + 1}) div {batch_lines}"
            )
            for batch_df in materialize_partitions(
                pending_df.drop("line_hash"), batch_index
            ):
                with temporary_tables(spark):
                    self._stage(parse_archive(spark, batch_df, self.kind.shape))
                self.change.commit_batch()
            self._finish()
        return self.change

    @property
    def _loaded(self) -> Fingerprint:
        return Fingerprint(*self.notes["open"] or ())

    def _begin(self, lines_df: DataFrame) -> DataFrame | None:
        """Return the lines still to be loaded, or ``None`` if the archive is already loaded."""
        if self._loaded.n_lines:
            is_loaded = F.col("seq") <= self._loaded.last_seq
            if Fingerprint.of(lines_df.filter(is_loaded)) != self._loaded:
                raise ValueError(
                    "cannot resume: the committed lines have changed or moved"
                )
            return lines_df.filter(~is_loaded)
        if (
            self.notes["finished"]
            and list(Fingerprint.of(lines_df)) in self.notes["finished"]
        ):
            return None
        create_staging_tables(self.change, self.kind)
        if any(self.change.row_count(table.staged_name) for table in self.kind.tables):
            if not self.further:
                raise ValueError(
                    "other posts are staged here; load these as a further archive"
                )
            if self.kind is POST_INPUT:
                _record_append_offsets(self.change, lines_df)
        self.notes["delivery"] = allocate_delivery_number(self.change, self.kind)
        return lines_df

    def _stage(self, parsed: DataFrame) -> None:
        stage_fn = stage_posts if self.kind is POST_INPUT else stage_authors
        batch_fingerprint, _ = run_in_parallel(
            self.change.spark,
            partial(Fingerprint.of, parsed),
            partial(stage_fn, self.change, parsed, self.notes["delivery"]),
        )
        self.notes["open"] = list(self._loaded.followed_by(batch_fingerprint))

    def _finish(self) -> None:
        self.notes["finished"].append(list(self._loaded))
        self.notes["open"] = None
        self.change.commit()
