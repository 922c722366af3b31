"""Read query input tables from a Parquet directory or a warehouse.

A Parquet directory has one ``<table>.parquet`` per entry of ``SCHEMAS``. A warehouse serves its
staged tables, falling back to the published ones, so every report also runs on imported data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from postloom.model.documents import INPUTS, InputSpec
from postloom.model.tables import (
    CONTEXT_DICTIONARIES,
    CONVERSATION_HASHTAGS,
    CONVERSATIONS,
    HASHTAGS,
    STAGED_TABLES,
    Table,
)
from postloom.operators.dedup import deduplicate
from postloom.operators.dictionary import decode
from postloom.operators.frames import conform_to_schema, repartition_if_few_files
from postloom.operators.parsing import decode_lines, parse_lines, get_valid_documents
from postloom.sources.warehouse import Snapshot, Warehouse

STORED_HASHTAGS = "stored_hashtags"
ERASURE_REQUESTS = "erasure_requests"

SCHEMAS = {
    **{spec.name: "seq bigint, line string" for spec in INPUTS},
    **{f"corrected_{spec.name}": "seq bigint, line string" for spec in INPUTS},
    **{table.staged_name: table.schema for table in STAGED_TABLES},
    **{
        table.staged_name: f"seq bigint, {table.schema}"
        for table in (CONVERSATIONS, *CONTEXT_DICTIONARIES)
    },
    CONVERSATION_HASHTAGS.staged_name: f"{CONVERSATION_HASHTAGS.schema}, tag string",
    STORED_HASHTAGS: HASHTAGS.schema,
    ERASURE_REQUESTS: "id bigint, author_id bigint",
}
_PUBLISHED_TABLE_NAMES = {STORED_HASHTAGS: HASHTAGS.name} | {
    t.staged_name: t.name for t in STAGED_TABLES
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables stored in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if not self._snapshot.version:
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        return (
            self._snapshot.read(name)
            if name in self._snapshot.names
            else self._published(name)
        )

    @cached_property
    def _snapshot(self) -> Snapshot:
        return Warehouse(self.spark, self.folder).snapshot()

    def _published(self, name: str) -> DataFrame:
        df = self._snapshot.read(_PUBLISHED_TABLE_NAMES.get(name, name))
        if name == CONVERSATION_HASHTAGS.staged_name:
            return decode(df, self._snapshot.read(HASHTAGS.name))
        return conform_to_schema(df.withColumn("seq", df["id"]), SCHEMAS[name])

    def lines(self, spec: InputSpec) -> DataFrame:
        """Return the ``seq`` and ``line`` columns of a raw input."""
        return self.table(spec.name)

    def corrections(self, spec: InputSpec) -> DataFrame:
        """Return each corrected ``line`` with the ``seq`` of the line it replaces."""
        return self.table(f"corrected_{spec.name}")

    def decoded(self, spec: InputSpec) -> DataFrame:
        """Return ``seq`` and the unvalidated ``raw`` values of every line."""
        return decode_lines(
            repartition_if_few_files(self.lines(spec), "seq"), spec.shape
        )

    def parsed(self, spec: InputSpec) -> DataFrame:
        """Return ``seq, reason, line, doc`` for every line."""
        return parse_lines(
            repartition_if_few_files(self.lines(spec), "seq"), spec.shape
        )

    def documents(self, spec: InputSpec) -> DataFrame:
        """Return the valid lines as typed documents."""
        return get_valid_documents(self.parsed(spec))

    def staged(self, table: Table) -> DataFrame:
        """Return the staged rows of a table, before repair."""
        return self.table(table.staged_name)

    def staged_tables(self) -> dict[str, DataFrame]:
        """Return all nine staged tables, keyed by target table name."""
        return {table.name: self.staged(table) for table in STAGED_TABLES}

    def posts(self) -> DataFrame:
        """Return the staged posts deduplicated by ``id``, keeping the first record loaded."""
        table_names = self._snapshot.names
        if (
            CONVERSATIONS.name in table_names
            and CONVERSATIONS.staged_name not in table_names
        ):
            return self._snapshot.read(CONVERSATIONS.name)
        return deduplicate(self.staged(CONVERSATIONS), "id").drop("seq")
