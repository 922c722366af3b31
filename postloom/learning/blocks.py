"""Partition texts into bounded-size blocks so that model weights are shuffled once per block.

Joining each word occurrence to its weights shuffles those weights once per occurrence. Instead,
each block dictionary-encodes its words and receives each word's weights only once. Nothing is
broadcast or collected, so the vocabulary size is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postloom.learning.common import distinct_words
from postloom.scratch import materialize

MIN_BLOCK_BYTES = 1 << 20
MAX_BLOCK_BYTES = 48 << 20
TEXTS_AT_ONCE = 16_384


@dataclass(frozen=True)
class WordBlocks:
    """Encoded texts (``block, id, copies, slots``) and their words (``block, layer, slot, word``).

    A slot is a word's index in its block's dictionary. Rows with the same id are merged into one
    text containing all their words, and ``copies`` counts them. Rows with a null id are dropped.
    """

    texts: DataFrame
    words: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, texts: DataFrame, n_layers: int = 1) -> WordBlocks:
        """Hash-partition ``id, content`` rows into blocks, replicated once per model layer."""
        texts = texts.select("id", "content").where("id IS NOT NULL")
        n_bytes = (
            texts.selectExpr("sum(nvl(octet_length(content), 0) + 8)").first()[0] or 1
        )
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            math.ceil(n_bytes / MAX_BLOCK_BYTES),
            min(n_cores, n_bytes // MIN_BLOCK_BYTES),
        )
        text_fields = f"{_id_field_ddl(texts)}, copies int, slots array<int>"
        indexed = materialize(
            texts.withColumn("block", F.pmod(F.xxhash64("id"), n_blocks).cast("int"))
            .repartitionById(n_blocks, "block")
            .select("block", "id", F.concat_ws(" ", distinct_words()).alias("words"))
            .groupBy("block")
            .applyInArrow(
                _index_block_words, f"block int, {text_fields}, slot int, word string"
            )
        )

        def replicate_per_layer(*columns: str) -> DataFrame:
            rows = indexed.where(F.col(columns[-1]).isNotNull())
            rows = rows.selectExpr(
                "*", f"explode(sequence(0, {n_layers - 1})) AS layer"
            )
            return rows.selectExpr(f"block * {n_layers} + layer AS block", *columns)

        return cls(
            _partition_by_block(
                replicate_per_layer("id", "copies", "slots"), n_blocks * n_layers
            ),
            replicate_per_layer("layer", "slot", "word").where("word <> ''"),
            n_blocks * n_layers,
        )

    @property
    def id_field(self) -> str:
        """The DDL definition of the ``id`` column, for use in a schema string."""
        return _id_field_ddl(self.texts)

    def knowing(self, model: DataFrame, *join_keys: str) -> WordBlocks:
        """Inner-join the words with ``model``, dropping out-of-vocabulary words."""
        return replace(self, words=self.words.join(model, list(join_keys)))

    def apply(
        self, func: Callable[[pa.Table, pa.Table], Iterator[list]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's texts and words. It must yield lists of result columns."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(texts: pa.Table, words: pa.Table) -> pa.Table:
            tables = [
                pa.table(columns, schema=arrow_schema) for columns in func(texts, words)
            ]
            return pa.concat_tables(tables) if tables else arrow_schema.empty_table()

        words = _partition_by_block(self.words, self.n_blocks).groupBy("block")
        return (
            self.texts.groupBy("block")
            .cogroup(words)
            .applyInArrow(process_block, schema)
        )


@dataclass(frozen=True)
class WordOccurrences:
    """A batch of ``texts`` with flattened word row indices (``words``) and offsets (``starts``)."""

    texts: pa.Table
    words: np.ndarray
    starts: np.ndarray

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum a class-by-word integer matrix over each text's words, giving class-by-text sums."""
        gathered = (row.take(self.words) for row in word_values)
        return np.stack(
            [np.add.reduceat(row, self.starts, dtype=np.int64) for row in gathered]
        )

    def add_by_word(self, text_values: np.ndarray, totals: np.ndarray) -> None:
        """Scatter-add a class-by-text integer matrix into the class-by-word ``totals`` in place."""
        text_lengths = np.diff(self.starts, append=len(self.words))
        for total, row in zip(totals, text_values):
            np.add.at(total, self.words, row.repeat(text_lengths))


def iter_word_occurrences(
    texts: pa.Table, words: pa.Table
) -> Iterator[WordOccurrences]:
    """Yield a block's texts in bounded-size batches, skipping texts with none of ``words``."""
    slots = words["slot"].to_numpy()
    slot_to_row = np.full(slots.max(initial=0) + 2, -1)
    slot_to_row[slots] = np.arange(len(slots))
    for offset in range(0, len(texts), TEXTS_AT_ONCE):
        batch = texts.slice(offset, TEXTS_AT_ONCE)
        word_rows = slot_to_row.take(flatten_to_numpy(batch["slots"]), mode="clip")
        text_rows = get_parent_indices(batch["slots"])[word_rows >= 0]
        starts = np.flatnonzero(np.diff(text_rows, prepend=-1))
        if len(starts):
            yield WordOccurrences(
                batch.drop_columns("slots").take(text_rows[starts]),
                word_rows[word_rows >= 0],
                starts,
            )


def flatten_to_numpy(list_array: pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a single NumPy array."""
    return pc.list_flatten(list_array).to_numpy()


def get_parent_indices(list_array: pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each element of the flattened list column."""
    return np.arange(len(list_array)).repeat(
        pc.list_value_length(list_array).to_numpy()
    )


def _id_field_ddl(texts: DataFrame) -> str:
    return f"id {texts.schema['id'].dataType.simpleString()}"


def _partition_by_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    return rows.repartitionById(n_blocks, "block").sortWithinPartitions("block")


def _index_block_words(rows: pa.Table) -> pa.Table:
    """Dictionary-encode a block, returning one row per id with its slots, then one row per slot."""
    rows = rows.sort_by("id")
    id_runs = pc.run_end_encode(rows["id"].combine_chunks())
    run_bounds = np.insert(id_runs.run_ends.to_numpy(), 0, 0)
    tokens = pc.split_pattern(rows["words"].combine_chunks(), " ")
    encoded = tokens.flatten().dictionary_encode()
    slots = pa.ListArray.from_arrays(tokens.offsets.take(run_bounds), encoded.indices)
    texts = {"id": id_runs.values, "copies": np.diff(run_bounds), "slots": slots}
    words = {
        "slot": np.arange(len(encoded.dictionary), dtype=np.int32),
        "word": encoded.dictionary,
    }
    combined = pa.concat_tables(
        [pa.table(texts), pa.table(words)], promote_options="default"
    )
    return combined.add_column(0, "block", pa.repeat(rows["block"][0], len(combined)))
