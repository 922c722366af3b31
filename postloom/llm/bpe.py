"""Byte-level BPE encoding and decoding, with token ids that match tiktoken's.

Merging is a fold of Spark higher-order functions over the bytes of a word, against a literal rank
map. It is precomputed for as many of the corpus's most frequent words as fit in a broadcast lookup
table. Texts look up their words in that table, and rarer words go through the same fold inline.
Only word counts are shuffled, never the texts or their ids.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from postloom.llm.batches import (
    as_list,
    iter_bounded_slices,
    get_list_offsets,
    build_list_array,
)
from postloom.llm.columns import let, with_constant
from postloom.llm.splitting import SPLIT_PATTERN, prepare_for_split, split_words
from postloom.scratch import materialize

LOOKUP_TABLE_BYTES = 2**26

_TOKEN_IDS_TYPE = ArrayType(IntegerType())
_LOOKUP_TABLE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
_LOOKUP_TABLE_BYTES_PER_TASK = 2**22
_WORDS_PER_STEP = 2**19
_LOW_32_BITS_MASK = 2**32 - 1
_NO_MERGE = 2**62
_BUCKET_HASH_MULTIPLIER = 1021
_CHUNK_BYTES = 128
_OPEN_PIECES = 4
_BACKTRACK_LENGTHS = (1, 2, 16, 2**30)

RankLookup = Callable[[Column, Column], Column]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, which has one base64 piece and its rank on each line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
    table_bytes: int = LOOKUP_TABLE_BYTES,
) -> DataFrame:
    """Replace the text column with ``ids``, its token ids, without any special tokens.

    Each match of ``pattern`` is merged independently: lowest rank first, and leftmost on ties.
    Null and empty texts produce no ids, and texts and words are never truncated. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through, nulls included, except an existing ``ids`` column. ``table_bytes`` limits the
    size of the word lookup table and does not affect the result.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    passthrough_columns = docs.drop(text_column, "ids").columns
    temp_names = [f"passed_{index}" for index in range(len(passthrough_columns))]
    split_docs = docs.select(
        *(F.struct("*")[name] for name in passthrough_columns),
        prepare_for_split(text_column, pattern),
    )
    split_docs = split_docs.toDF(*temp_names, "words")
    pieces = pa.array(_pieces_by_rank(ranks), pa.binary())
    n_buckets = 2 ** len(pieces).bit_length()
    literals = {
        "rank_map": _build_rank_map(ranks, n_buckets),
        "lengths": pc.binary_length(pieces),
    }
    (vocabulary,) = pa.StructArray.from_arrays(
        map(as_list, literals.values()), list(literals)
    )
    merge_fn = functools.partial(_merge_segments, n_buckets=n_buckets)

    def with_ids(rows: DataFrame, table: pa.RecordBatch) -> DataFrame:
        broadcast_table = docs.sparkSession.sparkContext.broadcast(table)
        segmented = rows.mapInArrow(
            lambda batches: _encode_segments(batches, broadcast_table.value, pieces),
            StructType(rows.schema.fields[:-1]).add(
                "stretches", ArrayType(_TOKEN_IDS_TYPE)
            ),
        )
        merged = with_constant(segmented, "stretches", vocabulary, merge_fn)
        return merged.select(*rows.columns[:-1], F.flatten("stretches").alias("ids"))

    frequent_words = _get_frequent_words(split_docs, table_bytes).select(
        "word", F.array("word").alias("words")
    )
    empty_table = pa.RecordBatch.from_pylist([], _LOOKUP_TABLE_SCHEMA)
    table_batches = (
        with_ids(frequent_words, empty_table)
        .toArrow()
        .cast(_LOOKUP_TABLE_SCHEMA)
        .to_batches()
    )
    return with_ids(split_docs, pa.concat_batches([empty_table, *table_batches])).toDF(
        *passthrough_columns, "ids"
    )


def decode(
    rows: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the bytes of the token ids. Null stays null; unknown ids raise an error.

    The result is binary, because a partial token sequence may end inside a multi-byte character.
    """
    return concat_pieces(rows, "decoded", F.col(ids_column), _pieces_by_rank(ranks))


def concat_pieces(
    rows: DataFrame, name: str, ids: Column, pieces: Sequence[bytes | None]
) -> DataFrame:
    """Add the column ``name``: ``pieces[id]`` for all ``ids``, concatenated in linear time."""
    unassigned_ids = F.lit(
        [token_id for token_id, piece in enumerate(pieces) if piece is None]
    ).cast("array<int>")
    is_out_of_range = (F.array_min(ids) < 0) | (F.array_max(ids) >= len(pieces))
    unknown_id_check = F.when(
        is_out_of_range | F.arrays_overlap(ids, unassigned_ids),
        F.raise_error("unknown token id"),
    )
    # array_join only accepts strings. Casts between binary and string preserve the bytes.
    table = pa.array(pieces, pa.binary()).view(pa.string())
    with_pieces = with_constant(
        rows,
        name,
        as_list(table)[0],
        lambda lookup: F.transform(ids, lambda token_id: F.get(lookup, token_id)),
    )
    return with_pieces.withColumn(
        name, unknown_id_check.otherwise(F.array_join(name, "").cast("binary"))
    )


def _pieces_by_rank(ranks: Mapping[bytes, int]) -> list[bytes | None]:
    pieces = {rank: piece for piece, rank in ranks.items()}
    return [pieces.get(rank) for rank in range(max(pieces) + 1)]


def _get_frequent_words(split_docs: DataFrame, table_bytes: int) -> DataFrame:
    """Return the most frequent words that are guaranteed to fit ``table_bytes`` with their ids."""
    counts = split_docs.select("words").mapInArrow(
        _count_words, "word string, count long"
    )
    frequency_tier = F.floor(4 * F.log2(F.sum("count"))).alias("tier")
    words = materialize(counts.groupBy("word").agg(frequency_tier))
    # An entry has two offsets, and at worst a four-byte id for each of its bytes.
    tier_sizes = words.groupBy("tier").agg(
        F.sum(5 * F.octet_length("word").cast("long") + 8)
    )
    selected_tiers, n_bytes = [], 0
    for tier, size in sorted(tier_sizes.collect(), reverse=True):
        if n_bytes + size <= table_bytes:
            selected_tiers.append(tier)
            n_bytes += size
    n_tasks = n_bytes // _LOOKUP_TABLE_BYTES_PER_TASK + 1
    return words.filter(F.col("tier").isin(selected_tiers)).repartition(n_tasks, "word")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = split_words(batch["words"]).flatten().value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def _merge_segments(vocabulary: Column, n_buckets: int) -> Column:
    """Apply BPE to the odd-indexed segments of ``stretches``, which hold the unmerged words."""

    def merge_all(rank_map: Column) -> Column:
        get_rank = functools.partial(_lookup_rank, rank_map, n_buckets)

        def merge_word(word: Column) -> Column:
            return F.when(
                F.size(word) <= _CHUNK_BYTES, _apply_bpe_merges(word, get_rank)
            ).otherwise(_merge_in_chunks(word, get_rank, vocabulary["lengths"]))

        return F.transform(
            "stretches",
            lambda ids, i: F.when(i % 2 == 0, ids).otherwise(
                let(ids.cast("array<long>"), merge_word)
            ),
        )

    return let(vocabulary["rank_map"], merge_all)


def _build_rank_map(ranks: Mapping[bytes, int], n_buckets: int) -> pa.MapArray:
    """Map each mergeable pair of ids to its rank, stored in the upper 32 bits of a long.

    Spark map lookups are linear scans, so this is a hash table built as an array of small maps.
    The bucket and the right id together determine the left id, so it does not need to be stored.
    """
    buckets: dict[int, dict[int, int]] = {}
    for piece, rank in ranks.items():
        for split_at in range(1, len(piece)):
            left = ranks.get(piece[:split_at])
            right = ranks.get(piece[split_at:])
            if left is not None and right is not None:
                buckets.setdefault(
                    (left * _BUCKET_HASH_MULTIPLIER ^ right) % n_buckets, {}
                )[right] = (rank << 32)
    return pa.array(map(buckets.get, range(n_buckets)), pa.map_(pa.int64(), pa.int64()))


def _lookup_rank(
    rank_map: Column, n_buckets: int, left: Column, right: Column
) -> Column:
    bucket = (
        (left * _BUCKET_HASH_MULTIPLIER).bitwiseXOR(right).bitwiseAND(n_buckets - 1)
    )
    return F.get(rank_map, bucket)[right]


def _apply_bpe_merges(ids: Column, get_rank: RankLookup) -> Column:
    """Merge single-byte ids into pieces, applying the lowest-ranked merge at each step.

    The accumulator holds one long per part. Its upper 32 bits are the rank of merging the part with
    the previous one, and its lower 32 bits are the part's id. Spark interprets lambdas, and a flat
    numeric array is the fastest representation in that mode.
    """

    def pack(left: Column, right: Column) -> Column:
        rank = F.coalesce(get_rank(left, right), F.lit(_NO_MERGE))
        return rank.bitwiseOR(right)

    def low_bits(part: Column) -> Column:
        return part.bitwiseAND(_LOW_32_BITS_MASK)

    def merge_lowest(parts: Column, _: Column) -> Column:
        def merge_at(right: Column) -> Column:
            def splice(piece: Column) -> Column:
                merged_part = let(
                    low_bits(F.get(parts, right - 2)),
                    lambda prev_id: pack(prev_id, piece),
                )
                next_part = let(
                    low_bits(F.get(parts, right + 1)),
                    lambda next_id: pack(piece, next_id),
                )
                head = F.slice(parts, 1, right - 1)
                tail = F.slice(parts, right + 3, F.size(parts))
                return F.flatten(F.array(head, F.array(merged_part, next_part), tail))

            return let(F.shiftright(F.get(parts, right), 32), splice)

        indexed_ranks = F.transform(
            parts, lambda part, i: part.bitwiseAND(~_LOW_32_BITS_MASK).bitwiseOR(i)
        )
        merged = let(low_bits(F.array_min(indexed_ranks)).cast("int"), merge_at)
        return F.when(F.array_min(parts) < _NO_MERGE, merged).otherwise(parts)

    def unpack_ids(parts: Column) -> Column:
        # A merge at the end of the word leaves a null where the next part would be.
        return F.transform(
            F.array_compact(parts), lambda part: low_bits(part).cast("int")
        )

    initial_parts = F.transform(
        ids, lambda token_id, i: pack(F.get(ids, i - 1), token_id)
    )
    return F.aggregate(ids, initial_parts, merge_lowest, unpack_ids)


def _merge_in_chunks(word: Column, get_rank: RankLookup, lengths: Column) -> Column:
    """Merge a long word chunk by chunk, because a single fold would take quadratic time.

    Each chunk is merged together with the last few pieces before it. If the first of those is
    unchanged, no merge can reach further back, and the result equals that of merging the whole word.
    Otherwise the merge backtracks over more pieces, up to all of them.
    """

    def append_chunk(spans: Column, chunk_start: Column) -> Column:
        def try_merge(n_kept: Column) -> Column:
            overlap = F.flatten(F.slice(spans, n_kept + 1, F.size(spans)))

            def splice(merged: Column) -> Column:
                n_stable = F.greatest(F.size(merged) - _OPEN_PIECES, F.lit(0))
                stable = F.slice(merged, 1, n_stable)
                tail = F.slice(merged, n_stable + 1, _OPEN_PIECES)
                is_valid = (n_kept == 0) | (merged[0] == F.get(overlap, 0))
                return F.when(
                    is_valid, F.concat(F.slice(spans, 1, n_kept), F.array(stable, tail))
                )

            n_bytes = F.aggregate(
                overlap, F.lit(0), lambda acc, piece: acc + F.get(lengths, piece)
            )
            window = let(
                n_bytes, lambda n: F.slice(word, chunk_start - n + 1, n + _CHUNK_BYTES)
            )
            return let(
                let(window, lambda unmerged: _apply_bpe_merges(unmerged, get_rank)),
                splice,
            )

        return F.aggregate(
            F.lit(list(_BACKTRACK_LENGTHS)),
            F.lit(None).cast(ArrayType(_TOKEN_IDS_TYPE)),
            lambda acc, n_backtrack: F.coalesce(
                acc, let(F.greatest(F.size(spans) - n_backtrack, F.lit(0)), try_merge)
            ),
        )

    # The ids are accumulated as a list of spans, so that appending a chunk does not copy them.
    chunk_starts = F.sequence(F.lit(0), F.size(word) - 1, F.lit(_CHUNK_BYTES))
    return F.flatten(
        F.aggregate(
            chunk_starts, F.array().cast(ArrayType(_TOKEN_IDS_TYPE)), append_chunk
        )
    )


def _encode_segments(
    batches: Iterator[pa.RecordBatch], table: pa.RecordBatch, pieces: pa.BinaryArray
) -> Iterator[pa.RecordBatch]:
    """Replace ``words`` with segments that alternate between ids from ``table`` and a rare word."""
    for batch in batches:
        words = split_words(batch["words"])
        dict_encoded = words.flatten().dictionary_encode()
        offsets = get_list_offsets(words)
        word_ids, is_rare = _lookup_word_ids(dict_encoded.dictionary, table, pieces)
        for row_slice in iter_bounded_slices(np.diff(offsets), _WORDS_PER_STEP):
            slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
            codes = dict_encoded.indices[
                slice_offsets[0] : slice_offsets[-1]
            ].to_numpy()
            text_offsets = slice_offsets - slice_offsets[0]
            ids = word_ids.take(codes)
            rare_indices = np.flatnonzero(is_rare[codes])
            segment_offsets = get_list_offsets(ids)[
                np.sort(np.concatenate([text_offsets, rare_indices, rare_indices + 1]))
            ]
            row_offsets = np.arange(len(text_offsets)) + 2 * np.searchsorted(
                rare_indices, text_offsets
            )
            segments = build_list_array(
                build_list_array(ids.flatten(), segment_offsets), row_offsets
            )
            yield batch[row_slice].set_column(
                batch.num_columns - 1, "stretches", segments
            )


def _lookup_word_ids(
    words: pa.StringArray, table: pa.RecordBatch, pieces: pa.BinaryArray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the ids of distinct words, and a mask of the unmerged ones missing from ``table``."""
    # Use the lookup table as the probe side, to avoid building a hash table of its size.
    word_indices = pc.index_in(table["word"], words)
    matched_indices = word_indices.drop_null().to_numpy()
    is_rare = np.ones(len(words), bool)
    is_rare[matched_indices] = False
    unmerged = _to_byte_ids(words.filter(is_rare).cast(pa.binary()), pieces)
    all_ids = pa.concat_arrays([table["ids"].filter(word_indices.is_valid()), unmerged])
    return (
        all_ids.take(np.argsort(np.append(matched_indices, np.flatnonzero(is_rare)))),
        is_rare,
    )


def _to_byte_ids(words: pa.BinaryArray, pieces: pa.BinaryArray) -> pa.ListArray:
    """Convert words to the ids of their bytes. A word that is itself a piece gets that single id."""
    byte_to_id = pc.index_in(
        pa.array([bytes([byte]) for byte in range(256)]), pieces
    ).to_numpy()
    byte_ids = byte_to_id[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
    offsets = np.append(0, pc.binary_length(words)).cumsum()
    piece_ids = pc.index_in(words, pieces)
    single_id_lists = build_list_array(piece_ids, np.arange(len(words) + 1))
    return pc.if_else(
        piece_ids.is_valid(), single_id_lists, build_list_array(byte_ids, offsets)
    )
