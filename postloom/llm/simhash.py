"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.graph.components import find_connected_components
from postloom.llm.columns import null_to_empty, pack_columns, unpack_columns
from postloom.llm.hamming import NODE_CAPACITY, find_hamming_edges
from postloom.operators.frames import create_empty_df
from postloom.operators.joins import lookup_join
from postloom.scratch import materialize, materialize_with_metric

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_STEP = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    The text is lowercased (ASCII only) and split on ASCII whitespace. Every shingle of
    ``shingle_words`` words, including duplicates, is joined with spaces and hashed with XXH64; a
    shorter text is a single shingle. A bit is set if it is set in more than half of the hashes, so
    ties yield a zero bit. Texts that are null or have no words get fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(null_to_empty(text).cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_capacity: int = NODE_CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints that differ in at most ``max_distance`` bits are connected, with no false
    negatives. ``component_id`` is the smallest integer id in the connected component. Fingerprints
    are deduplicated before the search, so many exact duplicates cost no more than one document.

    Texts are not truncated. Null and empty texts have fingerprint zero, which is matched like any
    other. Rows with the same id are treated as one document and share a component, but all are
    returned. Rows with a null id create no edges and have a null component. Empty input yields no
    rows, and other columns are not read.
    """
    fingerprints = materialize(
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    valid_fingerprints = fingerprints.filter("doc_id IS NOT NULL")
    nodes = materialize(
        valid_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), (F.count("*") > 1).alias("is_shared")
        )
    )
    edges = find_hamming_edges(nodes, max_distance, node_capacity)
    roots = find_connected_components(
        edges.unionByName(_link_duplicate_ids(valid_fingerprints, nodes))
    )
    fingerprint_roots = materialize(
        nodes.join(roots, "node", "left")
        .filter("is_shared OR root IS NOT NULL")
        .select("fingerprint", F.coalesce("root", "node").alias("root"))
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return lookup_join(fingerprints, fingerprint_roots, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def _link_duplicate_ids(fingerprints: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges connecting each id with multiple fingerprints to each fingerprint's ``node``."""
    has_multiple_fingerprints = (F.min("fingerprint") < F.max("fingerprint")).alias(
        "varies"
    )
    duplicate_ids, n_ids = materialize_with_metric(
        fingerprints.groupBy("doc_id").agg(has_multiple_fingerprints).filter("varies"),
        F.count("*"),
    )
    if not n_ids:
        return create_empty_df(fingerprints.sparkSession, "node long, target long")
    versions = fingerprints.distinct().join(duplicate_ids, "doc_id")
    return lookup_join(versions, nodes, "fingerprint").selectExpr(
        "node", "doc_id AS target"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``near_duplicate_groups``.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept. All input columns are preserved, regardless of their names.
    """
    groups = near_duplicate_groups(
        docs,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column=id_column,
        text_column=text_column,
    )
    duplicates = materialize(
        groups.filter("doc_id <> component_id").drop("fingerprint").distinct()
    )
    rows = pack_columns(docs, doc_id=F.col(id_column).cast("long"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row")[text_column])
    )
    # Each task shuffles one row per id. Avoid an anti-join: Spark would push it and its shuffle down.
    deduplicated = (
        rows.filter("doc_id IS NOT NULL")
        .withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .join(duplicates, "doc_id", "left")
        .filter("component_id IS NULL")
    )
    return unpack_columns(
        deduplicated.select("row").union(rows.filter("doc_id IS NULL").select("row"))
    )
