"""Deduplicate boilerplate lines across documents, such as menus, footers and cookie notices.

Lines are compared by hash only. Documents are processed in batches in descending id order, and each
batch is anti-joined against the sorted runs of previously seen hashes. The document that introduces
a new hash owns that line; occurrences in other documents are duplicates. Document text is shuffled
only once, to remove the duplicate lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.llm.columns import (
    ASCII_WHITESPACE,
    let,
    null_to_empty,
    pack_columns,
    unpack_columns,
)
from postloom.llm.line_runs import HASH_COLUMNS, LineRuns
from postloom.operators.frames import union_all
from postloom.scratch import materialize, materialize_with_metric, new_temp_table_path


def dedup_lines(
    docs: DataFrame,
    *,
    min_length: int = 20,
    min_documents: int = 3,
    n_batches: int = 4,
    runs: LineRuns | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove frequent lines, and add ``n_lines`` (the original line count) and ``n_dropped``.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a
    key has at least ``min_length`` code points and occurs in at least ``min_documents`` documents,
    its lines are kept only in the document with the largest integer id. ``n_batches`` does not
    affect the result.

    Pass the ``runs`` from earlier loads to deduplicate incrementally. A key already stored there
    keeps its owner, which counts as one document in addition to those in the current load.

    All rows are returned regardless of length, and empty input gives empty output. A null or empty
    text counts as one empty line and is left unchanged. Rows with the same id count as one
    document. Rows with a null id are neither counted nor modified. Other columns pass through
    unless they share a name with an added one.
    """
    text = F.col("row")[text_column]
    # The text hash distinguishes rows that share an id and avoids skew from null ids.
    packed = pack_columns(
        docs, doc=F.col(id_column).cast("long"), version=F.xxhash64(text_column)
    )
    runs = runs or LineRuns(docs.sparkSession, new_temp_table_path(docs.sparkSession))
    duplicates = _find_duplicate_lines(
        _hash_lines(packed, text, min_length), runs, n_batches
    )
    # AQE can only split a join skewed by many identical rows if this side is materialized.
    lines_to_drop = materialize(
        duplicates.join(
            _find_infrequent_duplicates(duplicates, min_documents - 1),
            [*HASH_COLUMNS, "doc"],
            "left_anti",
        )
        .groupBy("doc", "version")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    dropped_line_nos = F.col("dropped")
    deduped_text = let(
        _split_lines(text), lambda lines: _join_remaining_lines(lines, dropped_line_nos)
    )
    return unpack_columns(
        packed.join(lines_to_drop.hint("merge"), ["doc", "version"], "left"),
        **{
            text_column: F.when(dropped_line_nos.isNull(), text).otherwise(deduped_text)
        },
        n_lines=F.size(_split_lines(text)).cast("long"),
        n_dropped=F.coalesce(F.array_size(dropped_line_nos), F.lit(0)).cast("long"),
    )


def _split_lines(text: Column) -> Column:
    return F.split(null_to_empty(text), "\n")


def _join_remaining_lines(lines: Column, dropped_line_nos: Column) -> Column:
    remaining_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
    )
    return F.array_join(
        F.transform(remaining_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
    )


def _hash_lines(df: DataFrame, text: Column, min_length: int) -> DataFrame:
    """Compute a 128-bit hash of each line key with at least ``min_length`` code points.

    A 64-bit hash would produce collisions at a few billion lines.
    """
    lines = df.filter("doc IS NOT NULL").select(
        "doc", "version", F.posexplode(_split_lines(text)).alias("line_no", "line")
    )
    stripped = F.btrim("line", F.lit(ASCII_WHITESPACE))
    key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return (
        lines.filter(F.length(stripped) >= min_length)
        .withColumn("key", key)
        .withColumns(
            {"high": F.xxhash64("key"), "low": F.xxhash64(F.lit("low"), "key")}
        )
        .drop("line", "key")
    )


def _find_duplicate_lines(
    line_hashes: DataFrame, runs: LineRuns, n_batches: int
) -> DataFrame:
    """Add line hashes to ``runs`` in batches and return occurrences outside the owning document."""
    percentiles = [i / n_batches for i in range(n_batches)]
    line_hashes, quantiles = materialize_with_metric(
        line_hashes, F.percentile_approx("doc", percentiles, 100)
    )
    remaining, owners = line_hashes, []
    for lower_bound in sorted(set((quantiles or [])[1:]), reverse=True):
        owners.append(runs.admit(remaining.filter(F.col("doc") >= lower_bound)))
        remaining = line_hashes.filter(F.col("doc") < lower_bound)
    owners.append(runs.admit(remaining))
    return materialize(
        line_hashes.join(union_all(owners), [*HASH_COLUMNS, "doc"], "left_anti")
    )


def _find_infrequent_duplicates(duplicates: DataFrame, n_documents: int) -> DataFrame:
    """Return hash and document for hashes duplicated in fewer than ``n_documents`` documents.

    Spark also applies the rank limit before the shuffle, so each task shuffles only a few
    documents even for a very frequent line.
    """
    hash_window = Window.partitionBy(*HASH_COLUMNS)
    return (
        duplicates.select(
            *HASH_COLUMNS,
            "doc",
            F.dense_rank().over(hash_window.orderBy("doc")).alias("place"),
        )
        .filter(F.col("place") <= n_documents)
        .withColumn("n_found", F.max("place").over(hash_window))
        .filter(F.col("n_found") < n_documents)
    )
