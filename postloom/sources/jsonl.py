"""Read plain or compressed JSON Lines files, preserving line order.

Deduplication and serial id assignment depend on that order. ``seq`` numbers the lines from 1 by
file path, then by position in the file, regardless of how Spark splits or packs the files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.operators.joins import lookup_join
from postloom.scratch import materialize, materialize_with_metric

_SPLIT_COLUMNS = ["file", "split_start"]
_UNSPLITTABLE_FILE_PATTERN = r"\.(gz|zst|lz4|snappy|deflate)$"
# At a few hundred bytes per file path, this limits the broadcast to about 100 MB.
MAX_BROADCAST_SPLITS = 400_000


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return every ``line`` of a file, directory or glob with its ``file`` and ``split_start``."""
    return _with_file_metadata(spark.read.text(path, lineSep="\n"))


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream lines from new files in a directory, with the same columns as ``scan_lines``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(folder, lineSep="\n"))


def read_lines(
    spark: SparkSession,
    path: str,
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``seq`` and ``line``, optionally transformed by ``convert``. See ``number_lines``."""
    return number_lines(
        scan_lines(spark, path),
        convert,
        spread=_has_large_unsplittable_file(spark, path),
    )


def _has_large_unsplittable_file(spark: SparkSession, path: str) -> bool:
    """Return whether an unsplittable file is large enough to cause a straggler task."""
    files_df = spark.read.format("binaryFile").load(path)
    max_unsplittable_bytes, total_bytes = files_df.agg(
        F.max(F.when(F.col("path").rlike(_UNSPLITTABLE_FILE_PATTERN), F.col("length"))),
        F.sum("length"),
    ).first()
    return (
        bool(max_unsplittable_bytes)
        and max_unsplittable_bytes * spark.sparkContext.defaultParallelism
        > 2 * total_bytes
    )


def number_lines(
    lines_df: DataFrame,
    convert: Callable[[DataFrame], DataFrame] | None = None,
    spread: bool = False,
    seq_offset: int = 0,
) -> DataFrame:
    """Replace the file metadata of freshly scanned lines with ``seq``, from ``seq_offset + 1``.

    The files are read once. Each line's position in its split is captured during the scan,
    ``convert`` is applied, and the result is materialized; ``convert`` must preserve all rows and
    pass through unknown columns. Adding the per-split offsets then needs no shuffle of the lines.
    With ``spread``, lines are repartitioned across all cores before they are converted.
    """
    indexed_df = lines_df.withColumn("place", F.monotonically_increasing_id())
    if spread:
        spark = lines_df.sparkSession
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        indexed_df = indexed_df.repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism), "place"
        )
    materialized_df = materialize(convert(indexed_df) if convert else indexed_df)
    offsets_df, n_splits = materialize_with_metric(
        _compute_split_offsets(materialized_df), F.count("*")
    )
    if n_splits <= MAX_BROADCAST_SPLITS:
        joined_df = materialized_df.join(F.broadcast(offsets_df), _SPLIT_COLUMNS)
    else:
        joined_df = lookup_join(materialized_df, offsets_df, _SPLIT_COLUMNS)
    return joined_df.select(
        (F.col("place") + F.col("shift") + (seq_offset + 1)).alias("seq"),
        *(
            name
            for name in materialized_df.columns
            if name not in (*_SPLIT_COLUMNS, "place")
        ),
    )


def _compute_split_offsets(indexed_df: DataFrame) -> DataFrame:
    """Return the per-split offset that converts ``place`` to a zero-based global line index.

    The unpartitioned window has one row per split, no more than the scan's own file listing.
    """
    cumulative_window = Window.orderBy(*_SPLIT_COLUMNS).rowsBetween(
        Window.unboundedPreceding, 0
    )
    n_preceding_lines = F.sum("n_lines").over(cumulative_window) - F.col("n_lines")
    return (
        indexed_df.groupBy(*_SPLIT_COLUMNS)
        .agg(F.count("*").alias("n_lines"), F.min("place").alias("first_place"))
        .select(
            *_SPLIT_COLUMNS, (n_preceding_lines - F.col("first_place")).alias("shift")
        )
    )
