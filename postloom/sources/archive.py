"""Read, parse and fingerprint archives.

An archive is a path to JSON Lines files, or a DataFrame with a unique ``seq`` and a ``line``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators.frames import repartition_if_few_files
from postloom.operators.numbering import add_row_number
from postloom.operators.parsing import parse_lines
from postloom.operators.shapes import JsonObject
from postloom.scratch import materialize
from postloom.sources import jsonl

Archive = str | DataFrame


def parse_archive(
    spark: SparkSession, archive: Archive, shape: JsonObject
) -> DataFrame:
    """Parse an archive once into a scratch table of ``seq, line_hash, reason, line, doc``.

    Column pruning then lets each downstream table read only the columns it needs.
    """

    def hash_and_parse(lines_df: DataFrame) -> DataFrame:
        return parse_lines(with_line_hash(lines_df), shape)

    if isinstance(archive, str):
        return jsonl.read_lines(spark, archive, hash_and_parse)
    return materialize(
        hash_and_parse(repartition_if_few_files(archive.select("seq", "line"), "seq"))
    )


def read_numbered_lines(spark: SparkSession, archive: Archive) -> DataFrame:
    """Return ``seq``, ``line`` and a consecutive, 1-based ``line_no``."""
    if isinstance(archive, str):
        return jsonl.read_lines(spark, archive).withColumn("line_no", F.col("seq"))
    return add_row_number(archive, "seq", "line_no")


def with_line_hash(lines_df: DataFrame) -> DataFrame:
    """Add ``line_hash``, so a ``Fingerprint`` can be computed without rereading the lines."""
    return lines_df.withColumn("line_hash", F.xxhash64("line"))


class Fingerprint(NamedTuple):
    """A checksum of lines and their positions, independent of how the files are named or split."""

    n_lines: int = 0
    digest: int = 0
    last_seq: int | None = None

    @classmethod
    def of(cls, lines_df: DataFrame) -> Fingerprint:
        """Compute a fingerprint from the ``seq`` and ``line_hash`` columns."""
        row_hash = F.xxhash64("seq", "line_hash").cast("decimal(28)")
        n_lines, digest, last_seq = lines_df.agg(
            F.count("*"), F.sum(row_hash), F.max("seq")
        ).first()
        return cls(n_lines, int(digest or 0), last_seq)

    def followed_by(self, other: Fingerprint) -> Fingerprint:
        """Return the combined fingerprint of these lines followed by the lines of ``other``."""
        last_seq = other.last_seq if other.n_lines else self.last_seq
        return Fingerprint(
            self.n_lines + other.n_lines, self.digest + other.digest, last_seq
        )
