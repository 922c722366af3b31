"""Build the SCD Type 2 history of author profiles; the import keeps only the first version."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.model.documents import AUTHOR, AUTHOR_INPUT
from postloom.model.tables import AUTHORS
from postloom.operators.frames import union_all
from postloom.operators.numbering import BLOCK_BITS
from postloom.operators.parsing import get_valid_documents
from postloom.operators.shredding import flatten_documents
from postloom.plans.loading import rejects
from postloom.scratch import materialize, temporary_tables
from postloom.session import run_in_parallel
from postloom.sources.archive import Archive, parse_archive
from postloom.sources.warehouse import Warehouse

PROFILE_HISTORY = "author_profile_history"


def write_profile_history(
    existing: DataFrame, archive: Archive, target: Warehouse
) -> DataFrame:
    """Build, commit and return the profile history of existing authors and an archive."""
    spark, txn = target.spark, target.begin()
    with temporary_tables(spark):
        parsed = parse_archive(spark, archive, AUTHOR)
        versions = build_profile_versions(
            existing, flatten_documents(get_valid_documents(parsed), AUTHORS)
        )
        run_in_parallel(
            spark,
            partial(txn.replace, PROFILE_HISTORY, versions),
            partial(txn.replace, AUTHOR_INPUT.quarantine, rejects(parsed, delivery=1)),
        )
    txn.commit()
    return txn.read(PROFILE_HISTORY)


def build_profile_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Start a new ``version`` whenever an author's profile differs from the previous one.

    An existing profile comes first and has a null ``from_seq``; the latest version has a null
    ``to_seq``. To handle skew, profiles are compared within blocks of consecutive ``seq`` and only
    the block summaries are compared per author, so an author with many records is never sorted
    in a single task.
    """
    profiles = union_all([existing.select(*AUTHORS.columns), incoming]).select(
        "id",
        "seq",
        F.coalesce(F.shiftright("seq", BLOCK_BITS), F.lit(-(2**63))).alias("block"),
        F.struct(*AUTHORS.columns[1:]).alias("profile"),
    )
    block_window = Window.partitionBy("id", "block").orderBy("seq")
    change_points = materialize(
        profiles.withColumn(
            "is_same", F.col("profile").eqNullSafe(F.lag("profile").over(block_window))
        )
        .filter("NOT is_same")
        .withColumns(
            {
                "place": F.row_number().over(block_window),
                "next_seq": F.lead("seq").over(block_window),
            }
        )
    )
    return (
        change_points.join(_compute_block_boundaries(change_points), ["id", "block"])
        .filter("place > n_continued")
        .selectExpr(
            "id",
            "n_before + place - n_continued AS version",
            "profile.*",
            "seq AS from_seq",
            "coalesce(next_seq, later_seq) AS to_seq",
        )
    )


def _compute_block_boundaries(change_points: DataFrame) -> DataFrame:
    """Compute the values needed to merge versions across block boundaries.

    Per author and block, ``n_continued`` is 1 if the first profile matches the previous block's
    last, ``n_before`` counts the versions in earlier blocks, and ``later_seq`` is the ``seq`` of
    the first new version in a later block.
    """
    block_summaries = change_points.groupBy("id", "block").agg(
        F.count("*").alias("n_starts"),
        F.min_by(F.struct("profile", "seq", "next_seq"), "place").alias("opening"),
        F.max_by("profile", "place").alias("closing"),
    )
    author_window = Window.partitionBy("id").orderBy("block")
    later_blocks_window = author_window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = F.col("opening.profile").eqNullSafe(
        F.lag("closing").over(author_window)
    )
    n_new_versions = F.col("n_starts") - F.col("n_continued")
    first_new_seq = F.expr("IF(n_continued = 1, opening.next_seq, opening.seq)")
    return block_summaries.withColumn(
        "n_continued", is_continuation.cast("int")
    ).select(
        "id",
        "block",
        "n_continued",
        (F.sum(n_new_versions).over(author_window) - n_new_versions).alias("n_before"),
        F.min(first_new_seq).over(later_blocks_window).alias("later_seq"),
    )
