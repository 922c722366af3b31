"""Dictionary-encode hashtags as ids. Tags are matched exactly, and null tags never match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import lookup_join
from postloom.operators.numbering import add_row_number
from postloom.scratch import materialize


def get_min_id_per_tag(df: DataFrame) -> DataFrame:
    """Return each non-null ``tag`` with its minimum ``id``."""
    return (
        df.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.min("id").alias("id"))
    )


def build_dictionary(occurrences: DataFrame) -> DataFrame:
    """Map each tag to the id of its first occurrence. Every null tag gets a separate entry."""
    null_discriminator = F.when(F.col("tag").isNull(), F.col("id")).alias("apart")
    return (
        occurrences.groupBy("tag", null_discriminator)
        .agg(F.min("id").alias("id"))
        .select("id", "tag")
    )


def _join_dictionary_ids(occurrences: DataFrame, dictionary: DataFrame) -> DataFrame:
    return lookup_join(
        occurrences,
        get_min_id_per_tag(dictionary).withColumnRenamed("id", "entry_id"),
        "tag",
        "left",
    )


def encode(occurrences: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``tag`` with ``hashtag_id``: its minimum dictionary id, or null if unmatched."""
    return _join_dictionary_ids(
        occurrences.select("id", "conversation_id", "tag"), dictionary
    ).selectExpr("id", "conversation_id", "entry_id AS hashtag_id")


def decode(occurrences: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``tag`` to encoded rows by looking up their ``hashtag_id``."""
    tags = dictionary.withColumnRenamed("id", "hashtag_id")
    return lookup_join(occurrences, tags, "hashtag_id", "left").select(
        *occurrences.columns, "tag"
    )


def resolve_ids(occurrences: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Like ``encode``, but unmatched rows keep their existing ``hashtag_id``."""
    return _join_dictionary_ids(occurrences, dictionary).selectExpr(
        "id", "conversation_id", "coalesce(entry_id, hashtag_id) AS hashtag_id"
    )


def build_new_entries(dictionary: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Assign new tags sequential ids after the dictionary's maximum, in order of first occurrence."""
    max_id = dictionary.agg(F.max("id")).first()[0] or 0
    existing_tags = get_min_id_per_tag(dictionary).select("tag")
    new_tags = materialize(
        get_min_id_per_tag(occurrences).join(existing_tags, "tag", "left_anti")
    )
    return add_row_number(new_tags, "id", "place").select(
        (F.col("place") + max_id).alias("id"), "tag"
    )
