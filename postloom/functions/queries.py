"""Queries that show the result of each conversion on a dataset's raw values, one line at a time.

Every line that is a JSON object is included, valid or not. Values that fail to convert become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions import casts, text
from postloom.model.documents import AUTHOR_INPUT, POST_INPUT, InputSpec
from postloom.sources.dataset import Dataset


def _read_decoded_records(
    spark: SparkSession, data_dir: str, spec: InputSpec
) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .decoded(spec)
        .filter("raw IS NOT NULL")
        .select("seq", "raw.*")
    )


def _explode_array(spark: SparkSession, data_dir: str, array_col: str) -> DataFrame:
    items = _read_decoded_records(spark, data_dir, POST_INPUT).select(
        "seq", F.posexplode(array_col)
    )
    return items.selectExpr("seq", "pos + 1 AS pos", "col.*")


def strip_nul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's name with U+0000 stripped, and the number of characters removed."""
    name = text.strip_nul(F.col("name"))
    n_removed = (F.length("name") - F.length(name)).alias("n_removed")
    return _read_decoded_records(spark, data_dir, AUTHOR_INPUT).select(
        "seq", name.alias("name"), n_removed
    )


def json_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's description in its stored form, as a JSON literal."""
    literal = text.json_quote(F.col("description")).alias("description")
    return _read_decoded_records(spark, data_dir, AUTHOR_INPUT).select("seq", literal)


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values of each post's nested engagement counts."""
    return _read_decoded_records(spark, data_dir, POST_INPUT).select(
        "seq", "public_metrics.*"
    )


def optional_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's optional text fields. Missing values are null; empty strings are kept."""
    return _explode_array(spark, data_dir, "entities.urls").drop("expanded_url")


def cast_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's ids, like count and sensitivity flag, cast to their storage types."""
    return _read_decoded_records(spark, data_dir, POST_INPUT).select(
        "seq",
        casts.parse_long(F.col("id")).alias("id"),
        casts.parse_long(F.col("author_id")).alias("author_id"),
        casts.parse_int(F.col("public_metrics.like_count")).alias("like_count"),
        casts.parse_flag(F.col("possibly_sensitive")).alias("possibly_sensitive"),
    )


def round_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annotation's probability rounded to three decimal places."""
    rounded = casts.round_probability(F.col("probability")).alias("probability")
    return _explode_array(spark, data_dir, "entities.annotations").select(
        "seq", "pos", rounded
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's raw creation time alongside the parsed timestamp."""
    timestamp = casts.parse_timestamp(F.col("created_at")).alias("instant")
    return _read_decoded_records(spark, data_dir, POST_INPUT).select(
        "seq", "created_at", timestamp
    )
