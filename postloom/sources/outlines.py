"""Inspect archive files before loading them: one row per line, valid or not, in file order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.casts import parse_long
from postloom.model.documents import AUTHOR, POST
from postloom.operators.parsing import decode_lines
from postloom.operators.shapes import JsonObject
from postloom.sources.jsonl import read_lines

_POST_ARRAY_PATHS = {
    "n_contexts": "context_annotations",
    "n_hashtags": "entities.hashtags",
    "n_annotations": "entities.annotations",
    "n_urls": "entities.urls",
    "n_references": "referenced_tweets",
}


def _summarize_lines(
    spark: SparkSession, path: str, shape: JsonObject, *columns: Column | str
) -> DataFrame:
    def summarize(lines_df: DataFrame) -> DataFrame:
        is_object = F.col("raw").isNotNull().alias("is_object")
        return (
            decode_lines(lines_df, shape).select("*", is_object, *columns).drop("raw")
        )

    return read_lines(spark, path, summarize).withColumnRenamed("seq", "line_no")


def summarize_author_files(spark: SparkSession, path: str) -> DataFrame:
    """Return whether each line is a JSON object, with its raw text fields and follower count."""
    followers_count = parse_long(F.col("raw.public_metrics.followers_count")).alias(
        "followers_count"
    )
    text_columns = [f"raw.{key}" for key in ("id", "name", "username", "description")]
    return _summarize_lines(spark, path, AUTHOR, *text_columns, followers_count)


def summarize_post_files(spark: SparkSession, path: str) -> DataFrame:
    """Return whether each line is a JSON object, with its raw id, raw timestamp and array sizes."""
    array_sizes = [
        F.array_size(f"raw.{array_path}").alias(name)
        for name, array_path in _POST_ARRAY_PATHS.items()
    ]
    return _summarize_lines(spark, path, POST, "raw.id", "raw.created_at", *array_sizes)
