"""Helpers for accessing the corpus job inputs: Parquet tables and tokenizer vocabularies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postloom.operators.frames import repartition_if_few_files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few input files to use every core."""
    return repartition_if_few_files(read_table(spark, data_dir, "documents"), "doc_id")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
