"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last return exactly the ``documents`` columns; any extra columns are dropped, regardless of name.
Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm import bpe, lines, quality, recipe, simhash
from postloom.llm.tables import DOCUMENT_COLUMNS, read_table, vocabulary_path
from postloom.operators.frames import repartition_if_few_files
from postloom.scratch import materialize


def _select_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_few_files(docs.select(*DOCUMENT_COLUMNS), "doc_id")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, null and empty texts, using thresholds derived from ``labels``."""
    evaluated = quality.evaluate_quality(
        _select_documents(docs), read_table(spark, sf_dir, "labels")
    ).docs
    return evaluated.filter("kept").select(*DOCUMENT_COLUMNS)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents. Keep all rows and update ``n_chars`` where edited."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    deduplicated = lines.dedup_lines(_select_documents(docs))
    return deduplicated.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster.

    Texts with no words form a single cluster. Rows with a null id are always kept.
    """
    return simhash.drop_near_duplicates(_select_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch that samples it. Texts with no words are never sampled."""
    return recipe.mix_corpus(_select_documents(docs)).docs.select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, the token count and a hash of the decoded text.

    Duplicates introduced by source mixing are preserved. Null and empty texts yield no tokens.
    """
    ranks = bpe.read_ranks(vocabulary_path(recipe.BPE_RANKS))
    decoded = bpe.decode(bpe.encode(_select_documents(docs), ranks), ranks)
    summary_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return decoded.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
