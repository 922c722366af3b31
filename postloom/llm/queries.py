"""Corpus queries with production settings. Each takes a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm import (
    bpe,
    licenses,
    lines,
    quality,
    recipe,
    search,
    sharding,
    simhash,
    toxicity,
    wordpiece,
)
from postloom.llm.columns import null_to_empty
from postloom.llm.tables import read_documents, read_table, vocabulary_path
from postloom.scratch import new_temp_table_path


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(vocabulary_path(recipe.BPE_RANKS, tokenizer_dir))
    id_bytes = [token.to_bytes(4, "little") for token in range(max(ranks.values()) + 1)]
    encoded = bpe.encode(
        read_documents(spark, data_dir).select("doc_id", "text"), ranks
    )
    return bpe.concat_pieces(
        bpe.decode(encoded, ranks), "stored", F.col("ids"), id_bytes
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("stored", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents and checksum each document's remaining text."""
    return lines.dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group id."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, along with the matching passages."""
    scanned = licenses.scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return scanned.select(
        "doc_id", F.size("licenses").alias("n_licenses"), "licenses", "matches"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy word pieces and unknown words in each document."""
    path = vocabulary_path(recipe.WORD_PIECES, tokenizer_dir)
    vocabulary = wordpiece.Vocabulary.from_sentencepiece(path)
    counts = wordpiece.count_tokens(read_documents(spark, data_dir), vocabulary)
    return counts.select("doc_id", *wordpiece.COUNT_COLUMNS)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply the calibrated cutoff for its language."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    evaluated = quality.evaluate_quality(
        docs, read_table(spark, data_dir, "labels"), keep_text=False
    ).docs
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_columns = ["lang", "severity", "worst_rule", "cutoff"]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", *reason_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the documents held out, then score all documents."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(
        docs.filter(~held_out), read_table(spark, data_dir, "labels")
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample by domain, language and source, returning one row per sampled document and epoch."""
    mixture = recipe.mix_corpus(read_documents(spark, data_dir))
    return mixture.docs.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 24 shuffled shards and return each written row's shard and slot."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.shuffle_into_shards(docs, recipe.N_SHARDS, seed=recipe.SEED)
    return sharding.write_shards(sharded, new_temp_table_path(spark)).select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        search.quantize_embedding("embedding").alias("vector"),
    )
    return search.ImpactIndex.build(vectors).search(vectors.filter("id % 50 = 0"), k=5)
