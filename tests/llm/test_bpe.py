"""Test that BPE token ids match tiktoken and decode back to the original text."""

from __future__ import annotations

import hashlib
import random
import struct

import pytest
import tiktoken

from postloom.llm import bpe, queries, recipe
from postloom.llm.tables import vocabulary_path
from tests.datasets import collect_sorted_rows
from tests.llm.samples import (
    documents,
    prose,
    stored,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)

# The pre-tokenizer regex, exactly as published with the vocabulary.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(vocabulary_path(recipe.BPE_RANKS))


def make_reference_encoder(
    ranks: dict[bytes, int], pattern: str = PRETOKENIZER_PATTERN
):
    encoding_kwargs = {
        "pat_str": pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


def make_merge_ranks(*merged_tokens: bytes) -> dict[bytes, int]:
    return {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *merged_tokens]
        )
    }


def test_edge_cases_and_long_words_match_tiktoken_and_round_trip(
    spark, ranks, monkeypatch
):
    monkeypatch.setattr(bpe, "_WORDS_PER_STEP", 50)
    long_words = [
        prose(1, 3_000).replace(" ", ""),
        "a" * 50_001,
        " " * 700 + "x",
        "汉字" * 400,
    ]
    recent_unicode_text = "a\U0001e4d0's 1\U0001e4f1's \U00031350's <|endoftext|>"
    rows = with_edge_case_rows([prose(2), *long_words, recent_unicode_text])
    docs_df = with_conflicting_columns(documents(spark, rows), "words", "docs", "IDS")
    encoded_df = bpe.encode(docs_df.coalesce(2), ranks, table_bytes=100_000)
    assert encoded_df.columns == ["doc_id", "row", "a.b", "words", "docs", "ids"]
    actual = bpe.decode(encoded_df, ranks).collect()
    reference_encode = make_reference_encoder(ranks)
    assert [tuple(row) for row in actual] == [
        (doc_id, *["mine"] * 4, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_random_ranks_with_merges_across_chunks_match_tiktoken(spark, monkeypatch):
    monkeypatch.setattr(bpe, "_CHUNK_BYTES", 7)
    monkeypatch.setattr(bpe, "_OPEN_PIECES", 1)
    rng = random.Random(3)
    merged_tokens = {
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))): None for _ in range(150)
    }
    ranks = make_merge_ranks(*merged_tokens)
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 90))) for _ in range(300)]
    docs_df = documents(spark, list(enumerate(texts))).coalesce(1)
    encoded_df = bpe.encode(docs_df, ranks, table_bytes=0)
    assert collect_sorted_rows(encoded_df) == list(
        enumerate(map(make_reference_encoder(ranks), texts))
    )


def test_custom_pretokenizer_pattern_matches_tiktoken(spark):
    pattern = r"\p{L}+|\p{N}{1,2}|\s+|."
    ranks = make_merge_ranks(b"12", b"23", b" a", b"a\xf0", b" \xc2")
    texts = ["123 a", "0123", "a\U0001e4d0 \xa0", ""]
    encoded_df = bpe.encode(
        documents(spark, list(enumerate(texts))), ranks, pattern=pattern
    )
    assert collect_sorted_rows(encoded_df) == list(
        enumerate(map(make_reference_encoder(ranks, pattern), texts))
    )


def test_handles_empty_input_and_rejects_unknown_ids_and_incomplete_vocabulary(spark):
    assert (
        collect_sorted_rows(
            bpe.encode(documents(spark, []).select("text"), make_merge_ranks())
        )
        == []
    )
    token_ids_df = table(spark, [(None,), ([0xC3],), ([65, 256],)], "ids array<int>")
    assert collect_sorted_rows(
        bpe.decode(token_ids_df.limit(2), make_merge_ranks())
    ) == [([0xC3], b"\xc3"), (None, None)]
    with pytest.raises(Exception, match="unknown token id"):
        bpe.decode(token_ids_df, make_merge_ranks()).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_full_corpus_digests_match_tiktoken(spark, typical_dir, ranks):
    reference_encode = make_reference_encoder(ranks)
    expected = []
    for doc in stored(typical_dir, "documents"):
        token_ids = reference_encode(doc["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc["text"].encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc["doc_id"], len(token_ids), *digests))
    digests_df = queries.byte_bpe(spark, typical_dir)
    assert collect_sorted_rows(digests_df) == sorted(expected)
    plan = digests_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 100_000 and "constant_" not in plan
