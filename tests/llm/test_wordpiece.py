"""Tests that the automaton's token counts match greedy longest-match tokenization."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from postloom.llm import queries, recipe, wordpiece
from postloom.llm.tables import vocabulary_path
from postloom.llm.wordpiece import Automaton, Vocabulary
from tests.datasets import collect_sorted_rows
from tests.llm.samples import (
    documents,
    split_words,
    stored,
    with_conflicting_columns,
    with_edge_case_rows,
)

VOCABULARY_STRATEGY = st.frozensets(st.text("abc", min_size=1, max_size=4), max_size=14)


def count_greedy_tokens(vocabulary: Vocabulary, word: str) -> int:
    pieces, start, n_tokens = vocabulary.starting, 0, 0
    while start < len(word):
        match_length = max(
            (n for n in range(1, 6) if word[start : start + n] in pieces), default=0
        )
        if not match_length:
            return 0
        pieces, start, n_tokens = (
            vocabulary.continuing,
            start + match_length,
            n_tokens + 1,
        )
    return n_tokens


@settings(max_examples=300, deadline=None, database=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=20),
)
def test_automaton_matches_greedy_tokenization_for_any_vocabulary(
    starting, continuing, words
):
    for extra_pieces in (set(), {"a", "b"}):
        vocabulary = Vocabulary(starting | extra_pieces, continuing | extra_pieces)
        token_counts = list(map(Automaton(vocabulary).length, words))
        assert token_counts == [count_greedy_tokens(vocabulary, word) for word in words]


def test_edge_case_rows_and_very_long_word(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wordpiece, "_BYTES_PER_STEP", 20)
    (tmp_path / "vocab.txt").write_text(
        "a\nabcdx\nsame\nka\n##\n##b\n##c\n##cdy\n##dz\n##lo\n"
    )
    vocabulary = Vocabulary.from_text_file(str(tmp_path / "vocab.txt"))
    rows = with_edge_case_rows([" abcdz abcz  ## ##b", "a" + "bc" * 100_000])
    docs_df = with_conflicting_columns(
        documents(spark, rows), "counts", "n_tokens"
    ).coalesce(1)
    counts_df = wordpiece.count_tokens(docs_df, vocabulary).select(
        "doc_id", "counts", *wordpiece.COUNT_COLUMNS
    )
    expected = []
    for doc_id, text in rows:
        token_counts = [
            count_greedy_tokens(vocabulary, word) for word in split_words(text)
        ]
        n_unknown = token_counts.count(0)
        expected.append(
            (
                doc_id,
                "mine",
                len(token_counts),
                sum(token_counts) + n_unknown,
                n_unknown,
            )
        )
    assert [tuple(row) for row in counts_df.collect()] == expected
    assert expected[0][2:] == (4, 4 + 1 + 1 + 2, 1)
    assert (
        collect_sorted_rows(wordpiece.count_tokens(documents(spark, []), vocabulary))
        == []
    )


@pytest.mark.parametrize("texts", [[None], ["", ""]])
def test_batch_without_words_has_zero_counts(spark, texts):
    counts_df = wordpiece.count_tokens(
        documents(spark, list(enumerate(texts))), Vocabulary.from_pieces(["a"])
    )
    assert set(collect_sorted_rows(counts_df.select(*wordpiece.COUNT_COLUMNS))) == {
        (0, 0, 0)
    }


def test_full_corpus_matches_reference_wordpiece_tokenizer(spark, typical_dir):
    vocabulary = Vocabulary.from_sentencepiece(vocabulary_path(recipe.WORD_PIECES))
    pieces = [
        " unknown",
        *vocabulary.starting,
        *(f"\n{piece}" for piece in vocabulary.continuing),
    ]
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        unk_token=pieces[0],
        continuing_subword_prefix="\n",
        max_input_chars_per_word=10**9,
    )
    expected = []
    for doc in stored(typical_dir, "documents"):
        words = split_words(doc["text"])
        token_ids = [token.id for word in words for token in model.tokenize(word)]
        expected.append((doc["doc_id"], len(words), len(token_ids), token_ids.count(0)))
    assert collect_sorted_rows(queries.token_counts(spark, typical_dir)) == sorted(
        expected
    )
