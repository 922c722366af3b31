"""Tests that vectorized word splitting gives the same results as the ``SPLIT_PATTERN`` regex."""

from __future__ import annotations

import itertools
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex

from postloom.llm import splitting
from tests.llm.samples import EDGE_CASE_TEXTS


def assert_split_matches_regex(texts: pa.Array) -> None:
    find_matches = regex.compile(splitting.SPLIT_PATTERN).findall
    assert splitting.split_words(texts).to_pylist() == list(
        map(find_matches, texts.to_pylist())
    )


def test_all_short_strings_of_representative_characters():
    char_sequences = (
        itertools.product("'slre1! \n\u3000", repeat=length) for length in range(6)
    )
    assert_split_matches_regex(pa.array(map("".join, itertools.chain(*char_sequences))))


def test_all_assigned_code_points_next_to_letters_digits_and_punctuation():
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = (
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    )
    assert_split_matches_regex(pa.array(f"a{char}1{char}!{char}" for char in assigned))


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
@pytest.mark.parametrize("rows", [slice(None), slice(0, 0), slice(0, 2), slice(4, 8)])
def test_edge_case_texts_in_sliced_arrays(text_type, rows):
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), "I'm we've don't he'd IT'S"]
    assert_split_matches_regex(pa.array(texts, text_type)[rows])
