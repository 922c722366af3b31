"""Pre-tokenize texts into words, which byte-level BPE then encodes independently.

Any pattern can be matched in the JVM, but that allocates several objects per match. With the
default pattern, word boundaries depend only on neighboring characters, so tasks compute them for a
whole batch at once and represent the words as offsets into the text buffer.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from postloom.llm.batches import iter_bounded_slices, build_list_array
from postloom.llm.columns import null_to_empty

# The default byte-level BPE split pattern, and the contraction suffixes it matches explicitly.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats these four separators as whitespace, but Unicode does not.
_SEPARATOR_CODE_POINTS = slice(0x1C, 0x20)

_OTHER, _LETTER, _NUMBER, _SPACE, _NO_CHARACTER = range(5)
_TEXT_BOUNDARY_CODE_POINT = 0xD800
_BYTES_PER_STEP = 2**18


def prepare_for_split(text: Column | str, pattern: str) -> Column:
    """Return the ``split_words`` input: the text for the default pattern, else its regex matches."""
    if pattern == SPLIT_PATTERN:
        return F.make_valid_utf8(null_to_empty(text))
    return F.regexp_extract_all(
        null_to_empty(text), F.lit(_to_java_pattern(pattern)), 0
    )


def split_words(column: pa.Array) -> pa.ListArray:
    """Return the pattern matches for each row of a column produced by ``prepare_for_split``."""
    if pa.types.is_list(column.type):
        return column
    texts = column.cast(pa.string())
    _, offset_buffer, content = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    word_starts = []
    for chunk in iter_bounded_slices(np.diff(text_offsets), _BYTES_PER_STEP):
        offsets = text_offsets[chunk.start : chunk.stop + 1]
        word_starts.append(
            offsets[0]
            + _find_word_starts(
                content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
            )
        )
    word_offsets = np.concatenate([*word_starts, text_offsets[-1:]])
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), content
    )
    return build_list_array(words, np.searchsorted(word_offsets, text_offsets))


def _find_word_starts(content: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word in the texts delimited by ``text_offsets``."""
    char_offsets = _find_character_starts(content)
    code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
    code_points = np.insert(
        code_points,
        np.searchsorted(char_offsets, text_offsets),
        _TEXT_BOUNDARY_CODE_POINT,
    )
    char_classes = _CODE_POINT_CLASSES.take(code_points)
    is_run_start = (char_classes != np.roll(char_classes, 1)) & np.roll(
        code_points != ord(" "), 1
    )
    is_last_whitespace = (char_classes == _SPACE) & (np.roll(char_classes, -1) < _SPACE)
    is_start = is_run_start | is_last_whitespace
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return char_offsets.compress(is_start[char_classes != _NO_CHARACTER])


def _find_character_starts(content: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80).astype(
        np.int32
    )


def _classify_code_points() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    content = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
    offsets = _find_character_starts(content + b" ")
    characters = pa.StringArray.from_buffers(
        len(code_points), *map(pa.py_buffer, (offsets, content))
    )
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in predicates.values()
    ]
    char_classes = np.full(sys.maxunicode + 1, _NO_CHARACTER, np.uint8)
    char_classes[code_points] = np.select(masks, list(predicates), _OTHER)
    char_classes[_SEPARATOR_CODE_POINTS] = _OTHER
    return char_classes


_CODE_POINT_CLASSES = _classify_code_points()


def _to_java_pattern(pattern: str) -> str:
    """Enable Unicode whitespace and add letters and digits newer than the JVM's Unicode version."""
    for category, char_class in ((r"\p{L}", _LETTER), (r"\p{N}", _NUMBER)):
        code_points = np.flatnonzero(_CODE_POINT_CLASSES == char_class)
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        ranges = "".join(rf"\x{{{run[0]:X}}}-\x{{{run[-1]:X}}}" for run in runs)
        pattern = pattern.replace(category, rf"[{category}[\p{{Cn}}&&[{ranges}]]]")
    return f"(?U){pattern}"
