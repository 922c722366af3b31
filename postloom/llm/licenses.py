"""Detect license notices using MinHash LSH for candidate retrieval and containment to verify.

A template matches when a passage at most 25% longer than the template contains enough of its word
shingles. Templates are grouped by length. Each group scans the text with a sliding window of twice
its maximum passage length and 50% overlap, so every passage fits entirely within some window. This
gives a lower bound on the Jaccard similarity between a matching template and its window, and the
number of bands is chosen to reach the target collision probability even at that lower bound.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postloom.llm.batches import iter_bounded_slices, get_list_offsets, sum_segments
from postloom.llm.columns import (
    json_literal,
    pack_columns,
    extract_terms,
    unpack_columns,
)
from postloom.llm.notices import TEMPLATES, Template

ROWS_PER_BAND = 2
WINDOW_LENGTH_FACTOR = 1.25

_WORDS_PER_STEP = 2**20
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "template": pa.int32(),
            "containment": pa.float64(),
            "first_word": pa.int32(),
            "n_words": pa.int32(),
            "is_best": pa.bool_(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
    shingle_words: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Add ``matches`` and ``licenses`` columns to every row, without a shuffle.

    ``matches`` holds the best passage for each matching template: the template's index in
    ``templates``, the fraction of its shingles found in the passage, and the passage's zero-based
    word span. Words are case-insensitive sequences of letters and digits. The default shingle size
    is small because notices are short. Among overlapping matches, ``is_best`` is decided by highest
    containment, then longest span, then template order. ``licenses`` holds the sorted, distinct
    licenses of the best matches. There are no false positives, and the probability of missing a
    true match is at most ``miss_probability``.

    Texts are scanned in full, and ties between passages go to the earliest. Null and empty texts
    produce empty arrays. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output. Other columns pass through unless they share a name with an added one.
    """
    if not (templates and 0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError("a scan needs templates, and shares between 0 and 1")
    template_texts = json_literal(
        [template.text for template in templates], "array<string>"
    )
    tokenized = docs.sparkSession.range(1).select(
        F.transform(template_texts, lambda text: extract_terms(text))
    )
    license_ids = [template.license for template in templates]
    index = TemplateIndex(
        license_ids,
        tokenized.first()[0],
        shingle_words,
        min_containment,
        miss_probability,
    )

    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def license_matches(texts: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(np.diff(get_list_offsets(texts)), _WORDS_PER_STEP)
        return pa.array(
            [matches for chunk in chunks for matches in index.scan(texts[chunk])],
            _MATCHES_TYPE,
        )

    best_matches = F.filter("matches", lambda match: match["is_best"])
    return unpack_columns(
        pack_columns(docs, matches=license_matches(extract_terms(text_column))),
        licenses=F.array_sort(F.array_distinct(best_matches["license"])),
        matches=F.col("matches"),
    )


def count_required_bands(similarity: float, miss_probability: float) -> int:
    """Return the band count needed to meet ``miss_probability`` at this Jaccard similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


class BandIndex:
    """A MinHash LSH index over shingle sets, keyed by integer id."""

    def __init__(self, shingle_sets: dict[int, np.ndarray], n_bands: int) -> None:
        rng = np.random.default_rng(n_bands)
        self.factors = (
            rng.integers(2**64, size=(ROWS_PER_BAND, n_bands), dtype=np.uint64) | 1
        )
        keys = np.concatenate(
            [self._band_keys(shingles) for shingles in shingle_sets.values()]
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = np.repeat(np.int32(list(shingle_sets)), n_bands)[order]

    def colliding(self, shingles: np.ndarray) -> np.ndarray:
        """Return the ids of the sets that share at least one band key with ``shingles``."""
        keys = self._band_keys(shingles)
        starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - starts
        indices = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )
        return np.unique(self.numbers[indices])

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        signature = np.full_like(self.factors, 2**64 - 1)
        hashes = _splitmix64(np.unique(shingles))
        for chunk in np.array_split(hashes, len(hashes) // 256 + 1):
            np.minimum(
                signature,
                (chunk[:, None, None] * self.factors).min(axis=0),
                out=signature,
            )
        return _splitmix64(signature).sum(axis=0)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step. The offset prevents zero from always hashing to the minimum."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class TemplateIndex:
    """Precomputed template shingle sets, with one band index per window stride.

    Each shingle is encoded as an integer whose digits are its words' one-based indices in the
    template vocabulary, with zero for out-of-vocabulary words. No hashing is involved, so
    comparisons against template shingles are exact.
    """

    def __init__(
        self,
        licenses: Sequence[str],
        template_words: Sequence[Sequence[str]],
        shingle_words: int,
        min_containment: float,
        miss_probability: float,
    ) -> None:
        self.licenses = licenses
        self.shingle_words = shingle_words
        self.words = pa.array(
            sorted({word for words in template_words for word in words})
        )
        if min(map(len, template_words)) < shingle_words:
            raise ValueError(f"every template needs at least {shingle_words} words")
        if (len(self.words) + 1) ** shingle_words >= 2**64:
            raise ValueError(
                "the templates have too many words for shingles of this length"
            )
        self.sets = [
            np.unique(self._shingles(pa.array(words))) for words in template_words
        ]
        self.known = pa.array(np.unique(np.concatenate(self.sets)))
        self.n_needed = [
            math.ceil(round(min_containment * len(shingles), 9))
            for shingles in self.sets
        ]
        self.reach = [
            math.ceil(WINDOW_LENGTH_FACTOR * (len(words) - shingle_words + 1))
            for words in template_words
        ]
        strides = [2 ** (max_span - 1).bit_length() for max_span in self.reach]
        self.groups = []
        for stride in sorted(set(strides)):
            group_sets = {
                i: self.sets[i]
                for i, template_stride in enumerate(strides)
                if template_stride == stride
            }
            requirements = [
                (self.n_needed[i], len(shingles)) for i, shingles in group_sets.items()
            ]
            min_similarity = min(
                overlap / (2 * stride + size - overlap)
                for overlap, size in requirements
            )
            index = BandIndex(
                group_sets, count_required_bands(min_similarity, miss_probability)
            )
            self.groups.append((stride, min(requirements)[0], index))

    def scan(self, texts: pa.ListArray) -> list[list[dict[str, Any]]]:
        """Return the template matches for each tokenized text."""
        shingles = self._shingles(texts.flatten())
        offsets = get_list_offsets(texts)
        is_known = np.zeros(offsets[-1], bool)
        is_known[: len(shingles)] = pc.is_in(shingles, self.known)
        matches: list[list[dict[str, Any]]] = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(sum_segments(is_known, offsets)):
            span = slice(
                offsets[text_idx],
                max(offsets[text_idx + 1] - self.shingle_words + 1, 0),
            )
            matches[text_idx] = self._matches(shingles[span], is_known[span])
        return matches

    def _shingles(self, words: pa.Array) -> np.ndarray:
        word_ids = (pc.index_in(words, self.words).fill_null(-1).to_numpy() + 1).astype(
            np.uint64
        )
        shingles = np.zeros(max(len(word_ids) - self.shingle_words + 1, 0), np.uint64)
        for offset in range(self.shingle_words):
            shingles = (
                shingles * (len(self.words) + 1)
                + word_ids[offset : offset + len(shingles)]
            )
        return shingles

    def _retrieved(
        self, shingles: np.ndarray, is_known: np.ndarray
    ) -> Iterator[tuple[int, slice]]:
        """Yield candidate ``(template_id, window)`` pairs that collide in the band index.

        Windows with too few template shingles to pass verification are skipped before hashing.
        """
        n_known_before = np.append(0, np.cumsum(is_known))
        for stride, min_overlap, index in self.groups:
            starts = np.arange(0, len(shingles), stride)
            ends = np.minimum(starts + 2 * stride, len(shingles))
            for start in starts[
                n_known_before[ends] - n_known_before[starts] >= min_overlap
            ]:
                window = slice(int(start), int(start) + 2 * stride)
                yield from (
                    (int(template_id), window)
                    for template_id in index.colliding(shingles[window])
                )

    def _passages(
        self, template_id: int, shingles: np.ndarray, window: slice
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(-overlap, first, last)`` for passages in the window that match the template."""
        template_shingles = self.sets[template_id]
        window_shingles = shingles[window]
        positions = np.flatnonzero(
            template_shingles.take(
                np.searchsorted(template_shingles, window_shingles), mode="clip"
            )
            == window_shingles
        )
        if len(positions) < self.n_needed[template_id]:
            return
        hits = window_shingles[positions].tolist()
        positions = (positions + window.start).tolist()
        hit_counts, left = Counter(), 0
        for hit, position in zip(hits, positions):
            hit_counts[hit] += 1
            while (
                position - positions[left] >= self.reach[template_id]
                or hit_counts[hits[left]] > 1
            ):
                hit_counts[hits[left]] -= 1
                if not hit_counts[hits[left]]:
                    del hit_counts[hits[left]]
                left += 1
            if len(hit_counts) >= self.n_needed[template_id]:
                yield -len(hit_counts), positions[left], position

    def _matches(
        self, shingles: np.ndarray, is_known: np.ndarray
    ) -> list[dict[str, Any]]:
        best_passages: dict[int, tuple[int, int, int]] = {}
        for template_id, window in self._retrieved(shingles, is_known):
            for passage in self._passages(template_id, shingles, window):
                best_passages[template_id] = min(
                    passage, best_passages.get(template_id, passage)
                )
        matches = [
            {
                "license": self.licenses[template_id],
                "template": template_id,
                "containment": -neg_overlap / len(self.sets[template_id]),
                "first_word": first,
                "n_words": last - first + self.shingle_words,
            }
            for template_id, (neg_overlap, first, last) in sorted(best_passages.items())
        ]
        is_covered = np.zeros(len(shingles) + self.shingle_words, bool)
        for match in sorted(
            matches, key=lambda match: (-match["containment"], -match["n_words"])
        ):
            span = slice(match["first_word"], match["first_word"] + match["n_words"])
            match["is_best"] = not is_covered[span].any()
            is_covered[span] |= match["is_best"]
        return matches
