"""Test that LSH band retrieval finds every license match that a brute-force scan finds."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from postloom.llm import licenses, queries
from postloom.llm.notices import TEMPLATES, Template
from tests.datasets import collect_sorted_rows
from tests.llm.samples import (
    documents,
    prose,
    stored,
    with_conflicting_columns,
    with_edge_case_rows,
)

LICENSE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def make_shingles(words: list[str]) -> list[tuple]:
    return list(zip(words, words[1:], words[2:]))


def compute_max_containment(template_words: list[str], text_words: list[str]) -> float:
    template_shingles = set(make_shingles(template_words))
    text_shingles = make_shingles(text_words)
    window_size = math.ceil(
        licenses.WINDOW_LENGTH_FACTOR * len(make_shingles(template_words))
    )
    starts = [
        start
        for start, shingle in enumerate(text_shingles)
        if shingle in template_shingles
    ]
    return max(
        (
            len(template_shingles.intersection(text_shingles[n : n + window_size]))
            for n in starts
        ),
        default=0,
    ) / len(template_shingles)


def test_edited_notices_at_any_offset_match_brute_force():
    tokenized_templates = [tokenize_words(template.text) for template in TEMPLATES]
    license_names = [template.license for template in TEMPLATES]
    rng, texts = random.Random(1), []
    for seed, template_words in enumerate(
        tokenized_templates + 8 * tokenized_templates[:9]
    ):
        edited_words = list(template_words)
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            position = rng.randrange(len(edited_words) + 1)
            edited_words[position : position + rng.randint(0, 1)] = [
                "edit"
            ] * rng.randint(0, 3)
        texts.append(
            [
                *tokenize_words(prose(seed, rng.randint(0, 150))),
                *edited_words,
                *["x"] * (seed % 3),
            ]
        )
    actual = licenses.TemplateIndex(
        license_names, tokenized_templates, 3, 0.8, 1e-6
    ).scan(pa.array(texts))
    for text, matches in zip(texts, actual, strict=True):
        containments = enumerate(
            compute_max_containment(template_words, text)
            for template_words in tokenized_templates
        )
        expected = [
            (template_id, containment)
            for template_id, containment in containments
            if containment >= 0.8
        ]
        assert [
            (match["template"], match["containment"]) for match in matches
        ] == expected
    assert (
        sum(0.8 <= match["containment"] < 1 for matches in actual for match in matches)
        > 20
    )


def test_band_collision_rate_meets_recall_target():
    shingle_sets = {
        n: np.arange(100 * n, 100 * n + 10, dtype=np.uint64) for n in range(400)
    }
    index = licenses.BandIndex(
        shingle_sets, licenses.count_required_bands(0.2, miss_probability=0.1)
    )
    windows = {
        n: np.arange(100 * n, 100 * n + 50, dtype=np.uint64) for n in shingle_sets
    }
    hits = [index.colliding(window).tolist() for window in windows.values()]
    assert all(candidates in ([], [n]) for n, candidates in enumerate(hits))
    assert sum(map(len, hits)) >= 0.85 * len(shingle_sets)


def test_handles_edge_cases_match_spans_and_similar_license_versions(spark):
    texts = [
        "Intro:\nRELEASED under the\nMIT license! Later: released under the MIT License",
        f"{prose(1, 30_000)} licensed under the GNU General Public License, version 2",
        "Nothing crosses into the next text: all rights",
        "reserved, and the MIT campus is no notice either.",
    ]
    rows = with_edge_case_rows(texts)
    scanned_df = licenses.scan_licenses(
        with_conflicting_columns(documents(spark, rows), "matches").coalesce(1)
    )
    actual = scanned_df.collect()
    assert [(row.doc_id, row.text, row["a.b"]) for row in actual] == [
        (*row, "mine") for row in rows
    ]
    expected = {texts[0]: ["MIT"], texts[1]: ["GPL-2.0"]}
    assert [row.licenses for row in actual] == [
        expected.get(text, []) for _, text in rows
    ]
    assert [(match.first_word, match.n_words) for match in actual[0].matches] == [
        (1, 5)
    ]
    assert {match.license for match in actual[1].matches if not match.is_best} >= {
        "GPL-3.0"
    }


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert collect_sorted_rows(licenses.scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.scan_licenses(documents(spark, []), [Template("X", "too short")])


def test_full_corpus_licenses_match_embedded_notices(spark, large_dir):
    expected = [
        (
            doc["doc_id"],
            sorted(
                name
                for notice, name in LICENSE_NOTICES.items()
                if notice in doc["text"]
            ),
        )
        for doc in stored(large_dir, "documents")
    ]
    actual = dict(
        collect_sorted_rows(
            queries.license_scan(spark, large_dir).select("doc_id", "licenses")
        )
    )
    docs_with_notices = [(doc_id, names) for doc_id, names in expected if names]
    assert len(actual) == len(expected) and len(docs_with_notices) > 100
    assert all(actual[doc_id] == names for doc_id, names in docs_with_notices)
    texts = {
        doc["doc_id"]: doc["text"].lower() for doc in stored(large_dir, "documents")
    }
    assert all(
        re.search("licen|rights|cc by", texts[doc_id])
        for doc_id, names in actual.items()
        if names
    )
