"""Tests that the trie join finds the same near-duplicates as a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pytest
import xxhash

from postloom.llm import hamming, queries, simhash
from postloom.scratch import materialize
from tests.datasets import collect_sorted_rows
from tests.llm.samples import (
    ascii_lower,
    documents,
    prose,
    split_words,
    stored,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]), 42) for n in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    fingerprints: Iterable[tuple[int, int]], max_distance: int = 3
) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    return find_connected_components(
        (a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance
    )


def make_clustered_fingerprints(
    seed: int, n_fingerprints: int, n_bits: int = 64
) -> list[int]:
    """Generate distinct fingerprints by flipping a few of the lowest ``n_bits`` bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    while len(fingerprints) < n_fingerprints:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(n_bits), rng.randint(1, 6))
        )
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return fingerprints


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("budget", [1, 3, 5])
@pytest.mark.parametrize("n_bits", [12, 63])
def test_spanning_forest_matches_brute_force_components(monkeypatch, budget, n_bits):
    monkeypatch.setattr(hamming, "_PAIRS_PER_STEP", 50)
    fingerprints = list(
        enumerate(
            value
            for value in make_clustered_fingerprints(budget, 900, n_bits)
            if value >> 63
        )
    )
    members = [
        {"node": n, "bits": to_signed_int64(v), "depth": 1, "left": 1, "right": 1}
        for n, v in fingerprints
    ]
    forest = collect_sorted_rows(
        hamming._build_spanning_forest(pa.Table.from_pylist(members), budget)
    )
    assert find_connected_components(forest) == brute_force_clusters(
        fingerprints, budget
    )
    assert len(forest) < len(fingerprints)


@pytest.mark.parametrize(("max_distance", "capacity"), [(3, 15), (0, 1)])
def test_splitting_oversized_trie_nodes_preserves_components(
    spark, max_distance, capacity
):
    fingerprints = list(enumerate(make_clustered_fingerprints(7, 900)))
    df = table(
        spark,
        [(n, to_signed_int64(value)) for n, value in fingerprints],
        "node long, fingerprint long",
    )
    assert max(Counter(value >> 48 for _, value in fingerprints).values()) > capacity
    edges = collect_sorted_rows(hamming.find_hamming_edges(df, max_distance, capacity))
    assert find_connected_components(edges) == brute_force_clusters(
        fingerprints, max_distance
    )


def make_near_duplicate_rows() -> list[tuple[int | None, str | None]]:
    text = prose(1, 4_000)
    variants = [
        text,
        text.upper(),
        f"{text} more",
        f"New {text}",
        text.replace(" ", "\n\t"),
    ]
    return with_edge_case_rows([*[prose(2)] * 12, *variants, *map(prose, range(3, 9))])


def test_edge_case_rows_match_brute_force(spark, at_scale):
    rows = make_near_duplicate_rows()
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = brute_force_clusters(pair for pair in fingerprints if pair[0] is not None)
    groups_df = simhash.near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    )
    expected = [
        (doc_id, to_signed_int64(value), roots.get(doc_id, doc_id))
        for doc_id, value in fingerprints
    ]
    assert Counter(collect_sorted_rows(groups_df)) == Counter(expected)
    assert roots[11] == 0 and roots[14] == roots[15] == roots[16] == 12


def test_rows_with_same_id_share_a_component(spark):
    seeds_by_id = {
        3: [1],
        5: [1, 2],
        9: [2],
        4: [3],
        6: [4],
        8: [3, 4],
        7: [5, 6],
        None: [1, 3],
    }
    rows = [
        (doc_id, prose(seed)) for doc_id, seeds in seeds_by_id.items() for seed in seeds
    ]
    groups_df = simhash.near_duplicate_groups(documents(spark, rows)).drop(
        "fingerprint"
    )
    roots = {3: 3, 5: 3, 9: 3, 4: 4, 6: 4, 8: 4, 7: 7, None: None}
    assert Counter(collect_sorted_rows(groups_df)) == Counter(
        (doc_id, roots[doc_id]) for doc_id, _ in rows
    )


def test_keeps_one_row_per_group(spark):
    rows = [
        (5, prose(1)),
        (3, prose(1)),
        (3, prose(1)),
        (None, prose(1)),
        (8, None),
        (7, " "),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (9, prose(2))]), "copy_no"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "copy_no")) == [
        (n, "mine") for n in (3, 7, 9, None)
    ]


def test_duplicate_ids_are_partially_deduplicated_before_shuffle(spark, at_scale):
    docs_df = materialize(
        documents(spark, [*[(1, prose(1))] * 50, (2, prose(1)), (3, prose(3))])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"Exchange hashpartitioning\(doc_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert collect_sorted_rows(deduplicated_df) == [(1, prose(1)), (3, prose(3))]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(simhash.drop_near_duplicates(documents(spark, []))) == []


def test_full_corpus_matches_brute_force(spark, typical_dir):
    docs = stored(typical_dir, "documents")
    fingerprints = sorted(
        (doc["doc_id"], reference_simhash(doc["text"])) for doc in docs
    )
    roots = brute_force_clusters(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", roots.get(doc_id, doc_id))
        for doc_id, value in fingerprints
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, typical_dir)) == expected
