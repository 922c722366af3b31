"""Link 64-bit fingerprints within a small Hamming distance, by a self-join of their binary trie.

The trie is traversed in node pairs, and a pair is pruned once the distance between its prefixes
exceeds the budget. Spark joins expand the upper levels until both nodes of a pair are small, and a
task traverses the rest. A dense cluster of similar fingerprints is thus split like any other node.

Two fingerprints within ``k`` bits agree on one of ``k + 1`` blocks. The join therefore runs once
per block, with the bits rotated so that the block comes first, and requires an exact match on it.
That skips the levels near the root, where hardly any pair could be pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.operators.frames import union_all
from postloom.operators.joins import lookup_join
from postloom.scratch import materialize, materialize_with_metric

NODE_CAPACITY = 2**16

_LEVELS_PER_PASS = 3
_PAIRS_PER_STEP = 2**16


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, capacity: int = NODE_CAPACITY
) -> DataFrame:
    """Return edges ``node, target`` with the same components as all pairs within ``max_distance``.

    ``fingerprints`` has one row per distinct ``fingerprint``, identified by an integer ``node``.
    Each task returns a spanning forest of its matches, so the edge count is never quadratic.
    ``capacity`` is the largest trie node that one task processes whole; it affects no component.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    n_blocks = max_distance + 1
    block_bits = 64 // n_blocks
    rotations = F.array(
        *(_rotate_fingerprint(block * block_bits) for block in range(n_blocks))
    )
    leaves = fingerprints.select("node", F.posexplode(rotations).alias("turn", "bits"))
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    members_by_depth = []
    for depth, pairs, n_members in _iter_small_node_pairs(
        leaves, block_bits, max_distance, capacity
    ):
        pair_nodes = pairs.withColumn(
            "path", F.explode(F.array_distinct(F.array("left", "right")))
        )
        n_buckets = max(math.ceil(n_members / capacity / n_blocks), n_partitions)
        bucket = F.pmod(F.xxhash64("left", "right"), F.lit(n_buckets))
        members = lookup_join(
            leaves.withColumn("path", _trie_prefix(depth)), pair_nodes, ["turn", "path"]
        )
        members_by_depth.append(
            members.withColumns({"depth": F.lit(depth), "bundle": bucket}).drop("path")
        )
    buckets = union_all(members_by_depth).groupBy("turn", "depth", "bundle")
    return buckets.applyInArrow(
        lambda group: _build_spanning_forest(group, max_distance),
        "node long, target long",
    )


def _rotate_fingerprint(n_bits: int) -> Column:
    wrapped_bits = F.shiftrightunsigned("fingerprint", -n_bits % 64)
    return F.shiftleft("fingerprint", n_bits).bitwiseOR(wrapped_bits)


def _trie_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("bits", 64 - depth)


def _iter_small_node_pairs(
    leaves: DataFrame, depth: int, budget: int, capacity: int
) -> Iterator[tuple[int, DataFrame, int]]:
    """Yield each depth, the pairs whose nodes both fit ``capacity`` there, and their leaf count."""

    def get_node_sizes(level: int) -> DataFrame:
        return leaves.groupBy("turn", _trie_prefix(level).alias("path")).count()

    pairs = get_node_sizes(depth).selectExpr(
        "turn", "path AS left", "path AS right", "count AS n_left", "count AS n_right"
    )
    is_small = F.greatest("n_left", "n_right") <= capacity
    n_leaves = F.expr("n_left + IF(left = right, 0, n_right)")
    metrics = F.array(F.sum(F.when(is_small, n_leaves)), F.count_if(~is_small))
    while True:
        pairs, (n_members, n_large) = materialize_with_metric(
            pairs.filter(n_leaves > 1), metrics
        )
        yield depth, pairs.filter(is_small).select(
            "turn", "left", "right"
        ), n_members or 0
        if not n_large:
            return
        step = min(_LEVELS_PER_PASS, 64 - depth)
        depth += step
        nodes = materialize(get_node_sizes(depth))
        pairs = pairs.filter(~is_small).select("turn", "left", "right")
        for side in ("left", "right"):
            first_child = F.shiftleft(side, step)
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + (2**step - 1)))
            )
            pairs = pairs.join(nodes.toDF("turn", side, f"n_{side}"), ["turn", side])
        pairs = pairs.filter(f"left <= right AND bit_count(left ^ right) <= {budget}")


def _build_spanning_forest(members: pa.Table, budget: int) -> pa.Table:
    """Traverse a bucket of node pairs, and link each leaf to the lowest node id in its component."""
    bits, first_indices = np.unique(
        members["bits"].to_numpy().view(np.uint64), return_index=True
    )
    nodes = members["node"].to_numpy()[first_indices]
    prefixes = bits >> np.uint64(64 - members["depth"][0].as_py())
    pairs = members.group_by(["left", "right"], use_threads=False).aggregate([])
    ranges = []
    for side in ("left", "right"):
        side_prefixes = pairs[side].to_numpy().view(np.uint64)
        ranges += [
            np.searchsorted(prefixes, side_prefixes),
            np.searchsorted(prefixes, side_prefixes, "right") - 1,
        ]
    roots = _traverse_node_pairs(bits, np.stack(ranges), budget)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    has_edge = min_nodes[roots] != nodes
    return pa.table({"node": nodes[has_edge], "target": min_nodes[roots][has_edge]})


def _traverse_node_pairs(
    bits: np.ndarray, pairs: np.ndarray, budget: int
) -> np.ndarray:
    """Traverse node pairs down to the leaves, and return each leaf's union-find root.

    The sorted ``bits`` form an implicit trie: a node is the range from its first to its last leaf,
    and its path is their common prefix. The four rows of ``pairs`` are these indices for both nodes.
    """
    roots = np.arange(len(bits))
    run_ids = roots.copy()
    stack = [pairs]
    while stack:
        pairs = stack.pop()
        a_first, a_last, b_first, b_last = pairs
        a_suffix_mask = _smear_bits_right(bits[a_first] ^ bits[a_last])
        suffix_mask = a_suffix_mask | _smear_bits_right(bits[b_first] ^ bits[b_last])
        is_close = (
            np.bitwise_count((bits[a_first] ^ bits[b_first]) & ~suffix_mask) <= budget
        )
        # Prune pairs whose leaves are all in one component already, as they cannot add an edge.
        is_uniform = (run_ids[a_first] == run_ids[a_last]) & (
            run_ids[b_first] == run_ids[b_last]
        )
        is_candidate = is_close & ~(is_uniform & (roots[a_first] == roots[b_first]))
        is_match = is_candidate & (suffix_mask == 0)
        is_internal = is_candidate & (suffix_mask != 0)
        if is_match.any():
            roots = _union_edges(roots, a_first[is_match], b_first[is_match])
            run_ids = np.cumsum(roots != np.roll(roots, 1))
        shallower_first = np.where(
            a_suffix_mask == suffix_mask, pairs, pairs[[2, 3, 0, 1]]
        )
        children = _expand_node_pairs(
            bits, shallower_first[:, is_internal], suffix_mask[is_internal]
        )
        batch_starts = range(0, children.shape[1], _PAIRS_PER_STEP)
        stack += [
            children[:, start : start + _PAIRS_PER_STEP].copy()
            for start in batch_starts
        ]
    return roots


def _expand_node_pairs(
    bits: np.ndarray, pairs: np.ndarray, suffix_mask: np.ndarray
) -> np.ndarray:
    """Split the first node of each pair into its children. A self-pair produces three pairs."""
    first, last, other_first, other_last = pairs
    split_at = np.searchsorted(bits, bits[last] & ~(suffix_mask >> np.uint64(1)))
    is_self_pair = first == other_first
    zero_child_pairs = np.stack(
        [first, split_at - 1, np.where(is_self_pair, split_at, other_first), other_last]
    )
    one_child_pairs = np.stack([split_at, last, zero_child_pairs[2], other_last])
    zero_self_pairs = np.stack([first, split_at - 1, first, split_at - 1])[
        :, is_self_pair
    ]
    return np.concatenate([zero_child_pairs, one_child_pairs, zero_self_pairs], axis=1)


def _smear_bits_right(values: np.ndarray) -> np.ndarray:
    """Set every bit below the highest set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values |= values >> np.uint64(shift)
    return values


def _union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest in which every element points directly to its root."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
