"""Tests that the graph jobs match plain Python reference implementations."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

from postloom.graph import queries
from tests.datasets import BASE_TIMESTAMP, collect_sorted_rows, run_sql, write_dataset


def write_graph_dataset(
    output_dir, edges: list[tuple[int, int]], get_author_id=lambda post_id: post_id
) -> str:
    posts = [
        (
            post_id,
            post_id,
            get_author_id(post_id),
            "",
            False,
            "en",
            "web",
            0,
            0,
            0,
            0,
            BASE_TIMESTAMP,
        )
        for post_id in set(itertools.chain(*edges))
    ]
    references = [(n, *edge, "replied_to") for n, edge in enumerate(edges)]
    return write_dataset(
        output_dir,
        {"staged_conversations": posts, "staged_conversation_references": references},
    )


@pytest.fixture(scope="module")
def deep_dir(tmp_path_factory) -> str:
    permuted_chain = list(itertools.pairwise(n * 389 % 701 for n in range(1, 701)))
    chain_with_hub = [
        (n, parent) for n in range(1_001, 1_200) for parent in (n - 1, 999)
    ]
    cycle_with_tail = [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_003, 2_000)]
    cycle_with_exit = [(3_000, 3_001), (3_001, 3_000), (3_001, 3_002), (3_003, 3_003)]
    clique_with_exit = [*itertools.permutations(range(4_000, 4_004), 2), (4_003, 389)]
    edges = (
        permuted_chain
        + chain_with_hub
        + cycle_with_tail
        + cycle_with_exit
        + clique_with_exit
    )
    return write_graph_dataset(
        tmp_path_factory.mktemp("deep"), edges, lambda post_id: post_id % 17
    )


@pytest.fixture(params=["typical_dir", "awkward_dir", "deep_dir", "empty_dir"])
def data_dir(request) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def read_graph(data_dir: str) -> tuple[dict[int, int], set[tuple[int, int]]]:
    posts_sql = (
        "SELECT id, arg_min(author_id, seq) FROM staged_conversations GROUP BY id"
    )
    author_by_post = dict(collect_sorted_rows(run_sql(data_dir, posts_sql)))
    references_sql = (
        "SELECT conversation_id, parent_id FROM staged_conversation_references"
    )
    edges = run_sql(data_dir, references_sql)
    return author_by_post, {
        (a, b)
        for a, b in collect_sorted_rows(edges)
        if a != b and {a, b} <= author_by_post.keys()
    }


def build_adjacency_list(edges) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for source, target in edges:
        neighbours[source].append(target)
    return neighbours


def compute_shortest_distances(
    start: int, neighbours: dict[int, list[int]]
) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node, []):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def compute_author_edge_weights(data_dir: str) -> Counter:
    author_by_post, edges = read_graph(data_dir)
    return Counter(
        (author_by_post[a], author_by_post[b])
        for a, b in edges
        if author_by_post[a] != author_by_post[b]
    )


def test_thread_roots_resolve_long_chains_and_are_null_for_cycles(spark, deep_dir):
    threads = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.thread_roots(spark, deep_dir))
    }
    assert threads[389] == (700 * 389 % 701, 699)
    assert threads[1_199] == (1_000, 199)
    assert threads[2_001] == threads[2_003] == threads[3_001] == (None, None)
    assert threads[3_003] == (3_003, 0)


def test_cascade_sizes(spark, data_dir):
    author_by_post, edges = read_graph(data_dir)
    children = build_adjacency_list((b, a) for a, b in edges)
    expected = []
    for root in sorted(children.keys() - {a for a, _ in edges}):
        distances = compute_shortest_distances(root, children)
        authors = [author_by_post[post_id] for post_id in distances if post_id != root]
        expected.append(
            (root, len(authors), len(set(authors)), max(distances.values()))
        )
    assert collect_sorted_rows(queries.cascade_sizes(spark, data_dir)) == expected


def test_connected_components(spark, data_dir):
    author_by_post, edges = read_graph(data_dir)
    neighbours = build_adjacency_list([*edges, *((b, a) for a, b in edges)])
    expected = {}
    for min_id in sorted(author_by_post):
        if min_id not in expected:
            members = compute_shortest_distances(min_id, neighbours)
            expected |= {
                post_id: (post_id, min_id, len(members)) for post_id in members
            }
    assert collect_sorted_rows(queries.reference_components(spark, data_dir)) == sorted(
        expected.values()
    )


def test_pagerank(spark, data_dir):
    nodes = set(read_graph(data_dir)[0].values())
    weights = compute_author_edge_weights(data_dir)
    out_degree = Counter(source for source, _ in weights.elements())
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass, contributions = (
            sum(scores[node] for node in nodes - out_degree.keys()),
            Counter(),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_degree[source]
        scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes)
            + 0.85 * contributions[node]
            for node in nodes
        }
    actual = dict(collect_sorted_rows(queries.author_pagerank(spark, data_dir)))
    assert actual == pytest.approx(scores, rel=1e-9)


def test_detects_sparsely_connected_cliques_as_communities(spark, tmp_path):
    cliques = [range(start, start + 6) for start in range(0, 50, 10)]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [(a[0], b[1]) for a, b in itertools.pairwise(cliques)]
    communities_df = queries.author_communities(
        spark, write_graph_dataset(tmp_path, edges)
    )
    expected = [(member, clique[0], 6, 5) for clique in cliques for member in clique]
    assert collect_sorted_rows(communities_df.drop("n_interactions")) == expected


def test_communities_have_high_modularity_despite_hub_node(spark, typical_dir):
    rows = collect_sorted_rows(queries.author_communities(spark, typical_dir))
    weights = compute_author_edge_weights(typical_dir)
    community_by_author = {row[0]: row[1] for row in rows}
    assert community_by_author.keys() == set(itertools.chain(*weights))
    endpoints = [
        (community_by_author[a], community_by_author[b]) for a, b in weights.elements()
    ]
    internal_fraction = sum(a == b for a, b in endpoints) / len(endpoints)
    null_model_fraction = sum(
        (n / len(endpoints) / 2) ** 2
        for n in Counter(itertools.chain(*endpoints)).values()
    )
    assert internal_fraction == sum(row[4] for row in rows) / sum(
        row[3] for row in rows
    )
    assert internal_fraction > 0.5 and internal_fraction - null_model_fraction > 0.35


def test_merging_communities_yields_negligible_modularity_gain(spark, tmp_path):
    edges = [(node, node + 1) for node in range(1, 1_500)]
    rows = collect_sorted_rows(
        queries.author_communities(spark, write_graph_dataset(tmp_path, edges))
    )
    community_by_author = {row[0]: row[1] for row in rows}
    volumes = Counter()
    for _, community, _, n_interactions, _ in rows:
        volumes[community] += n_interactions
    community_edges = {
        (community_by_author[a], community_by_author[b]) for a, b in edges
    }
    gains = [
        1 - volumes[a] * volumes[b] / (2 * len(edges))
        for a, b in community_edges
        if a != b
    ]
    assert sum(gain for gain in gains if gain > 0) / len(edges) < 0.001
