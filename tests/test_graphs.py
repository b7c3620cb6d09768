"""Tests comparing graph algorithms with single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from crowdtape.operators.graph import connected_components, k_core
from crowdtape.operators.modularity import detect_communities
from crowdtape.plans import people
from crowdtape.storage.scratch import Checkpoint
from tests.support import query_duckdb, assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def replies(forum_dir):
    rows = query_duckdb(
        forum_dir,
        "SELECT author, parent_author FROM reply_links WHERE author <> parent_author",
    )
    return [(row["author"], row["parent_author"]) for row in rows]


def make_edges_df(spark, edges):
    return spark.createDataFrame(
        [(*edge, 1) for edge in edges], "src long, dst long, weight long"
    )


def build_adjacency(edges):
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    return neighbors


def reference_components(nodes, edges):
    neighbors = build_adjacency(edges)
    component_by_node = {}
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_by_node:
                component_by_node[node] = start
                frontier += neighbors[node]
    return component_by_node


def modularity(edges, community_by_node):
    community_degrees = Counter(
        community_by_node[node] for edge in edges for node in edge
    )
    internal_edge_count = sum(
        community_by_node[a] == community_by_node[b] for a, b in edges
    )
    return internal_edge_count / len(edges) - sum(
        (degree / 2 / len(edges)) ** 2 for degree in community_degrees.values()
    )


def test_influence_matches_pagerank_after_twenty_iterations(spark, forum_dir, replies):
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*replies))
    authors = out_degree.keys() | in_degree.keys()
    rank = dict.fromkeys(authors, 1 / len(authors))
    for _ in range(20):
        contributions = dict.fromkeys(
            authors,
            sum(rank[author] for author in authors - out_degree.keys()) / len(authors),
        )
        for source, target in replies:
            contributions[target] += rank[source] / out_degree[source]
        rank = {
            author: 0.15 / len(authors) + 0.85 * contributions[author]
            for author in authors
        }
    expected = [(author, in_degree[author], rank[author]) for author in authors]
    assert_rows_equal(
        collect_tuples(people.author_influence(spark, forum_dir)),
        expected,
        tolerance=1e-13,
    )


def test_reply_core_matches_reference_k_core(spark, forum_dir, replies):
    neighbors = build_adjacency(replies)
    core = set(neighbors)
    while low_degree_authors := {
        author for author in core if len(neighbors[author] & core) < 5
    }:
        core -= low_degree_authors
    assert 0 < len(core) < len(neighbors)
    expected = [
        (author, len(neighbors[author] & core), len(neighbors[author]))
        for author in core
    ]
    assert_rows_equal(
        collect_tuples(people.author_reply_core(spark, forum_dir)), expected
    )


def test_k_core_of_path_graph_is_empty(spark):
    assert k_core(
        make_edges_df(spark, [(node, node + 1) for node in range(6)]), 2
    ).isEmpty()


def test_connected_components_handles_long_shuffled_paths_and_isolated_nodes(spark):
    nodes = list(range(400))
    random.Random(3).shuffle(nodes)
    edges = [
        (a, b)
        for index, (a, b) in enumerate(zip(nodes, nodes[1:390]))
        if index not in (1, 4, 90)
    ] + [(7, 7)]
    components_df = connected_components(
        spark.range(400).toDF("node"), make_edges_df(spark, edges)
    )
    assert dict(collect_tuples(components_df)) == reference_components(nodes, edges)


def test_communities_are_connected_and_exceed_modularity_threshold(
    spark, forum_dir, replies
):
    communities = collect_tuples(people.author_communities(spark, forum_dir))
    community_by_author = {author: community for author, community, _, _ in communities}
    sizes = Counter(community_by_author.values())
    degrees = Counter(author for reply in replies for author in reply)
    components = reference_components(
        degrees,
        [
            (a, b)
            for a, b in replies
            if community_by_author[a] == community_by_author[b]
        ],
    )

    assert_rows_equal(
        communities,
        [
            (author, component, sizes[component], degrees[author])
            for author, component in components.items()
        ],
    )
    assert modularity(replies, community_by_author) > 0.15


def test_community_detection_is_independent_of_partitioning(spark):
    edges_df = make_edges_df(
        spark, [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (5, 6), (4, 6)]
    )
    assert collect_tuples(detect_communities(edges_df.coalesce(1))) == collect_tuples(
        detect_communities(edges_df.repartition(5))
    )


def test_refinement_detects_weak_communities_in_dense_graph(spark):
    rng = random.Random(5)
    edges = [
        (a, b)
        for a in range(240)
        for b in range(a)
        if rng.random() < (0.5 if a % 3 == b % 3 else 0.2)
    ]
    assert modularity(edges, {node: node % 3 for node in range(240)}) > 0.2

    community_by_node = dict(
        collect_tuples(detect_communities(make_edges_df(spark, edges)), "node", "group")
    )
    components = reference_components(
        community_by_node,
        [(a, b) for a, b in edges if community_by_node[a] == community_by_node[b]],
    )
    assert len(set(components.values())) == len(set(community_by_node.values()))
    assert modularity(edges, community_by_node) > 0.1


def test_k_core_prunes_long_band_graph_with_one_edge_checkpoint(spark, monkeypatch):
    edge_counts = []
    original_advance = Checkpoint.advance

    def spy_advance(self, df, **metrics):
        original_advance(self, df, **metrics)
        if "dst" in df.columns:
            edge_counts.append(self.rows.count())

    monkeypatch.setattr(Checkpoint, "advance", spy_advance)
    band_edges = [(node, node + step) for node in range(60) for step in range(1, 5)]
    clique_edges = [(a, b) for a in range(100, 106) for b in range(100, a)]
    assert k_core(make_edges_df(spark, band_edges + clique_edges), 5).count() == 6
    assert edge_counts == [2 * len(clique_edges)]


def test_community_detection_checkpoints_store_each_edge_once_with_integer_ids(
    spark, monkeypatch
):
    checkpoints = []
    original_write = Checkpoint._write

    def spy_write(self, df, metrics):
        original_write(self, df, metrics)
        if "weight" in df.columns:
            checkpoints.append((dict(df.dtypes)["dst"], self.rows.count()))

    monkeypatch.setattr(Checkpoint, "_write", spy_write)
    edges = [
        (f"{prefix}{a}", f"{prefix}{b}", 3)
        for prefix in "xy"
        for a in range(3)
        for b in range(a)
    ] + [("x0", "y0", 1)]
    communities_df = detect_communities(
        spark.createDataFrame(edges, "src string, dst string, weight long")
    )
    assert collect_tuples(communities_df) == [
        (f"{prefix}{a}", 6 + (a == 0), f"{prefix}0")
        for prefix in "xy"
        for a in range(3)
    ]
    assert {dtype for dtype, _ in checkpoints[1:]} == {"bigint"} and max(
        count for _, count in checkpoints
    ) == len(edges)
