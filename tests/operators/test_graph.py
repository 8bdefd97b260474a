"""Tests for connected components, bridge detection and PageRank."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from gridhouse.operators import graph
from tests import graph_by_hand
from tests.support import assert_same_rows, make_df, collect_rows


def make_mixed_graph():
    """Build a long path, a cycle with a tail, a star, parallel edges, a random mesh and isolated nodes."""
    rng = random.Random(1)
    pairs = [
        *pairwise(range(150)),
        *pairwise([*range(200, 230), 200, 230, 231]),
        *((300, leaf) for leaf in range(301, 380)),
        *[(400, 401), (401, 400), (401, 402)],
        *(rng.sample(range(500, 640), 2) for _ in range(150)),
    ]
    node_ids = rng.sample(range(-1000, 1000), 650)
    return node_ids, [
        (edge_id, node_ids[a], node_ids[b]) for edge_id, (a, b) in enumerate(pairs)
    ]


GRAPHS = {"many shapes": make_mixed_graph(), "no edges": ([1, 2], [])}


@pytest.fixture(params=GRAPHS)
def case(spark, request):
    nodes, edges = GRAPHS[request.param]
    nodes_df = make_df(spark, "node bigint", ([node] for node in nodes))
    return (
        nodes,
        edges,
        (nodes_df, make_df(spark, "edge bigint, a bigint, b bigint", edges)),
    )


def test_spanning_forest_matches_connected_components(case):
    nodes, edges, graph_dfs = case
    forest = graph.build_spanning_forest(*graph_dfs)
    components = defaultdict(set)
    for node, root in collect_rows(forest.members, "node", "root"):
        components[root].add(node)
    forest_edge_ids = {edge_id for (edge_id,) in collect_rows(forest.edges)}
    forest_edges = [edge for edge in edges if edge[0] in forest_edge_ids]

    assert (
        sum(map(len, components.values()))
        == len(nodes)
        == len(forest_edges) + len(components)
    )
    for root, members in components.items():
        assert members == graph_by_hand.find_reachable_nodes(root, edges)
        assert members == graph_by_hand.find_reachable_nodes(root, forest_edges)


def test_bridges_match_brute_force_edge_removal(case):
    _, edges, graph_dfs = case
    assert collect_rows(graph.find_bridges(*graph_dfs)) == graph_by_hand.bridges(edges)


def test_page_rank_matches_iterative_reference(case):
    nodes, edges, graph_dfs = case
    scores_df = graph.page_rank(*graph_dfs, iterations=7, damping=0.85)
    assert_same_rows(
        collect_rows(scores_df), graph_by_hand.page_rank(nodes, edges, iterations=7)
    )


def test_component_root_is_minimum_node_id(spark):
    path = random.Random(1).sample(range(40), 40)
    star = [(150, leaf) for leaf in range(100, 200)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [*pairwise(path), *star, *star, (300, 300)]
    )
    expected = [(node, node // 100 * 100) for node in (*range(1, 40), *range(101, 200))]
    assert collect_rows(graph.find_component_roots(edges_df)) == expected
