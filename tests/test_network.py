"""Tests that compare the network queries with reference graph algorithms."""

import pytest

from tests import graph_by_hand
from tests.support import (
    DuckDbReference,
    assert_same_rows,
    sort_rows,
    parametrize_folders,
    collect_rows,
)


@pytest.fixture
def codes(folder):
    return dict(DuckDbReference(folder).select("*", "active_substations"))


@pytest.fixture
def lines(folder):
    return {
        line[0]: line for line in DuckDbReference(folder).select("*", "active_lines")
    }


@pytest.fixture
def edges(lines):
    return [
        (line_id, origin, destination)
        for line_id, _, origin, destination in lines.values()
    ]


@parametrize_folders("grid_islands", "messy_dir", "training_dir")
def test_islands_match_connected_components(codes, edges, answer):
    expected = []
    for node, code in codes.items():
        island = graph_by_hand.find_reachable_nodes(node, edges)
        line_count = sum(origin in island for _, origin, _ in edges)
        expected.append((node, code, min(island), len(island), line_count))
    assert collect_rows(answer) == sort_rows(expected)


@parametrize_folders("substation_centrality", "messy_dir", "training_dir")
def test_centrality_matches_page_rank(codes, edges, answer):
    expected = [
        (node, codes[node], *metrics)
        for node, *metrics in graph_by_hand.page_rank(codes, edges)
    ]
    assert_same_rows(collect_rows(answer), expected)


@parametrize_folders("single_line_contingency", "messy_dir", "training_dir")
def test_single_line_contingency_finds_bridges(lines, edges, answer):
    expected = [
        (*lines[edge], *component_sizes, min(component_sizes))
        for edge, *component_sizes in graph_by_hand.bridges(edges)
    ]
    assert collect_rows(answer) == sort_rows(expected)
