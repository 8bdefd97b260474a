"""Naive reference implementations of graph algorithms. Edges are (edge_id, a, b) tuples."""

from collections import Counter, defaultdict


def find_reachable_nodes(start, edges):
    """Return the nodes reachable from `start`, including `start` itself."""
    neighbours = defaultdict(set)
    for _, a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited, frontier = {start}, {start}
    while frontier:
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - visited
        visited |= frontier
    return visited


def bridges(edges):
    """Find bridges by removing each edge in turn; return each with its two component sizes."""
    bridge_edges = []
    for edge_id, a, b in edges:
        remaining_edges = [edge for edge in edges if edge[0] != edge_id]
        if b not in (a_component := find_reachable_nodes(a, remaining_edges)):
            bridge_edges.append(
                (
                    edge_id,
                    len(a_component),
                    len(find_reachable_nodes(b, remaining_edges)),
                )
            )
    return bridge_edges


def page_rank(nodes, edges, iterations=20, damping=0.85):
    """Return (node, degree, PageRank score) for each node."""
    arcs = [arc for _, a, b in edges for arc in ((a, b), (b, a))]
    degree = Counter(src for src, _ in arcs)
    score = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(score[node] for node in nodes if not degree[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for src, dst in arcs:
            contributions[dst] += score[src] / degree[src]
        score = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return [(node, degree[node], score[node]) for node in nodes]
