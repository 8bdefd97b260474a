"""Algorithms on undirected graphs.

`nodes` has the unique column `node`. `edges` has a unique `edge` and two different nodes `a` and
`b`; parallel edges are allowed. Connectivity takes a number of passes that grows with the
logarithm of the graph's size, not with the length of its paths. Every pass ends in a written
table, so a lost executor repeats at most one of them. Those tables are removed at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridhouse.operators.intervals import BLOCK_BITS, aggregate_ranges
from gridhouse.operators.joins import splittable_join
from gridhouse.operators.ordering import with_running_aggregate
from gridhouse.operators.relational import aggregate, first_per_key, union_by_name
from gridhouse.operators.scratch import (
    intermediates,
    materialize,
    materialize_and_count,
)

_HOPS_PER_PASS = 3
_NEIGHBOUR_BUCKETS = 1024
_PAGE_RANK_STEPS_PER_PASS = 5


@dataclass(frozen=True)
class SpanningForest:
    """`members` gives each `node` its `root`, one node of its component; `edges` spans them."""

    members: DataFrame
    edges: DataFrame


def to_directed_arcs(edges: DataFrame) -> DataFrame:
    """Each edge in both directions: `edge`, `tail`, `head`."""
    both_ways = "array(struct(a AS tail, b AS head), struct(b AS tail, a AS head))"
    return edges.selectExpr("edge", f"inline({both_ways})")


def find_component_roots(links: DataFrame) -> DataFrame:
    """Give each `node` of the links `a`, `b` the smallest node of its component as `root`.

    The roots themselves are left out. This is for graphs of many shallow components, where it needs
    fewer jobs than `spanning_forest`. In each pass a node hands its other smaller neighbours over
    to the smallest, and every link skips one node towards the root, until only stars are left.
    """
    downward = "greatest(a, b) AS a", "least(a, b) AS b"
    with intermediates(links.sparkSession) as keep:
        links, moved = materialize_and_count(
            links.filter("a != b").selectExpr(*downward), "links"
        )
        while moved:
            parents = aggregate(links, ["a"], parent="min(b)")
            above = splittable_join(links, parents, ["a"])
            above = splittable_join(above, parents.toDF("b", "beyond"), ["b"], "left")
            stepped = above.selectExpr(
                "IF(b = parent, a, parent) AS a",
                "nvl(beyond, b) AS b",
                "b != parent OR beyond IS NOT NULL AS moved",
            )
            stepped = stepped.selectExpr(*downward, "moved")
            merged = aggregate(stepped, ["a", "b"], moved="max(moved)")
            links, moved = materialize_and_count(merged, "links", "moved")
            links = links.filter("a != b").drop("moved")
        return keep(links.toDF("node", "root"), "roots")


def build_spanning_forest(nodes: DataFrame, edges: DataFrame) -> SpanningForest:
    """Find the connected components and a spanning tree of each, by Borůvka's contraction.

    In each pass every group of nodes follows its lightest edge, under a hash that weighs edges at
    random, and groups that arrive at the same place become one. The lightest edge out of any
    group is in the minimum spanning forest, so the edges followed never close a cycle.
    """
    with intermediates(edges.sparkSession) as keep:
        members, tree_edges = _contract_graph(nodes, edges.select("edge", "a", "b"))
        return SpanningForest(keep(members, "members"), keep(tree_edges, "tree-edges"))


def _contract_graph(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    passes = []
    remaining = True
    while remaining:
        weighed = to_directed_arcs(edges).selectExpr("*", "xxhash64(edge) AS weight")
        picks = first_per_key(weighed, ["tail"], ["weight", "edge"])
        moves = materialize(
            _follow_selected_edges(materialize(picks, "picks")), "moves"
        )
        passes.append(moves)
        for end in ("a", "b"):
            renaming = moves.selectExpr(f"node AS {end}", "group")
            edges = edges.join(renaming, end).drop(end).withColumnRenamed("group", end)
        edges, remaining = materialize_and_count(edges.filter("a != b"), "edges")

    roots = passes[-1].selectExpr("node", "group AS root")
    for moves in [*reversed(passes[:-1]), nodes.selectExpr("node", "node AS group")]:
        later = roots.withColumnRenamed("node", "group")
        roots = moves.join(later, "group", "left").selectExpr(
            "node", "nvl(root, group) AS root"
        )
    return roots, union_by_name(passes).select("edge").distinct()


def _follow_selected_edges(picks: DataFrame) -> DataFrame:
    """Walk a few picked edges from each node, to find its `group`.

    Walks end by swinging between two nodes that picked each other, so the smaller of the last two
    stops names the group.
    """
    onward = picks.selectExpr("tail AS stop", "head AS next_stop")
    walks = picks.selectExpr("tail AS node", "edge", "head AS stop")
    for _ in range(_HOPS_PER_PASS):
        walks = walks.join(onward, "stop").selectExpr(
            "node", "edge", "least(stop, next_stop) AS group", "next_stop AS stop"
        )
    return walks.drop("stop")


def find_bridges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the edges whose removal splits their component: `edge`, `a_side` and `b_side`.

    The sides count the nodes that stay connected to each end. As in Tarjan and Vishkin's method,
    a walk around a spanning tree numbers the nodes so that every subtree is a range. A tree edge
    is a bridge unless some other edge leads from inside that range to a number outside it.
    """
    with intermediates(edges.sparkSession) as keep:
        return keep(
            _find_bridges_in_forest(build_spanning_forest(nodes, edges), edges),
            "bridges",
        )


def _find_bridges_in_forest(forest: SpanningForest, edges: DataFrame) -> DataFrame:
    in_tree = forest.edges.selectExpr("edge", "true AS in_tree")
    marked = materialize(
        edges.select("edge", "a", "b").join(in_tree, "edge", "left"), "marked"
    )
    tour = _rank_euler_tour(marked.filter("in_tree"), forest.members)
    subtrees, size = materialize_and_count(
        aggregate(
            tour,
            ["edge", "root"],
            low="min(steps_left)",
            high="max(steps_left)",
            child="max_by(head, steps_left)",
        ),
        "subtrees",
    )
    reach = _compute_low_high(marked.filter("in_tree IS NULL"), subtrees)
    levels = max(1, (2 * size).bit_length() // BLOCK_BITS)
    enclosed = aggregate_ranges(
        subtrees, reach, ["root"], {"lowest": "min", "highest": "max"}, levels=levels
    ).filter("lowest IS NULL OR (lowest >= low AND highest <= high)")
    cuts = enclosed.selectExpr(
        "edge", "root", "child", "(high - low + 1) DIV 2 AS below"
    )
    sizes = aggregate(forest.members, ["root"], members="count(*)")
    return (
        splittable_join(cuts, sizes, ["root"])
        .join(marked, "edge")
        .selectExpr(
            "edge",
            "if(child = a, below, members - below) AS a_side",
            "if(child = b, below, members - below) AS b_side",
        )
    )


def _compute_low_high(other_edges: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Per node's `position`, the `lowest` and `highest` one that its edges outside the tree reach.

    A node's position is the step of the tour that enters it; a root lies outside every range.
    """
    shortcuts = (
        to_directed_arcs(other_edges)
        .join(subtrees.selectExpr("child AS tail", "root", "high AS position"), "tail")
        .join(subtrees.selectExpr("child AS head", "high AS reaches"), "head", "left")
        .fillna(-1, ["reaches"])
    )
    return aggregate(
        shortcuts, ["root", "position"], lowest="min(reaches)", highest="max(reaches)"
    )


def _rank_euler_tour(tree_edges: DataFrame, members: DataFrame) -> DataFrame:
    """Number the arcs of each tree's Euler tour by `steps_left` until it is back at the root."""
    # The arcs out of a node form a ring; the walk leaves by the arc before the one it came in by.
    arcs = to_directed_arcs(tree_edges).selectExpr(
        "*", f"pmod(xxhash64(head), {_NEIGHBOUR_BUCKETS}) AS bucket"
    )
    rings = with_running_aggregate(
        arcs,
        ["tail"],
        bucket="bucket",
        order="head",
        function="max",
        value="struct(bucket, head)",
    )
    steps = rings.join(members.withColumnRenamed("node", "tail"), "tail").selectExpr(
        "edge",
        "root",
        "head AS tail",
        "tail AS head",
        "tail AS next_tail",
        "nvl(earlier, overall).head AS next_head",
        "earlier IS NULL AND tail = root AS finished",
        "1L AS steps_left",
    )
    steps, unfinished = materialize_and_count(steps, "tour", "NOT finished")
    while unfinished:
        steps, unfinished = materialize_and_count(
            _jump_pointers(steps), "tour", "NOT finished"
        )
    return steps


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Let each arc point several times as far along its tour, adding up the steps between."""
    onward = steps.selectExpr(
        "tail AS next_tail",
        "head AS next_head",
        "struct(next_tail, next_head, finished, steps_left) AS onward",
    )
    # A finished arc looks itself up: it needs no answer, and the tour's end stays no hot key.
    own = ("edge", "root", "tail", "head")
    for _ in range(_HOPS_PER_PASS):
        steps = (
            steps.selectExpr(
                *own,
                "finished",
                "steps_left",
                "if(finished, tail, next_tail) AS next_tail",
                "if(finished, head, next_head) AS next_head",
            )
            .join(onward, ["next_tail", "next_head"])
            .selectExpr(
                *own,
                "onward.next_tail",
                "onward.next_head",
                "finished OR onward.finished AS finished",
                "steps_left + if(finished, 0, onward.steps_left) AS steps_left",
            )
        )
    return steps


def page_rank(
    nodes: DataFrame, edges: DataFrame, *, iterations: int, damping: float
) -> DataFrame:
    """Give each `node` its `degree` and its PageRank `score` after a fixed number of iterations.

    Nodes without edges spread their score over all nodes. They all have the same score, so what
    they spread follows from a formula and costs no job.
    """
    with intermediates(edges.sparkSession) as keep:
        return keep(_iterate_ranks(nodes, edges, iterations, damping), "ranks")


def _iterate_ranks(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    arcs = materialize(
        aggregate(to_directed_arcs(edges), ["tail", "head"], lines="count(*)"), "arcs"
    )
    degrees = aggregate(
        union_by_name(
            [
                nodes.selectExpr("node", "0L AS lines"),
                arcs.selectExpr("tail AS node", "lines"),
            ]
        ),
        ["node"],
        degree="sum(lines)",
    )
    degrees, isolated = materialize_and_count(degrees, "degrees", "degree = 0")
    size = max(degrees.count(), 1)
    shares = materialize(
        arcs.join(degrees.withColumnRenamed("node", "tail"), "tail").selectExpr(
            "tail AS node", "head", "lines / degree AS share"
        ),
        "shares",
    )

    everyone_gets = 1 / size
    scores = degrees.filter("degree > 0").selectExpr(
        "node", f"double('{everyone_gets}') AS score"
    )
    for iteration in range(1, iterations + 1):
        everyone_gets = (1 - damping + damping * isolated * everyone_gets) / size
        scores = aggregate(
            splittable_join(shares, scores, ["node"]),
            ["head AS node"],
            score=f"double('{everyone_gets}') + double('{damping}') * sum(share * score)",
        )
        if iteration % _PAGE_RANK_STEPS_PER_PASS == 0:
            scores = materialize(scores, "scores")
    return degrees.join(scores, "node", "left").selectExpr(
        "node", "degree", f"nvl(score, double('{everyone_gets}')) AS score"
    )
