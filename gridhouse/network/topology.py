"""Graph representation and topology analysis of the active transmission network."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridhouse.operators import graph
from gridhouse.operators.joins import splittable_join
from gridhouse.operators.relational import aggregate, union_by_name
from gridhouse.operators.scratch import materialize
from gridhouse.sources import tables
from gridhouse.sources.landing import Landing

IS_ACTIVE = "status = 'Active'"
PAGE_RANK_ITERATIONS = 20
DAMPING = 0.85


@dataclass(frozen=True)
class Network:
    """Substations (`node`) and lines (`edge`, origin `a` to destination `b`), with their codes."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def active(cls, landing: Landing) -> Network:
        """Build the network of currently active substations and the active lines between them."""
        substations = landing.current(tables.SUBSTATION).filter(IS_ACTIVE)
        nodes = substations.selectExpr("substation_id AS node", "substation_code")
        nodes = materialize(nodes, "nodes")
        lines = landing.current(tables.TRANSMISSION_LINE).filter(IS_ACTIVE)
        edges = lines.selectExpr(
            "line_id AS edge",
            "line_code",
            "origin_substation_id AS a",
            "destination_substation_id AS b",
        ).filter("a != b")
        for endpoint in ("a", "b"):
            edges = edges.join(
                nodes.selectExpr(f"node AS {endpoint}"), endpoint, "left_semi"
            )
        return cls(nodes, materialize(edges, "edges"))


def find_islands(network: Network) -> DataFrame:
    """Return each substation with its island's id (the smallest substation id) and size."""
    members = graph.build_spanning_forest(network.nodes, network.edges).members
    lines = (
        network.edges.selectExpr("edge", "a AS node").join(members, "node").drop("node")
    )
    agg_exprs = {
        "island_id": "min(node)",
        "island_substations": "count(node)",
        "island_lines": "count(edge)",
    }
    island_stats = aggregate(union_by_name([members, lines]), ["root"], **agg_exprs)
    joined = splittable_join(
        network.nodes.join(members, "node"), island_stats, ["root"]
    )
    return joined.selectExpr("node AS substation_id", "substation_code", *agg_exprs)


def compute_centrality(
    network: Network, iterations: int = PAGE_RANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute substation degree and PageRank. Parallel lines count separately; scores sum to 1."""
    scores = graph.page_rank(
        network.nodes, network.edges, iterations=iterations, damping=damping
    )
    return network.nodes.join(scores, "node").withColumnRenamed("node", "substation_id")


def find_critical_lines(network: Network) -> DataFrame:
    """Find lines whose outage alone splits their island, with the substation count on each side."""
    return network.edges.join(
        graph.find_bridges(network.nodes, network.edges), "edge"
    ).selectExpr(
        "edge AS line_id",
        "line_code",
        "a AS origin_substation_id",
        "b AS destination_substation_id",
        "a_side AS origin_side",
        "b_side AS destination_side",
        "least(a_side, b_side) AS cut_off_substations",
    )
