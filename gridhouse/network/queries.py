"""Topology queries on the active network as of the latest extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridhouse.network import topology
from gridhouse.network.topology import Network
from gridhouse.sources.landing import Landing


def grid_islands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Assign each substation to its electrical island (connected component).

    An island cannot draw power from the rest of the grid. It is identified by its smallest
    substation id, and a substation without lines forms its own island.
    """
    return topology.find_islands(Network.active(Landing(spark, landing_dir)))


def substation_centrality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each substation.

    This identifies important substations from topology alone, without relying on incident history.
    """
    return topology.compute_centrality(Network.active(Landing(spark, landing_dir)))


def single_line_contingency(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find lines whose outage alone splits the network, and count the disconnected substations.

    These lines have no redundant path, so parallel lines are never included.
    """
    return topology.find_critical_lines(Network.active(Landing(spark, landing_dir)))
