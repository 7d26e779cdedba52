"""Connected components of an edge table, by alternating star contractions.

Every round replaces each node's edges by edges to its smallest neighbour (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014), so the graph shrinks to one star per
component in a number of rounds that grows with the logarithm of its size. A round is an
aggregation with map-side combine and a join that Spark can split at hot nodes; its edges are
written to the shared folder, and only a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import stored


def _smallest_neighbour(arcs: DataFrame) -> DataFrame:
    """``arcs`` (u, v) with the smallest of u and its neighbours as ``m``."""
    least = arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return arcs.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    arcs = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    return _smallest_neighbour(arcs).filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    linked = _smallest_neighbour(down)
    return (
        linked.select(F.col("v").alias("a"), F.col("m").alias("b"))
        .union(linked.select("u", "m"))
        .filter("a <> b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long).

    ``component`` is the smallest node reachable. Loops, repeated edges and edges with a null
    end are allowed and ignored; a node that has no edge to another is not returned. An empty
    table gives an empty result.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    before = None
    while True:
        seen = edges.agg(
            F.count(F.lit(1)), F.expr("bit_xor(xxhash64(greatest(a, b), least(a, b)))")
        ).first()
        if seen == before or not seen[0]:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = seen
        edges = stored(_small_star(_large_star(edges)), "edges")
