"""Connected components of nodes linked by edges or through shared memberships.

Nodes (users) may belong to groups (sessions); two nodes are linked when they
share a group. Each group is first turned into a star: every member is linked
to the group's smallest member, so a group of n members gives n - 1 edges,
never all pairs. The component of each node is then found with the
alternating large-star / small-star rounds of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014), which converge in O(log^2 n)
rounds; at convergence every component is a star around its smallest node.

Every round is grouped minimums and joins on the edge list; the driver only
reads the edge count and a checksum, which stay the same once nothing changes.
Minimums are combined before the shuffle and the joins are plain equi-joins,
which adaptive execution splits when one node holds very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveviews.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _normalised(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (smaller, larger), without loops or repeats."""
    return (
        pairs.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour
    (or itself)."""
    n = _both_ways(edges)
    smallest = n.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = n.filter(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalised(linked)


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    n = _both_ways(edges).filter(F.col("v") < F.col("u"))
    smallest = n.groupBy("u").agg(F.min("v").alias("m"))
    linked = n.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).union(
        smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return _normalised(linked)


def group_stars(links: DataFrame) -> DataFrame:
    """Edges linking each member of a group to the group's smallest member."""
    members = links.select("node", "via").distinct()
    centre = members.groupBy("via").agg(F.min("node").alias("centre"))
    return _normalised(members.join(centre, "via").select(F.col("node").alias("a"), F.col("centre").alias("b")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and checksum of the edge set: equal for equal sets."""
    row = edges.agg(
        F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64(F.lit(1), "a", "b"))
    ).first()
    return tuple(row)


def component_labels(edges: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` to ``(node, component)`` for every node with an edge to
    another node, the component being the smallest node id in it."""
    edges = cut_lineage(_normalised(edges))
    seen = _fingerprint(edges)
    while seen[0]:
        updated = cut_lineage(small_star(large_star(edges)))
        now = _fingerprint(updated)
        edges = updated
        if now == seen:
            break
        seen = now
    # At convergence each component is a star around its smallest node: (centre, member) edges.
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``links(node, via)`` to ``(node, component)``, the
    component being the smallest node id in it."""
    labels = component_labels(group_stars(links))
    labelled = nodes.select("node").distinct().join(labels, "node", "left")
    return labelled.select("node", F.coalesce("component", "node").alias("component"))
