"""Connected components of a graph of any size, as a few rounds of joins and aggregates.

Edges are replaced round by round: every node hands its larger neighbours to its smallest one
("large star"), then its smaller neighbours and itself ("small star"). The edges shrink to stars
around the smallest node of each component. Long chains halve with every round, so the number of
rounds grows with the logarithm of the longest path, and the rounds go on until nothing changes.
Each round is written to the work folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.sources import snapshots


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    neighbours = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return neighbours.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def linked_components(edges: DataFrame, work_root: str) -> DataFrame:
    """``edges``: (a, b), two linked nodes of one orderable type. Returns (node, component) for every
    node with a link, where the component is the smallest node that can be reached.

    Edges may repeat, point either way, or link a node to itself (which links nothing); an edge
    with a null end is ignored.
    """
    now = snapshots.materialize(edges.where("a <> b").select("a", "b").distinct(), f"{work_root}/round=0")
    seen, round_no = None, 0
    while True:
        # Two sums over the edges' hashes tell whether a round has changed any of them.
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen, round_no = state, round_no + 1
        now = snapshots.materialize(_small_star(_large_star(now)), f"{work_root}/round={round_no}")


def connected_components(nodes: DataFrame, memberships: DataFrame, work_root: str) -> DataFrame:
    """``nodes``: (node). ``memberships``: (node, attribute). Returns (node, component).

    Two nodes are linked when they share an attribute value; a null attribute links nothing. The
    component id is the smallest node id in the component. The members of an attribute are linked
    to its smallest member, not to each other, so a common attribute adds one edge a member.
    """
    known = memberships.where(F.col("attribute").isNotNull()).select("node", "attribute").distinct()
    first = known.groupBy("attribute").agg(F.min("node").alias("first"))
    edges = known.join(first, "attribute").select(F.col("node").alias("a"), F.col("first").alias("b"))
    found = linked_components(edges, work_root)
    return nodes.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
