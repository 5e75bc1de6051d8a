"""Following links to their end, and connected components built on it.

Every round lets a node jump as far as the node it points to has come, so chains of any
length take a number of rounds that grows with the logarithm of their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.sources.tables import materialize


def chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``links`` (``node``, ``next``; a node once) to the first node without a link.

    Returns ``node``, ``end`` and ``steps``.  Nodes whose chain never ends are left out.
    All nodes of up to ``2 ** n`` steps are done after ``n`` rounds, and a chain has nodes
    at every distance from its end.  So a round in which no node gets done leaves loops only.
    """
    nodes = links.select(F.col("node").alias("next"), F.lit(True).alias("goes_on"))
    state = materialize(links.join(nodes, "next", "left").select(
        "node", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps"), F.coalesce("goes_on", F.lit(False)).alias("goes_on")), "chains")
    going = state.filter("goes_on").count()
    while going:
        further = state.select(F.col("node").alias("end"), F.col("end").alias("far"), F.col("steps").alias("more"), F.col("goes_on").alias("still"))
        moved = state.filter("goes_on").drop("goes_on").join(further, "end").select(
            "node", F.col("far").alias("end"), (F.col("steps") + F.col("more")).alias("steps"), F.col("still").alias("goes_on"))
        state = materialize(state.filter("not goes_on").unionByName(moved), "chains")
        before, going = going, state.filter("goes_on").count()
        if going == before:
            break
    return state.filter("not goes_on").drop("goes_on")


def connected_components(pairs: DataFrame) -> DataFrame:
    """The smallest node that chains of ``pairs`` (``a``, ``b``) reach from each node.

    Returns ``node`` and ``component`` for every node that reaches a smaller one.  Each
    round points all nodes to their smallest neighbour, follows these links to their ends
    and goes on with the pairs of different ends.  That leaves at most half of the nodes,
    however long the chains are, and a hub's pairs shrink to one.
    """
    def between(a: Column, b: Column, rows: DataFrame) -> DataFrame:
        rows = rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        return materialize(rows.filter("a <> b").distinct(), "pairs")

    pairs, found = between(F.col("a"), F.col("b"), pairs), None
    while found is None or not pairs.isEmpty():
        ends = chain_ends(pairs.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("next"))).select("node", F.col("end").alias("component"))
        further = ends.select(F.col("node").alias("component"), F.col("component").alias("new"))
        found = ends if found is None else materialize(
            found.join(further, "component", "left").select("node", F.coalesce("new", "component").alias("component")).unionByName(ends), "components")
        end = lambda side: ends.select(F.col("node").alias(side), F.col("component").alias(f"{side}_end"))
        pairs = between(F.coalesce("a_end", "a"), F.coalesce("b_end", "b"), pairs.join(end("a"), "a", "left").join(end("b"), "b", "left"))
    return found
