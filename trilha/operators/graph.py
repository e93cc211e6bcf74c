"""Connected components by alternating large-star and small-star rounds.

Each round is a join and two aggregates over the edge list (no adjacency list is
ever collected); the edge set contracts to stars around each component's
smallest vertex in O(log² n) rounds (Kiveris et al., 2014).  Rounds are
checkpointed to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.operators.keys import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = sym.filter(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges).filter(F.col("v") < F.col("u"))
    low = sym.groupBy("u").agg(F.min("v").alias("m"))
    linked = sym.join(low, "u")
    to_min = linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_min = low.select("u", F.col("m").alias("v"))
    return to_min.unionByName(self_min).filter(F.col("u") != F.col("v")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(vertex, component) where component is the smallest vertex id of its component.

    ``vertices`` has column ``id``; ``edges`` has ``u`` and ``v`` (undirected).
    """
    current = materialize(edges.select("u", "v").filter(F.col("u") != F.col("v")).distinct())
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(current)))
        changed = (nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count())
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    root = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return (vertices.select("id").join(root, vertices["id"] == root["u"], "left")
            .select("id", F.coalesce("component", "id").alias("component")))
