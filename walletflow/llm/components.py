"""Connected components of an undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletflow.llm.corpus import checkpointed


SALTS = 64


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``edges(u, v)`` with ``m``, the smallest neighbour of ``u``.

    Edges are dealt by node and a salt. Each part finds its own minimum, and only these few meet per
    node, so the edges of a node with very many are never in one task.
    """
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)))
    parts = salted.groupBy("u", "salt").agg(F.min("v").alias("m"))
    return salted.join(parts.withColumn("m", F.min("m").over(Window.partitionBy("u"))), ["u", "salt"]).select("u", "v", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    around = _with_smallest_neighbour(edges)
    return around.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Each pass halves the distance to the smallest node, so chains of any length
    settle in a number of passes that grows with the logarithm of their length.
    A node with very many neighbours is shared by many tasks.
    Loops and repeated or reversed edges are harmless; NULL ends are ignored.
    """
    current = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = checkpointed(_small_star(_large_star(current)).distinct())
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
