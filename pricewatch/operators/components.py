"""Connected components of an undirected graph held as an edge table.

Alternating "large star" and "small star" contractions: each step links
every node's neighbours to the smallest node it knows, so chains fold in half
and the number of steps grows with the logarithm of the longest chain,
whatever the order of the labels along it. There is no cap on the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.session import materialize


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each node ``u`` with the smallest node among itself and its neighbours.

    ``min`` combines before its shuffle, so a node with very many neighbours
    still sends one row per task.
    """
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than ``u`` to the smallest node ``u`` knows."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        both.join(_smallest_neighbour(both), "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = _smallest_neighbour(down)
    linked = down.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable over the edges. Self-loops
    and edges with a null end are ignored; a table without edges gives no
    rows. Node columns may have any type that can be ordered.
    """
    current = materialize(
        edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u <> v").distinct()
    )
    state = None
    while True:
        current = materialize(_small_star(_large_star(current)))
        # A settled graph is a set of stars; both contractions then return it
        # unchanged, so its size and content hash stop moving.
        row = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = tuple(row)
