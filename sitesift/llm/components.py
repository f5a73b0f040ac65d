"""Connected components of an edge table, by alternating star contractions.

Each round points every node at the smallest neighbour it knows. Only minima are
aggregated (combined before the shuffle), never a node's neighbour list, so a
hub with a large share of all edges is no problem. Edges are stored in the
shared checkpoint folder after each round, and rounds end when nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.session import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, component) for every node of an edge; component is its smallest node.

    Loops, repeated edges and edges with a null end are ignored.
    """
    now = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    now = materialize(now.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct(),
                      "edges")
    before = _digest(now)
    while before[0]:
        both = now.unionByName(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = (both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .distinct())
        low = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(low, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")).select("e.*")
        now = materialize(small.where("hi != lo").distinct(), "edges")
        after = _digest(now)
        if after == before:
            break
        before = after
    return (now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
