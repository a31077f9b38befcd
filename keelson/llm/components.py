"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.locations import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node of ``links``; root is the component's
    smallest node.

    Alternates two steps until nothing changes.  The large step ties every
    larger neighbour of a node to the node's smallest neighbour, the small step
    does so with its smaller neighbours; each component shrinks to a star round
    its smallest node in few rounds, whatever its shape.  Every round is stored
    through ``checkpoint()``, so a lost executor repeats one round at most.
    Links with a NULL end or between equal nodes are ignored.
    """
    checkpoint_root(links.sparkSession)
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    both = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    edges = links.where(both).select(high, low).distinct().checkpoint()
    before = _digest(edges)
    while True:
        edges = _small(_large(edges)).checkpoint()
        now = _digest(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.withColumn("root", F.col("node"))
    )


def _digest(edges: DataFrame) -> tuple:
    found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    return tuple(found.first())


def _large(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are tied to its smallest neighbour or itself."""
    ends = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
    around = edges.select(ends.alias("e")).select("e.u", "e.v")
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are tied to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
