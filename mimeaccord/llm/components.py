"""Connected components of a graph given as links, computed with joins and grouping.

Every round links each node's larger neighbours to its smallest one, then each node and
its smaller neighbours to the smallest of them, until nothing changes; what is left is one
star per component around its smallest node. The number of rounds grows with the
logarithm of a component's size, and no node's neighbours are ever gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimeaccord.llm.common import written


def _smallest(pairs: DataFrame) -> DataFrame:
    """Per node ``a`` of ``pairs (a, b)``: ``m``, the smallest of itself and its neighbours."""
    return pairs.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("_a"), F.least("a", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("_l"))
    both = both.select("_l.a", "_l.b")
    near = both.join(_smallest(both), F.col("a") == F.col("_a"))
    return near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` run from the larger node to the smaller."""
    near = links.join(_smallest(links), F.col("a") == F.col("_a"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
    return near.select(ends.alias("_l")).select("_l.a", "_l.b").where(F.col("a") > F.col("b"))


def _mark() -> list:
    """What tells one set of links from another: their number and all their hashes, which no number of links overflows."""
    return [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))]


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component``: the smallest node reachable from every linked node.

    ``links`` holds two columns of one orderable type. Links with a null end and links of
    a node to itself are ignored; repeats are harmless. Nodes without links have no row.
    """
    ordered = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("_real"))
    current = written(ordered.where("_real").select("a", "b").distinct(), "links")
    before = None
    while True:
        current = written(_small_star(_large_star(current)).distinct(), "links")
        after = current.agg(*_mark()).first()
        if after == before or not after[0]:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
