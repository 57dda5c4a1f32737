"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.session import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node``, ``root``.

    Alternates two rewrites until nothing changes: every node links its larger neighbours
    to the smallest node it knows, then its smaller neighbours (and itself) to the
    smallest of them. Both keep the components and shorten paths, so the number of
    passes grows with the logarithm of the longest path. Each pass is written to the
    checkpoint folder. A node with very many neighbours is only ever counted with
    partial aggregates or joined, which adaptive execution splits. Links with a null end
    and links of a node to itself are ignored.
    """
    edges = saved(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                  .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    last = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        last = state
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = saved(larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(lowest.select("a", F.col("m").alias("b")))
                      .where("a != b").distinct())
