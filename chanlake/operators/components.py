"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import session


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: one type); the component is its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its smaller
    ones, to the smallest node it knows. Every step is a minimum per node and a join, so a node with very
    many neighbours is summed up in parts. Loops and repeated edges do no harm; a null end drops an edge.
    """
    def kept(links: DataFrame) -> tuple[DataFrame, tuple]:
        links = session.materialize_once(links.where("a <> b").distinct(), "components")
        return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links, before = kept(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.where("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
        links, after = kept(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return session.materialize_once(
        links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots), "components")
