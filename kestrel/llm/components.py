"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import written


def _to_smallest(pairs: DataFrame, keep) -> DataFrame:
    """Link the neighbours of each ``u`` that pass ``keep`` to the smallest of u
    and its neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = pairs.join(least, "u").filter(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.filter("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for links ``a``, ``b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones and itself, to the smallest neighbour.
    The graph shrinks to stars in a few rounds; no group is ever collected."""
    edges = written(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, F.col("v") > F.col("u"))
        small = _to_smallest(large.unionByName(large.select("u", F.col("u").alias("v"))), F.lit(True))
        edges = written(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
