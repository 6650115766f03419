"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``, where ``root`` is the
    smallest node that can be reached.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. That
    takes about log(nodes) rounds even for long chains. Links are stored after
    every round, so a lost executor costs one round at most.
    """

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = materialize(edges.distinct(), "components")
        return edges, tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges, state = stored(
        links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    )
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.filter(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        smallest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(smallest, "u").filter(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges, now = stored(small.union(smallest))
        if now == state:
            roots = edges.select(F.col("v").alias("node")).distinct()
            return edges.toDF("node", "root").union(roots.select("node", F.col("node").alias("root")))
        state = now
