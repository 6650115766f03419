"""Clustering of embedding vectors around centroids, in whole numbers.

Components are scaled to integers, so distances, sums and ties are exact and a rerun
gives the same clusters however the table is split. The centroids stand in the plan as
literals: every round is one pass over the vectors that shuffles one row of sums for
each cluster and task.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.sources.tables import read_table

#: Components of a vector, clusters, and passes that move the centroids.
COMPONENTS, CLUSTERS, ROUNDS = 64, 8, 10
#: A component x counts as floor(SCALE * x).
SCALE = 1024
#: Another seed starts from other vectors.
SEED = 3


def whole_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, scale: int = SCALE
) -> DataFrame:
    """``(id, x)`` with integer components, for vectors of ``components`` finite
    numbers; others are left out. Components so large that a distance could exceed 64
    bits count as the largest that can't."""
    largest = math.isqrt(2**62 // components) // 2
    x = F.col(vector_col)
    usable = (F.size(x) == components) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != math.inf))

    def scaled(v: Column) -> Column:
        return F.greatest(F.lit(-largest), F.least(F.lit(largest), F.floor(v.cast("double") * scale))).cast("long")

    return vectors.filter(usable).select(F.col(id_col).alias("id"), F.transform(x, scaled).alias("x"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total + v)


def _nearest(x: Column, centroids: list[list[int]]) -> Column:
    """``(score, cluster)`` of the nearest centroid, the smaller number in a tie. The
    score is the squared distance less the squared length of ``x``, which is the same
    for all centroids."""

    def score(centroid: list[int]) -> Column:
        literal = F.expr(f"array({', '.join(f'{c}L' for c in centroid)})")
        return F.lit(sum(c * c for c in centroid)).cast("long") - 2 * _total(F.zip_with(x, literal, lambda a, c: a * c))

    return F.array_min(F.array(*[F.struct(score(c).alias("score"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def fit_centroids(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> list[list[int]]:
    """Centroids of ``vectors (id, x)`` after at most ``rounds`` rounds, fewer when
    none moves any more.

    They start as the vectors with the smallest hashes of seed and id. A round replaces
    each by the mean of its vectors, rounded down; one without vectors stays. Repeated
    ids and equal vectors each count. With fewer vectors than ``clusters`` there are as
    many centroids as vectors.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = [list(r.x) for r in vectors.orderBy(drawn, "x").select("x").limit(clusters).collect()]
    if not centroids:
        return []
    sums = [F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    for _ in range(rounds):
        placed = vectors.select("x", _nearest(F.col("x"), centroids)["cluster"].alias("cluster"))
        # One row for each cluster comes back, whatever the size of the table.
        moved = list(centroids)
        for cluster, n, *totals in placed.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
            moved[cluster] = [total // n for total in totals]
        if moved == centroids:
            break
        centroids = moved
    return centroids


def assign_clusters(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``(id, cluster, distance)``: the nearest centroid of each of ``vectors (id, x)``
    and the squared distance to it."""
    if not centroids:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    found = vectors.select("id", _total(F.transform("x", lambda v: v * v)).alias("length"), _nearest(F.col("x"), centroids).alias("near"))
    return found.select("id", "near.cluster", (F.col("length") + F.col("near.score")).alias("distance"))


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding, how far it is from the centre, and how
    tight the cluster and the whole clustering are."""
    # Each round reads the vectors again.
    vectors = materialize(whole_vectors(read_table(spark, folder, "embeddings", "vec_id", "embedding")), "clusters")
    centroids = fit_centroids(vectors)
    placed = materialize(assign_clusters(vectors, centroids), "clusters")
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return placed.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
