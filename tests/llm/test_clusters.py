import hashlib
import math

from tidewater.llm.clusters import assign_clusters, cluster_report, fit_centroids, whole_vectors


def expected(rows, clusters=8, rounds=10, components=64):
    """The same clustering with plain loops over whole numbers."""
    kept = [
        (i, [math.floor(v * 1024) for v in x])
        for i, x in rows
        if x is not None and len(x) == components and all(v is not None and math.isfinite(v) for v in x)
    ]
    centroids = [x for _, x in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, x in kept:
            groups.setdefault(nearest(x)[1], []).append(x)
        centroids = [
            [sum(column) // len(groups[k]) for column in zip(*groups[k], strict=True)] if k in groups else c
            for k, c in enumerate(centroids)
        ]
    placed = [(i, *nearest(x)) for i, x in kept]
    total = sum(d for _, d, _ in placed)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, sum(e for _, e, m in placed if m == k), total, digests[k]) for i, d, k in placed)


def test_report_over_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
        assert sorted(map(tuple, cluster_report(spark, folder).collect())) == expected(rows)


def test_damaged_equal_and_extreme_vectors(spark):
    nan, inf = math.nan, math.inf
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [1e300, -1e300]), (4, None), (5, []), (6, [1.0]), (7, [1.0, None])]
    rows += [(8, [nan, 1.0]), (9, [inf, 1.0]), (None, [-0.001, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, x int")
    vectors = whole_vectors(table, components=2)
    found = {(r.id, *r.x) for r in vectors.collect()}
    far = next(x for i, x, _ in found if i == 3)
    assert found == {(1, 512, 512), (2, 512, 512), (3, far, -far), (None, -2, 0)} and far > 2**29
    centroids = fit_centroids(vectors, clusters=9)
    placed = assign_clusters(vectors, centroids).collect()
    assert len(centroids) == len(placed) == 5 and {r.distance for r in placed} == {0}


def test_empty_table(spark):
    vectors = whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert fit_centroids(vectors) == [] and assign_clusters(vectors, []).count() == 0
