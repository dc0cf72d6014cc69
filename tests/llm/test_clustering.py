"""Clusters equal those of plain integer arithmetic."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from culturelake.llm.clustering import cluster_vectors, embedding_clusters, nearest, prepare


def test_search_equals_all_distances():
    random = np.random.default_rng(1)
    for _ in range(200):  # small components, so that many distances are equal
        centroids, points = random.integers(-4, 5, (random.integers(1, 12), 6)), random.integers(-4, 5, (300, 6))
        distances = np.square(points[:, None] - centroids[None]).sum(2)
        number, distance = nearest(points, prepare(centroids))
        assert (number == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_clusters_equal_plain_rounds(spark, tmp_path):
    random = np.random.default_rng(2)
    kept = [(i, [float(x) for x in random.normal(i % 5, 0.5, 64)]) for i in range(400)]
    kept += [(i, kept[0][1]) for i in range(400, 600)]  # one vector makes up a third
    odd = [(700, None), (701, [0.5] * 63), (702, [None] + [0.5] * 63), (703, [float("nan")] * 64), (704, [float("inf")] * 64), (705, [1e30] * 64)]
    spark.createDataFrame(kept + odd, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    points = np.floor(1024 * np.array([v for _, v in kept])).astype(np.int64)
    order = sorted(range(600), key=lambda i: hashlib.sha256(f"3:{kept[i][0]}".encode()).hexdigest())
    centroids = points[order[:8]]
    for _ in range(10):
        number = np.square(points[:, None] - centroids[None]).sum(2).argmin(1)
        centroids = np.array([points[number == i].sum(0) // max(1, (number == i).sum()) if (number == i).any() else c for i, c in enumerate(centroids)])
    distances = np.square(points[:, None] - centroids[None]).sum(2)
    number, distance = distances.argmin(1), distances.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = [(i, number[i], distance[i], distance[number == number[i]].sum(), distance.sum(), digests[number[i]]) for i in range(600)]
    assert sorted(map(tuple, embedding_clusters(spark, str(tmp_path)).collect())) == want


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<double>")
    found = cluster_vectors(rows, 5, 3, F.lit(0), size=2, scale=1).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == [(1, 0, 0), (1, 0, 0), (2, 2, 0)]
    assert cluster_vectors(rows.limit(0), 5, 3, F.lit(0), size=2).count() == 0
