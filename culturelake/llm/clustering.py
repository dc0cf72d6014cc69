"""Cluster vectors around centroids, with exact integer arithmetic.

Components are scaled to integers, so sums and distances are exact and a run gives the same
clusters however Spark divides the rows.  The nearest centroid is found by an equal-average,
equal-variance search: centroids are sorted by the sum of their components, and each vector
is compared outward from its own sum.  A centroid whose sum or deviation alone puts it
farther away than the best one so far is passed over without computing its distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from culturelake.llm.storage import materialize

#: Largest component (after scaling, either sign) for which sums and squared distances of up to 64 components fit in a long.
LARGEST = 1 << 27
#: Vectors compared at a time, which bounds a task's memory.
BLOCK = 1 << 13


class Centroids(NamedTuple):
    """Centroids by ascending sum of components; ``numbers`` holds their cluster numbers."""

    points: np.ndarray
    numbers: np.ndarray
    sums: np.ndarray
    deviations: np.ndarray


def deviation(points: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Root of the summed squares of each vector's components about their mean."""
    size = points.shape[1]
    return np.sqrt(np.square((points * size - sums[:, None]).astype(np.float64)).sum(1)) / size


def prepare(points: np.ndarray) -> Centroids:
    """Sort centroids for the search."""
    sums = points.sum(1)
    order = np.argsort(sums, kind="stable")
    return Centroids(points[order], order, sums[order], deviation(points, sums)[order])


def nearest(points: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Cluster number and squared distance of the nearest centroid of each vector; ties go to the smaller number."""
    count, size = points.shape
    sums = points.sum(1)
    spread = deviation(points, sums)
    best, number = np.full(count, np.iinfo(np.int64).max), np.zeros(count, np.int64)
    after = np.searchsorted(centroids.sums, sums)
    before = after - 1
    rows = np.arange(count)
    while len(rows):
        # The next centroid outward: the nearer of the two sides by sum.
        low, high = before[rows], after[rows]
        gap_low = np.where(low >= 0, sums[rows] - centroids.sums[np.maximum(low, 0)], np.iinfo(np.int64).max)
        gap_high = np.where(high < len(centroids.sums), centroids.sums[np.minimum(high, len(centroids.sums) - 1)] - sums[rows], np.iinfo(np.int64).max)
        left = gap_low <= gap_high
        gap, at = np.where(left, gap_low, gap_high), np.where(left, low, high)
        before[rows[left]] -= 1
        after[rows[~left]] += 1
        # All that are left lie at least this far away by their sums; rounding is allowed for, so equal distances are kept.
        limit = best[rows].astype(np.float64) * (1 + 1e-9)
        by_sum = np.square(gap.astype(np.float64)) / size
        open_rows = (gap < np.iinfo(np.int64).max) & (by_sum <= limit)
        rows, at, by_sum, limit = rows[open_rows], at[open_rows], by_sum[open_rows], limit[open_rows]
        mine, theirs = spread[rows], centroids.deviations[at]
        apart = np.maximum(np.abs(mine - theirs) - 1e-9 * (mine + theirs), 0)
        close = by_sum + np.square(apart) <= limit
        checked, at = rows[close], at[close]
        distance = np.square(points[checked] - centroids.points[at]).sum(1)
        found = centroids.numbers[at]
        better = (distance < best[checked]) | (distance == best[checked]) & (found < number[checked])
        best[checked[better]], number[checked[better]] = distance[better], found[better]
    return number, best


def whole_numbers(vector: Column, size: int, scale: int) -> Column:
    """A vector's components times ``scale``, rounded down; null unless it has ``size`` components, all finite and within ``LARGEST``."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fits = (F.size(vector) == size) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda x: F.floor(x)))


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            yield part, part.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _recentred(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; centroids without vectors stay."""
    count, size = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, totals = prepare(centroids), np.zeros((count, size + 1), np.int64)
        for _, block in _blocks(batches, size):
            number, _ = nearest(block, search)
            for cluster in np.unique(number):
                chosen = block[number == cluster]
                totals[cluster] += [*chosen.sum(0), len(chosen)]
        used = np.flatnonzero(totals[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(list(totals[used]), pa.list_(pa.int64()))], names=["cluster", "totals"])

    # One row for each task and cluster, added up per component: the driver gets as many numbers as the centroids have.
    parts = points.select("point").mapInArrow(run, "cluster long, totals array<long>").select("cluster", F.posexplode("totals").alias("component", "total"))
    moved, totals = centroids.copy(), np.zeros((count, size + 1), object)
    for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():
        totals[row.cluster, row.component] = row.total
    for cluster in np.flatnonzero(totals[:, -1]):
        moved[cluster] = totals[cluster, :-1] // totals[cluster, -1]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, first: Column, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 1024
) -> DataFrame:
    """Assign vectors to ``clusters`` centroids after ``rounds`` of moving each to its vectors' mean.

    Components are multiplied by ``scale`` and rounded down.  The first centroids are the
    vectors lowest by ``first``, then by key and components.  Returns ``key``, ``cluster``, the
    squared ``distance`` to its centroid, its sum over the cluster (``cluster_inertia``) and over
    all vectors (``inertia``), and the ``centroid``.  Repeated rows count and stay.  Vectors of
    another length, with null or non-finite components, or with components too large for exact
    distances (``LARGEST``) are left out; with fewer vectors than clusters, each is a centroid.

    Each round reads the stored vectors once; only sums per cluster leave the tasks.
    """
    start = vectors.select(F.col(key), first.alias("_first"), whole_numbers(F.col(vector), size, scale).alias("point")).where("point is not null")
    chosen = start.orderBy("_first", key, "point").limit(clusters).select("point").collect()
    centroids = np.array([row.point for row in chosen], np.int64).reshape(-1, size)
    points = materialize(start.drop("_first"), "points")
    for _ in range(rounds if len(centroids) else 0):
        moved = _recentred(points, centroids)
        if np.array_equal(moved, centroids):
            break  # further rounds change nothing
        centroids = moved

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = prepare(centroids)
        for part, block in _blocks(batches, size):
            number, distance = nearest(block, search)
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(number.astype(np.int32)), pa.array(distance)], names=[key, "cluster", "distance"])

    schema = points.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    assigned = materialize(points.mapInArrow(run, schema), "assigned")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(i, inertia.get(i, 0), sum(inertia.values()), point.tolist()) for i, point in enumerate(centroids)]
    summary = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(summary), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, sf_dir: str, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Clusters of all embeddings, begun from vectors picked by a hash of their ids."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = cluster_vectors(vectors, clusters, rounds, F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
