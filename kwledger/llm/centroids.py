"""Centroid clustering with a progressive nearest-centroid search.

Vectors and centroids become integers and go through an exact Walsh-Hadamard
transform, which keeps distances up to a constant factor and gathers the coarse
shape of a vector in its first coefficients. The search adds up squared
differences from coarse to fine. The centroid that leads after the first few
coefficients gets its whole distance at once; every centroid whose partial sum
is already larger is strictly worse and drops out, and those left after the last
coefficient have their exact distances.

Each round is one pass over the vectors. Only the sums of every cluster leave
the tasks, and they are added up before they reach the driver.

Vectors that are null, of another length, or hold null, non-finite or far too
large components take no part (see `vectors.is_usable`). Repeated rows count as often as they stand
there. A row without an id is assigned, but can't be a starting centroid. With fewer
vectors than centroids, each vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwledger.llm.vectors import codes, is_usable
from kwledger.session import ship_package, work_dir

COARSE = 4  # coefficients that choose the leading centroid
SAFE = 1 << 24  # codes below this keep all sums of squares within 64 bits


def _butterflies(rows: np.ndarray) -> np.ndarray:
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        step *= 2
    return rows


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients, those with the fewest sign changes first."""
    width = rows.shape[1]
    signs = _butterflies(np.eye(width, dtype=np.int64))
    changes = (np.diff(signs, axis=1) != 0).sum(1)
    exact = np.abs(rows).max(initial=0) < SAFE
    return _butterflies(rows if exact else rows.astype(object))[:, np.argsort(changes)]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    width = vectors.shape[1]
    v, c = transform(vectors), transform(centroids)
    partial = ((v[:, None, :COARSE] - c[None, :, :COARSE]) ** 2).sum(2)
    bound = ((v - c[partial.argmin(1)]) ** 2).sum(1)
    row, number = np.nonzero(partial <= bound[:, None])
    total = partial[row, number]
    at = min(COARSE, width)
    while at < width:
        upto = min(2 * at, width)
        total = total + ((v[row, at:upto] - c[number, at:upto]) ** 2).sum(1)
        alive = total <= bound[row]
        row, number, total, at = row[alive], number[alive], total[alive], upto
    distance = (total // width).astype(np.int64)
    order = np.lexsort((number, distance, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return number[first], distance[first]


def _cluster_sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    k, width = centroids.shape
    count, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
    for batch in batches:
        if batch.num_rows:
            rows = codes(batch.column(0), scale)
            cluster, _ = nearest(rows, centroids)
            count += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                sums[c] += rows[cluster == c].sum(0)
    yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(k), pa.int32()), "count": count, "sums": sums.tolist()})


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cluster, distance = nearest(codes(batch.column(1), scale), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, centroids: int = 16, rounds: int = 3, scale: int = 64, width: int = 64, seed: int = 1) -> DataFrame:
    """Cluster and squared distance of each usable vector, with figures of its cluster.

    `vectors` has vec_id and embedding; `width`, the vectors' length, is a power of
    two of at most 64. Components become floor(scale * x). The starting centroids are
    the vectors whose ids, hashed with the seed, come first. Columns: vec_id, cluster, distance, cluster_inertia,
    inertia (sums of distances over the cluster and over all; null if beyond a long) and centroid_sha256.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work_dir(spark)
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        (F.size("embedding") == width) & is_usable(F.col("embedding"), scale)
    )
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.where(F.col("vec_id").isNotNull()).orderBy(rank, "embedding").limit(centroids).select("embedding").toArrow()
    if not first.num_rows:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centres = codes(first.column(0).combine_chunks(), scale)
    for _ in range(rounds):
        now = centres
        parts = usable.select("embedding").mapInArrow(
            lambda batches: _cluster_sums(batches, now, scale), "cluster int, count long, sums array<long>"
        )
        totals = parts.groupBy("cluster").agg(F.sum("count"), F.array(*[F.sum(F.get("sums", i)) for i in range(width)]))
        centres = now.copy()
        for cluster, count, sums in totals.collect():
            if count:
                centres[cluster] = [s // count for s in sums]
    assigned = usable.mapInArrow(lambda batches: _assign(batches, centres, scale), "vec_id long, cluster int, distance long").checkpoint()
    # One row for each centroid.
    inertia = dict(assigned.groupBy("cluster").agg(F.try_sum("distance")).collect())
    whole = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    digest = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centres.tolist()]
    figures = spark.createDataFrame(
        [(c, s, whole, digest[c]) for c, s in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", *figures.columns[1:])
