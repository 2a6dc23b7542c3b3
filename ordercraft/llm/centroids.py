"""Clustering around centroids, with exact nearest-centroid search in integers.

The search compares a vector with few centroids. Centroids are sorted by the mean of their
components, and a vector looks at them outward from its own mean. With d components, means m
and deviations s, the squared distance of x and c is at least
``d * ((m_x - m_c)**2 + (s_x - s_c)**2)``. Once the first term alone exceeds the best distance
so far, no centroid further out can be nearer; one that fails by both terms is skipped. Those
that remain are compared exactly, component by component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.tables import table
from ordercraft.sources.store import checkpoint_dir

#: Components are held within this bound, so that every squared distance fits into 64 bits.
LARGEST = 1 << 27
#: The bounds are taken in floating point, so they must exceed the best distance by this part of it.
MARGIN = 1e-9
#: Vectors that are compared at once, to bound memory.
AT_ONCE = 1 << 14


def _integers(size: int, scale: float) -> Callable:
    """Arrow batches of usable vectors, each component x as floor(scale * x) in 64 bits."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False))
            x = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            usable = np.isfinite(x).all(axis=1)
            whole = np.clip(np.floor(x[usable] * scale), -LARGEST, LARGEST).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(usable)), pa.array([v.tobytes() for v in whole], pa.binary())], names=["vec_id", "vector"])

    return convert


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones, the first."""
    size, k = x.shape[1], len(centroids)
    mean_x, mean_c = x.mean(axis=1), centroids.mean(axis=1)
    spread_x, spread_c = x.std(axis=1), centroids.std(axis=1)
    order = np.argsort(mean_c, kind="stable")
    ordered = mean_c[order]
    # The next centroid to look at, below and above the vector's own mean.
    above = np.searchsorted(ordered, mean_x)
    below = above - 1
    best, number = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), k)
    open_rows = np.arange(len(x))
    while len(open_rows):
        lo, hi = below[open_rows], above[open_rows]
        gap_lo = np.where(lo >= 0, mean_x[open_rows] - ordered[np.maximum(lo, 0)], np.inf)
        gap_hi = np.where(hi < k, ordered[np.minimum(hi, k - 1)] - mean_x[open_rows], np.inf)
        down = gap_lo <= gap_hi
        gap = np.where(down, gap_lo, gap_hi)
        limit = best[open_rows] * (1 + MARGIN) + MARGIN
        going = size * gap ** 2 <= limit
        going &= np.isfinite(gap)
        open_rows, down, gap, limit = open_rows[going], down[going], gap[going], limit[going]
        at = order[np.where(down, below[open_rows], above[open_rows])]
        below[open_rows] -= down
        above[open_rows] += ~down
        close = size * (gap ** 2 + (spread_x[open_rows] - spread_c[at]) ** 2) <= limit
        rows, at = open_rows[close], at[close]
        apart = x[rows] - centroids[at]
        exact = np.einsum("ij,ij->i", apart, apart)
        better = (exact < best[rows]) | ((exact == best[rows]) & (at < number[rows]))
        best[rows[better]], number[rows[better]] = exact[better], at[better]
    return number, best


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """(ids, vectors, cluster, distance) of some vectors at a time."""
    for batch in batches:
        for start in range(0, len(batch), AT_ONCE):
            part = batch.slice(start, AT_ONCE)
            x = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.int64).reshape(len(part), -1)
            yield part.column("vec_id"), x, *nearest(x, centroids)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the rounded-down mean of each one's vectors, or itself without any."""
    k, size = centroids.shape

    def sums(batches):
        # Only sums leave a task: one row for each centroid and component.
        total, count = np.zeros((k, size), object), np.zeros(k, np.int64)
        for _, x, number, _ in _assigned(batches, centroids):
            count += np.bincount(number, minlength=k)
            for c in np.unique(number):
                total[c] += x[number == c].sum(axis=0)
        at = np.arange(k * size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at // size), pa.array(at % size), pa.array([str(t) for t in total.ravel()]), pa.array(count[at // size])],
            names=["cluster", "place", "total", "n"])

    found = vectors.mapInArrow(sums, "cluster long, place long, total string, n long").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in found.where("n > 0").collect():  # as many rows as there are components of centroids
        moved[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return moved


def _first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids have the smallest hashes."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(F.asc_nulls_last(place), "vector").limit(k).collect()
    return np.array([np.frombuffer(r["vector"], np.int64) for r in chosen])


def cluster(embeddings: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: float = 1024.0, seed: int = 3,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign vectors to k centroids after so many rounds.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256): the squared
    distance in units of 1/scale, its sums over the cluster and over all vectors, and the hash of the
    centroid's components. Of equally near centroids, the smaller number wins.

    Vectors of another length, null ones and those that hold a null or a value that is not finite
    are left out. Components beyond +-2**27 units count as that bound. Repeated rows count
    each time. With fewer than k vectors there are as many centroids as vectors, and none give an
    empty result. Other columns are ignored.
    """
    checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    # Null components are dropped with their vectors here; Arrow would give them as NaN or as null.
    rows = rows.where("vector is not null and not exists(vector, x -> x is null)")
    vectors = rows.mapInArrow(_integers(size, scale), "vec_id long, vector binary").checkpoint()
    centroids = _first_centroids(vectors, k, seed)
    result = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], result + ", cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assign(batches):
        for ids, _, number, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    found = vectors.mapInArrow(assign, result).checkpoint()
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    of = F.col("cluster")
    return found.withColumns({
        "cluster_inertia": F.get(F.lit([sums.get(c, 0) for c in range(len(centroids))]).cast("array<bigint>"), of),
        "inertia": F.lit(sum(sums.values())).cast("long"),
        "centroid_sha256": F.get(F.lit(hashes), of),
    })


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All usable embeddings in eight clusters."""
    return cluster(table(spark, root, "embeddings"))
