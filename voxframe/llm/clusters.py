"""K-means clusters of embedding vectors, each vector's centroid found by Orchard search.

Every centroid has a list of the others, nearest first (Orchard, ICASSP 1991). A
search walks the list of the best centroid so far. It jumps to the list of any that
is closer, and stops at the first one strictly beyond twice the current distance:
by the triangle inequality neither that nor any later one can be closer.

Components are scaled integers, so sums, centroids and distances are exact and don't
depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.llm.storage import saved

#: Scaled components stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def scaled_vectors(df: DataFrame, *, id: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 1024) -> DataFrame:
    """``id`` and ``vector`` as integers ``floor(scale * x)``. Vectors of another size, null
    ones, and ones with a null, non-finite or over-large component are left out."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return (df.where((F.size(vector) == size) & fits)
            .select(F.col(id).alias("id"), whole.cast("array<bigint>").alias("vector")))


class OrchardSearch:
    """Nearest centroids of many vectors at once; ties go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
        np.fill_diagonal(apart, -1)
        self.lists = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def _distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[numbers]) ** 2).sum(axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's centroid."""
        n, k = len(vectors), len(self.centroids)
        best = np.zeros(n, dtype=np.int64)
        distance = self._distances(vectors, best)
        place, visited = np.zeros(n, dtype=np.int64), np.zeros((n, k), dtype=bool)
        visited[:, 0] = True
        searching = np.arange(n) if k > 1 else np.zeros(0, dtype=np.int64)
        while len(searching):
            # Strictly beyond twice the distance, in squares; a tie may still be due a smaller number.
            at = best[searching], place[searching]
            searching = searching[self.apart[at] <= 4 * distance[searching]]
            other = self.lists[best[searching], place[searching]]
            place[searching] += 1
            new = ~visited[searching, other]
            rows, other = searching[new], other[new]
            visited[rows, other] = True
            found = self._distances(vectors[rows], other)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], found[closer], 0
            searching = searching[place[searching] < k - 1]
        return best, distance


def _table(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid's new place: the exact floor of its vectors' mean, or the old
    one when it has none. Tasks send one sum per centroid."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums, counts = OrchardSearch(centroids), np.zeros((k, size), dtype=object), np.zeros(k, dtype=np.int64)
        for batch in batches:
            table = _table(batch["vector"], size)
            numbers = search.nearest(table)[0]
            for c in np.unique(numbers):
                sums[c] += table[numbers == c].sum(axis=0)
            counts += np.bincount(numbers, minlength=k)
        used = counts.nonzero()[0]
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64()),
                                          "sums": pa.array([list(map(int, sums[c])) for c in used], pa.list_(pa.int64()))})

    found = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    total = found.select("cluster", "n", F.posexplode("sums").alias("place", "value")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    centroids = centroids.copy()
    for r in total.collect():
        centroids[r.cluster, r.place] = int(r.value) // r.n
    return centroids


def cluster_vectors(vectors: DataFrame, first: np.ndarray, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """Run k-means over ``vectors`` (``id`` and ``vector`` from :func:`scaled_vectors`)
    from the centroids ``first``. Returns ``id``, ``cluster`` and ``distance`` (squared)
    of every vector after the last round, and the centroids."""
    centroids = np.asarray(first, dtype=np.int64)
    for _ in range(rounds):
        moved = _moved(vectors, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = OrchardSearch(centroids)
        for batch in batches:
            number, distance = search.nearest(_table(batch["vector"], centroids.shape[1]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(number, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(assign, f"id {kind}, cluster int, distance long"), centroids


def cluster_embeddings(spark, folder: str, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Clusters of the folder's ``embeddings``. The first centroids are the vectors whose
    ids have the smallest hashes. Per vector: its cluster and squared distance, the
    distances summed over its cluster and over all, and a digest of its centroid."""
    vectors = saved(scaled_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")), "cluster-vectors")
    mixed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(mixed, "id", "vector").limit(clusters).collect()
    if not first:
        return vectors.selectExpr("id as vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                                  "'' as centroid_sha256")
    assigned, centroids = cluster_vectors(vectors, np.array([r.vector for r in first]), rounds)
    assigned = saved(assigned, "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    own = [(c, sums[c], sum(sums.values()), digests[c]) for c in sums]
    of = spark.createDataFrame(own, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(of), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
