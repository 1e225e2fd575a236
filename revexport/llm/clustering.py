"""K-means clusters of vectors in exact integer arithmetic, each assignment settled by bisecting planes."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.llm.common import read_table
from revexport.session import materialize, ship_package

CLUSTERS = 8
ROUNDS = 10
SEED = 3
SCALE = 1024
DIMENSIONS = 64


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For centroids ``i`` and ``j``, the normal and threshold of the plane between them.

    A vector is nearer to ``j`` if its product with the normal exceeds the threshold, and equally near if
    they are equal.
    """
    squares = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest_centroids(vectors: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, of equally near ones the first.

    Every vector holds a tournament: the winner so far meets the next centroid on their bisecting plane, and
    the one on whose far side the vector lies is out. One product for each centroid but the first decides.
    """
    winner = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(thresholds)):
        side = np.einsum("ij,ij->i", vectors, normals[winner, rival])
        winner[side > thresholds[winner, rival]] = rival
    return winner


def _stacked(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def integer_vectors(rows: DataFrame, key: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """(``key``, ``vector``) with components ``floor(scale * x)`` of the vectors that can be clustered.

    Left out are NULL vectors, those of another length, with NULL or non-finite components, or with
    components so large that a squared distance might not fit 64 bits (2**27 at 64 dimensions).
    """
    limit = math.isqrt(2**60 // dimensions)
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    sound = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x * scale) <= limit))
    usable = F.coalesce((F.size(vector) == dimensions) & sound, F.lit(False))
    return rows.select(F.col(key).alias("key"), F.when(usable, scaled).alias("vector")).where("vector is not null")


def cluster_vectors(
    rows: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    key: str = "vec_id",
    vector: str = "embedding",
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors by Lloyd's method; the same rows give the same clusters on any cluster.

    Starts from the vectors whose keys hash lowest and moves every centroid ``rounds`` times to the floor of the
    mean of its vectors; one without vectors stays. Returns the rows ``key``, ``cluster`` (from 0) and
    ``distance`` (squared, to the centroid, in units of ``1 / scale``), and the final centroids. Vectors that
    :func:`integer_vectors` leaves out are not assigned. Rows without a key are assigned but start no cluster.
    With fewer vectors than ``clusters`` each starts one; repeated rows count each time. Each round
    reads the vectors once, and only sums of ``clusters * dimensions`` numbers leave a task.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vectors = materialize(integer_vectors(rows, key, vector, dimensions, scale), spark, "vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = vectors.select("vector", hashed.alias("hash")).where("hash is not null").orderBy("hash", "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(vectors, centroids)
    planes = bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _stacked(batch.column("vector"), dimensions)
            nearest = nearest_centroids(points, *planes)
            distance = ((points - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(nearest.astype(np.int32)), pa.array(distance)], names=["key", "cluster", "distance"])

    schema = f"key {vectors.schema['key'].dataType.simpleString()}, cluster int, distance long"
    return (vectors if len(centroids) else vectors.limit(0)).mapInArrow(assign, schema), centroids


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of the vectors nearest to each."""
    count, dimensions = centroids.shape
    planes = bisectors(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, dimensions + 1), np.int64)
        for batch in batches:
            points = _stacked(batch.column("vector"), dimensions)
            nearest = nearest_centroids(points, *planes)
            for c in np.unique(nearest):
                mine = points[nearest == c]
                sums[c] += [*mine.sum(axis=0), len(mine)]
        at = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel())], names=["at", "part"])

    sums = vectors.select("vector").mapInArrow(add, "at long, part long").groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).cast("string"))
    total = np.zeros(count * (dimensions + 1), object)
    for at, value in sums.collect():
        total[at] = int(value)
    total = total.reshape(count, dimensions + 1)
    return np.array([[x // r[-1] for x in r[:-1]] if r[-1] else list(c) for r, c in zip(total, centroids)], np.int64)


def cluster_report(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Each vector's cluster with its own, its cluster's and the total squared distance, and a digest of the centroid.

    Columns: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.
    """
    spark = rows.sparkSession
    found, centroids = cluster_vectors(rows, clusters, rounds)
    found = materialize(found, spark, "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    each = [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()]
    # One row for each cluster.
    sums = spark.createDataFrame(each, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("key", "vec_id").join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clusters of all embeddings."""
    return cluster_report(read_table(spark, sf_dir, "embeddings"))
