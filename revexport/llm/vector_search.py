"""Exact top-k inner-product search over an index of distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revexport.llm.common import read_table
from revexport.session import materialize, ship_package

PIVOT_SAMPLE = 4096
VECTOR = "vec_id long, comps binary, norm long"


def as_matrix(comps: pd.Series) -> np.ndarray:
    """Packed integer vectors as one matrix; shorter vectors end in zeros."""
    rows = [np.frombuffer(b, dtype=np.int64) for b in comps]
    out = np.zeros((len(rows), max((len(r) for r in rows), default=0)), dtype=np.int64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def widen(a: np.ndarray, width: int) -> np.ndarray:
    return a if a.shape[1] == width else np.pad(a, ((0, 0), (0, width - a.shape[1])))


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exact while they fit 64 bits."""
    width = max(a.shape[1], b.shape[1])
    a, b = widen(a, width), widen(b, width)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1)
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def distances(a: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (a.astype(np.float64) ** 2).sum(1)[:, None] + (pivots.astype(np.float64) ** 2).sum(1) - 2.0 * inner(a, pivots)
    return np.sqrt(np.maximum(square, 0.0))


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Vectors with every component x as floor(scale * x), packed; those with a bad component go."""
    usable = F.col(vector).isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ints = [np.floor(scale * np.asarray(v, dtype=np.float64)).astype(np.int64) for v in b["v"]]
            yield pd.DataFrame({"vec_id": b["vec_id"].astype("Int64"), "comps": [i.tobytes() for i in ints], "norm": [int((i * i).sum()) for i in ints]})

    return vectors.where(usable).select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("v")).mapInPandas(pack, VECTOR)


def choose_pivots(vectors: DataFrame, pivots: int) -> np.ndarray:
    """Far-apart vectors of a sample of :data:`PIVOT_SAMPLE`, each the farthest from those before."""
    rows = vectors.orderBy(F.xxhash64("vec_id", "comps")).limit(PIVOT_SAMPLE).toPandas()
    sample = as_matrix(rows["comps"])
    if not len(sample):
        return sample
    chosen, gap = [0], distances(sample, sample[:1])[:, 0]
    while len(chosen) < pivots and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def build_index(vectors: DataFrame, pivots: np.ndarray, block_rows: int) -> DataFrame:
    """Every vector under its nearest pivot, in blocks that each cover one ring around the pivot."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            d = distances(as_matrix(b["comps"]), pivots)
            yield b.assign(pivot=d.argmin(1), radius=d.min(1))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, pivot, filled = 0, -1, 0
        for b in batches:
            blocks = np.empty(len(b), dtype=np.int64)
            for i, p in enumerate(b["pivot"].to_numpy()):
                if p != pivot or filled == block_rows:
                    block, pivot, filled = block + 1, p, 0
                blocks[i], filled = block, filled + 1
            yield b.assign(block=blocks)

    keyed = vectors.mapInPandas(nearest, f"{VECTOR}, pivot long, radius double")
    ordered = keyed.repartitionByRange("pivot", "radius", "vec_id").sortWithinPartitions("pivot", "radius", "vec_id")
    blocks = ordered.withColumn("part", F.spark_partition_id()).mapInPandas(cut, f"{VECTOR}, pivot long, radius double, part int, block long")
    return blocks.withColumn("block", F.col("part") * F.lit(1 << 32) + F.col("block")).drop("part")


def scan(index: DataFrame, visits: DataFrame, k: int, bands: int) -> DataFrame:
    """The ``k`` best vectors for each visit of a query to a block.

    Queries are split over ``bands`` so that no task holds more than a bounded number of them.
    """

    def best(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            vectors = vectors.sort_values("vec_id")
            ids, of = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            matrix = as_matrix(vectors["comps"])
            for at in range(0, len(of), 256):
                scores = inner(as_matrix(queries["q"].iloc[at : at + 256]), matrix)
                for q, row in zip(of[at : at + 256], scores, strict=True):
                    others = np.flatnonzero(ids != q)
                    row = row[others]
                    if len(row) > k:
                        keep = np.flatnonzero(row >= np.partition(row, -k)[-k])
                        others, row = others[keep], row[keep]
                    top = np.argsort(-row, kind="stable")[:k]
                    out["query_id"] += [q] * len(top)
                    out["vec_id"] += ids[others[top]].tolist()
                    out["score"] += row[top].tolist()
        return pd.DataFrame(out)

    spread = index.select("block", "vec_id", "comps", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"))
    routed = visits.select("block", "query_id", "q", F.pmod(F.xxhash64("query_id"), F.lit(bands)).cast("int").alias("band"))
    return spread.groupBy("block", "band").cogroup(routed.groupBy("block", "band")).applyInPandas(best, "query_id long, vec_id long, score long")


def top_k_search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 256,
    pivots: int = 16,
    block_rows: int = 4096,
    band_queries: int = 4096,
) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query vector, exactly.

    Components become floor(scale * x). Every vector is indexed by its nearest pivot and its distance
    to it, in blocks sorted by that distance. A query first scans the block that may score highest;
    its k-th score then rules out all blocks whose distances to their pivot keep them, by the
    triangle inequality, from scoring as high. It scans the rest.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. A
    query's own row is no candidate. Vectors that are NULL or hold a NULL, NaN or infinite component
    take no part; shorter vectors count as ending in zeros; an empty table gives an empty result.
    Equal vectors under different ids are all candidates. Further columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    packed = materialize(quantised(vectors, key, vector, scale), spark, "vectors")
    centres = choose_pivots(packed, pivots)
    if not len(centres):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    index = materialize(build_index(packed, centres, block_rows), spark, "vector-index")

    def to_pivots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            d = distances(as_matrix(b["comps"]), centres)
            n, p = d.shape
            yield pd.DataFrame({"query_id": np.repeat(b["vec_id"].to_numpy(), p), "qnorm": np.repeat(b["norm"].to_numpy(), p), "pivot": np.tile(np.arange(p), n), "to_pivot": d.ravel()})

    queries = index.where(is_query).select("vec_id", "comps", "norm")
    bands = -(-max(1, queries.count()) // band_queries)
    rings = index.groupBy("pivot", "block").agg(F.min("radius").alias("inner"), F.max("radius").alias("outer"), F.max("norm").alias("longest"))
    gap = F.greatest(F.lit(0.0), F.col("inner") - F.col("to_pivot"), F.col("to_pivot") - F.col("outer"))
    # |q - v| >= gap, so q.v = (|q|^2 + |v|^2 - |q - v|^2) / 2 is at most this; 1 covers rounding.
    bound = (F.col("qnorm") + F.col("longest") - gap * gap) / 2 * F.lit(1 + 1e-9) + 1
    routes = materialize(
        queries.mapInPandas(to_pivots, "query_id long, qnorm long, pivot long, to_pivot double").join(rings, "pivot").select("query_id", "block", bound.alias("bound")),
        spark,
        "vector-routes",
    )
    payload = queries.select(F.col("vec_id").alias("query_id"), F.col("comps").alias("q"))
    first = routes.groupBy("query_id").agg(F.max_by("block", F.struct("bound", "block")).alias("block"))
    found = materialize(scan(index, first.join(payload, "query_id"), k, bands), spark, "vector-first")
    reached = found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
    rest = (
        routes.join(first.withColumn("seen", F.lit(True)), ["query_id", "block"], "left")
        .where("seen is null")
        .join(reached, "query_id", "left")
        .where("kth is null or bound >= kth")
    )
    everything = found.unionByName(scan(index, rest.select("query_id", "block").join(payload, "query_id"), k, bands))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return everything.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k_search(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
