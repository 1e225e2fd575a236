"""Near-duplicate documents by BagMinHash signatures of their bags of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.llm.common import member_filter, read_table
from revexport.llm.components import connected_components
from revexport.session import materialize, ship_package

SHINGLE = 5
BANDS, ROWS = 16, 4
CHUNK = 2048
BATCH_WORDS = 500_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over 64 bits (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    return ((mixed(x) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed word shingles of all texts, sorted by text and hash, and the text of each.

    A text of fewer than :data:`SHINGLE` words has one shingle.
    """
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    flat = pd.util.hash_array(np.array([x for w in words for x in w] + [""] * SHINGLE, dtype=object))
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[text]
    left = np.minimum(sizes, SHINGLE)[text]
    sums = np.zeros(len(text), dtype=np.uint64)
    for k in range(SHINGLE):
        word = np.where(k < left, flat[np.minimum(at + k, len(flat) - 1)], np.uint64(k))
        sums = mixed(sums * np.uint64(0x9E3779B97F4A7C15) + word)
    order = np.lexsort((sums, text))
    return sums[order], text[order]


def repeats(sums: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often the same shingle stood in the same text before each entry."""
    new = np.ones(len(sums), dtype=bool)
    new[1:] = (sums[1:] != sums[:-1]) | (text[1:] != text[:-1])
    at = np.arange(len(sums))
    return at - np.maximum.accumulate(np.where(new, at, 0))


def signatures(sums: np.ndarray, text: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures of ``n`` bags: two agree in each place with their weighted Jaccard similarity.

    Each shingle owns a Poisson process of points over weight and time. A bag sees the points below its
    weight for the shingle, and its signature holds the earliest time per place. Weights are cut into the
    intervals [0, 1), [1, 2), [2, 4), [4, 8), ..., each with a process of its own, so a bag visits few
    intervals; in the last one, which it covers in part, the points above its weight are thinned out.
    Points come in order of time and stop at a limit by which most places are filled; bags with places
    left open start again with twice the limit.
    """
    last = np.ones(len(sums), dtype=bool)
    last[:-1] = (sums[1:] != sums[:-1]) | (text[1:] != text[:-1])
    shingle, owner, weight = sums[last], text[last], repeats(sums, text)[last] + 1.0
    low, high, parts = 0.0, 1.0, []
    while len(shingle):
        parts.append((mixed(shingle + np.uint64(int(low))), owner, weight, np.full(len(owner), low), np.full(len(owner), high - low)))
        low, high = high, high * 2
        keep = weight > low
        shingle, owner, weight = shingle[keep], owner[keep], weight[keep]
    seed, owner, weight, low, span = (np.concatenate(x) for x in zip(*parts, strict=True))
    total = np.maximum(np.bincount(text, minlength=n), 1)
    limit = (np.log(size) + 3) / total
    out = np.full(n * size, np.inf)
    open_ = np.ones(n, dtype=bool)
    while open_.any():
        at = np.flatnonzero(open_[owner])
        s, o, w, lo, sp = seed[at], owner[at], weight[at], low[at], span[at]
        time, step = np.zeros(len(s)), 0
        while len(s):
            s = s + np.uint64(0x9E3779B97F4A7C15)
            time = time - np.log(uniform(s)) / (size * sp)
            keep = time < limit[o]
            s, o, w, lo, sp, time = s[keep], o[keep], w[keep], lo[keep], sp[keep], time[keep]
            seen = lo + sp * uniform(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)) < w
            place = (mixed(s ^ np.uint64(0x3C3C3C3C3C3C3C3C)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out, o[seen] * size + place[seen], time[seen])
        open_ = np.isinf(out.reshape(n, size)).any(1)
        limit = limit * 2
    return out.reshape(n, size)


def band_keys(texts: list[str]) -> np.ndarray:
    """One number per text and band; texts that agree in all places of a band share it."""
    marks = signatures(*shingles(texts), len(texts)).view(np.uint64).reshape(len(texts), BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS)).copy()
    for r in range(ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + marks[:, :, r])
    return key.view(np.int64)


def similar_groups(texts: list[str], similarity: float) -> np.ndarray:
    """The group of each text, linked by weighted Jaccard similarities of at least ``similarity``.

    No link between groups is missed: each text outside the final largest group is compared with all others,
    unless each of its rarest shingles, of which any match must share one, is its own.
    """
    sums, text = shingles(texts)
    _, entry = np.unique(mixed(sums + repeats(sums, text).astype(np.uint64)), return_inverse=True)
    sizes = np.bincount(text, minlength=len(texts))
    starts = np.cumsum(sizes) - sizes
    spread = np.bincount(entry)
    group = np.arange(len(texts))

    def link(i: int) -> None:
        held = np.zeros(len(spread), dtype=np.int32)
        held[entry[starts[i] : starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(held[entry], starts)
        near = common >= similarity * (sizes + sizes[i] - common) - 1e-9
        near[i] = True
        group[np.isin(group, group[near])] = group[near].min()

    typical = np.add.reduceat(spread[entry], starts) / sizes
    i = int(typical.argmax())
    link(i)
    waiting = np.arange(len(texts)) != i
    # Another group may become the largest, so texts passed over in a former one get their turn.
    while (outside := np.flatnonzero(waiting & (group != np.bincount(group).argmax()))).size:
        i = int(outside[0])
        waiting[i] = False
        own = np.sort(spread[entry[starts[i] : starts[i] + sizes[i]]])
        if own[sizes[i] - int(np.ceil(similarity * sizes[i] - 1e-9))] > 1:
            link(i)
    return group


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near copies that each document belongs to.

    Documents are linked if the weighted Jaccard similarity of their bags of five-word shingles is at
    least ``similarity``; a class is what links connect, and its id is its smallest document id. Equal
    texts are one text from the start. Texts that agree in a band of their signatures are candidates; a pair
    of similarity 0.8 is missed about twice in 10,000, one of 0.9 never in practice. The texts of connected
    candidates are then compared as they are. Sets of more than :data:`CHUNK` connected texts are compared in
    all pairs of chunks, so each task holds two chunks at most.

    Returns (``doc_id``, ``class_id``), one row per input row. NULL texts count as empty, and all empty texts
    are copies of each other. Documents with a NULL id take no part and have a NULL class. An empty
    table gives an empty result; further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema[key].dataType.simpleString()
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("doc_id"), F.unhex(F.md5(body)).alias("text_key"), body.alias("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ends = (b["text"].str.len() // 6).cumsum() // BATCH_WORDS
            for _, part in b.groupby(ends.to_numpy()):
                yield pd.DataFrame({"doc_id": part["doc_id"], "text_key": part["text_key"], "bands": list(band_keys(list(part["text"])))})

    signed = materialize(rows.mapInPandas(sign, f"doc_id {id_type}, text_key binary, bands array<long>"), spark, "signatures")
    first = signed.where("doc_id is not null").groupBy("text_key").agg(F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"))
    first = materialize(first, spark, "distinct-texts")
    banded = first.select("first", F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("first").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = connected_components(banded.join(lowest, "band").select(F.col("first").alias("a"), F.col("low").alias("b")))

    members = candidates.select("node", "root").union(candidates.select("root", "root").distinct())
    chunks = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda i: (i != chunk) | (F.col("chunks") == 1))
    sent = members.join(chunks, "root").select("node", "root", F.explode(F.transform(others, lambda i: F.struct(F.least(i, chunk).alias("i"), F.greatest(i, chunk).alias("j")))).alias("pair"))
    texts = rows.where(F.col("doc_id").isNotNull()).where(member_filter(members.select(F.col("node").alias("doc_id")), ["doc_id"])).select("doc_id", "text")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", ignore_index=True)
        return pd.DataFrame({"a": part["node"], "b": part["node"].to_numpy()[similar_groups(list(part["text"]), similarity)]})

    linked = sent.join(texts, F.col("node") == F.col("doc_id")).groupBy("root", "pair").applyInPandas(compare, f"a {id_type}, b {id_type}")
    classes = connected_components(linked)
    return (
        signed.select("doc_id", "text_key")
        .join(first.select("text_key", "first"), "text_key", "left")
        .join(classes, F.col("first") == F.col("node"), "left")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first")).alias("class_id"))
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
