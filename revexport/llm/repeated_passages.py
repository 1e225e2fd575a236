"""Remove passages that repeat across documents, found in merged Burrows-Wheeler transforms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revexport.llm.common import read_table
from revexport.llm.near_duplicates import mixed
from revexport.session import materialize, ship_package

LENGTH = 50
GRAM = 16
LONG_GRAM = 32
LONGEST_RUN = 64
GROUP_SEGMENTS = 5_000
SHARD_BYTES = 1 << 16
TEXT_BYTES = 1 << 18
PACKED = 7
POWER = 0x9E3779B97F4A7C15
INVERSE = pow(POWER, -1, 1 << 64)
MARKS = "mark long, content long, doc_id long, run long"


def content_runs(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of all strings of ``length`` bytes into runs by content: (text, mark, content, start, count).

    A string's mark is the smallest hash of its grams of ``gram`` bytes (a power of two), so equal strings have
    equal marks wherever they stand. ``content`` is a hash of all bytes that the run's strings cover. Every
    text must hold a string.
    """
    sizes = np.array([len(t) for t in texts])
    h = mixed(np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint64) + np.uint64(1))
    for step in (1 << k for k in range(gram.bit_length() - 1)):
        h = h[:-step] * np.uint64(POWER + 2 * step) + h[step:]
    h, width, done = mixed(h), length - gram + 1, 1
    powers = np.full(len(h), POWER, dtype=np.uint64).cumprod(dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(h * powers, dtype=np.uint64))
    while done < width:
        step = min(done, width - done)
        h, done = np.minimum(h[:-step], h[step:]), done + step
    # Even parts hold the starts of each text, odd ones the places from which a string would reach the next text.
    part = np.repeat(np.arange(2 * len(texts)), np.column_stack([sizes - length + 1, np.full(len(texts), length - 1)]).ravel())[: len(h)]
    cut = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (part[1:] != part[:-1])]))
    size = np.diff(np.append(cut, len(h)))
    inside = part[cut] % 2 == 0
    cut, size = cut[inside], size[inside]
    pieces = -(-size // LONGEST_RUN)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = np.repeat(cut, pieces) + piece * LONGEST_RUN
    count = np.minimum(np.repeat(size, pieces) - piece * LONGEST_RUN, LONGEST_RUN)
    # Divided by the power at its start, the sum doesn't depend on where the run stands.
    inverses = np.full(len(h), INVERSE, dtype=np.uint64).cumprod(dtype=np.uint64)
    content = mixed((sums[at + count + width - 1] - sums[at]) * inverses[at] + count.astype(np.uint64))
    text = part[at] // 2
    return text, h[at].view(np.int64), content.view(np.int64), at - (np.cumsum(sizes) - sizes)[text], count


def unpacked(run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first start of each run and its number of starts, which one number holds."""
    return run // LONGEST_RUN, run % LONGEST_RUN + 1


def burrows_wheeler(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The transform of a shard of strings, and the place in the joined shard of each sorted suffix.

    Symbols are bytes plus one, which UTF-8 keeps below 256; 0 ends each string, and earlier ends sort first.
    """
    joined = np.frombuffer(b"\xff".join([*segments, b""]), dtype=np.uint8) + np.uint8(1)
    ahead = np.append(joined, np.zeros(PACKED, dtype=np.uint8)).astype(np.int64)
    key, open_ = np.zeros(len(joined), dtype=np.int64), np.ones(len(joined), dtype=bool)
    for k in range(PACKED):
        symbol = ahead[k : k + len(joined)] * open_
        key, open_ = key << 8 | symbol, open_ & (symbol > 0)
    order, step = np.argsort(key, kind="stable"), PACKED
    new = (np.diff(key[order]) != 0) | ~open_[order[1:]]
    while True:
        rank = np.empty_like(order)
        rank[order] = np.concatenate([[0], np.cumsum(new)])
        if new.all():
            return np.where(order > 0, joined[order - 1], 0).astype(np.uint8), order
        key = rank * len(rank) + np.append(rank[step:], np.zeros(min(step, len(rank)), dtype=np.int64))
        order = np.argsort(key)
        new, step = np.diff(key[order]) != 0, step * 2


def merged_groups(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the transforms of several shards: where each suffix in joint order stands in them, and its group.

    Each pass prepends two symbols (the first one, if ``depth`` is odd) to the suffixes as they are interleaved
    so far and sorts by them, keeping their order otherwise; no suffix is compared with another. Suffixes
    of one group share their first ``depth`` symbols.
    """
    joined = np.concatenate(shards)
    offset = np.cumsum([0, *(len(s) for s in shards)])
    longer = np.empty(len(joined), dtype=np.int32)  # where the suffix with one more symbol stands
    for a, s in zip(offset, shards, strict=False):
        longer[a + np.argsort(s, kind="stable")] = np.arange(a, a + len(s))
    ends = np.concatenate([np.arange(a, a + (s == 0).sum()) for a, s in zip(offset, shards, strict=False)])
    last = longer[ends[np.argsort(joined[ends], kind="stable")]]
    pair = joined[longer].astype(np.uint16) << 8 | joined
    place, group = np.arange(len(joined), dtype=np.int32), np.zeros(len(joined), dtype=np.int32)
    for symbols, further, times in ((joined, longer, depth % 2), (pair, longer[longer], depth // 2)):
        # The sorted symbols are the same in every pass, and so are the suffixes that reach the end of their string.
        line = np.sort(symbols, kind="stable")
        ending = (line < 256) | (line % 256 == 0) if symbols is pair else line == 0
        reached = np.concatenate([ends, last]) if symbols is pair else ends
        at, border = np.flatnonzero(ending), np.concatenate([[True], (line[1:] != line[:-1]) | ending[1:]])
        for _ in range(times):
            order = np.argsort(symbols[place], kind="stable")
            group, place = group[order], further[place[order]]
            place[at] = reached
            new = border.copy()
            new[1:] |= group[1:] != group[:-1]
            group = np.cumsum(new, dtype=np.int32) - 1
    return place, group


def smallest_owners(segments: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string of ``length`` bytes in each segment, the smallest owner of a segment that holds it."""
    sizes = np.array([len(s) + 1 for s in segments])
    shard = np.cumsum(sizes) // SHARD_BYTES
    parts = [np.flatnonzero(shard == s) for s in np.unique(shard)]
    built = [burrows_wheeler([segments[i] for i in p]) for p in parts]
    place, group = merged_groups([b for b, _ in built], length)
    offset = np.cumsum([0, *(len(b) for b, _ in built)])
    place = np.concatenate([order + a for a, (_, order) in zip(offset, built, strict=False)])[place]
    owner = np.repeat(owners, sizes)[place]
    lowest = np.minimum.reduceat(owner, np.flatnonzero(np.concatenate([[True], np.diff(group) != 0])))
    found = np.empty(len(place), dtype=owners.dtype)
    found[place] = lowest[group]
    starts = np.cumsum(sizes) - sizes
    return [found[a : a + n - length] for a, n in zip(starts, sizes, strict=True)]


def repeated_runs(doc_id: np.ndarray, start: np.ndarray, segments: list[bytes], length: int) -> pd.DataFrame:
    """The runs of strings in ``segments`` (at ``start`` in their documents) that a smaller document here also holds.

    Longer marks first tell apart segments that share little; transforms are merged for the rest.
    """
    of, mark, content, at, count = content_runs(segments, length, LONG_GRAM)
    runs = pd.DataFrame({"mark": mark, "content": content, "doc_id": doc_id[of], "of": of, "at": at, "count": count})
    whole = runs["doc_id"] > runs.groupby(["mark", "content"])["doc_id"].transform("min")
    under = runs.groupby("mark")[["doc_id", "content"]]
    several = (under.transform("min") < under.transform("max")).all(axis=1)
    known, open_ = runs[whole], runs[~whole & several]
    found = [pd.DataFrame({"doc_id": known["doc_id"], "run": (start[known["of"]] + known["at"]) * LONGEST_RUN + known["count"] - 1})]
    if len(open_):
        ids, first = open_["doc_id"].to_numpy(), start[open_["of"]] + open_["at"].to_numpy()
        texts = [segments[i][a : a + n + length - 1] for i, a, n in zip(open_["of"], open_["at"], open_["count"], strict=True)]
        low = smallest_owners(texts, ids, length)
        one = np.repeat(np.arange(len(ids)), open_["count"])
        place = np.arange(len(one)) - np.repeat(np.cumsum(open_["count"]) - open_["count"], open_["count"]).to_numpy()
        hit = np.concatenate(low) < ids[one]
        one, place = one[hit], place[hit]
        cut = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(one) != 0)])[: len(one)])
        size = np.diff(np.append(cut, len(one)))
        found.append(pd.DataFrame({"doc_id": ids[one[cut]], "run": (first[one[cut]] + place[cut]) * LONGEST_RUN + size - 1}))
    return pd.concat(found)


def covered(runs: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` bytes lie in a string of ``length`` bytes that starts in one of ``runs``."""
    start, count = unpacked(runs)
    edge = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + count - 1 + length, -1)
    return np.cumsum(edge[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from each document the strings of ``length`` bytes that also start in one with a smaller id.

    Texts count as UTF-8 bytes. Strings are judged on the texts as given, and overlaps count. Only strings
    with equal marks can be equal. Of runs with equal content, all but those of the first document repeat it as
    a whole. What the first ones share with runs of other content under their mark is found in their text:
    segments are gathered by mark, and each gathering of about :data:`GROUP_SEGMENTS` merges the transforms of
    its shards. Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the remaining bytes. NULL texts count as empty; documents with a NULL id keep all. An id
    must stand for one text; its repeated rows each get a row. Further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("body"))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b = b[b["body"].str.len() >= length]
            for _, some in b.groupby(b["body"].str.len().cumsum() // TEXT_BYTES):
                of, mark, content, start, count = content_runs(list(some["body"]), length, GRAM)
                yield pd.DataFrame({"mark": mark, "content": content, "doc_id": some["doc_id"].to_numpy()[of], "run": start * LONGEST_RUN + count - 1})

    marks = rows.where("doc_id is not null").mapInPandas(runs, MARKS)
    under = Window.partitionBy("mark").orderBy("content")
    all_of, same = under.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), under.rangeBetween(Window.currentRow, Window.currentRow)
    differ = lambda c: F.min(c).over(all_of) < F.max(c).over(all_of)
    whole = F.col("doc_id") > F.col("first")
    shared = marks.withColumns({"first": F.min("doc_id").over(same), "several": differ("doc_id") & differ("content")}).where(whole | F.col("several"))
    shared = materialize(shared.select("doc_id", "run", F.when(~whole, F.col("mark")).alias("mark")), spark, "shared-runs")

    unclear = shared.where("mark is not null")
    places = unclear.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set(F.struct("mark", "run")).alias("places"))
    start, count = F.floor(F.col("p.run") / LONGEST_RUN).cast("int"), (F.col("p.run") % LONGEST_RUN + 1).cast("int")
    held = rows.join(places, F.col("doc_id") == F.col("_doc")).select("doc_id", "body", F.explode("places").alias("p"))
    held = held.select("doc_id", "p.*", F.substring("body", start + 1, count + length - 1).alias("segment"))
    groups = max(1, unclear.count() // GROUP_SEGMENTS)

    def judge(part: pd.DataFrame) -> pd.DataFrame:
        return repeated_runs(part["doc_id"].to_numpy(), part["run"].to_numpy() // LONGEST_RUN, list(part["segment"]), length)

    judged = held.groupBy(F.pmod(F.xxhash64("mark"), F.lit(groups)).alias("g")).applyInPandas(judge, "doc_id long, run long")
    repeated = shared.where("mark is null").select("doc_id", "run").union(judged)
    found = repeated.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("run").alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for i, body, found in zip(b["doc_id"], b["body"], b["runs"], strict=True):
                gone = covered(np.asarray(found if found is not None else [], dtype=np.int64), length, len(body))
                spans = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum())
                out.append((i, len(body), int(gone.sum()), spans, np.frombuffer(body, dtype=np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    return rows.join(found, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "body", "runs").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
