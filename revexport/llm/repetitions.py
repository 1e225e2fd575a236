"""Find and collapse words that repeat periodically, such as loops of generated text or pasted lists."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revexport.session import ship_package

LEAST_WORDS = 12


class CommonPrefixes:
    """Lengths of the common prefixes of any two suffixes of a sequence, in constant time each.

    Ukkonen's algorithm builds the suffix tree. An Euler tour by ascending symbols then lists its leaves with
    the depth of the node where the tour turned before each. The least such depth between two leaves is that
    of their lowest common ancestor; a table of minima over powers of two looks it up.
    """

    def __init__(self, sequence: Sequence[int]):
        """``sequence`` holds positive integers; its end counts as a suffix too, smaller than all others."""
        text = [*sequence, 0]
        self.rank, turns = tour(*suffix_tree(text), len(text))
        self._least = [turns]
        while 2 * (step := 1 << (len(self._least) - 1)) <= len(turns):
            self._least.append(np.minimum(self._least[-1][:-step], self._least[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common prefix length of the suffixes at each pair of different positions."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self._least[k][low[at]], self._least[k][high[at] - (1 << k)])
        return found


def suffix_tree(text: list[int]) -> tuple[list[int], list[list[int]]]:
    """Ukkonen's suffix tree of a text whose last symbol occurs once: each node's edge length and children.

    Node 0 is the root; children stand by ascending first symbol.
    """
    size, symbols = len(text), max(text) + 1
    start, end, link = [0], [0], [0]
    # The node below ``node`` whose edge begins with ``symbol`` stands under ``node * symbols + symbol``.
    below: dict[int, int] = {}
    node = edge = length = pending = 0
    for at, symbol in enumerate(text):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = at
            branch = node * symbols + text[edge]
            child = below.get(branch)
            if child is None:
                hub, split = node, False
                below[branch] = len(start)
            else:
                first = start[child]
                span = end[child] - first
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if text[first + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                hub, split = len(start), True
                below[branch] = hub
                start.append(first)
                end.append(first + length)
                link.append(0)
                start[child] = first + length
                below[hub * symbols + text[first + length]] = child
                below[hub * symbols + symbol] = len(start)
            start.append(at)
            end.append(size)
            link.append(0)
            if unlinked:
                link[unlinked] = hub
            unlinked = hub if split else 0
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - pending + 1
    children: list[list[int]] = [[] for _ in start]
    for branch in sorted(below):
        children[branch // symbols].append(below[branch])
    return [b - a for a, b in zip(start, end)], children


def tour(lengths: list[int], children: list[list[int]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's place among the leaves of an Euler tour, and the depth of the turn before each leaf."""
    rank, turns = np.empty(size, np.int64), []
    ahead = [(0, 0, 0)]
    while ahead:
        node, turn, depth = ahead.pop()
        depth += lengths[node]
        if branches := children[node]:
            ahead += [(child, depth, depth) for child in branches[:0:-1]]
            ahead.append((branches[0], turn, depth))
        else:
            rank[size - depth] = len(turns)
            turns.append(turn)
    return rank, np.array(turns, np.int32)


def lyndon_periods(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest Lyndon word at each position, under ascending and descending order.

    It ends where the next suffix of lower (or higher) rank begins; the last rank is that of the empty suffix.
    """
    starts, lengths = [], []
    for order in (rank.tolist(), (-rank).tolist()):
        later: list[int] = []
        for i in range(len(order) - 1, -1, -1):
            while later and order[later[-1]] > order[i]:
                later.pop()
            if later:
                starts.append(i)
                lengths.append(later[-1] - i)
            later.append(i)
    return np.array(starts, np.int64), np.array(lengths, np.int64)


def all_runs(sequence: Sequence[int], least: int) -> np.ndarray:
    """The maximal repetitions of ``sequence`` (positive integers): rows of start, length and smallest period.

    A run is at least twice its period and ``least`` long. Every run holds a period that is the longest
    Lyndon word at its position in one of the two orders, so each such word, extended both ways as far as
    the sequence keeps its period, gives a run or none.
    """
    n = len(sequence)
    forward = CommonPrefixes(sequence)
    at, period = lyndon_periods(forward.rank)
    after = forward(at, at + period)
    del forward
    before = CommonPrefixes(sequence[::-1])(n - at, n - at - period)
    start, length = at - before, before + period + after
    found = np.column_stack([start, length, period])[(length >= 2 * period) & (length >= least)]
    return np.unique(found, axis=0)


def repeated_stretches(words: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """The stretches of ``words`` that may hold runs of ``least`` words: all runs lie within one each.

    In a run, every string of half that length occurs again one period later or earlier. Stretches are what
    such repeated strings cover; hashes that collide only make them longer.
    """
    width = least // 2
    if len(words) < least:
        return
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i].astype(np.uint64)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(times[which] > 1)
    if not len(repeated):
        return
    breaks = np.flatnonzero(np.diff(repeated) > width)
    for a, b in zip(repeated[[0, *(breaks + 1)]], repeated[[*breaks, -1]] + width):
        if b - a >= least:
            yield int(a), int(b)


def word_runs(words: Sequence[bytes], least: int = LEAST_WORDS) -> np.ndarray:
    """Rows of start, length and period, by start and period, of all runs of ``least`` words or more."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64)
    found = [np.zeros((0, 3), np.int64)]
    for a, b in repeated_stretches(ids, least):
        _, dense = np.unique(ids[a:b], return_inverse=True)
        found.append(all_runs((dense + 1).tolist(), least) + [a, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Find the runs of every text and drop their words after the first period of each.

    A run is a stretch of words that repeats with some period, at least twice and over ``least`` words, and
    that no neighbouring word continues. Returns one row per input row: the key as ``doc_id``, ``n_words``,
    ``runs`` (an array of ``start``, ``length`` and ``period`` in words, by start and period) and
    ``collapsed``, the words kept, one space apart. Words are what ASCII white space separates. NULL and
    empty texts have no words and collapse to an empty text. Rows are treated alone, whatever repeats among
    them, and further columns are ignored. One text is worked on in memory, with about 1 KB for each
    word of a repeated stretch.
    """
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            counts, runs, kept = [], [], []
            for body in batch.column("text"):
                words = (body.as_py() or b"").split()
                found = word_runs(words, least)
                counts.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                if len(found):
                    # One more run is open from its second period on, one less from its end on.
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, found[:, 0] + found[:, 2], 1)
                    np.add.at(change, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(row)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return rows.mapInArrow(collapse, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def repetition_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What :func:`collapse_repetitions` finds in each text, as counts and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a period) describe the longest run,
    of several the one with the smallest start, then period; they are NULL where there is none. ``runs_sha256``
    covers a line ``start,length,period`` for each run, ``collapsed_sha256`` the collapsed text.
    """
    found = collapse_repetitions(docs, key, text)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_top", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_top.start")).alias("start"),
        F.col("_top.length").alias("length"),
        (-F.col("_top.period")).alias("period"),
        F.call_function("div", 1000 * F.col("_top.length"), -F.col("_top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
