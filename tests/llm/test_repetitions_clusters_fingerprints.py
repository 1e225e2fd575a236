"""Periodic runs, vector clusters and fingerprints against brute-force versions on small and odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from revexport.llm import clustering, fingerprints, repetitions


def every_run(words: list, least: int) -> list[tuple[int, int, int]]:
    """Runs found by trying every period; one whose words also repeat with a shorter period is not its own run."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                part = words[start : i + period]
                shorter = any(part[:-q] == part[q:] for q in range(1, period))
                if len(part) >= max(least, 2 * period) and not shorter:
                    found.add((start, len(part), period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 4, 7, 12])
def test_runs_match_every_period(least):
    pick = random.Random(least)
    for _ in range(400):
        words = [b"%d" % pick.randrange(pick.randint(1, 4)) for _ in range(pick.randint(0, 60))]
        if words and pick.random() < 0.5:
            start = pick.randrange(len(words))
            period = pick.randint(1, len(words) - start)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert [tuple(r) for r in repetitions.word_runs(words, least).tolist()] == every_run(words, least), words


def test_collapsed_texts_keep_one_period(spark):
    """Made-up texts: loops, white space of several kinds, NULL and empty ones, a long one, repeated rows and a clashing column."""
    loop = "so it goes on and " * 40
    texts = [loop + "ends", "a\tb\n" * 6 + "\x0b", "no-break space " * 11, None, "", "  \n", "one two three", loop + "ends", " ".join(f"w{i % 9000}" for i in range(27000))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in repetitions.collapse_repetitions(docs).collect()}
    assert found[0].collapsed == found[7].collapsed == "so it goes on and ends" and [tuple(r) for r in found[0].runs] == [(0, 200, 5)]
    assert (found[1].collapsed, found[1].n_words) == ("a b", 12)
    assert found[2].runs == [] and found[2].n_words == 11
    assert all((found[i].n_words, found[i].runs, found[i].collapsed) == (0, [], "") for i in (3, 4, 5))
    assert found[6].collapsed == "one two three" and len(found[8].collapsed.split()) == 9000
    assert repetitions.collapse_repetitions(docs.limit(0)).count() == 0
    report = {r.doc_id: r for r in repetitions.repetition_report(docs).collect()}
    assert tuple(report[0])[1:6] == (1, 0, 200, 5, 40000) and tuple(report[3])[1:6] == (0, None, None, None, None)
    assert report[0].runs_sha256 == hashlib.sha256(b"0,200,5\n").hexdigest()


def test_clusters_match_all_distances(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=4) * 3]) for i in range(300)]
    rows += [(i, rows[3][1]) for i in range(300, 340)] + [(7, rows[7][1]), (None, rows[9][1])]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [math.nan] * 4), (903, [math.inf] * 4), (904, [1.0]), (905, [1e300, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found, centroids = clustering.cluster_vectors(vectors, clusters=6, rounds=4, dimensions=4, scale=64)
    points = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    first = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), p.tolist()) for (i, _), p in zip(rows, points) if i is not None)[:6]
    want = np.array([p for _, p in first])
    for _ in range(4):
        nearest = ((points[:, None] - want) ** 2).sum(2).argmin(1)
        want = np.array([points[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else want[c] for c in range(6)])
    squares = ((points[:, None] - want) ** 2).sum(2)
    assert centroids.tolist() == want.tolist()
    order = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(((i, int(s.argmin()), int(s.min())) for (i, _), s in zip(rows, squares)), key=order)


def test_clusters_of_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.0] * 64), (2, [1.0] * 64), (3, None)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in clustering.cluster_report(vectors).collect()}
    assert sorted(found) == [1, 2] and found[1].cluster != found[2].cluster and found[1].inertia == 0
    assert clustering.cluster_report(vectors.limit(0)).count() == 0


def test_equal_distances_go_to_the_smaller_number():
    centroids = np.array([[0, 0], [2, 0], [0, 2], [0, 0]])
    points = np.array([[1, 0], [1, 1], [0, 0], [5, 5]])
    assert clustering.nearest_centroids(points, *clustering.bisectors(centroids)).tolist() == [0, 0, 0, 1]


def test_anchors_are_closed_syncmers(spark):
    """Anchors are found where a plain search over hashed words finds them, blank words around the text included."""
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    text = " ".join(f"w{i % 37}" for i in range(400))
    docs = spark.createDataFrame([(text,)], "text string")
    words = [0] * 4 + [signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in text.split()] + [0] * 4
    chain = lambda a, b: signed(xxhash.xxh64_intdigest((b % 2**64).to_bytes(8, "little"), xxhash.xxh64_intdigest((a % 2**64).to_bytes(8, "little"), 42)))
    inner = [chain(a, b) for a, b in zip(words, words[1:])]
    want = [i - 4 for i in range(len(words) - 4) if min(inner[i : i + 4]) in (inner[i], inner[i + 3])]
    found = fingerprints.with_anchors(docs, "text", "anchors").first().anchors
    assert [a.position for a in found] == want and max(np.diff(want)) <= 3


def test_likeness_follows_shared_words(spark):
    """Made-up texts; a shared passage gives shared anchors wherever it stands."""
    words = [f"w{i}" for i in range(3000)]
    texts = {"whole": words, "moved": ["x", *words], "half": words[:1500], "other": [f"v{i}" for i in range(300)], "one": ["w1"], "empty": []}
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()] + [("null", None)], "doc_id string, text string")
    sketched = fingerprints.with_anchors(docs, "text", "anchors").select("doc_id", fingerprints.sketch("anchors").alias("a"))
    pairs = sketched.crossJoin(sketched.select(F.col("doc_id").alias("to"), F.col("a").alias("b"))).select("doc_id", "to", fingerprints.likeness("a", "b").alias("near"))
    near = {(r.doc_id, r.to): r.near for r in pairs.collect()}
    assert all(near[k, k] == 1 for k in texts) and near["null", "empty"] == 1
    assert near["whole", "moved"] > 0.95 and abs(near["whole", "half"] - 0.5) < 0.15
    assert near["whole", "other"] == near["other", "empty"] == near["one", "empty"] == 0
    prints = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(docs.withColumn("anchors", F.lit(1))).collect()}
    assert prints["null"] == prints["empty"] != "" and len(set(prints.values())) == 6 and len(prints["whole"]) == 8 * fingerprints.SKETCH
