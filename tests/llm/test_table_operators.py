"""Search, sharding, mixing, components and the pipeline on small and odd rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revexport.llm import mixing, sharding, vector_search
from revexport.llm.common import read_table
from revexport.llm.components import connected_components


def test_search_matches_all_inner_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)], i) for i in range(120)]
    rows += [(i, rows[7][1], 0) for i in range(120, 140)]
    rows += [(200, None, 0), (201, [1.0, None], 0), (202, [math.nan], 0), (203, [math.inf], 0), (204, [1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = vector_search.top_k_search(vectors, F.col("vec_id") % 10 == 0, pivots=4, block_rows=16, band_queries=5).collect()
    used = {i: np.floor(256 * np.array([*v, *[0.0] * (8 - len(v))])).astype(int) for i, v, _ in rows if i < 200 or i == 204}
    want = set()
    for q in (i for i in used if i % 10 == 0):
        best = sorted((-int(used[q] @ v), i) for i, v in used.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want
    assert vector_search.top_k_search(vectors.limit(0), F.lit(True)).count() == 0


def test_shards_are_gapless_and_growth_moves_rows_into_the_new_one(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("é")).alias("text"), F.lit(1).alias("shard"))
    docs = docs.union(docs.limit(5)).union(spark.createDataFrame([(None, "", 0)], "doc_id long, text string, shard int"))
    found = sharding.shard_documents(docs, [1.0, 1.0, 2.0]).collect()
    for s in range(3):
        assert sorted(r["slot"] for r in found if r["shard"] == s) == list(range(sum(r["shard"] == s for r in found)))
    assert all(r["grown_shard"] in (r["shard"], 3) for r in found) and {r["size"] for r in found} == {1, 3}
    assert abs(sum(r["shard"] == 2 for r in found) / len(found) - 0.5) < 0.05


def test_pfair_deviation_stays_below_one_block():
    shares = {"a": 7, "b": 3, "c": 1, None: 2}
    order = list(mixing.pfair_order(list(shares.values()), list(shares.values())))
    slots = {s: [t for t, (k, _) in enumerate(order) if k == i] for i, s in enumerate(shares)}
    assert sorted(t for s in slots.values() for t in s) == list(range(13))
    for s, n in shares.items():
        assert all(abs(sum(x < t for x in slots[s]) - t * n / 13) < 1 for t in range(14))


@pytest.mark.parametrize(
    ("blocks", "weights"),
    [([30000, 20000, 10000], [1 / 2, 1 / 3, 1 / 6]), ([5000] + [1] * 5000, [0.5] + [0.0001] * 5000), ([1, 0, 700, 90, 2000, 90], [3.0, 1.0, 0.2, 1.7, 1.1, 0.01])],
)
def test_pfair_keeps_exact_weights_over_any_length(blocks, weights):
    n, w = np.array(blocks), np.array(weights)
    had = np.zeros(len(n))
    finish = np.sort(n / w)
    level = np.interp(np.arange(n.sum() + 1), np.array([0, *(np.minimum(w * v, n).sum() for v in finish)]), np.array([0, *finish]))
    for t, (i, j) in enumerate(mixing.pfair_order(blocks, weights)):
        assert j == had[i]
        had[i] += 1
        assert np.abs(had - np.minimum(w * level[t + 1], n)).max() < 1 + 1e-5
    assert (had == n).all()


def test_mix_places_every_row_once(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, (F.col("id") % 7).cast("string")).alias("source"), F.lit(0).alias("slot"), F.lit(7).alias("_block"), F.lit(8).alias("_number"))
    rows = mixing.mix_sources(docs, block_rows=8, cycle=50).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(2000)) and {(r["_block"], r["_number"]) for r in rows} == {(7, 8)}
    assert len({(r["slot"], r["place"]) for r in rows}) == 2000 and {r["slot"] for r in rows} == set(range(max(r["slot"] for r in rows) + 1))
    assert len({(r["source"], r["slot"]) for r in rows}) == len({r["slot"] for r in rows})
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_takes_any_number_of_sources(spark):
    docs = spark.range(36_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") >= 24_000, -1).otherwise(F.col("id")).alias("source"))
    found = mixing.mix_sources(docs, block_rows=1).toPandas()
    assert sorted(found.slot) == list(range(36_000)) and (found.place == 0).all()
    common = found.slot[found.source == -1].sort_values().to_numpy()
    share = 12_000**0.5 / (12_000**0.5 + 24_000)
    assert all(abs(i + 0.5 - (t + 1) * share) < 1.5 for i, t in enumerate(common) if t < 20_000)


def test_mix_needs_a_weight_for_every_source(spark):
    docs = spark.createDataFrame([(1, 5), (2, None)], "doc_id long, source long")
    assert mixing.mix_sources(docs, {5: 1.0, None: 2.0}).count() == 2
    with pytest.raises(Exception, match="without a positive weight"):
        mixing.mix_sources(docs, {5: 1.0})


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)}


def test_pipeline_keeps_one_of_each_group_and_all_columns(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    final = corpus_pipeline.run(spark, odd_dir)
    kept = final.collect()
    assert final.columns == [*docs.columns, "shard", "slot"]
    assert 0.7 * docs.count() < len(kept) < docs.count()
    assert max(Counter(r.text for r in kept).values()) == 1


def test_pipeline_tells_rows_with_equal_or_no_ids_apart(spark, scratch_dir):
    """Made-up texts; ids repeat, with the same text and with others, or are missing."""
    text = {name: " ".join(f"{name}{i}" for i in range(40)) for name in ("apple", "birch", "cedar", "daisy", "elder", "quiz")}
    rows = [(1, "apple"), (1, "apple"), (None, "apple"), (2, "birch"), (3, "birch"), (3, "cedar"), (None, "daisy"), (None, "daisy"), (None, "quiz"), (4, "quiz"), (4, "elder")]
    tables = {
        "documents": spark.createDataFrame(
            [(i, text[t], "web", 1, "x", 2, 3) for i, t in rows], "doc_id long, text string, source string, toxic int, part string, _bucket int, _order int"
        ),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, text["quiz"])], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    final = corpus_pipeline.run(spark, scratch_dir)
    assert final.columns == ["doc_id", "text", "source", "toxic", "part", "_bucket", "_order", "shard", "slot"]
    assert {tuple(r)[3:7] for r in final.collect()} == {(1, "x", 2, 3)}
    want = [(1, "apple"), (2, "birch"), (3, "cedar"), (None, "daisy"), (4, "elder")]
    assert Counter((r.doc_id, r.text) for r in final.collect()) == Counter((i, text[t]) for i, t in want)
