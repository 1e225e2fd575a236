"""Document sink round trips, asset copying cases, and the incremental upsert law."""

from __future__ import annotations

import json
import os
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revexport.operators import assets, sinks
from revexport.operators.assets import sync_assets, sync_with_retry
from revexport.operators.sinks import read_document_tree, write_document_tree
from revexport.plans.articles import article_records
from revexport.plans.assets import asset_manifest_rows, pending_only
from revexport.plans.components import ARTICLE_COLUMNS
from revexport.plans.custom import HEADLINE, run_component_export
from revexport.plans.documents import addressed, all_documents
from revexport.plans.incremental import ArticleTable, DocumentIndex, changed_article_records, merge_by_key, run_incremental, write_changed_documents
from revexport.plans.outputs import ARTICLE_RECORD_SCHEMA, rejects, run_export
from revexport.sources.tables import SourceTables
from tests.compare import rows_of_spark
from tests.edge_tables import ARTICLE, FILES, NODE, edge_tables


def _tree(root):
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            p = os.path.join(folder, n)
            with open(p, "rb") as f:
                out[os.path.relpath(p, root)] = f.read()
    return out


def test_document_tree_round_trip(spark, small_dir, scratch_dir):
    recs = article_records(SourceTables.parquet(spark, small_dir))
    docs = addressed(recs, "article", ARTICLE_COLUMNS)
    status = write_document_tree(docs, scratch_dir)
    assert {r["status"] for r in status.collect()} == {"written"}
    # Files that are not documents are ignored when reading back.
    with open(os.path.join(scratch_dir, "article", "_note.orig.json"), "w") as f:
        f.write("{}")
    back = read_document_tree(spark, os.path.join(scratch_dir, "article"), ARTICLE_RECORD_SCHEMA)
    assert rows_of_spark(back) == rows_of_spark(recs)

    first = _tree(scratch_dir)
    again = write_document_tree(docs, scratch_dir)
    assert sorted(r["status"] for r in again.collect()) == sorted(r["status"] for r in status.collect())
    assert _tree(scratch_dir) == first
    assert not [p for p in first if p.endswith(".tmp")]


def test_document_write_failure_is_reported(spark, scratch_dir):
    blocker = os.path.join(scratch_dir, "article")
    with open(blocker, "w") as f:
        f.write("a file where a folder is needed")
    docs = all_documents(edge_tables(spark))
    status = {r["path"]: r for r in write_document_tree(docs, scratch_dir).collect()}
    assert status["article/1/11.orig.json"]["status"] == "failed"
    assert status["article/1/11.orig.json"]["error"]
    assert status["author/101/1011.orig.json"]["status"] == "written"


def _store(root, files):
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)


def test_asset_sync_cases(spark, scratch_dir):
    store, out = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "out")
    # Made-up image bytes.
    _store(store, {"images/a.b.jpg": b"jpeg", "photo/face.png": b"", "images/_u.jpg": b"u",
                   "images/.d.jpg": b"d", "images/s p%.jpg": b"sp"})
    files = FILES + [
        (9, "u.jpg", "files/images/_u.jpg", "image/jpeg", 1, 1, FILES[0][6]),
        (10, "d.jpg", "files/images/.d.jpg", "image/jpeg", 1, 1, FILES[0][6]),
        (11, "sp.jpg", "files/images/s p%.jpg", "image/jpeg", 2, 1, FILES[0][6]),
        (12, "gone.jpg", "files/images/gone.jpg", "image/jpeg", 2, 1, FILES[0][6]),
        (13, "abs.jpg", "files//abs/x", "image/jpeg", 2, 1, FILES[0][6]),
        (14, "up.jpg", "files/../x", "image/jpeg", 2, 1, FILES[0][6]),
    ]
    images = [(1, 11, 7, None), (2, 21, 9, None), (3, 31, 10, None), (4294967295, 51, 11, None)]
    extra_nodes = [(n, n * 10 + 1, "article", f"Extra {n}", 1, FILES[0][6], FILES[0][6]) for n in (20, 21, 22)]
    extra_articles = [(n * 10 + 1, n, None, None) for n in (20, 21, 22)]
    tables = edge_tables(
        spark,
        files=files,
        content_field_master_image=images + [(20, 201, 12, None), (21, 211, 13, None), (22, 221, 14, None)],
        node=NODE + extra_nodes,
        content_type_article=[(v, n, None, None) for v, n in ARTICLE] + extra_articles,
    )
    manifest = asset_manifest_rows(tables, store)
    status = {r["dst"]: r for r in sync_assets(manifest, out).collect()}
    assert status["article/1/master_image.a.b.jpg"]["status"] == "copied"
    with open(os.path.join(out, "article/1/master_image.a.b.jpg"), "rb") as f:
        assert f.read() == b"jpeg"
    for dst in ("article/2/master_image._u.jpg", "article/3/master_image..d.jpg",
                "article/4294967295/master_image.s p%.jpg", "author/101/face.png", "author/102/face.png"):
        assert status[dst]["status"] == "copied", dst
    assert os.path.getsize(os.path.join(out, "author/102/face.png")) == 0
    assert status["article/20/master_image.gone.jpg"]["status"] == "failed"
    assert status["article/21/master_image.x"]["status"] == "rejected"
    assert status["article/22/master_image.x"]["status"] == "rejected"
    assert not os.path.exists(os.path.join(out, "article/21"))

    with open(os.path.join(out, "article/1/master_image.a.b.jpg"), "wb") as f:
        f.write(b"kept")
    second = {r["dst"]: r["status"] for r in sync_assets(manifest, out).collect()}
    assert second["article/1/master_image.a.b.jpg"] == "skipped"
    with open(os.path.join(out, "article/1/master_image.a.b.jpg"), "rb") as f:
        assert f.read() == b"kept"
    assert second["article/20/master_image.gone.jpg"] == "failed"

    listing = spark.createDataFrame([("article/1/master_image.a.b.jpg",), ("article/1/master_image.a.b.jpg",)], "dst string")
    pending = {r["dst"] for r in pending_only(manifest, listing).collect()}
    assert "article/1/master_image.a.b.jpg" not in pending and "author/101/face.png" in pending


def test_retry_copies_after_the_store_returns(spark, scratch_dir):
    store, out = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "out")
    manifest = asset_manifest_rows(edge_tables(spark), store)

    def restore(attempt):
        _store(store, {"images/a.b.jpg": b"jpeg", "photo/face.png": b"png"})

    final = {r["dst"]: (r["status"], r["attempts"]) for r in sync_with_retry(manifest, out, 3, restore).collect()}
    assert final["article/1/master_image.a.b.jpg"] == ("copied", 2)
    assert final["author/101/face.png"] == ("copied", 2)


def test_resumed_export_equals_one_run(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    _store(store, {"images/a.b.jpg": b"jpeg", "photo/face.png": b"png"})
    tables = edge_tables(spark)
    once, resumed = os.path.join(scratch_dir, "once"), os.path.join(scratch_dir, "resumed")
    run_export(tables, once, store).collect()
    run_export(tables, resumed, store, offset=0, number=1).collect()
    statuses = run_export(tables, resumed, store)
    assert _tree(once) == _tree(resumed)
    assert not rejects(statuses).collect()


def test_rejects_hold_failed_and_rejected_rows(spark, scratch_dir):
    """An image whose path escapes, a photo that is missing and a folder that is blocked by a file."""
    files = [(7, "up.jpg", "files/../x", "image/jpeg", 2, 1, FILES[0][6]), FILES[1]]
    os.makedirs(os.path.join(scratch_dir, "out/article"))
    with open(os.path.join(scratch_dir, "out/article/3"), "w") as f:
        f.write("a file where a folder is needed")
    statuses = run_export(edge_tables(spark, files=files), os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "store"))
    found = {r.path: (r.kind, r.status, r.reason) for r in rejects(statuses).collect()}
    assert found["article/1/master_image.x"] == ("asset", "rejected", "path escapes its folder")
    assert found["author/101/face.png"][:2] == ("asset", "failed") and found["article/3/31.orig.json"][:2] == ("document", "failed")
    assert len(found) == 4


def test_each_source_is_read_once_for_all_its_targets(scratch_dir, monkeypatch):
    reads = Counter()
    opened = assets._SourceStores.open
    monkeypatch.setattr(assets._SourceStores, "open", lambda self, src: reads.update([src]) or opened(self, src))
    _store(scratch_dir, {"a": b"first", "b": b"second"})
    groups = [{"src": os.path.join(scratch_dir, n), "targets": [{"component": "article", "nid": i, "dst": f"article/{i}/{n}"} for i in range(20)]} for n in "ab"]
    out = os.path.join(scratch_dir, "out")
    done = [r for b in assets._copier(out)(iter([pa.RecordBatch.from_pylist(groups)])) for r in b.to_pylist()]
    assert len(done) == 40 and {r["status"] for r in done} == {"copied"}
    assert set(reads.values()) == {1} and set(_tree(out).values()) == {b"first", b"second"} and len(_tree(out)) == 40


def test_listing_and_copying_use_all_tasks(spark, scratch_dir):
    """Each task that finds or copies files leaves a part of the table it writes."""
    store, out = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "out")
    _store(store, {str(i): b"made-up image" for i in range(100)})
    rows = [("article", i, f"{store}/{i}", f"article/{i}/image", "pending") for i in range(100)]
    manifest = spark.createDataFrame(rows, "component string, nid long, src string, dst string, status string")
    copied = sync_assets(manifest, out)
    assert {r.status for r in copied.collect()} == {"copied"} and len(_tree(out)) == 100
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(copied.inputFiles()) >= tasks
    assert len(assets.present_targets(manifest, out).inputFiles()) >= tasks


def test_new_documents_are_opened_once(scratch_dir, monkeypatch):
    failed = []

    class Watched(pafs.LocalFileSystem):
        def open_output_stream(self, path, *args, **kwargs):
            try:
                return super().open_output_stream(path, *args, **kwargs)
            except OSError:
                failed.append(path)
                raise

    monkeypatch.setattr(sinks, "resolve_root", lambda root: (Watched(), root))
    docs = pa.RecordBatch.from_pylist([{"path": f"article/{i}/1.orig.json", "json": "{}"} for i in range(5)])
    status = [r["status"] for b in sinks._document_writer(scratch_dir, 1)(iter([docs])) for r in b.to_pylist()]
    assert status == ["written"] * 5 and len(_tree(scratch_dir)) == 5 and not failed


def test_second_incremental_run_starts_from_the_watermark_and_writes_what_changed(spark, scratch_dir):
    tables, out = edge_tables(spark), os.path.join(scratch_dir, "out")
    table = ArticleTable(spark, os.path.join(scratch_dir, "articles"), buckets=4)
    run_incremental(tables, table, out_root=out)
    index = DocumentIndex(spark, os.path.join(scratch_dir, "articles/documents"))
    docs = addressed(article_records(tables), "article", ARTICLE_COLUMNS)
    before = {p: os.stat(os.path.join(out, p)).st_mtime_ns for p in _tree(out)}
    assert {r.status for r in write_changed_documents(docs, out, index).collect()} == {"unchanged"}

    later = max(r[6] for r in NODE) + timedelta(days=1)
    nodes = [(*r[:3], "New title", r[4], r[5], later) if r[0] == 3 else r for r in NODE]
    changed = run_incremental(edge_tables(spark, node=nodes), table, out_root=out)
    assert 3 in {r.nid for r in changed.collect()} and table.read().where("nid = 3").first().title == "New title"
    after = {p: os.stat(os.path.join(out, p)).st_mtime_ns for p in _tree(out)}
    assert {p for p in after if after[p] != before.get(p)} == {"article/3/31.orig.json"}


def test_incremental_upsert_law(spark, sf_dir, scratch_dir):
    tables = SourceTables.parquet(spark, sf_dir)
    since = "2015-01-01 00:00:00"
    full = article_records(tables)
    changed = tables.table("node").where(F.col("changed") >= F.lit(since).cast("timestamp")).select("nid")
    # An earlier export: changed articles held stale values, and some were not exported yet.
    stale = full.join(changed, "nid", "left_semi").withColumn("title", F.lit("stale title"))
    earlier = full.join(changed, "nid", "left_anti").unionByName(stale.where(F.col("nid") % 2 == 0))
    merged = merge_by_key(earlier, changed_article_records(tables, since))
    assert rows_of_spark(merged) == rows_of_spark(full)

    table = ArticleTable(spark, os.path.join(scratch_dir, "articles"))
    table.write_full(earlier, "2014-12-31 00:00:00")
    assert table.watermark() == "2014-12-31 00:00:00"
    run_incremental(tables, table)
    assert rows_of_spark(table.read()) == rows_of_spark(full)
    assert table.watermark() >= since

    fresh = ArticleTable(spark, os.path.join(scratch_dir, "first-run"))
    run_incremental(tables, fresh)
    assert rows_of_spark(fresh.read()) == rows_of_spark(full)


def test_custom_component_transform_and_asset_hook(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    # Made-up image bytes.
    _store(store, {"cards/1.txt": b"card"})

    def cards(records):
        return records.where(F.col("nid") == 1).select(
            F.lit("headline").alias("component"), "nid",
            F.lit(os.path.join(store, "cards/1.txt")).alias("src"),
            F.lit("headline/1/card.txt").alias("dst"), F.lit("pending").alias("status"),
        )

    spec = replace(HEADLINE, transform=lambda df: df.withColumn("title", F.upper("title")), assets=cards)
    out = os.path.join(scratch_dir, "out")
    status = {r["path"]: r["status"] for r in run_component_export(edge_tables(spark), spec, out).collect()}
    assert status["headline/1/card.txt"] == "copied"
    assert status["headline/3/31.orig.json"] == "written"
    with open(os.path.join(out, "headline/3/31.orig.json")) as f:
        doc = json.load(f)
    assert doc["title"] == "REVISED" and doc["description"] == "current"


def test_reading_a_tree_takes_no_more_tasks_for_more_files(spark, scratch_dir):
    """Made-up documents at several depths, beside files and folders to ignore."""
    schema = T.StructType([T.StructField("nid", T.LongType()), T.StructField("title", T.StringType())])
    for i in range(600):
        folder = os.path.join(scratch_dir, "tree", *(["deep", "er"] if i % 2 else []), str(i))
        os.makedirs(folder)
        with open(os.path.join(folder, "1.orig.json"), "w", encoding="utf-8") as f:
            f.write(json.dumps({"nid": i, "title": "é\n" if i % 3 else None}, ensure_ascii=False))
    for name in ("_hidden/2.orig.json", ".hidden/2.orig.json", "0/_2.orig.json", "0/image.json", "0/.3.orig.json"):
        path = os.path.join(scratch_dir, "tree", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write('{"nid": -1}')
    read = read_document_tree(spark, os.path.join(scratch_dir, "tree"), schema)
    assert sorted(tuple(r) for r in read.collect()) == [(i, "é\n" if i % 3 else None) for i in range(600)]
    assert read.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
