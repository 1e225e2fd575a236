"""Streaming export with late rows and restarts; JDBC reads; snapshots; plan shape."""

from __future__ import annotations

import json
import os
import shutil
from datetime import timedelta
from functools import reduce

import pytest
from pyspark.sql import functions as F

from revexport.operators.sinks import read_document_tree, write_document_tree
from revexport.plans.articles import article_records
from revexport.plans.assets import asset_manifest_rows
from revexport.plans.outputs import ARTICLE_RECORD_SCHEMA
from revexport.sources.jdbc import jdbc_tables
from revexport.sources.schemas import SCHEMAS
from revexport.sources.snapshot import refresh_snapshot, snapshot_tables
from revexport.sources.tables import SchemaMismatch, SourceTables
from revexport.storage import arrow_address
from revexport.streaming import article_stream
from revexport.streaming.article_stream import ARTICLE_SOURCES, ArticleStreamExport, _envelope, streaming_article_export
from tests.compare import rows_of_spark
from tests.edge_tables import DEK, FILES, NODE, edge_tables

# Arrival order of the source tables: field rows before their revisions, nodes and files last.
ARRIVALS = [
    ["content_field_byline", "content_field_dek", "content_field_article_text"],
    ["content_type_article", "content_field_alternate_dek", "content_field_alternate_title"],
    ["content_field_social_dek", "content_field_social_title", "content_field_master_image"],
    ["node"],
    ["files"],
]


def test_streaming_export_with_late_rows_and_restart(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    for t in ARTICLE_SOURCES:
        os.makedirs(os.path.join(landing, t))
    export = ArticleStreamExport(spark, os.path.join(scratch_dir, "state"), compact_every=2)

    def source(table):
        return os.path.join(landing, table), None

    seen = []
    for step in ARRIVALS:
        for t in step:
            shutil.copy(os.path.join(small_dir, f"{t}.parquet"), os.path.join(landing, t, "part-0.parquet"))
        export.start(source).awaitTermination()
        seen.append(export.current().count() if export.records.read() is not None else 0)

    expected = article_records(SourceTables.parquet(spark, small_dir))
    assert rows_of_spark(export.current()) == rows_of_spark(expected)
    assert seen[0] == 0 and seen[1] > 0
    # A restart with nothing new reads nothing again and changes nothing.
    before = rows_of_spark(export.current())
    batches = len(os.listdir(export.log_path))
    export.start(source).awaitTermination()
    assert len(os.listdir(export.log_path)) == batches
    assert rows_of_spark(export.current()) == before


def test_jdbc_reads_equal_parquet(spark, small_dir):
    url = "jdbc:derby:memory:revexport_sources;create=true"
    parquet = SourceTables.parquet(spark, small_dir)
    for name in SCHEMAS:
        parquet.table(name).write.jdbc(url, name, mode="overwrite")
    tables = jdbc_tables(spark, url, partitions=4)
    for name in SCHEMAS:
        df = tables.table(name)
        assert df.rdd.getNumPartitions() >= 1
        assert rows_of_spark(df) == rows_of_spark(parquet.table(name)), name
    assert rows_of_spark(article_records(tables)) == rows_of_spark(article_records(parquet))


def test_snapshot_copies_every_row_and_rejects_drift(spark, small_dir, scratch_dir):
    tables = SourceTables.parquet(spark, small_dir)
    counts = {r["table"]: r["rows"] for r in snapshot_tables(tables, scratch_dir).collect()}
    for name in SCHEMAS:
        copy = spark.read.parquet(os.path.join(scratch_dir, name))
        assert counts[name] == tables.table(name).count()
        assert rows_of_spark(copy) == rows_of_spark(tables.table(name))
    drifted = {n: tables.table(n) for n in SCHEMAS}
    drifted["files"] = drifted["files"].withColumn("filesize", F.col("filesize").cast("string"))
    out = os.path.join(scratch_dir, "second")
    with pytest.raises(SchemaMismatch):
        snapshot_tables(SourceTables(spark, lambda n: drifted[n]), out)
    assert not os.path.exists(out)


def test_parquet_drift_fails_before_reading(spark, small_dir, scratch_dir):
    files = spark.read.parquet(os.path.join(small_dir, "files.parquet"))
    drifted = os.path.join(scratch_dir, "files.parquet")
    files.withColumn("filesize", F.col("filesize").cast("int")).write.parquet(drifted)
    tables = SourceTables.parquet(spark, scratch_dir)
    with pytest.raises(SchemaMismatch, match="filesize is int"):
        tables.table("files")
    with pytest.raises(SchemaMismatch, match="missing column"):
        SourceTables.parquet(spark, small_dir, pattern="{root}/node.parquet").table("files")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_reaches_every_scan_and_no_python_in_records(spark, small_dir):
    recs = article_records(SourceTables.parquet(spark, small_dir), lo=10, hi=20)
    plan = _plan(recs)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    nid_scans = [s for s in scans if "files.parquet" not in s]
    assert len(nid_scans) == 10
    assert all("GreaterThanOrEqual(nid,10)" in s and "LessThanOrEqual(nid,20)" in s for s in nid_scans)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_page_reads_only_its_own_id_range(spark, small_dir):
    tables = SourceTables.parquet(spark, small_dir)
    ids = sorted(r.nid for r in article_records(tables).select("nid").collect())
    page = article_records(tables, offset=10, number=20)
    scans = [line for line in _plan(page).splitlines() if "FileScan parquet" in line and "/content_field_" in line]
    assert len(scans) == 8 and all(f"GreaterThanOrEqual(nid,{ids[10]})" in s and f"LessThanOrEqual(nid,{ids[29]})" in s for s in scans)
    assert sorted(r.nid for r in page.collect()) == ids[10:30]


def test_manifest_never_reads_body_text(spark, small_dir):
    plan = _plan(asset_manifest_rows(SourceTables.parquet(spark, small_dir), "/srv/assets"))
    assert "content_field_article_text" not in plan
    assert "content_field_dek" not in plan


def test_article_plan_shuffles_each_input_once(spark, small_dir):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(article_records(SourceTables.parquet(spark, small_dir)))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    # Eleven inputs once each, plus the narrow key table by (nid, cur), by file key, and again, and the nodes
    # by (nid, vid).
    assert plan.count("Exchange hashpartitioning") == 15
    assert plan.count("SortMergeJoin") == 11
    # Bodies of other than current revisions are dropped after their one shuffle and before they are reduced.
    above, below = plan.split("LeftSemi")
    assert "Aggregate" in above.splitlines()[-2] + above.splitlines()[-3]
    bodies = below.split("content_field_article_text.parquet")[0]
    assert bodies.count("Exchange") == 1 and "Aggregate" not in bodies


def test_streaming_export_reads_tables_in_folders(spark, small_dir, scratch_dir):
    for t in ARTICLE_SOURCES:
        spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")).repartition(2).write.parquet(os.path.join(scratch_dir, f"{t}.parquet"))
    expected = article_records(SourceTables.parquet(spark, small_dir))
    assert rows_of_spark(streaming_article_export(spark, scratch_dir)) == rows_of_spark(expected)


def test_streaming_export_follows_updated_node_and_file_rows(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    for t in ARTICLE_SOURCES:
        os.makedirs(os.path.join(landing, t))
        shutil.copy(os.path.join(small_dir, f"{t}.parquet"), os.path.join(landing, t, "part-0.parquet"))
    export = ArticleStreamExport(spark, os.path.join(scratch_dir, "state"), compact_every=1, log_buckets=4, table_buckets=4)

    def source(table):
        return os.path.join(landing, table), None

    export.start(source).awaitTermination()
    tables = SourceTables.parquet(spark, small_dir)
    revised = tables.table("content_type_article").groupBy("nid").agg(F.min("vid").alias("first"), F.max("vid").alias("last")).where("first < last")
    nodes = tables.table("node").join(revised, "nid")
    other = F.when(F.col("vid") == F.col("last"), F.col("first")).otherwise(F.col("last"))
    nodes = nodes.withColumns({"vid": other, "title": F.lit("new title")}).select(tables.table("node").columns)
    files = tables.table("files").withColumn("filename", F.concat(F.lit("new "), "filename"))
    for name, rows in (("node", nodes), ("files", files)):
        rows.coalesce(1).write.mode("append").parquet(os.path.join(landing, name))
    export.start(source).awaitTermination()

    kept = tables.table("node").join(nodes, "nid", "left_anti").unionByName(nodes)
    frames = {t: tables.table(t) for t in ARTICLE_SOURCES} | {"node": kept, "files": files}
    expected = article_records(SourceTables.from_frames(spark, frames))
    assert expected.where("title = 'new title'").count() > 0
    assert rows_of_spark(export.current()) == rows_of_spark(expected)
    # Documents of revisions that are no longer current stay, as after any export.
    tree = read_document_tree(spark, f"{export.out_root}/article", ARTICLE_RECORD_SCHEMA).join(expected.select("nid", "vid"), ["nid", "vid"], "left_semi")
    assert rows_of_spark(tree.select(expected.columns)) == rows_of_spark(expected)


def test_one_file_without_a_column_fails_the_table(spark, small_dir, scratch_dir):
    files = spark.read.parquet(os.path.join(small_dir, "files.parquet")).coalesce(1)
    folder = os.path.join(scratch_dir, "files.parquet")
    files.write.parquet(folder)
    assert SourceTables.parquet(spark, scratch_dir).table("files").count() == files.count()
    files.drop("filepath").write.mode("append").parquet(folder)
    files.write.mode("append").parquet(folder)
    # A store that Spark can open and pyarrow cannot.
    spark.sparkContext._jsc.hadoopConfiguration().set(f"fs.viewfs.mounttable.store.link.{scratch_dir}", f"file://{scratch_dir}")
    for root in (scratch_dir, f"file:{scratch_dir}", f"file://{scratch_dir}", f"viewfs://store{scratch_dir}"):
        with pytest.raises(SchemaMismatch, match="filepath"):
            SourceTables.parquet(spark, root).table("files")


def test_addresses_are_spelled_as_pyarrow_takes_them(spark, small_dir, scratch_dir):
    spelled = {"s3a://bucket/a b": "s3://bucket/a b", "file:/tmp/x": "file:///tmp/x", "hdfs://host:9000/x": "hdfs://host:9000/x", "/tmp/a:b": "/tmp/a:b", "x": "x"}
    assert {a: arrow_address(a) for a in spelled} == spelled
    docs = spark.createDataFrame([("article/1/2.orig.json", "{}")], "path string, json string")
    for i, root in enumerate((f"file:{scratch_dir}", f"file://{scratch_dir}", scratch_dir)):
        assert write_document_tree(docs, f"{root}/100% {i}").first().status == "written"
        assert os.path.exists(f"{scratch_dir}/100% {i}/article/1/2.orig.json")


def test_refreshed_snapshot_equals_the_source(spark, scratch_dir):
    """Node 1 changed and lost a field row, node 2 is new, file 8 is new, and article 4 has no node."""
    day = timedelta(days=1)
    since = max(r[6] for r in NODE) + day
    before = edge_tables(spark, node=[r for r in NODE if r[0] != 2], files=FILES[:1])
    snapshot_tables(before, f"{scratch_dir}/old")
    node = [(*r[:3], "changed", *r[4:6], since + day) if r[0] in (1, 2) else r for r in NODE]
    now = edge_tables(spark, node=node, content_field_dek=[d for d in DEK if d[0] != 1], files=[FILES[0], (*FILES[1][:6], since)])
    found = {r["table"]: tuple(r)[1:] for r in refresh_snapshot(now, f"{scratch_dir}/old", f"{scratch_dir}/new", str(since)).collect()}
    assert found["node"] == (2, len(NODE) - 2, len(NODE)) and found["files"] == (1, 1, 2) and found["content_field_dek"][0] == 0
    for name in SCHEMAS:
        assert rows_of_spark(spark.read.parquet(f"{scratch_dir}/new/{name}")) == rows_of_spark(now.table(name)), name
    assert json.load(open(f"{scratch_dir}/new/_watermark.json"))["watermark"].startswith(str((since + day).date()))


def test_stream_looks_up_articles_only_in_the_buckets_of_new_files(spark, scratch_dir):
    export = ArticleStreamExport(spark, os.path.join(scratch_dir, "by-file"), log_buckets=16)
    schema = SCHEMAS["content_field_master_image"]
    images = spark.createDataFrame([{"nid": n, "vid": n, "field_master_image_fid": f} for n, f in [(1, 7), (2, 8), (3, 7), (4, None)]], schema)
    batch = _envelope("content_field_master_image", images, 16)
    batch.unionByName(export._by_file(batch), allowMissingColumns=True).write.partitionBy("_table", "_bucket").parquet(f"{export.log_path}/_batch=0")
    found = export.articles_of_files(export._log(), spark.createDataFrame([(7,), (9,)], "fid long"))
    assert sorted(r.nid for r in found.collect()) == [1, 3]
    filters = next(line for line in _plan(found).splitlines() if "PartitionFilters" in line)
    assert "_by_file" in filters and "_bucket" in filters.split("_by_file")[1]


def test_stream_looks_up_touched_articles_once(spark, small_dir, scratch_dir, monkeypatch):
    plans, build = [], article_stream.article_records

    def records(tables):
        plans.append(_plan(tables.table("content_field_dek")))
        return build(tables)

    monkeypatch.setattr(article_stream, "article_records", records)
    streaming_article_export(spark, small_dir)
    # The table's own rows and the ids of the touched articles.
    assert [plan.count("FileScan parquet") for plan in plans] == [2]


def test_stream_reads_each_source_row_once(spark, small_dir, scratch_dir):
    export = ArticleStreamExport(spark, os.path.join(scratch_dir, "state"), log_buckets=4, table_buckets=4)
    query = export.start(lambda table: (f"{small_dir}/{{{table}.parquet}}", None))
    query.awaitTermination()
    tables = SourceTables.parquet(spark, small_dir)
    assert sum(p.numInputRows for p in query.recentProgress) == sum(tables.table(t).count() for t in ARTICLE_SOURCES)


def test_stream_indexes_a_replayed_batch_again(spark, scratch_dir):
    """Repeated image rows stay, and those without a file are left out."""
    images = [(1, 11, 7, None), (1, 11, 7, None), (3, 31, None, None), (None, 5, 8, None)]
    tables = edge_tables(spark, content_field_master_image=images)
    export = ArticleStreamExport(spark, os.path.join(scratch_dir, "state"), log_buckets=4, table_buckets=4)
    batch = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [_envelope(t, tables.table(t), 4) for t in ARTICLE_SOURCES])
    for _ in range(2):
        export.process_batch(batch, 0)
        found = export.articles_of_files(export._log(), spark.createDataFrame([(7,), (8,)], "fid long"))
        assert sorted((r.nid for r in found.collect()), key=str) == [1, 1, None]
        assert rows_of_spark(export.current()) == rows_of_spark(article_records(tables))
