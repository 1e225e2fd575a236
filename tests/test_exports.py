"""Export jobs write exactly the selected documents and return the records in them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from revexport.plans import articles, assets, authors, custom, exports
from revexport.sources.tables import SourceTables
from tests.compare import rows_of_spark


def documents_under(root: str) -> set[str]:
    return {os.path.relpath(os.path.join(d, n), root) for d, _, names in os.walk(root) for n in names if n.endswith(".json")}


def addresses(records, component: str) -> set[str]:
    return {f"{component}/{r.nid}/{r.vid}.orig.json" for r in records.select("nid", "vid").collect()}


def test_selected_articles_and_no_others_are_written(spark, small_dir, scratch_dir):
    whole = articles.article_export(spark, small_dir)
    ids = sorted(r.nid for r in whole.select("nid").collect())
    for name, job, selection, kept in (
        ("all", exports.article_export, {}, ids),
        ("range", exports.article_export_range, {"lo": ids[3], "hi": ids[9]}, ids[3:10]),
        ("page", exports.article_export_page, {"offset": 5, "number": None}, ids[5:]),
    ):
        root = os.path.join(scratch_dir, name)
        written, want = job(spark, small_dir, out_root=root, **selection), whole.where(F.col("nid").isin(kept))
        assert rows_of_spark(written) == rows_of_spark(want)
        assert documents_under(root) == addresses(want, "article")


def test_author_tree_holds_current_revisions(spark, odd_dir, scratch_dir):
    found = exports.author_revision_documents(spark, odd_dir, out_root=scratch_dir)
    assert rows_of_spark(found.drop("path")) == rows_of_spark(authors.author_current(spark, odd_dir))
    assert {r.path for r in found.select("path").collect()} == documents_under(scratch_dir) == addresses(found, "author")


def test_byline_order_and_all_revisions(spark, odd_dir, scratch_dir):
    placed = exports.byline_position_export(spark, odd_dir).withColumn("byline_ids", F.sort_array("byline_ids"))
    assert rows_of_spark(placed) == rows_of_spark(articles.article_export(spark, odd_dir))
    every = exports.custom_component_all_revisions(spark, odd_dir, out_root=scratch_dir)
    assert every.columns == custom.custom_component(spark, odd_dir).columns
    assert every.count() == spark.read.parquet(f"{odd_dir}/content_type_article.parquet").count()
    assert {r.path for r in every.select("path").collect()} == documents_under(scratch_dir)


def test_incremental_run_stores_rows_and_watermark(spark, small_dir, scratch_dir):
    changed = exports.incremental_article_export(spark, small_dir, table_root=os.path.join(scratch_dir, "table"), out_root=os.path.join(scratch_dir, "out"))
    table = exports.ArticleTable(spark, os.path.join(scratch_dir, "table"))
    assert rows_of_spark(table.read()) == rows_of_spark(changed) and table.watermark() > exports.DEFAULT_SINCE
    assert documents_under(os.path.join(scratch_dir, "out")) == addresses(changed, "article")


def test_one_run_leaves_documents_images_and_statuses(spark, scratch_dir, small_dir):
    """All images of the made-up store exist but one."""
    store, out = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "out")
    wanted = assets.asset_manifest_rows(SourceTables.parquet(spark, small_dir), store).where("status = 'pending' and component = 'article'").collect()
    gone = min(r.src for r in wanted)
    for src in {r.src for r in wanted} - {gone}:
        os.makedirs(os.path.dirname(src), exist_ok=True)
        with open(src, "wb") as f:
            f.write(src.encode())
    written = exports.article_export(spark, small_dir, out_root=out, asset_root=store)
    status = {(r.kind, r.path): r.status for r in exports.export_status(spark, out).collect() if r.status != "rejected"}
    documents = {("document", p): "written" for p in addresses(written, "article")}
    assert status == documents | {("asset", r.dst): "failed" if r.src == gone else "copied" for r in wanted}
    assert all(os.path.exists(os.path.join(out, path)) == (s != "failed") for (_, path), s in status.items())
