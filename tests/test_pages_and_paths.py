"""Pages equal slices of the whole export; watermarks and asset names survive unusual settings."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from revexport.operators.assets import sync_assets
from revexport.operators.selection import paginate
from revexport.plans.articles import article_records
from revexport.plans.incremental import next_watermark
from revexport.sources.tables import SourceTables


@pytest.mark.parametrize("offset, number", [(0, 40), (1000, None), (3000, 2500), (7990, 100)])
def test_article_pages_are_slices_of_the_export(spark, data_root, offset, number):
    tables = SourceTables.parquet(spark, os.path.join(data_root, "sf0.1"))
    everything = sorted(r[0] for r in article_records(tables).select("nid").collect())
    page = sorted(r[0] for r in article_records(tables, offset=offset, number=number).select("nid").collect())
    assert page == everything[offset:][:number]


def test_deep_pages_of_a_wide_table(spark):
    rows = spark.range(150_000, numPartitions=7).select(F.xxhash64("id").alias("k"), "id", F.repeat(F.lit("x"), 20).alias("wide"))
    order = [F.col("k"), F.col("id")]
    pages = [paginate(rows, order, at, 60_000).select("k").collect() for at in (0, 60_000, 120_000)]
    assert [r[0] for p in pages for r in sorted(p)] == sorted(r[0] for r in rows.select("k").collect())


def test_watermark_names_the_same_instant_in_every_time_zone(spark, monkeypatch):
    node = spark.sql("SELECT TIMESTAMP '2015-06-01 12:00:00.000001+00:00' AS changed")
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        mark = next_watermark(node, "2015-01-01 00:00:00")
    finally:
        monkeypatch.undo()
        time.tzset()
    assert node.where(F.col("changed") == F.lit(mark).cast("timestamp")).count() == 1


def test_asset_names_in_uri_stores_are_taken_as_they_are(spark, scratch_dir):
    """Made-up image files whose names hold characters that URIs escape."""
    names = ["a%20b.jpg", "50% off.jpg", "with space.jpg", "plain.jpg"]
    store = os.path.join(scratch_dir, "store")
    os.makedirs(store)
    for n in names:
        with open(os.path.join(store, n), "w") as f:
            f.write(n)
    rows = [("article", i, f"file://{store}/{n}", f"article/{i}/{n}", "pending") for i, n in enumerate(names)]
    manifest = spark.createDataFrame(rows, "component string, nid long, src string, dst string, status string").coalesce(1)
    out = os.path.join(scratch_dir, "out")
    assert {r.status for r in sync_assets(manifest, out).collect()} == {"copied"}
    for i, n in enumerate(names):
        with open(os.path.join(out, "article", str(i), n)) as f:
            assert f.read() == n
