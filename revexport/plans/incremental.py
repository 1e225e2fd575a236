"""Incremental article export: re-export only articles whose node changed since a watermark.

The changed node ids are a narrow filter over ``node`` (pushed to the scan); every other source
table is restricted to those ids by a semi-join before any record is built, so the work follows
the size of the change, not of the whole source. The new records replace rows with the same
``nid`` in the article table (a merge by key, rewriting only the hash buckets they fall in) and
the watermark for the next run is stored beside the table.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.operators.sinks import WRITTEN, write_document_tree, write_file_atomically
from revexport.plans.articles import ARTICLE_RECORDS_SQL, article_records
from revexport.plans.components import ARTICLE, ARTICLE_COLUMNS
from revexport.plans.documents import addressed
from revexport.session import materialize
from revexport.sources.tables import SourceTables
from revexport.storage import pinned_layout, resolve_root

UNCHANGED = "unchanged"

DEFAULT_SINCE = "2015-01-01 00:00:00"


def changed_nids(node: DataFrame, since: str | datetime) -> DataFrame:
    """Node ids whose ``changed`` is at or after ``since``."""
    return node.where(F.col("changed") >= F.lit(since).cast("timestamp")).select("nid")


def changed_article_records(tables: SourceTables, since: str | datetime) -> DataFrame:
    """Article records of nodes changed at or after ``since``, with their full-export values."""
    ids = changed_nids(tables.table("node"), since)
    return article_records(tables.nid_in(ids))


def merge_by_key(current: DataFrame, updates: DataFrame, key: str = "nid") -> DataFrame:
    """``current`` with rows whose ``key`` occurs in ``updates`` replaced, and new keys added."""
    keys = updates.select(key).distinct()
    return current.join(keys, key, "left_anti").unionByName(updates)


class KeyedTable:
    """A table whose rows are replaced by their ``key``.

    Rows live under ``<root>/data`` partitioned by ``bucket``, a hash of the key into
    ``buckets`` parts (fixed when the table is first used and stored in its layout file). An upsert reads only
    the buckets its rows fall in, merges them by key into a staging copy, and replaces just those partitions
    with Spark's dynamic partition overwrite, so a run's cost follows the change, not the table. The watermark
    for the next run is stored in ``<root>/_watermark.json`` after the data is in place.
    """

    key = "nid"

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.buckets = int(pinned_layout(self.root, {"buckets": buckets})["buckets"])

    def _bucket(self):
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).alias("bucket")

    def watermark(self) -> str | None:
        fs, base = resolve_root(self.root)
        try:
            with fs.open_input_stream(f"{base}/_watermark.json") as f:
                return json.loads(f.read().decode("utf-8"))["watermark"]
        except FileNotFoundError:
            return None

    def _set_watermark(self, value: str) -> None:
        fs, base = resolve_root(self.root)
        write_file_atomically(fs, f"{base}/_watermark.json", json.dumps({"watermark": value}).encode("utf-8"), "mark")

    def read(self) -> DataFrame | None:
        """The table's rows, or None while it holds none (no run has written a record yet)."""
        fs, base = resolve_root(self.data)
        if not any("=" in f.base_name for f in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))):
            return None
        return self.spark.read.parquet(self.data).drop("bucket")

    def write_full(self, records: DataFrame, watermark: str | None = None) -> None:
        records.select("*", self._bucket()).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(self.data)
        if watermark is not None:
            self._set_watermark(watermark)

    def upsert(self, updates: DataFrame, watermark: str | None = None) -> None:
        """Replace rows whose key occurs in ``updates`` and add new ones; applying the same
        updates again leaves the table unchanged."""
        current = self.read()
        if current is None:
            self.write_full(updates, watermark)
            return
        staged_updates = updates.select("*", self._bucket())
        touched = [r[0] for r in staged_updates.select("bucket").distinct().collect()]
        if touched:
            old = self.spark.read.parquet(self.data).where(F.col("bucket").isin(touched))
            merged = merge_by_key(old, staged_updates, self.key)
            staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
            merged.write.partitionBy("bucket").parquet(staging)
            (
                self.spark.read.parquet(staging)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket")
                .parquet(self.data)
            )
            fs, base = resolve_root(staging)
            fs.delete_dir(base)
        if watermark is not None:
            self._set_watermark(watermark)


class ArticleTable(KeyedTable):
    """An article table kept current by incremental runs and streams, by ``nid``."""


class DocumentIndex(KeyedTable):
    """The content hash of every document that was written to a tree, by ``path``."""

    key = "path"


def write_changed_documents(docs: DataFrame, out_root: str, index: DocumentIndex) -> DataFrame:
    """Write the documents whose content differs from what ``index`` says their files hold.

    Returns ``path, status, error`` for all of them; ``unchanged`` ones are neither read nor written.
    The index then holds what was written, and failed documents are tried again next time. It must describe
    the tree: where files were lost or changed by others, start with a new index.
    """
    hashed = docs.select("path", "json", F.sha2("json", 256).alias("hash"))
    held = index.read()
    known = hashed.limit(0).select("path", "hash") if held is None else held
    same = known.select(F.col("path").alias("_path"), F.col("hash").alias("_hash"))
    compared = hashed.join(same, F.col("path") == F.col("_path"), "left")
    unchanged = F.coalesce(F.col("hash") == F.col("_hash"), F.lit(False))
    compared = materialize(compared.select("path", F.when(~unchanged, F.col("json")).alias("json"), "hash", unchanged.alias("unchanged")), docs.sparkSession, "changes")
    status = write_document_tree(compared.where("not unchanged"), out_root)
    written = status.where(F.col("status") == WRITTEN).select("path")
    index.upsert(compared.where("not unchanged").join(written, "path", "left_semi").select("path", "hash"))
    kept = compared.where("unchanged").select("path", F.lit(UNCHANGED).alias("status"), F.lit(None).cast("string").alias("error"))
    return status.unionByName(kept)


def next_watermark(node: DataFrame, since: str | datetime) -> str:
    """The largest ``changed`` at or after ``since`` (or ``since`` itself when nothing changed).

    Spark writes it as text with its zone offset, so it names the same instant in every time zone.
    """
    latest = F.date_format(F.max("changed"), "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
    return node.where(F.col("changed") >= F.lit(since).cast("timestamp")).agg(latest).first()[0] or str(since)


def run_incremental(tables: SourceTables, table: ArticleTable, since: str | None = None, out_root: str | None = None) -> DataFrame:
    """Re-export the articles changed since the last run; returns their records.

    Brings ``table`` up to date and stores the next watermark. With an ``out_root`` it first writes the
    documents that changed there; their index lies beside the table. Without ``since``, the watermark
    stored by the previous run is used; on the first run the whole export is written.
    """
    since = since or table.watermark()
    records = article_records(tables) if since is None else changed_article_records(tables, since)
    records = materialize(records, tables.spark, "article-records")
    if out_root:
        index = DocumentIndex(tables.spark, f"{table.root}/documents", table.buckets)
        write_changed_documents(addressed(records, ARTICLE.name, ARTICLE_COLUMNS), out_root, index)
    watermark = next_watermark(tables.table("node"), since or "1970-01-01 00:00:00")
    if since is None:
        table.write_full(records, watermark)
    else:
        table.upsert(records, watermark)
    return records


INCREMENTAL_ARTICLES_SQL = f"""
SELECT r.* FROM ({ARTICLE_RECORDS_SQL}) r
WHERE r.nid IN (SELECT nid FROM node WHERE changed >= TIMESTAMPTZ '{DEFAULT_SINCE}+00')
"""


def incremental_article_export(spark: SparkSession, sf_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Article records of nodes changed at or after ``since``: the rows an upsert would apply."""
    return changed_article_records(SourceTables.parquet(spark, sf_dir), since)
