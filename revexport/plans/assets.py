"""Asset manifests: which image and photo files an export copies, from where and to where.

Article rows: an article's master image, stored at ``<root>/<path without its first six
characters>`` and copied to ``article/<nid>/master_image.<basename>``. Author rows: a photo,
stored at ``<root>/photo/<file name>`` and copied to ``author/<nid>/<file name>``. A relative part
that starts with ``/`` or has a ``..`` segment is rejected, so it is never read or written.

Manifests need only the records' keys and file columns, so they never read body text or other
field tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.functions.assets import basename, escape_reason, join_path, store_relative
from revexport.operators.lookups import lookup_files
from revexport.plans.authors import author_records, author_revisions
from revexport.plans.components import ARTICLE, component_keys, with_master_image
from revexport.sources.tables import SourceTables

PENDING = "pending"
REJECTED = "rejected"

MANIFEST_COLUMNS = ("component", "nid", "src", "dst", "status")


def _nonempty(col):
    return col.isNotNull() & (col != F.lit(""))


def article_assets(tables: SourceTables, root: str, lo=None, hi=None, offset=None, number=None) -> DataFrame:
    """Manifest rows of article master images, with ``raw``, ``rel``, ``reason`` and ``fid``."""
    t, keys = component_keys(tables, ARTICLE, lo, hi, offset, number)
    imgs = with_master_image(t, keys).where(_nonempty(F.col("master_image_filepath")))
    path = F.col("master_image_filepath")
    rel = store_relative(path)
    return imgs.select(
        F.lit("article").alias("component"),
        "nid",
        join_path(F.lit(root), rel).alias("src"),
        F.concat(F.lit("article/"), F.col("nid").cast("string"), F.lit("/master_image."), basename(path)).alias("dst"),
        path.alias("raw"),
        escape_reason(rel).alias("reason"),
        F.col("master_image_fid").alias("fid"),
    )


def author_assets(tables: SourceTables, root: str, lo=None, hi=None, offset=None, number=None) -> DataFrame:
    """Manifest rows of author photos, one per distinct ``(nid, file name)``.

    ``fid`` is left NULL here: several revisions may name different files with one name.
    """
    recs = author_records(tables, lo=lo, hi=hi, offset=offset, number=number)
    photos = recs.where(_nonempty(F.col("img_path"))).select("nid", "img_path").distinct()
    img = F.col("img_path")
    return photos.select(
        F.lit("author").alias("component"),
        "nid",
        join_path(F.lit(root), F.lit("photo"), img).alias("src"),
        F.concat(F.lit("author/"), F.col("nid").cast("string"), F.lit("/"), img).alias("dst"),
        img.alias("raw"),
        escape_reason(img).alias("reason"),
        F.lit(None).cast("long").alias("fid"),
    )


def manifest_details(tables: SourceTables, root: str, lo=None, hi=None, offset=None, number=None) -> DataFrame:
    """Both components' manifest rows with ``status`` and the diagnostic columns."""
    both = article_assets(tables, root, lo, hi, offset, number).unionByName(
        author_assets(tables, root, lo, hi, offset, number)
    )
    status = F.when(F.col("reason").isNull(), F.lit(PENDING)).otherwise(F.lit(REJECTED))
    return both.withColumn("status", status)


def asset_manifest_rows(tables: SourceTables, root: str, **selection) -> DataFrame:
    """``component, nid, src, dst, status``: every asset to copy, one row per target."""
    return manifest_details(tables, root, **selection).select(*MANIFEST_COLUMNS)


def unsafe_paths(tables: SourceTables, root: str = "") -> DataFrame:
    """Rejected manifest rows: ``component, nid, raw, reason`` (``absolute`` or ``parent``)."""
    d = manifest_details(tables, root)
    return d.where(F.col("status") == REJECTED).select("component", "nid", "raw", "reason").distinct()


def pending_only(manifest: DataFrame, present: DataFrame) -> DataFrame:
    """Pending manifest rows whose target is not in ``present`` (a one-column listing of targets).

    Both sides are reduced to distinct targets first, so repeated entries have no effect.
    """
    listing = present.select(F.col(present.columns[0]).alias("dst")).distinct()
    pending = manifest.where(F.col("status") == PENDING).select("component", "nid", "src", "dst").distinct()
    return pending.join(listing, "dst", "left_anti").select("component", "nid", "src", "dst")


def volume(tables: SourceTables, root: str = "") -> DataFrame:
    """Per component: pending ``assets``, distinct file ids behind them and the ``bytes`` to copy.

    A file that several records use is copied into each of their folders, so its size counts for each copy.
    """
    d = manifest_details(tables, root).where(F.col("status") == PENDING)
    article_files = d.where(F.col("component") == "article").select("component", "fid")
    # An author's photo file: of the files that its revisions name and that carry the asset's name, the latest.
    revs = author_revisions(tables).where(F.col("field_photo_fid").isNotNull()).select("nid", F.col("field_photo_fid").alias("fid"))
    named = lookup_files(revs, "fid", tables.table("files"), {"filename": "raw"}).groupBy("nid", "raw").agg(F.max("fid").alias("fid"))
    author_files = d.where(F.col("component") == "author").select("component", "nid", "raw").join(named, ["nid", "raw"]).select("component", "fid")
    sized = lookup_files(article_files.unionByName(author_files), "fid", tables.table("files"), {"filesize": "_bytes"})
    per_file = sized.groupBy("component", "fid").agg(F.count(F.lit(1)).alias("copies"), F.sum("_bytes").alias("bytes"))
    totals = per_file.groupBy("component").agg(F.sum("copies").alias("assets"), F.count(F.lit(1)).alias("fids"), F.sum("bytes").alias("bytes"))
    comps = tables.spark.createDataFrame([("article",), ("author",)], "component string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("assets", "fids", "bytes")]
    return comps.join(totals, "component", "left").select("component", *counts)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); the asset store root is '/srv/assets'.

ASSET_MANIFEST_DETAILS_SQL = """
WITH pick AS (
  SELECT a.nid, max(CASE WHEN a.vid = n.vid THEN a.vid END) AS cur
  FROM content_type_article a LEFT JOIN node n ON n.nid = a.nid GROUP BY a.nid),
image AS (SELECT DISTINCT ON (nid, vid) * FROM content_field_master_image
          ORDER BY nid, vid, field_master_image_fid ASC NULLS FIRST, field_master_image_data ASC NULLS FIRST),
art AS (
  SELECT p.nid, f.filepath AS raw, substr(f.filepath, 7) AS rel, m.field_master_image_fid AS fid
  FROM pick p JOIN image m ON m.nid = p.nid AND m.vid = p.cur
  JOIN files f ON f.fid = m.field_master_image_fid
  WHERE f.filepath <> ''),
auth AS (
  SELECT DISTINCT n.nid, f.filename AS raw
  FROM node n JOIN content_type_author r ON r.nid = n.nid JOIN files f ON f.fid = r.field_photo_fid
  WHERE n.type = 'author' AND f.filename <> ''),
rows AS (
  SELECT 'article' AS component, nid, '/srv/assets/' || rel AS src,
         'article/' || nid || '/master_image.' || regexp_extract(raw, '[^/]*$') AS dst, raw, rel, fid
  FROM art
  UNION ALL
  SELECT 'author', nid, '/srv/assets/photo/' || raw, 'author/' || nid || '/' || raw, raw, raw, NULL
  FROM auth)
SELECT *, CASE WHEN starts_with(rel, '/') THEN 'absolute'
               WHEN list_contains(string_split(rel, '/'), '..') THEN 'parent' END AS reason
FROM rows
"""

ASSET_MANIFEST_SQL = f"""
SELECT component, nid, src, dst, CASE WHEN reason IS NULL THEN 'pending' ELSE 'rejected' END AS status
FROM ({ASSET_MANIFEST_DETAILS_SQL})
"""

UNSAFE_ASSET_PATHS_SQL = f"""
SELECT DISTINCT component, nid, raw, reason FROM ({ASSET_MANIFEST_DETAILS_SQL}) WHERE reason IS NOT NULL
"""

ASSET_VOLUME_SQL = f"""
WITH d AS (SELECT * FROM ({ASSET_MANIFEST_DETAILS_SQL}) WHERE reason IS NULL),
one_file AS (
  SELECT component, nid, dst, fid FROM d WHERE component = 'article'
  UNION ALL
  SELECT d.component, d.nid, d.dst, max(f.fid)
  FROM d JOIN content_type_author r ON r.nid = d.nid JOIN files f ON f.fid = r.field_photo_fid AND f.filename = d.raw
  WHERE d.component = 'author' GROUP BY ALL)
SELECT c.component, count(o.fid) AS assets, count(DISTINCT o.fid) AS fids, coalesce(sum(f.filesize), 0)::BIGINT AS bytes
FROM (VALUES ('article'), ('author')) c(component)
LEFT JOIN one_file o ON o.component = c.component LEFT JOIN files f ON f.fid = o.fid
GROUP BY c.component
"""


# ---------------------------------------------------------------------------------------------
# Jobs

DEFAULT_ROOT = "/srv/assets"


def asset_manifest(spark: SparkSession, sf_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every asset to copy with source and target path, escaping paths rejected."""
    return asset_manifest_rows(SourceTables.parquet(spark, sf_dir), root)


def unsafe_asset_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Asset paths from the database that would escape their folders."""
    return unsafe_paths(SourceTables.parquet(spark, sf_dir))


def asset_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files and bytes the asset copy will move, per component, before running it."""
    return volume(SourceTables.parquet(spark, sf_dir))
