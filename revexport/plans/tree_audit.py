"""Compare an existing output tree with what a full export would write now.

Tells which files are missing, outdated or left over before a rerun or a hand-over. Needs only the
records' addresses and the asset manifest, so no body text is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.plans.assets import ASSET_MANIFEST_SQL, PENDING, asset_manifest_rows
from revexport.plans.documents import DOCUMENT_PATHS_SQL, record_paths
from revexport.sources.tables import SourceTables


def audit_tree(tables: SourceTables, listing: DataFrame) -> DataFrame:
    """``component, nid, path, status`` of every path that is expected or listed.

    ``listing`` has one row per file: ``component``, ``nid``, ``name`` and ``modified``. A path is
    ``missing`` (not listed), ``leftover`` (not expected), ``outdated`` (a document whose node changed at
    or after the file's latest time) or ``present``. Assets are never outdated.
    """
    folder = ["component", "nid", "path"]
    never = F.lit(None).cast("timestamp")
    documents = record_paths(tables).select(*folder, F.lit(True).alias("document"), never.alias("modified"))
    assets = asset_manifest_rows(tables, "").where(F.col("status") == PENDING)
    assets = assets.select("component", "nid", F.col("dst").alias("path"), F.lit(False).alias("document"), never.alias("modified"))
    listed = listing.select(
        "component", "nid", F.concat_ws("/", "component", "nid", "name").alias("path"), F.lit(None).cast("boolean").alias("document"), "modified"
    )
    paths = documents.unionByName(assets).unionByName(listed).groupBy(*folder).agg(
        F.max("document").alias("document"), F.max("modified").alias("modified")
    )
    changed = tables.table("node").groupBy("nid").agg(F.max("changed").alias("changed"))
    status = (
        F.when(F.col("document").isNull(), "leftover")
        .when(F.col("modified").isNull(), "missing")
        .when(F.col("document") & (F.col("changed") >= F.col("modified")), "outdated")
        .otherwise("present")
    )
    return paths.join(changed, "nid", "left").select(*folder, status.alias("status"))


OUTPUT_TREE_AUDIT_SQL = f"""
WITH expected AS (
  SELECT path, bool_or(document) AS document FROM (
    SELECT path, true AS document FROM ({DOCUMENT_PATHS_SQL})
    UNION ALL SELECT dst, false FROM ({ASSET_MANIFEST_SQL}) WHERE status = 'pending') GROUP BY path),
listed AS (
  SELECT component || '/' || nid || '/' || name AS path, max(modified) AS modified FROM output_listing GROUP BY 1),
paths AS (
  SELECT coalesce(e.path, l.path) AS path, e.path IS NOT NULL AS wanted, l.path IS NOT NULL AS found, document, modified
  FROM expected e FULL JOIN listed l ON e.path = l.path)
SELECT split_part(path, '/', 1) AS component, CAST(split_part(path, '/', 2) AS BIGINT) AS nid, path,
       CASE WHEN NOT found THEN 'missing' WHEN NOT wanted THEN 'leftover'
            WHEN document AND EXISTS (SELECT 1 FROM node n WHERE n.nid = CAST(split_part(path, '/', 2) AS BIGINT)
                                      AND n.changed >= modified) THEN 'outdated'
            ELSE 'present' END AS status
FROM paths
"""


def output_tree_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of the tree described by the ``output_listing`` table."""
    return audit_tree(SourceTables.parquet(spark, sf_dir), spark.read.parquet(f"{sf_dir}/output_listing.parquet"))
