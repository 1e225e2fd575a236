"""Source audits and export summaries: dangling references, unreachable and orphan field rows,
duplicates, unused files, per-type inventory, and exact and approximate export counts.

Every audit is an aggregate or a join over whole tables. Join inputs are reduced to distinct
keys or counts first (map-side), so repeated rows and hot keys shrink before their shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.operators.fields import duplicate_rows
from revexport.operators.revisions import collapse_revisions
from revexport.plans.articles import ARTICLE_PICK_SQL, ARTICLE_RECORDS_SQL, article_records
from revexport.plans.authors import AUTHOR_RECORDS_SQL, author_records
from revexport.sources.schemas import FIELD_TABLES, SINGLE_VALUED_FIELDS, value_columns
from revexport.sources.tables import SourceTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def dangling_files(tables: SourceTables) -> DataFrame:
    """File ids used by master images or author photos (any revision) that name no file."""
    image = tables.table("content_field_master_image").select(
        F.lit("master_image").alias("source"), "nid", "vid", F.col("field_master_image_fid").alias("fid")
    )
    photo = tables.table("content_type_author").select(
        F.lit("author_photo").alias("source"), "nid", "vid", F.col("field_photo_fid").alias("fid")
    )
    used = image.unionByName(photo).where(F.col("fid").isNotNull()).distinct()
    known = tables.table("files").select("fid")
    return used.join(known, "fid", "left_anti").select("source", "nid", "vid", "fid")


def dangling_bylines(tables: SourceTables) -> DataFrame:
    """Credits naming a node that is not of type ``'author'`` or does not exist, with counts."""
    credits = (
        tables.table("content_field_byline")
        .where(F.col("field_byline_nid").isNotNull())
        .groupBy("nid", "vid", F.col("field_byline_nid").alias("author_nid"))
        .agg(F.count(F.lit(1)).alias("credits"))
    )
    targets = tables.table("node").select(F.col("nid").alias("author_nid"), F.col("type").alias("target_type"))
    return (
        credits.join(targets, "author_nid", "left")
        .where(F.col("target_type").isNull() | (F.col("target_type") != F.lit("author")))
        .select("nid", "vid", "author_nid", "target_type", "credits")
    )


def _field_row_keys(tables: SourceTables) -> DataFrame:
    """``table, nid, vid`` of every row of every per-field table, repeated rows kept."""
    return _union([tables.table(n).select(F.lit(n).alias("table"), "nid", "vid") for n in FIELD_TABLES])


def _per_table(tables: SourceTables, counted: DataFrame, flag: str, name: str) -> DataFrame:
    """One row per field table: all its rows and those with ``flag`` set, 0 for an empty table."""
    sums = counted.groupBy("table").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col(flag), 1).otherwise(0)).alias(name)
    )
    names = tables.spark.createDataFrame([(n,) for n in FIELD_TABLES], "table string")
    return names.join(sums, "table", "left").select(
        "table",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce(name, F.lit(0)).cast("long").alias(name),
    )


def unreachable_fields(tables: SourceTables) -> DataFrame:
    """Per field table: all rows, and rows of article revisions other than the exported one.

    The row keys of all field tables meet the article revisions in one join, so the revision
    resolution is planned once, not once per table.
    """
    revs = tables.table("content_type_article").select("nid", "vid")
    chosen = collapse_revisions(revs, tables.table("node")).select("nid", F.col("cur").alias("_cur"))
    marked = revs.join(chosen, "nid").select(
        "nid", "vid", F.coalesce(F.col("vid") != F.col("_cur"), F.lit(True)).alias("_unreachable")
    )
    counted = _field_row_keys(tables).join(marked, ["nid", "vid"], "left").select(
        "table", F.coalesce(F.col("_unreachable"), F.lit(False)).alias("_unreachable")
    )
    return _per_table(tables, counted, "_unreachable", "unreachable_rows")


def orphan_fields(tables: SourceTables) -> DataFrame:
    """Per field table: all rows, and rows whose ``(nid, vid)`` is no article revision."""
    revs = tables.table("content_type_article").select("nid", "vid", F.lit(True).alias("_known"))
    counted = _field_row_keys(tables).join(revs, ["nid", "vid"], "left").select(
        "table", F.col("_known").isNull().alias("_orphan")
    )
    return _per_table(tables, counted, "_orphan", "orphan_rows")


def duplicate_fields(tables: SourceTables) -> DataFrame:
    """Revisions with several rows in a single-valued field table, and their distinct values."""
    return _union([duplicate_rows(tables.table(n), n, value_columns(n)) for n in SINGLE_VALUED_FIELDS])


def unused_files(tables: SourceTables) -> DataFrame:
    """Files no master image or author photo uses in any revision."""
    image = tables.table("content_field_master_image").select(F.col("field_master_image_fid").alias("fid"))
    photo = tables.table("content_type_author").select(F.col("field_photo_fid").alias("fid"))
    used = image.unionByName(photo).where(F.col("fid").isNotNull()).distinct()
    files = tables.table("files").select("fid", "filepath", "filesize", "status")
    return files.join(used, "fid", "left_anti")


def type_inventory(node: DataFrame) -> DataFrame:
    """Per node type: node count, published count, first creation and last change."""
    return node.groupBy("type").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum(F.when(F.col("status") == 1, 1).otherwise(0)).cast("long").alias("published"),
        F.min("created").alias("first_created"),
        F.max("changed").alias("last_changed"),
    )


def _metrics(component: str, row: DataFrame) -> DataFrame:
    cols = [c for c in row.columns]
    return row.unpivot([], cols, "metric", "value").select(
        F.lit(component).alias("component"), "metric", F.col("value").cast("long").alias("value")
    )


def summary(tables: SourceTables) -> DataFrame:
    """The nine counts describing one full export run, as ``component, metric, value`` rows."""
    recs = article_records(tables)
    nonempty = F.col("master_image_filepath").isNotNull() & (F.col("master_image_filepath") != "")
    art = recs.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("byline_ids").isNull(), 1).otherwise(0)).alias("null_byline_ids"),
        F.sum(F.when(F.col("data").isNotNull(), 1).otherwise(0)).alias("with_body"),
        F.sum(F.when(nonempty, 1).otherwise(0)).alias("with_image_path"),
    )
    revs = tables.table("content_type_article")
    keys = collapse_revisions(revs.select("nid", "vid"), tables.table("node"))
    extra = keys.agg(
        F.sum("revisions").alias("revisions"),
        F.sum(F.when(F.col("cur").isNull(), 1).otherwise(0)).alias("without_node"),
    )
    auth = author_records(tables)
    has_photo = F.col("img_path").isNotNull() & (F.col("img_path") != "")
    auth_row = auth.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("vid").isNull(), 1).otherwise(0)).alias("null_vid"),
        F.count_distinct(F.when(has_photo, F.col("nid"))).alias("with_photo"),
    )
    parts = [_metrics("article", art), _metrics("article", extra), _metrics("author", auth_row)]
    order = ["records", "revisions", "without_node", "null_byline_ids", "with_body", "with_image_path",
             "null_vid", "with_photo"]
    out = _union(parts).fillna(0, subset=["value"])
    return out.orderBy(F.col("component"), F.array_position(F.array(*[F.lit(m) for m in order]), F.col("metric")))


# Relative standard deviation asked of the distinct-count sketches: four standard errors stay
# within 2% of the exact count.
APPROX_RSD = 0.005


def approx_summary(tables: SourceTables, rsd: float = APPROX_RSD) -> DataFrame:
    """Sketch-based distinct counts over whole tables, one pass each, no shuffle of values."""
    a = tables.table("content_type_article").agg(F.approx_count_distinct("nid", rsd).alias("articles"))
    b = tables.table("content_field_byline").agg(
        F.approx_count_distinct("field_byline_nid", rsd).alias("credited_authors")
    )
    m = tables.table("content_field_master_image").agg(
        F.approx_count_distinct("field_master_image_fid", rsd).alias("image_fids")
    )
    f = tables.table("files").agg(F.approx_count_distinct("filepath", rsd).alias("filepaths"))
    rows = [
        df.select(F.lit(df.columns[0]).alias("metric"), F.col(df.columns[0]).cast("double").alias("value"))
        for df in (a, b, m, f)
    ]
    return _union(rows)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)

DANGLING_FILE_REFS_SQL = """
SELECT DISTINCT source, nid, vid, fid FROM (
  SELECT 'master_image' AS source, nid, vid, field_master_image_fid AS fid FROM content_field_master_image
  UNION ALL
  SELECT 'author_photo', nid, vid, field_photo_fid FROM content_type_author) u
WHERE fid IS NOT NULL AND fid NOT IN (SELECT fid FROM files)
"""

DANGLING_BYLINE_REFS_SQL = """
SELECT b.nid, b.vid, b.field_byline_nid AS author_nid, any_value(n.type) AS target_type, count(*) AS credits
FROM content_field_byline b LEFT JOIN node n ON n.nid = b.field_byline_nid
WHERE b.field_byline_nid IS NOT NULL AND (n.type IS NULL OR n.type <> 'author')
GROUP BY b.nid, b.vid, b.field_byline_nid
"""


def _per_table_sql(select_for_table: str) -> str:
    return "\nUNION ALL\n".join(select_for_table.format(t=t) for t in FIELD_TABLES)


UNREACHABLE_FIELD_VALUES_SQL = f"""
WITH p AS ({ARTICLE_PICK_SQL})
""" + _per_table_sql(
    "SELECT '{t}' AS \"table\", count(*) AS rows, "
    "count(*) FILTER (WHERE a.vid IS NOT NULL AND (p.cur IS NULL OR f.vid <> p.cur)) AS unreachable_rows "
    "FROM {t} f LEFT JOIN content_type_article a ON a.nid = f.nid AND a.vid = f.vid "
    "LEFT JOIN p ON p.nid = a.nid"
)

ORPHAN_FIELD_ROWS_SQL = _per_table_sql(
    "SELECT '{t}' AS \"table\", count(*) AS rows, count(*) FILTER (WHERE a.vid IS NULL) AS orphan_rows "
    "FROM {t} f LEFT JOIN content_type_article a ON a.nid = f.nid AND a.vid = f.vid"
)

DUPLICATE_FIELD_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", nid, vid, count(*) AS rows, "
    f"count(DISTINCT ({', '.join(value_columns(t))}, 0)) AS distinct_values "
    f"FROM {t} GROUP BY nid, vid HAVING count(*) > 1"
    for t in SINGLE_VALUED_FIELDS
)

UNREFERENCED_FILES_SQL = """
SELECT fid, filepath, filesize, status FROM files
WHERE fid NOT IN (SELECT field_master_image_fid FROM content_field_master_image WHERE field_master_image_fid IS NOT NULL)
  AND fid NOT IN (SELECT field_photo_fid FROM content_type_author WHERE field_photo_fid IS NOT NULL)
"""

CONTENT_TYPE_INVENTORY_SQL = """
SELECT type, count(*) AS nodes, count(*) FILTER (WHERE status = 1) AS published,
       min(created) AS first_created, max(changed) AS last_changed
FROM node GROUP BY type
"""

EXPORT_SUMMARY_SQL = f"""
WITH a AS ({ARTICLE_RECORDS_SQL}), p AS ({ARTICLE_PICK_SQL}), u AS ({AUTHOR_RECORDS_SQL})
SELECT 'article' AS component, 'records' AS metric, (SELECT count(*) FROM a) AS value
UNION ALL SELECT 'article', 'revisions', (SELECT count(*) FROM content_type_article)
UNION ALL SELECT 'article', 'without_node', (SELECT count(*) FROM p WHERE cur IS NULL)
UNION ALL SELECT 'article', 'null_byline_ids', (SELECT count(*) FROM a WHERE byline_ids IS NULL)
UNION ALL SELECT 'article', 'with_body', (SELECT count(*) FROM a WHERE data IS NOT NULL)
UNION ALL SELECT 'article', 'with_image_path', (SELECT count(*) FROM a WHERE master_image_filepath <> '')
UNION ALL SELECT 'author', 'records', (SELECT count(*) FROM u)
UNION ALL SELECT 'author', 'null_vid', (SELECT count(*) FROM u WHERE vid IS NULL)
UNION ALL SELECT 'author', 'with_photo', (SELECT count(DISTINCT nid) FROM u WHERE img_path <> '')
"""


# ---------------------------------------------------------------------------------------------
# Jobs


def _tables(spark: SparkSession, sf_dir: str) -> SourceTables:
    return SourceTables.parquet(spark, sf_dir)


def dangling_file_refs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dangling_files(_tables(spark, sf_dir))


def dangling_byline_refs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dangling_bylines(_tables(spark, sf_dir))


def unreachable_field_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unreachable_fields(_tables(spark, sf_dir))


def orphan_field_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return orphan_fields(_tables(spark, sf_dir))


def duplicate_field_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return duplicate_fields(_tables(spark, sf_dir))


def unreferenced_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unused_files(_tables(spark, sf_dir))


def content_type_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return type_inventory(_tables(spark, sf_dir).table("node"))


def export_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary(_tables(spark, sf_dir))


def approx_export_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_summary(_tables(spark, sf_dir))
