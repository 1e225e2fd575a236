"""Article jobs: records, pages and ranges, revision views, field and credit views.

Each job takes a session and a folder of source tables and returns a DataFrame; the constants
ending in ``_SQL`` state the same results as plain SQL (DuckDB dialect) over the source tables
registered as views, and the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.functions.documents import document_path, json_document
from revexport.functions.text import decode_text, text_encoding
from revexport.operators import revisions as rv
from revexport.operators.bylines import author_names, collect_bylines, credit_counts, explode_bylines
from revexport.operators.fields import attach_field, dedup_field_rows
from revexport.plans.components import (
    ARTICLE,
    ARTICLE_COLUMNS,
    ARTICLE_FIELDS,
    ARTICLE_REVISIONS,
    component_keys,
    component_records,
    reduced_field,
    with_fields,
    with_master_image,
)
from revexport.sources.schemas import value_columns
from revexport.sources.tables import SourceTables

# ---------------------------------------------------------------------------------------------
# Reference SQL

# Body bytes as text: valid UTF-8 as is, anything else one character per byte (ISO-8859-1).
DECODE_BODY_SQL = (
    "CASE WHEN {b} IS NULL THEN NULL ELSE coalesce(try(decode({b})), array_to_string("
    "list_transform(range(0, octet_length({b})), lambda i: chr(('0x' || substr(hex({b}), 2 * i + 1, 2))::INTEGER)),"
    " '')) END"
)

# The chosen revision of each article: the node's vid when it is one of the article's
# revisions, else the highest; cur and title only in the first case.
ARTICLE_PICK_SQL = """
SELECT a.nid,
       coalesce(max(CASE WHEN a.vid = n.vid THEN a.vid END), max(a.vid)) AS vid,
       max(CASE WHEN a.vid = n.vid THEN a.vid END) AS cur,
       max(CASE WHEN a.vid = n.vid THEN n.title END) AS title,
       count(*) AS revisions
FROM content_type_article a LEFT JOIN node n ON n.nid = a.nid
GROUP BY a.nid
"""


def _first_row_sql(table: str, values: list[str]) -> str:
    order = ", ".join(f"{v} ASC NULLS FIRST" for v in values)
    return f"SELECT DISTINCT ON (nid, vid) * FROM {table} ORDER BY nid, vid, {order}"


def _article_records_sql(keys: str, extra: str = "") -> str:
    return f"""
WITH pick AS ({keys}),
body AS ({_first_row_sql('content_field_article_text', ['field_article_text_value', 'field_article_text_format'])}),
dek AS ({_first_row_sql('content_field_dek', ['field_dek_value'])}),
alt_title AS ({_first_row_sql('content_field_alternate_title', ['field_alternate_title_value'])}),
alt_dek AS ({_first_row_sql('content_field_alternate_dek', ['field_alternate_dek_value'])}),
social_title AS ({_first_row_sql('content_field_social_title', ['field_social_title_value'])}),
social_dek AS ({_first_row_sql('content_field_social_dek', ['field_social_dek_value'])}),
image AS ({_first_row_sql('content_field_master_image', ['field_master_image_fid', 'field_master_image_data'])}),
credits AS (
  SELECT nid, vid, list(field_byline_nid ORDER BY field_byline_nid)
         FILTER (WHERE field_byline_nid IS NOT NULL) AS ids
  FROM content_field_byline GROUP BY nid, vid)
SELECT p.nid, p.vid, {DECODE_BODY_SQL.format(b='body.field_article_text_value')} AS data,
       body.field_article_text_format AS data_format, p.title,
       dek.field_dek_value AS description, alt_title.field_alternate_title_value AS alt_title,
       alt_dek.field_alternate_dek_value AS alt_description,
       social_title.field_social_title_value AS social_title,
       social_dek.field_social_dek_value AS social_description,
       f.filename AS master_image_filename, f.filepath AS master_image_filepath,
       CASE WHEN len(c.ids) > 0 THEN c.ids END AS byline_ids{extra}
FROM pick p
LEFT JOIN body ON body.nid = p.nid AND body.vid = p.cur
LEFT JOIN dek ON dek.nid = p.nid AND dek.vid = p.cur
LEFT JOIN alt_title ON alt_title.nid = p.nid AND alt_title.vid = p.cur
LEFT JOIN alt_dek ON alt_dek.nid = p.nid AND alt_dek.vid = p.cur
LEFT JOIN social_title ON social_title.nid = p.nid AND social_title.vid = p.cur
LEFT JOIN social_dek ON social_dek.nid = p.nid AND social_dek.vid = p.cur
LEFT JOIN credits c ON c.nid = p.nid AND c.vid = p.cur
LEFT JOIN image m ON m.nid = p.nid AND m.vid = p.cur
LEFT JOIN files f ON f.fid = m.field_master_image_fid
"""


ARTICLE_RECORDS_SQL = _article_records_sql(ARTICLE_PICK_SQL)

ARTICLE_RANGE_SQL = f"SELECT * FROM ({ARTICLE_RECORDS_SQL}) WHERE nid BETWEEN 1 AND 5000000"

ARTICLE_PAGE_SQL = f"SELECT * FROM ({ARTICLE_RECORDS_SQL}) ORDER BY nid LIMIT 40 OFFSET 100"

ARTICLE_REVISION_RECORDS_SQL = _article_records_sql(
    """SELECT a.nid, a.vid, a.vid AS cur, n.title, coalesce(a.vid = n.vid, false) AS is_current
       FROM content_type_article a LEFT JOIN node n ON n.nid = a.nid""",
    extra=", p.is_current",
)

REVISION_MATCH_SQL = """
SELECT a.vid, a.nid, n.vid AS cur, n.title
FROM content_type_article a LEFT JOIN node n ON n.nid = a.nid AND n.vid = a.vid
"""

REVISION_COLLAPSE_SQL = f"SELECT nid, vid, cur, revisions FROM ({ARTICLE_PICK_SQL})"

REVISION_COUNTS_SQL = """
SELECT a.nid, count(*) AS revisions, min(a.vid) AS first_vid, max(a.vid) AS last_vid,
       max(n.vid) AS current_vid, coalesce(bool_or(a.vid = n.vid), false) AS current_is_revision,
       CASE WHEN max(n.vid) IS NOT NULL THEN count(*) FILTER (WHERE a.vid > n.vid) END AS newer_than_current
FROM content_type_article a LEFT JOIN node n ON n.nid = a.nid
GROUP BY a.nid
"""

ARTICLES_WITHOUT_NODE_SQL = """
SELECT a.nid, max(n.vid) AS node_vid, count(*) AS revisions, max(a.vid) AS max_vid
FROM content_type_article a LEFT JOIN node n ON n.nid = a.nid
GROUP BY a.nid
HAVING NOT coalesce(bool_or(a.vid = n.vid), false)
"""

BYLINE_COLLECT_SQL = """
SELECT nid, vid,
       CASE WHEN count(field_byline_nid) > 0 THEN
         list(field_byline_nid ORDER BY field_byline_nid) FILTER (WHERE field_byline_nid IS NOT NULL) END AS byline_ids,
       count(field_byline_nid) AS credits
FROM content_field_byline GROUP BY nid, vid
"""

ORDERED_BYLINES_SQL = """
SELECT nid, vid,
       CASE WHEN count(field_byline_nid) > 0 THEN
         list(field_byline_nid ORDER BY delta, field_byline_nid) FILTER (WHERE field_byline_nid IS NOT NULL) END AS byline_ids
FROM content_field_byline GROUP BY nid, vid
"""

VERSIONED_FIELDS_SQL = f"""
WITH r AS ({_article_records_sql(ARTICLE_PICK_SQL, extra=", m.field_master_image_fid AS master_image_fid")})
SELECT nid, vid, description, data, data_format, alt_title, alt_description, social_title,
       social_description, master_image_fid FROM r
"""

IMAGE_LOOKUP_SQL = f"""
WITH r AS ({_article_records_sql(ARTICLE_PICK_SQL, extra=", m.field_master_image_fid AS master_image_fid")})
SELECT nid, master_image_fid AS fid, master_image_filename AS filename,
       master_image_filepath AS filepath
FROM r WHERE master_image_fid IS NOT NULL
"""

JSON_DOCUMENTS_SQL = f"""
WITH r AS ({ARTICLE_RECORDS_SQL})
SELECT nid, vid, CAST(to_json({{'alt_description': alt_description, 'alt_title': alt_title,
  'byline_ids': byline_ids, 'data': data, 'data_format': data_format, 'description': description,
  'master_image_filename': master_image_filename, 'master_image_filepath': master_image_filepath,
  'nid': nid, 'social_description': social_description, 'social_title': social_title,
  'title': title, 'vid': vid}}) AS VARCHAR) AS json
FROM r
"""

ARTICLE_BYLINES_RESOLVED_SQL = f"""
WITH r AS ({ARTICLE_RECORDS_SQL}),
e AS (SELECT nid, vid, generate_subscripts(byline_ids, 1) - 1 AS position, unnest(byline_ids) AS author_nid
      FROM r WHERE byline_ids IS NOT NULL)
SELECT e.nid, e.vid, e.position, e.author_nid, n.title AS full_name
FROM e LEFT JOIN node n ON n.nid = e.author_nid AND n.type = 'author'
"""

AUTHOR_CREDIT_COUNTS_SQL = f"""
WITH r AS ({ARTICLE_RECORDS_SQL}),
e AS (SELECT nid, unnest(byline_ids) AS author_nid FROM r WHERE byline_ids IS NOT NULL)
SELECT e.author_nid, any_value(n.title) AS full_name, count(DISTINCT e.nid) AS articles,
       count(*) AS credits
FROM e LEFT JOIN node n ON n.nid = e.author_nid AND n.type = 'author'
GROUP BY e.author_nid
"""

AUTHORS_WITHOUT_CREDITS_SQL = f"""
WITH r AS ({ARTICLE_RECORDS_SQL}),
credited AS (SELECT DISTINCT unnest(byline_ids) AS author_nid FROM r WHERE byline_ids IS NOT NULL)
SELECT n.nid, n.title AS full_name FROM node n
WHERE n.type = 'author' AND n.nid NOT IN (SELECT author_nid FROM credited)
"""

STALE_DOCUMENT_PATHS_SQL = f"""
WITH p AS ({ARTICLE_PICK_SQL})
SELECT a.nid, a.vid, 'article/' || a.nid || '/' || a.vid || '.orig.json' AS path
FROM content_type_article a JOIN p ON p.nid = a.nid
WHERE a.vid <> p.vid
"""

FIELD_ROW_DEDUP_SQL = """
SELECT nid, vid,
       CASE WHEN count(*) > count(field_dek_value) THEN NULL ELSE min(field_dek_value) END AS field_dek_value,
       count(*) AS rows
FROM content_field_dek GROUP BY nid, vid
"""

NORMALIZE_TEXT_SQL = f"""
SELECT nid, vid, {DECODE_BODY_SQL.format(b='field_article_text_value')} AS text,
       CASE WHEN field_article_text_value IS NULL THEN NULL
            WHEN try(decode(field_article_text_value)) IS NOT NULL THEN 'utf-8'
            ELSE 'latin-1' END AS encoding
FROM content_field_article_text
"""

# ---------------------------------------------------------------------------------------------
# Library functions over SourceTables


def article_records(tables: SourceTables, lo=None, hi=None, offset=None, number=None) -> DataFrame:
    """One record per article: its chosen revision's fields, image file and sorted byline ids."""
    return component_records(tables, ARTICLE, lo, hi, offset, number)


def article_revision_records(tables: SourceTables) -> DataFrame:
    """One record per article revision with its own field values, plus ``is_current``."""
    return component_records(tables, ARTICLE_REVISIONS)


def versioned_field_values(tables: SourceTables) -> DataFrame:
    """Per article: the chosen revision's single-valued field values and master image id."""
    t, keys = component_keys(tables, ARTICLE)
    df = attach_field(keys, reduced_field(t, "content_field_master_image"), {"field_master_image_fid": "master_image_fid"})
    df = with_fields(t, df, ARTICLE_FIELDS)
    return df.select(
        "nid", "vid", "description", "data", "data_format", "alt_title", "alt_description",
        "social_title", "social_description", "master_image_fid",
    )


def image_lookup_rows(tables: SourceTables) -> DataFrame:
    """Per article with a master image id: the id and its file's name and path."""
    _, keys = component_keys(tables, ARTICLE)
    df = with_master_image(tables, keys)
    return df.where(F.col("master_image_fid").isNotNull()).select(
        "nid",
        F.col("master_image_fid").alias("fid"),
        F.col("master_image_filename").alias("filename"),
        F.col("master_image_filepath").alias("filepath"),
    )


def article_json_documents(records: DataFrame) -> DataFrame:
    """``nid, vid, json``: each record as one JSON object with sorted keys and explicit nulls."""
    return records.select("nid", "vid", json_document(ARTICLE_COLUMNS).alias("json"))


def resolved_bylines(records: DataFrame, node: DataFrame) -> DataFrame:
    """One row per credit: ``nid, vid, position, author_nid, full_name`` (NULL for non-authors)."""
    return explode_bylines(records).join(author_names(node), "author_nid", "left").select(
        "nid", "vid", "position", "author_nid", "full_name"
    )


def credited_author_counts(records: DataFrame, node: DataFrame) -> DataFrame:
    """Per credited id: ``author_nid, full_name, articles, credits``."""
    return credit_counts(records).join(author_names(node), "author_nid", "left").select(
        "author_nid", "full_name", "articles", "credits"
    )


def uncredited_authors(records: DataFrame, node: DataFrame) -> DataFrame:
    """Author nodes no record credits: ``nid, full_name``.

    Credited ids are reduced to distinct values map-side before the anti-join, so the house
    author's many credits become one row per partition.
    """
    credited = explode_bylines(records).select("author_nid").distinct()
    people = author_names(node)
    return people.join(credited, "author_nid", "left_anti").select(
        F.col("author_nid").alias("nid"), "full_name"
    )


def stale_paths(tables: SourceTables) -> DataFrame:
    """Document addresses of article revisions other than the exported one."""
    revs = tables.table("content_type_article").select("nid", "vid")
    chosen = rv.collapse_revisions(revs, tables.table("node")).select("nid", F.col("vid").alias("_chosen"))
    return (
        revs.join(chosen, "nid")
        .where(F.col("vid") != F.col("_chosen"))
        .select("nid", "vid", document_path("article", F.col("nid"), F.col("vid")).alias("path"))
    )


def normalized_text(article_text: DataFrame) -> DataFrame:
    """Per body row: ``nid, vid, text, encoding`` decoded from the stored bytes."""
    raw = F.col("field_article_text_value")
    return article_text.select("nid", "vid", decode_text(raw).alias("text"), text_encoding(raw).alias("encoding"))


# ---------------------------------------------------------------------------------------------
# Jobs: (spark, folder of source tables) -> DataFrame


def _tables(spark: SparkSession, sf_dir: str) -> SourceTables:
    return SourceTables.parquet(spark, sf_dir)


def article_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each article's current revision as one flat record (the document content)."""
    return article_records(_tables(spark, sf_dir))


def article_export_range(spark: SparkSession, sf_dir: str, lo: int = 1, hi: int = 5_000_000) -> DataFrame:
    """Articles with ``lo <= nid <= hi``; the range reaches every source scan."""
    return article_records(_tables(spark, sf_dir), lo=lo, hi=hi)


def article_export_page(spark: SparkSession, sf_dir: str, offset: int = 100, number: int | None = 40) -> DataFrame:
    """One page of articles ordered by ``nid``: skip ``offset``, then take ``number``."""
    return article_records(_tables(spark, sf_dir), offset=offset, number=number)


def article_revision_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    return article_revision_records(_tables(spark, sf_dir))


def revision_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return rv.match_revisions(t.table("content_type_article"), t.table("node"))


def revision_collapse(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return rv.collapse_revisions(t.table("content_type_article"), t.table("node")).select(
        "nid", "vid", "cur", "revisions"
    )


def revision_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return rv.revision_counts(t.table("content_type_article"), t.table("node"))


def articles_without_node(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return rv.entities_without_current(t.table("content_type_article"), t.table("node"))


def versioned_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    return versioned_field_values(_tables(spark, sf_dir))


def image_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return image_lookup_rows(_tables(spark, sf_dir))


def byline_collect(spark: SparkSession, sf_dir: str) -> DataFrame:
    return collect_bylines(_tables(spark, sf_dir).table("content_field_byline"))


def ordered_bylines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return collect_bylines(_tables(spark, sf_dir).table("content_field_byline"), "position").drop("credits")


def json_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return article_json_documents(article_records(_tables(spark, sf_dir)))


def article_bylines_resolved(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return resolved_bylines(article_records(t), t.table("node"))


def author_credit_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return credited_author_counts(article_records(t), t.table("node"))


def authors_without_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return uncredited_authors(article_records(t), t.table("node"))


def stale_document_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stale_paths(_tables(spark, sf_dir))


def field_row_dedup(spark: SparkSession, sf_dir: str, table: str = "content_field_dek") -> DataFrame:
    """A single-valued field table reduced to one row per revision, with its source row count."""
    return dedup_field_rows(_tables(spark, sf_dir).table(table), value_columns(table), count_column="rows")


def normalize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return normalized_text(_tables(spark, sf_dir).table("content_field_article_text"))
