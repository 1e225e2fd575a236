"""User-defined components: export any content type described by a :class:`ComponentSpec`.

The spec names the revision table, the field tables and their output names, and the revision
policy; selection by id range or page, document addresses and JSON rules are those of articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revexport.functions.documents import document_path
from revexport.operators.assets import sync_assets
from revexport.operators.sinks import write_document_tree
from revexport.plans.components import ComponentSpec, FieldSpec, component_documents, component_records
from revexport.sources.schemas import table_schema
from revexport.sources.tables import SourceTables


def spec_records_with_paths(tables: SourceTables, spec: ComponentSpec, **selection) -> DataFrame:
    """The spec's records, after its transform, with each record's document ``path``."""
    recs = component_records(tables, spec, **selection)
    if spec.transform:
        recs = spec.transform(recs)
    return recs.withColumn("path", document_path(spec.name, F.col("nid"), F.col("vid")))


def run_component_export(tables: SourceTables, spec: ComponentSpec, out_root: str, **selection) -> DataFrame:
    """Write the spec's documents under ``out_root``, then copy the assets its hook names.

    Returns ``kind, path, status, error`` rows for documents and assets alike.
    """
    records = component_records(tables, spec, **selection)
    docs = component_documents(records, spec)
    status = write_document_tree(docs, out_root).select(F.lit("document").alias("kind"), "path", "status", "error")
    if spec.assets is None:
        return status
    copied = sync_assets(spec.assets(records), out_root).select(
        F.lit("asset").alias("kind"), F.col("dst").alias("path"), "status", "error"
    )
    return status.unionByName(copied)


# An example spec: headlines with their description and social title.
HEADLINE = ComponentSpec(
    name="headline",
    revision_table="content_type_article",
    fields=(
        FieldSpec("content_field_dek", {"field_dek_value": "description"}),
        FieldSpec("content_field_social_title", {"field_social_title_value": "social_title"}),
    ),
    policy="current",
)

HEADLINE_SQL = """
WITH pick AS (
  SELECT a.nid,
         coalesce(max(CASE WHEN a.vid = n.vid THEN a.vid END), max(a.vid)) AS vid,
         max(CASE WHEN a.vid = n.vid THEN a.vid END) AS cur,
         max(CASE WHEN a.vid = n.vid THEN n.title END) AS title
  FROM content_type_article a LEFT JOIN node n ON n.nid = a.nid GROUP BY a.nid),
dek AS (SELECT DISTINCT ON (nid, vid) * FROM content_field_dek ORDER BY nid, vid, field_dek_value NULLS FIRST),
st AS (SELECT DISTINCT ON (nid, vid) * FROM content_field_social_title
       ORDER BY nid, vid, field_social_title_value NULLS FIRST)
SELECT p.nid, p.vid, p.title, dek.field_dek_value AS description,
       st.field_social_title_value AS social_title,
       'headline/' || p.nid || '/' || p.vid || '.orig.json' AS path
FROM pick p
LEFT JOIN dek ON dek.nid = p.nid AND dek.vid = p.cur
LEFT JOIN st ON st.nid = p.nid AND st.vid = p.cur
"""


# An example of a content type with tables of its own: blog posts.
BLOGPOST = ComponentSpec(
    name="blogpost",
    node_type="blogpost",
    revision_table="content_type_blogpost",
    revision_columns={"field_blog_section_value": "section", "field_hide_comments_value": "hide_comments"},
    fields=(
        FieldSpec("content_field_short_body", {"field_short_body_value": "short_body"}),
        FieldSpec("content_field_related_articles", {"field_related_articles_nid": "related_ids"}, many=True),
    ),
    schemas={
        "content_type_blogpost": table_schema(
            ("vid", T.LongType()), ("nid", T.LongType()), ("field_blog_section_value", T.StringType()), ("field_hide_comments_value", T.LongType())
        ),
        "content_field_short_body": table_schema(("nid", T.LongType()), ("vid", T.LongType()), ("field_short_body_value", T.StringType())),
        "content_field_related_articles": table_schema(
            ("nid", T.LongType()), ("vid", T.LongType()), ("delta", T.LongType()), ("field_related_articles_nid", T.LongType())
        ),
    },
)

BLOGPOST_SQL = """
WITH posts AS (SELECT b.* FROM content_type_blogpost b SEMI JOIN (SELECT nid FROM node WHERE type = 'blogpost') n ON n.nid = b.nid),
pick AS (
  SELECT b.nid,
         coalesce(max(CASE WHEN b.vid = n.vid THEN b.vid END), max(b.vid)) AS vid,
         max(CASE WHEN b.vid = n.vid THEN b.vid END) AS cur,
         max(CASE WHEN b.vid = n.vid THEN n.title END) AS title
  FROM posts b LEFT JOIN node n ON n.nid = b.nid GROUP BY b.nid),
body AS (SELECT DISTINCT ON (nid, vid) * FROM content_field_short_body ORDER BY nid, vid, field_short_body_value NULLS FIRST),
related AS (
  SELECT nid, vid, list(field_related_articles_nid ORDER BY field_related_articles_nid) AS related_ids
  FROM content_field_related_articles WHERE field_related_articles_nid IS NOT NULL GROUP BY nid, vid)
SELECT p.nid, p.vid, p.title, b.field_blog_section_value AS section, b.field_hide_comments_value AS hide_comments,
       body.field_short_body_value AS short_body, related.related_ids,
       'blogpost/' || p.nid || '/' || p.vid || '.orig.json' AS path
FROM pick p
JOIN posts b ON b.nid = p.nid AND b.vid = p.vid
LEFT JOIN body ON body.nid = p.nid AND body.vid = p.cur
LEFT JOIN related ON related.nid = p.nid AND related.vid = p.cur
"""


def custom_component(spark: SparkSession, sf_dir: str, spec: ComponentSpec = HEADLINE) -> DataFrame:
    """Records of a user-defined component with their document paths."""
    return spec_records_with_paths(SourceTables.parquet(spark, sf_dir), spec)
