"""Addressed documents of every registered component, ready for a document sink.

A document is one JSON object per record, addressed ``<component>/<nid>/<vid>.orig.json``.
Keys are sorted, NULL values are written as null and byline ids as an array of integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.functions.documents import document_path, json_document
from revexport.plans.articles import ARTICLE_RECORDS_SQL, article_records
from revexport.plans.authors import AUTHOR_COLUMNS, AUTHOR_RECORDS_SQL, author_records, author_revisions
from revexport.plans.components import ARTICLE, ARTICLE_COLUMNS, component_keys
from revexport.sources.tables import SourceTables


def addressed(records: DataFrame, component: str, columns) -> DataFrame:
    """``component, nid, vid, path, json`` of ``records``; ``json`` holds ``columns``."""
    return records.select(
        F.lit(component).alias("component"),
        "nid",
        "vid",
        document_path(component, F.col("nid"), F.col("vid")).alias("path"),
        json_document(columns).alias("json"),
    )


def all_documents(
    tables: SourceTables,
    lo: int | None = None,
    hi: int | None = None,
    offset: int | None = None,
    number: int | None = None,
) -> DataFrame:
    """Documents of articles and authors; a range or page applies to each component separately."""
    articles = addressed(article_records(tables, lo, hi, offset, number), "article", ARTICLE_COLUMNS)
    authors = addressed(author_records(tables, lo=lo, hi=hi, offset=offset, number=number), "author", AUTHOR_COLUMNS)
    return articles.unionByName(authors)


def record_paths(tables: SourceTables) -> DataFrame:
    """``component, nid, vid, path`` of every article and author record.

    Needs only the records' keys, so no field table is read.
    """
    _, keys = component_keys(tables, ARTICLE)
    arts = keys.select(F.lit("article").alias("component"), "nid", "vid")
    auth = author_revisions(tables).select(F.lit("author").alias("component"), "nid", "vid")
    both = arts.unionByName(auth)
    return both.withColumn("path", document_path(F.col("component"), F.col("nid"), F.col("vid")))


ALL_DOCUMENTS_SQL = f"""
WITH a AS ({ARTICLE_RECORDS_SQL}), u AS ({AUTHOR_RECORDS_SQL})
SELECT 'article' AS component, nid, vid,
       'article/' || nid || '/' || coalesce(CAST(vid AS VARCHAR), 'None') || '.orig.json' AS path,
       CAST(to_json({{'alt_description': alt_description, 'alt_title': alt_title,
         'byline_ids': byline_ids, 'data': data, 'data_format': data_format,
         'description': description, 'master_image_filename': master_image_filename,
         'master_image_filepath': master_image_filepath, 'nid': nid,
         'social_description': social_description, 'social_title': social_title,
         'title': title, 'vid': vid}}) AS VARCHAR) AS json
FROM a
UNION ALL
SELECT 'author', nid, vid,
       'author/' || nid || '/' || coalesce(CAST(vid AS VARCHAR), 'None') || '.orig.json',
       CAST(to_json({{'data': data, 'end_of_article_bio': end_of_article_bio,
         'full_name': full_name, 'img_path': img_path, 'nid': nid, 'short_bio': short_bio,
         'title': title, 'twitter': twitter, 'vid': vid}}) AS VARCHAR)
FROM u
"""

DOCUMENT_PATHS_SQL = f"SELECT component, nid, vid, path FROM ({ALL_DOCUMENTS_SQL})"


def all_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every article and author record as an addressed JSON document."""
    return all_documents(SourceTables.parquet(spark, sf_dir))


def document_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document address of every article and author record."""
    return record_paths(SourceTables.parquet(spark, sf_dir))
