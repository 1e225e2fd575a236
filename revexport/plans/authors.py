"""Author records: driven by author nodes, one record per revision (or per author).

An author is a ``node`` row whose type is exactly ``'author'``. Its revisions live in
``content_type_author``; every revision is exported whatever ``node.vid`` says, and an author
without revisions still gives one record, with a NULL ``vid``. The photo file id resolves to the
file's name, under which the photo is stored in the asset store's ``photo`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revexport.operators.lookups import lookup_files
from revexport.operators.revisions import ALL, CURRENT
from revexport.operators.selection import paginate
from revexport.plans.components import key_order
from revexport.sources.tables import SourceTables

AUTHOR_COLUMNS = (
    "nid", "vid", "full_name", "title", "data", "short_bio", "end_of_article_bio", "twitter",
    "img_path",
)

_REVISION_COLUMNS = {
    "field_author_title_value": "title",
    "field_contrib_bio_value": "data",
    "field_author_bio_value": "short_bio",
    "field_author_bio_short_value": "end_of_article_bio",
    "field_twitter_user_value": "twitter",
}


def author_nodes(node: DataFrame) -> DataFrame:
    """``nid, node_vid, full_name`` of node rows whose type is exactly ``'author'``."""
    return node.where(F.col("type") == F.lit("author")).select(
        "nid", F.col("vid").alias("node_vid"), F.col("title").alias("full_name")
    )


def author_revisions(tables: SourceTables, policy: str = ALL) -> DataFrame:
    """Author nodes left-joined to their revision rows.

    ``policy='all'`` keeps every revision; ``'current'`` only the revision the node names.
    Columns: ``nid, node_vid, full_name, vid`` and the raw revision columns.
    """
    people = author_nodes(tables.table("node"))
    revs = tables.table("content_type_author")
    if policy == ALL:
        return people.join(revs, "nid", "left")
    if policy == CURRENT:
        r = revs.withColumnRenamed("nid", "_rnid")
        j = people.join(r, (F.col("nid") == F.col("_rnid")) & (F.col("node_vid") == F.col("vid")), "left")
        return j.drop("_rnid")
    raise ValueError(f"unknown revision policy {policy!r}; use 'current' or 'all'")


def author_records(
    tables: SourceTables,
    policy: str = ALL,
    lo: int | None = None,
    hi: int | None = None,
    offset: int | None = None,
    number: int | None = None,
) -> DataFrame:
    """Author records with bio fields and photo file name; see :data:`AUTHOR_COLUMNS`.

    ``lo``/``hi`` select an inclusive node id range at the scans; ``offset``/``number`` a page
    of records ordered by ``nid`` then ``vid`` with NULL first.
    """
    t = tables.nid_between(lo, hi)
    df = author_revisions(t, policy)
    if offset or number is not None:
        df = paginate(df, key_order(), offset, number)
    df = lookup_files(df, "field_photo_fid", t.table("files"), {"filename": "img_path"})
    return df.select(
        "nid", "vid", "full_name", *[F.col(s).alias(d) for s, d in _REVISION_COLUMNS.items()], "img_path"
    )


def revision_history(tables: SourceTables) -> DataFrame:
    """Every revision of every author, marking the one its node names: ``is_current``."""
    df = author_revisions(tables, ALL)
    return df.select("nid", "vid", "full_name", (F.col("vid") == F.col("node_vid")).alias("is_current"))


def photo_lookup(tables: SourceTables) -> DataFrame:
    """Per author revision with a photo id: ``vid, nid, fid, filename, filepath``."""
    revs = tables.table("content_type_author").where(F.col("field_photo_fid").isNotNull())
    df = revs.select("vid", "nid", F.col("field_photo_fid").alias("fid"))
    return lookup_files(df, "fid", tables.table("files"), {"filename": "filename", "filepath": "filepath"})


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the source tables registered as views

AUTHOR_RECORDS_SQL = """
SELECT n.nid, r.vid, n.title AS full_name, r.field_author_title_value AS title,
       r.field_contrib_bio_value AS data, r.field_author_bio_value AS short_bio,
       r.field_author_bio_short_value AS end_of_article_bio,
       r.field_twitter_user_value AS twitter, f.filename AS img_path
FROM node n
LEFT JOIN content_type_author r ON r.nid = n.nid
LEFT JOIN files f ON f.fid = r.field_photo_fid
WHERE n.type = 'author'
"""

AUTHOR_RANGE_SQL = f"SELECT * FROM ({AUTHOR_RECORDS_SQL}) WHERE nid BETWEEN 1 AND 5000000"

AUTHOR_PAGE_SQL = f"SELECT * FROM ({AUTHOR_RECORDS_SQL}) ORDER BY nid, vid NULLS FIRST LIMIT 20 OFFSET 5"

AUTHOR_CURRENT_SQL = """
SELECT n.nid, r.vid, n.title AS full_name, r.field_author_title_value AS title,
       r.field_contrib_bio_value AS data, r.field_author_bio_value AS short_bio,
       r.field_author_bio_short_value AS end_of_article_bio,
       r.field_twitter_user_value AS twitter, f.filename AS img_path
FROM node n
LEFT JOIN content_type_author r ON r.nid = n.nid AND r.vid = n.vid
LEFT JOIN files f ON f.fid = r.field_photo_fid
WHERE n.type = 'author'
"""

REVISION_HISTORY_SQL = """
SELECT n.nid, r.vid, n.title AS full_name, r.vid = n.vid AS is_current
FROM node n LEFT JOIN content_type_author r ON r.nid = n.nid
WHERE n.type = 'author'
"""

PHOTO_LOOKUP_SQL = """
SELECT r.vid, r.nid, r.field_photo_fid AS fid, f.filename, f.filepath
FROM content_type_author r LEFT JOIN files f ON f.fid = r.field_photo_fid
WHERE r.field_photo_fid IS NOT NULL
"""


# ---------------------------------------------------------------------------------------------
# Jobs: (spark, folder of source tables) -> DataFrame


def _tables(spark, sf_dir: str) -> SourceTables:
    return SourceTables.parquet(spark, sf_dir)


def author_export(spark, sf_dir: str) -> DataFrame:
    """Every revision of every author with bio fields and photo file name."""
    return author_records(_tables(spark, sf_dir))


def author_export_range(spark, sf_dir: str, lo: int = 1, hi: int = 5_000_000) -> DataFrame:
    """Authors with ``lo <= nid <= hi``, all of their revisions."""
    return author_records(_tables(spark, sf_dir), lo=lo, hi=hi)


def author_export_page(spark, sf_dir: str, offset: int = 5, number: int | None = 20) -> DataFrame:
    """One page of author revisions ordered by ``nid`` then ``vid`` (NULL first)."""
    return author_records(_tables(spark, sf_dir), offset=offset, number=number)


def author_current(spark, sf_dir: str) -> DataFrame:
    """Each author once, with the revision its node names as current."""
    return author_records(_tables(spark, sf_dir), policy=CURRENT)


def author_revision_history(spark, sf_dir: str) -> DataFrame:
    return revision_history(_tables(spark, sf_dir))


def author_photo_lookup(spark, sf_dir: str) -> DataFrame:
    return photo_lookup(_tables(spark, sf_dir))
