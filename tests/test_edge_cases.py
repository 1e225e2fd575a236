"""Hand-written cases: current-revision choice, missing nodes, bylines, selection, documents."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from revexport.operators.selection import paginate
from revexport.plans.articles import article_records
from revexport.plans.assets import volume
from revexport.plans.authors import author_records
from revexport.plans.documents import all_documents
from tests.edge_tables import DEK, T0, edge_tables


def _by_nid(df):
    return {r["nid"]: r.asDict() for r in df.collect()}


def test_article_records(spark):
    recs = _by_nid(article_records(edge_tables(spark)))
    assert sorted(recs) == [1, 2, 3, 4, 4294967295]
    one = recs[1]
    assert (one["vid"], one["title"], one["description"]) == (11, "Full", "dek")
    assert one["byline_ids"] == [101, 101, 102]  # duplicates kept, NULL skipped, sorted
    assert (one["master_image_filename"], one["master_image_filepath"]) == ("upload.jpg", "files/images/a.b.jpg")
    assert recs[2]["byline_ids"] is None  # no usable credit gives NULL, not []
    three = recs[3]
    assert (three["vid"], three["description"], three["byline_ids"]) == (31, "current", [103])
    assert three["master_image_filepath"] is None  # dangling file id
    four = recs[4]  # no node row: highest revision, nothing reachable
    assert (four["vid"], four["title"], four["description"], four["byline_ids"]) == (41, None, None, None)
    big = recs[4294967295]
    assert (big["vid"], big["title"], big["description"]) == (51, "Café “quoted”", "")


def test_author_records_every_revision(spark):
    rows = {(r["nid"], r["vid"]): r for r in author_records(edge_tables(spark)).collect()}
    assert sorted(rows, key=lambda k: (k[0], k[1] or 0)) == [(101, 1011), (102, 1020), (102, 1021), (103, None)]
    a = rows[(101, 1011)]
    assert (a["data"], a["short_bio"], a["end_of_article_bio"], a["img_path"]) == ("long", "medium", "short", "face.png")
    assert rows[(103, None)]["full_name"] == "C. Three"


@pytest.mark.parametrize(
    "lo,hi,expected",
    [(2, 3, [2, 3]), (3, 2, []), (4294967295, 4294967295, [4294967295]), (None, 1, [1])],
)
def test_article_range(spark, lo, hi, expected):
    recs = article_records(edge_tables(spark), lo=lo, hi=hi)
    assert sorted(r["nid"] for r in recs.collect()) == expected


def test_author_range_keeps_all_revisions(spark):
    recs = author_records(edge_tables(spark), lo=102, hi=102)
    assert sorted(r["vid"] for r in recs.collect()) == [1020, 1021]


@pytest.mark.parametrize(
    "offset,number,expected",
    [(1, 2, [2, 3]), (4, None, [4294967295]), (0, 0, []), (0, None, [1, 2, 3, 4, 4294967295])],
)
def test_article_pages(spark, offset, number, expected):
    recs = article_records(edge_tables(spark), offset=offset, number=number)
    assert sorted(r["nid"] for r in recs.collect()) == expected


def test_negative_page_is_an_error(spark):
    with pytest.raises(ValueError):
        article_records(edge_tables(spark), offset=-1, number=2)


def test_deep_page_numbers_rows_without_one_task(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "nid")
    page = paginate(df, (F.col("nid").asc(),), offset=1234, number=200_000)
    got = sorted(r["nid"] for r in page.collect())
    assert got == list(range(1234, 5000))


def test_all_documents(spark):
    docs = all_documents(edge_tables(spark)).collect()
    paths = sorted(d["path"] for d in docs)
    assert len(paths) == 9
    assert "author/103/None.orig.json" in paths
    doc = json.loads(next(d["json"] for d in docs if d["path"] == "article/1/11.orig.json"))
    assert list(doc) == sorted(doc)
    assert doc["byline_ids"] == [101, 101, 102] and doc["data"] is None
    cafe = next(d["json"] for d in docs if d["path"] == "article/4294967295/51.orig.json")
    assert "Café “quoted”" in cafe  # non-ASCII written as itself


def test_duplicate_field_row_keeps_one_record(spark):
    tables = edge_tables(spark, content_field_dek=DEK + [(1, 11, "zzz"), (1, 11, "dek")])
    recs = _by_nid(article_records(tables))
    assert recs[1]["description"] == "dek"
    assert recs[1]["byline_ids"] == [101, 101, 102]


def test_null_field_row_wins(spark):
    tables = edge_tables(spark, content_field_dek=DEK + [(1, 11, None)])
    assert _by_nid(article_records(tables))[1]["description"] is None


def test_author_offset_page_orders_null_vid_first(spark):
    tables = edge_tables(spark)
    everything = [(r["nid"], r["vid"]) for r in author_records(tables).collect()]
    ordered = sorted(everything, key=lambda k: (k[0], -1 if k[1] is None else k[1]))
    rest = [(r["nid"], r["vid"]) for r in author_records(tables, offset=1, number=None).collect()]
    assert sorted(rest, key=lambda k: (k[0], -1 if k[1] is None else k[1])) == ordered[1:]
    first_two = [(r["nid"], r["vid"]) for r in author_records(tables, offset=0, number=2).collect()]
    assert sorted(first_two) == sorted(ordered[:2])


def test_volume_counts_every_copy_of_a_file(spark):
    """Two articles share a 10-byte image; an author's two revisions name different photos of one file name."""
    image = [(1, 11, 7, None), (3, 31, 7, None)]
    authors = [(1020, 102, "Intern", None, None, None, None, 8), (1021, 102, "Reporter", None, None, None, None, 9)]
    files = [(7, "upload.jpg", "files/images/a.jpg", "image/jpeg", 10, 1, T0), (8, "face.png", "files/photo/x", "image/png", 5, 1, T0), (9, "face.png", "files/photo/y", "image/png", 6, 1, T0)]
    tables = edge_tables(spark, content_field_master_image=image, content_type_author=authors, files=files)
    assert {tuple(r) for r in volume(tables).collect()} == {("article", 2, 1, 20), ("author", 1, 1, 6)}
