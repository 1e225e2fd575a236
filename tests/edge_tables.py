"""Small hand-written source tables with the awkward cases the export must settle."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from revexport.sources.schemas import SCHEMAS
from revexport.sources.tables import SourceTables

T0 = datetime(2010, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2016, 6, 1, tzinfo=timezone.utc)

# Node rows: (nid, vid, type, title, status, created, changed). The titles are made up.
NODE = [
    (1, 11, "article", "Full", 1, T0, T1),
    (2, 21, "article", "Bare", 1, T0, T0),
    (3, 31, "article", "Revised", 1, T0, T1),
    (4294967295, 51, "article", "Café “quoted”", 1, T0, T0),
    (6, 61, "page", "Not exported", 1, T0, T0),
    (101, 1011, "author", "A. One", 1, T0, T0),
    (102, 1021, "author", "B. Two", 1, T0, T0),
    (103, 1031, "author", "C. Three", 0, T0, T0),
]
ARTICLE = [(11, 1), (21, 2), (30, 3), (31, 3), (32, 3), (40, 4), (41, 4), (51, 4294967295)]
DEK = [(1, 11, "dek"), (3, 30, "old"), (3, 31, "current"), (3, 32, "newer"), (4, 41, "unreachable"),
       (4294967295, 51, "")]
MASTER_IMAGE = [(1, 11, 7, None), (3, 31, 999, None)]
BYLINE = [(1, 11, 0, 102), (1, 11, 1, 101), (1, 11, 2, 101), (1, 11, 3, None), (2, 21, 0, None),
          (3, 30, 0, 101), (3, 31, 0, 103), (4, 41, 0, 101)]
AUTHOR = [
    (1011, 101, "Editor", "long", "medium", "short", "aone", 8),
    (1020, 102, "Intern", None, None, None, None, 8),
    (1021, 102, "Reporter", None, None, None, None, 8),
]
FILES = [
    (7, "upload.jpg", "files/images/a.b.jpg", "image/jpeg", 10, 1, T0),
    (8, "face.png", "files/other/face_0.png", "image/png", 0, 1, T0),
]


def edge_tables(spark: SparkSession, **overrides) -> SourceTables:
    rows = {
        "node": NODE,
        "content_type_article": [(v, n, None, None) for v, n in ARTICLE],
        "content_field_dek": DEK,
        "content_field_master_image": MASTER_IMAGE,
        "content_field_byline": BYLINE,
        "content_type_author": AUTHOR,
        "files": FILES,
    }
    rows.update(overrides)
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return SourceTables.from_frames(spark, frames)
