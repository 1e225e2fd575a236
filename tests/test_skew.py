"""Hot keys: one file behind most images, most revisions without an image, one author behind
most credits. Results must equal a brute-force computation and no NULL key may be shuffled as
one group."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

from revexport.plans.articles import article_records, credited_author_counts
from revexport.sources.schemas import SCHEMAS
from revexport.sources.tables import SourceTables

T0 = datetime(2012, 1, 1, tzinfo=timezone.utc)
N = 3000
HOUSE = 900001


def _skewed_tables(spark):
    nodes = [(n, 10 * n, "article", f"Story {n}", 1, T0, T0) for n in range(1, N + 1)]
    nodes += [(HOUSE, 1, "author", "House", 1, T0, T0), (900002, 2, "author", "Guest", 1, T0, T0)]
    revisions = [(10 * n, n, None, None) for n in range(1, N + 1)]
    # One file serves two thirds of the images; a third of the revisions have no image at all.
    images = [(n, 10 * n, 7 if n % 3 else None, None) for n in range(1, N + 1)]
    credits = [(n, 10 * n, d, HOUSE) for n in range(1, N + 1) for d in range(2)]
    credits += [(n, 10 * n, 2, 900002) for n in range(1, N + 1, 50)]
    files = [(7, "shared.jpg", "files/images/shared.jpg", "image/jpeg", 5, 1, T0)]
    rows = {
        "node": nodes,
        "content_type_article": revisions,
        "content_field_master_image": images,
        "content_field_byline": credits,
        "files": files,
    }
    frames = {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]).repartition(8) for n in SCHEMAS}
    return SourceTables.from_frames(spark, frames), rows


def test_hot_keys_give_whole_results(spark):
    tables, rows = _skewed_tables(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recs = {r["nid"]: r for r in article_records(tables).collect()}
        counts = {r["author_nid"]: r for r in credited_author_counts(article_records(tables), tables.table("node")).collect()}
        plan = article_records(tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

    assert len(recs) == N
    with_image = [n for n in range(1, N + 1) if n % 3]
    assert all(recs[n]["master_image_filename"] == "shared.jpg" for n in with_image)
    assert all(recs[n]["master_image_filename"] is None for n in range(3, N + 1, 3))
    expected = Counter(a for (_, _, _, a) in rows["content_field_byline"])
    assert counts[HOUSE]["credits"] == expected[HOUSE] and counts[HOUSE]["articles"] == N
    assert counts[900002]["credits"] == expected[900002]
    assert counts[HOUSE]["full_name"] == "House"
    # The file lookup keys rows without an id by a row hash, never by one shared NULL key.
    assert "xxhash64" in plan and "SortMergeJoin" in plan
