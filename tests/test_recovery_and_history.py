"""Recovered articles, edit history, embedded videos and author merges on hand-written rows and the small tables."""

from __future__ import annotations

import json
from datetime import timedelta
from revexport.plans import articles, history, merge_authors, recovery
from revexport.plans.articles import article_records, article_revision_records
from revexport.sources.tables import SourceTables
from tests.edge_tables import DEK, NODE, T0, edge_tables


def test_recovery_takes_each_field_from_its_latest_revision(spark):
    """Article 5 names a revision that does not exist; article 4 has no node."""
    node = [*NODE, (5, 999, "article", "Kept title", 1, T0, T0)]
    revisions = [(10, 1), (11, 1), (40, 4), (41, 4), (50, 5), (51, 5), (52, 5)]
    tables = edge_tables(
        spark,
        node=node,
        content_type_article=[(v, n, None, None) for v, n in revisions],
        content_field_dek=[*[d for d in DEK if d[0] == 1], (5, 50, "older"), (5, 51, None), (5, 77, "no such revision"), (4, 40, "first")],
        content_field_byline=[(5, 50, 0, 102), (5, 50, 1, 101), (5, 999, 0, 7)],
        content_field_article_text=[(5, 52, b"text", None), (5, 51, b"old text", 3)],
    )
    found = {r.nid: r for r in article_records(recovery.recovered_tables(tables)).collect()}
    assert set(found) == {4, 5}
    assert (found[4].vid, found[4].title, found[4].description, found[4].byline_ids) == (41, None, "first", None)
    five = found[5]
    assert (five.vid, five.title, five.description, five.byline_ids, five.data, five.data_format) == (52, "Kept title", None, [101, 102], "text", None)


def test_recovery_covers_all_articles_without_a_current_revision(spark, sf_dir):
    lost = {(r.nid, r.max_vid) for r in articles.articles_without_node(spark, sf_dir).collect()}
    assert {(r.nid, r.vid) for r in recovery.article_recovery(spark, sf_dir).collect()} == lost != set()


def test_changes_give_back_every_revision(spark, small_dir):
    records = article_revision_records(SourceTables.parquet(spark, small_dir))
    whole = {r.vid: r.asDict() for r in records.collect()}
    state: dict[int, dict] = {}
    previous: dict[int, int] = {}
    for r in sorted(history.revision_changes(records).collect(), key=lambda r: r.vid):
        changes = json.loads(r.changes)
        assert r.previous_vid == previous.get(r.nid) and r.changed_fields == list(changes) == sorted(changes)
        before = state.setdefault(r.nid, dict.fromkeys(history.COMPARED))
        assert all(before[c] != v for c, v in changes.items())
        before.update(changes)
        assert before == {c: whole[r.vid][c] for c in history.COMPARED}
        previous[r.nid] = r.vid
    assert len(whole) > len(state)


def test_changes_of_repeated_and_nameless_revisions(spark):
    rows = [(1, 10, "a", None), (1, 10, "a", None), (1, 11, None, [2]), (2, 20, None, None), (None, 5, "", None)]
    records = spark.createDataFrame(rows, "nid long, vid long, text string, ids array<long>")
    found = sorted((tuple(r) for r in history.revision_changes(records, ["text", "ids"]).collect()), key=str)
    assert found == [
        (1, 10, 10, [], "{}"),
        (1, 10, None, ["text"], '{"text":"a"}'),
        (1, 11, 10, ["ids", "text"], '{"ids":[2],"text":null}'),
        (2, 20, None, [], "{}"),
        (None, 5, None, ["text"], '{"text":""}'),
    ]


def test_changes_shuffle_each_value_once(spark, small_dir):
    plan = history.article_change_log(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan.split("Exchange hashpartitioning(nid")[1].splitlines()[1]
    assert "data#" in shuffled and "struct(" not in shuffled


def test_authors_merge_into_the_most_credited(spark):
    names = {101: "Zoë  Ray", 102: " ZOË ray\n", 103: "zoe ray", 104: "", 105: " ", 106: "Al", 107: "al", 108: "Al"}
    node = [r for r in NODE if r[2] != "author"] + [(i, i * 10, "author", n, 1, T0, T0 + timedelta(days=1)) for i, n in names.items()]
    found = {r.nid: tuple(r)[1:] for r in merge_authors.merge_plan(edge_tables(spark, node=node)).collect()}
    assert found == {101: (names[101], 2, 101), 102: (names[102], 1, 101), 106: ("Al", 0, 106), 107: ("al", 0, 106), 108: ("Al", 0, 106)}
