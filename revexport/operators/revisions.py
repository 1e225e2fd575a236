"""Revision resolution: which revision of an entity is current, and its history.

A node names its current revision in ``node.vid``. That revision is often not the highest one
(newer drafts, restored older revisions), and some nodes name a revision that does not exist.

All operators here join revisions to ``node`` on ``nid`` alone (``node`` holds one row per
``nid``) and aggregate on ``nid``, so the join's hash partitioning is reused by the aggregate and
each input is shuffled once. Revision counts per entity are small, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT = "current"
ALL = "all"


def _with_node(revisions: DataFrame, node: DataFrame) -> DataFrame:
    """Revisions with the node's ``vid`` and ``title`` attached, NULL when the node is missing."""
    n = node.select("nid", F.col("vid").alias("node_vid"), F.col("title").alias("node_title"))
    return revisions.select("nid", "vid").join(n, "nid", "left")


def match_revisions(revisions: DataFrame, node: DataFrame) -> DataFrame:
    """One row per revision: ``vid``, ``nid``, ``cur`` and ``title``.

    ``cur`` is the revision's ``vid`` when the node names it as current, else NULL; ``title`` is
    the node's title on that row only. At most one revision per ``nid`` has a non-NULL ``cur``.
    """
    j = _with_node(revisions, node)
    is_cur = F.col("vid") == F.col("node_vid")
    return j.select(
        "vid",
        "nid",
        F.when(is_cur, F.col("vid")).alias("cur"),
        F.when(is_cur, F.col("node_title")).alias("title"),
    )


def revision_summary(revisions: DataFrame, node: DataFrame) -> DataFrame:
    """Per entity: revision count, first and last revision, and what its node says.

    Columns: ``nid, revisions, first_vid, last_vid, node_vid, cur, title``, where ``cur`` is the
    node's ``vid`` when it is one of the entity's revisions (else NULL) and ``title`` the node's
    title in that case.
    """
    j = _with_node(revisions, node)
    is_cur = F.col("vid") == F.col("node_vid")
    return j.groupBy("nid").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min("vid").alias("first_vid"),
        F.max("vid").alias("last_vid"),
        F.max("node_vid").alias("node_vid"),
        F.max(F.when(is_cur, F.col("vid"))).alias("cur"),
        F.max(F.when(is_cur, F.col("node_title"))).alias("title"),
        F.sum(F.when(F.col("vid") > F.col("node_vid"), 1).otherwise(0)).alias("_newer"),
    )


def collapse_revisions(revisions: DataFrame, node: DataFrame) -> DataFrame:
    """One row per entity: the revision its node names as current, else its highest revision.

    Columns: ``nid, vid, cur, title, revisions``; ``cur`` and ``title`` are NULL when the node
    is missing or names no revision of the entity.
    """
    s = revision_summary(revisions, node)
    return s.select(
        "nid",
        F.coalesce(F.col("cur"), F.col("last_vid")).alias("vid"),
        "cur",
        "title",
        "revisions",
    )


def revision_counts(revisions: DataFrame, node: DataFrame) -> DataFrame:
    """Per entity: revision count, first and last revision, current revision and newer drafts."""
    s = revision_summary(revisions, node)
    return s.select(
        "nid",
        "revisions",
        "first_vid",
        "last_vid",
        F.col("node_vid").alias("current_vid"),
        F.col("cur").isNotNull().alias("current_is_revision"),
        F.when(F.col("node_vid").isNotNull(), F.col("_newer")).alias("newer_than_current"),
    )


def entities_without_current(revisions: DataFrame, node: DataFrame) -> DataFrame:
    """Entities whose node names none of their revisions (or that have no node row at all)."""
    s = revision_summary(revisions, node)
    return s.where(F.col("cur").isNull()).select(
        "nid", "node_vid", "revisions", F.col("last_vid").alias("max_vid")
    )


def all_revisions(revisions: DataFrame, node: DataFrame) -> DataFrame:
    """Every revision with its own ``vid`` as the field key.

    Columns: ``nid, vid, cur, title, is_current``; ``cur`` equals ``vid`` so that field joins
    use each revision's own values, ``title`` is the node's title for every revision and
    ``is_current`` is false when the node is missing.
    """
    j = _with_node(revisions, node)
    return j.select(
        "nid",
        "vid",
        F.col("vid").alias("cur"),
        F.col("node_title").alias("title"),
        F.coalesce(F.col("vid") == F.col("node_vid"), F.lit(False)).alias("is_current"),
    )


def revision_keys(revisions: DataFrame, node: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The narrow key table a component export starts from: ``nid, vid, cur, title``.

    ``policy='current'`` gives one row per entity (:func:`collapse_revisions`); ``'all'`` one
    row per revision (:func:`all_revisions`, with ``is_current``).
    """
    if policy == CURRENT:
        return collapse_revisions(revisions, node).drop("revisions")
    if policy == ALL:
        return all_revisions(revisions, node)
    raise ValueError(f"unknown revision policy {policy!r}; use 'current' or 'all'")
