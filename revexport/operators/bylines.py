"""Multi-valued credits (bylines): many rows per article revision, each naming an author node.

Credits are collected per revision before they meet the wide record columns, so body text is
never repeated per credit. The aggregate is keyed on ``(nid, vid)``: one house author holds a
large share of all credits, but the grouping key is the revision, so that author is not a hot key
here; per-author counts pre-aggregate map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BY_ID = "id"
BY_POSITION = "position"


def _empty_to_null(ids: Column) -> Column:
    return F.when(F.size(ids) > 0, ids)


def collect_bylines(byline: DataFrame, order: str = BY_ID) -> DataFrame:
    """One row per ``(nid, vid)``: ``byline_ids`` and ``credits``.

    ``byline_ids`` holds the non-NULL author ids, repeats kept, in ascending id order
    (``order='id'``) or by stored position then id (``order='position'``); NULL, not an empty
    array, when the revision has no non-NULL credit. ``credits`` counts the non-NULL ids.
    """
    if order == BY_ID:
        ids = F.sort_array(F.collect_list("field_byline_nid"))
    elif order == BY_POSITION:
        pairs = F.collect_list(
            F.when(
                F.col("field_byline_nid").isNotNull(),
                F.struct(F.col("delta").alias("d"), F.col("field_byline_nid").alias("a")),
            )
        )
        ids = F.transform(F.sort_array(pairs), lambda s: s["a"])
    else:
        raise ValueError(f"unknown byline order {order!r}; use 'id' or 'position'")
    return byline.groupBy("nid", "vid").agg(
        _empty_to_null(ids).alias("byline_ids"),
        F.count("field_byline_nid").alias("credits"),
    )


def attach_bylines(keys: DataFrame, bylines: DataFrame) -> DataFrame:
    """Left-join collected bylines to ``keys`` on ``(nid, cur)``."""
    b = bylines.select("nid", F.col("vid").alias("cur"), "byline_ids")
    return keys.join(b, ["nid", "cur"], "left")


def explode_bylines(records: DataFrame) -> DataFrame:
    """One row per credit of each record: ``nid, vid, position, author_nid``."""
    return records.select(
        "nid", "vid", F.posexplode("byline_ids").alias("position", "author_nid")
    ).withColumn("position", F.col("position").cast("long"))


def author_names(node: DataFrame) -> DataFrame:
    """``author_nid, full_name`` of node rows whose type is exactly ``'author'``."""
    return node.where(F.col("type") == F.lit("author")).select(
        F.col("nid").alias("author_nid"), F.col("title").alias("full_name")
    )


def credit_counts(records: DataFrame) -> DataFrame:
    """Per credited author id: ``articles`` naming it and ``credits`` (occurrences, repeats kept).

    Two aggregates that both combine map-side: first per ``(author, article)``, whose key is
    spread by article, then per author, which receives at most one row per map partition and
    author, so the house author's share does not land in one task unreduced.
    """
    per_article = (
        explode_bylines(records)
        .groupBy("author_nid", "nid")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_article.groupBy("author_nid").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("_n").alias("credits")
    )
