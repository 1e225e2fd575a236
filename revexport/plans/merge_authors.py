"""Author nodes that carry the same name, and which of them to keep."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.operators.bylines import attach_bylines, collect_bylines, credit_counts
from revexport.plans.components import ARTICLE, component_keys
from revexport.session import materialize, ship_package
from revexport.sources.tables import SourceTables


def plain_name(name: str) -> str:
    """``name`` in lower case and composed characters, with single spaces and none at the ends."""
    return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).split())


def merge_plan(tables: SourceTables) -> DataFrame:
    """``nid, full_name, credits, merged_into`` of every author whose name another author has too.

    Names are the same if they differ only in case, white space or the composition of accents; blank ones match
    nothing. Authors merge into the one with the most credits in exported articles, of several the smallest id.
    """
    ship_package(tables.spark)

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda n: plain_name(n or ""))

    t, keys = component_keys(tables, ARTICLE)
    credits = credit_counts(attach_bylines(keys, collect_bylines(t.table("content_field_byline"), "id")))
    authors = t.table("node").where(F.col("type") == "author").select("nid", F.col("title").alias("full_name"), plain("title").alias("name"))
    counted = authors.where("name <> ''").join(credits.select(F.col("author_nid").alias("nid"), "credits"), "nid", "left").fillna(0, ["credits"])
    counted = materialize(counted, tables.spark, "named-authors")
    best = F.max(F.struct("credits", (-F.col("nid")).alias("first")))
    kept = counted.groupBy("name").agg(best.alias("best"), F.count(F.lit(1)).alias("authors")).where("authors > 1")
    return counted.join(kept, "name").select("nid", "full_name", "credits", (-F.col("best.first")).alias("merged_into"))


def author_merge_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which author nodes to merge, so that one person's credits don't stay split over several."""
    return merge_plan(SourceTables.parquet(spark, sf_dir))
