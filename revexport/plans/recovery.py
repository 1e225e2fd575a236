"""Recover articles that an export writes with ids only, because none of their revisions is current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.operators.revisions import entities_without_current
from revexport.plans.articles import article_records
from revexport.plans.exports import write_records
from revexport.session import materialize
from revexport.sources.schemas import FIELD_TABLES
from revexport.sources.tables import SourceTables


def recovered_tables(tables: SourceTables) -> SourceTables:
    """The source tables cut down to such articles, as if their highest revision were current and held their latest values.

    Each field table keeps the rows of the highest revision that has any there, so fields may come from different
    revisions, but the columns of one table never do. Rows of revisions that do not exist are left out.
    """
    revisions, node = tables.table("content_type_article"), tables.table("node")
    lost = materialize(entities_without_current(revisions, node).select("nid", "max_vid"), tables.spark, "lost-articles")
    existing = materialize(revisions.join(lost, "nid").select("nid", "vid"), tables.spark, "lost-revisions")

    def latest(name: str, df: DataFrame) -> DataFrame:
        if name == "node":
            return lost.join(df, "nid", "left").withColumn("vid", F.col("max_vid")).select(df.columns)
        if name == "content_type_article":
            return df.join(lost.withColumnRenamed("max_vid", "vid"), ["nid", "vid"], "left_semi")
        if name not in FIELD_TABLES:
            return df
        stored = df.join(existing, ["nid", "vid"], "left_semi")
        last = stored.groupBy("nid").agg(F.max("vid").alias("vid"))
        return stored.join(last, ["nid", "vid"], "left_semi").join(lost, "nid").withColumn("vid", F.col("max_vid")).select(df.columns)

    return tables.derive(latest)


def article_recovery(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the articles without a current revision from their latest stored values, in place of the empty documents.

    Values that an editor removed stay removed. Returns the records.
    """
    return write_records(article_records(recovered_tables(SourceTables.parquet(spark, sf_dir))), "article", out_root)
