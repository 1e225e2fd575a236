"""Export jobs: write the selected records as documents, copy their assets, and return the records.

Each job computes its records once, writes them as one JSON document each under ``out_root`` and
returns them. With an ``asset_root`` it also copies the images beside their documents. Every document and
asset leaves a status row in the table ``<out_root>/_status`` (:func:`export_status`), and none that
fails stops the job. Without an ``out_root`` the output goes to a fresh folder of the shared directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revexport.operators.assets import sync_assets
from revexport.operators.sinks import read_document_tree, write_document_tree
from revexport.plans.articles import article_records, article_revision_records
from revexport.plans.assets import asset_manifest_rows
from revexport.plans.authors import AUTHOR_COLUMNS, author_records
from revexport.plans.components import ALL, ARTICLE, CURRENT, ComponentSpec, component_records
from revexport.plans.custom import BLOGPOST, HEADLINE, spec_records_with_paths
from revexport.plans.documents import addressed, all_documents
from revexport.plans.incremental import DEFAULT_SINCE, ArticleTable, run_incremental
from revexport.plans.outputs import asset_status_rows, document_status_rows
from revexport.session import fresh_dir, materialize
from revexport.sources.tables import SourceTables

FIRST_NID, LAST_NID = 1, 5_000_000


def record_status(root: str, documents: DataFrame, assets: DataFrame | None = None) -> None:
    """Add the outcome of one run to the status table of an output tree."""
    rows = document_status_rows(documents)
    if assets is not None:
        rows = rows.unionByName(asset_status_rows(assets))
    rows.withColumn("run", F.current_timestamp()).write.mode("append").parquet(f"{root}/_status")


def export_status(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of each document and asset of every run that wrote to ``root``: ``kind, component, nid, path, status, error, run``."""
    return spark.read.parquet(f"{root}/_status")


def write_records(records: DataFrame, component: str, out_root: str | None = None, manifest: DataFrame | None = None) -> DataFrame:
    """Write each record as a JSON document of its columns at its address and copy the assets of ``manifest``; returns the records."""
    spark = records.sparkSession
    root = out_root or fresh_dir(spark, "export")
    kept = materialize(records, spark, f"{component}-records")
    columns = [c for c in kept.columns if c != "path"]
    written = write_document_tree(addressed(kept, component, columns), root)
    record_status(root, written, None if manifest is None else sync_assets(manifest, root))
    return kept


def _export(spark: SparkSession, sf_dir: str, component: str, out_root: str | None, asset_root: str | None, **selection) -> DataFrame:
    tables = SourceTables.parquet(spark, sf_dir)
    build = article_records if component == "article" else author_records
    manifest = asset_manifest_rows(tables, asset_root, **selection).where(F.col("component") == component) if asset_root else None
    return write_records(build(tables, **selection), component, out_root, manifest)


def article_export(spark: SparkSession, sf_dir: str, out_root: str | None = None, asset_root: str | None = None) -> DataFrame:
    """Export each article's current revision."""
    return _export(spark, sf_dir, "article", out_root, asset_root)


def article_export_range(
    spark: SparkSession, sf_dir: str, out_root: str | None = None, asset_root: str | None = None, lo: int = FIRST_NID, hi: int = LAST_NID
) -> DataFrame:
    """Export the articles with ``lo <= nid <= hi``."""
    return _export(spark, sf_dir, "article", out_root, asset_root, lo=lo, hi=hi)


def article_export_page(
    spark: SparkSession, sf_dir: str, out_root: str | None = None, asset_root: str | None = None, offset: int = 100, number: int | None = 40
) -> DataFrame:
    """Export one page of articles ordered by ``nid``."""
    return _export(spark, sf_dir, "article", out_root, asset_root, offset=offset, number=number)


def author_export(spark: SparkSession, sf_dir: str, out_root: str | None = None, asset_root: str | None = None) -> DataFrame:
    """Export every revision of every author."""
    return _export(spark, sf_dir, "author", out_root, asset_root)


def author_export_range(
    spark: SparkSession, sf_dir: str, out_root: str | None = None, asset_root: str | None = None, lo: int = FIRST_NID, hi: int = LAST_NID
) -> DataFrame:
    """Export all revisions of the authors with ``lo <= nid <= hi``."""
    return _export(spark, sf_dir, "author", out_root, asset_root, lo=lo, hi=hi)


def author_export_page(
    spark: SparkSession, sf_dir: str, out_root: str | None = None, asset_root: str | None = None, offset: int = 5, number: int | None = 20
) -> DataFrame:
    """Export one page of author revisions ordered by ``nid``, then ``vid``."""
    return _export(spark, sf_dir, "author", out_root, asset_root, offset=offset, number=number)


def all_export(spark: SparkSession, sf_dir: str, out_root: str | None = None, asset_root: str | None = None, **selection) -> DataFrame:
    """Export articles and authors in one run; returns the addressed documents.

    ``selection`` takes ``lo``, ``hi``, ``offset`` and ``number``, which apply to each component.
    """
    tables, root = SourceTables.parquet(spark, sf_dir), out_root or fresh_dir(spark, "export")
    docs = materialize(all_documents(tables, **selection), spark, "all-documents")
    written = write_document_tree(docs, root)
    record_status(root, written, sync_assets(asset_manifest_rows(tables, asset_root, **selection), root) if asset_root else None)
    return docs


def article_revision_export(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    """Export every article revision with its own field values."""
    return write_records(article_revision_records(SourceTables.parquet(spark, sf_dir)), "article", out_root)


def byline_position_export(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    """Export the articles with their credits in stored order, so that the first-named author stays first."""
    return write_records(component_records(SourceTables.parquet(spark, sf_dir), replace(ARTICLE, bylines="position")), "article", out_root)


def custom_component(spark: SparkSession, sf_dir: str, out_root: str | None = None, **selection) -> DataFrame:
    """Export headlines, a user-defined component, for each article's current revision."""
    return write_records(spec_records_with_paths(SourceTables.parquet(spark, sf_dir), HEADLINE, **selection), HEADLINE.name, out_root)


def custom_component_all_revisions(spark: SparkSession, sf_dir: str, out_root: str | None = None, **selection) -> DataFrame:
    """Export headlines for every article revision."""
    records = spec_records_with_paths(SourceTables.parquet(spark, sf_dir), replace(HEADLINE, policy=ALL), **selection)
    return write_records(records.drop("is_current"), HEADLINE.name, out_root)


def content_type_export(spark: SparkSession, sf_dir: str, spec: ComponentSpec = BLOGPOST, out_root: str | None = None, **selection) -> DataFrame:
    """Export a content type that brings its own tables, declared in its spec; here blog posts."""
    return write_records(spec_records_with_paths(spec.tables(spark, sf_dir), spec, **selection), spec.name, out_root)


def author_revision_documents(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    """Write one document per author, for the current revision, and return what the tree then holds."""
    root = out_root or fresh_dir(spark, "export")
    written = write_records(author_records(SourceTables.parquet(spark, sf_dir), policy=CURRENT).select(*AUTHOR_COLUMNS), "author", root)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in written.schema])
    tree = read_document_tree(spark, f"{root}/author", schema, path="path")
    return tree.select(F.concat(F.lit("author/"), "path").alias("path"), *AUTHOR_COLUMNS)


def incremental_article_export(
    spark: SparkSession, sf_dir: str, since: str | None = None, table_root: str | None = None, out_root: str | None = None
) -> DataFrame:
    """Re-export the articles whose node changed since the last run over ``table_root``, or at or after ``since``.

    Rewrites the documents that differ, replaces the articles' rows in the table and stores the watermark for
    the next run beside it. A first run starts at :data:`DEFAULT_SINCE`. Returns the records.
    """
    table = ArticleTable(spark, table_root or fresh_dir(spark, "article-table"), buckets=16)
    return run_incremental(SourceTables.parquet(spark, sf_dir), table, since or table.watermark() or DEFAULT_SINCE, out_root or fresh_dir(spark, "export"))
