"""Running an export: documents to an output tree, assets beside them, statuses and rejects.

:func:`run_export` writes every selected document and copies every asset of the selected
components, returning one status row per document and per asset. Both steps are idempotent:
documents are rewritten with identical bytes and assets already present are skipped, so running
it again after an interruption ends with the same tree as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revexport.operators.assets import sync_assets
from revexport.operators.sinks import read_document_tree, write_document_tree
from revexport.plans.articles import article_records
from revexport.plans.assets import asset_manifest_rows
from revexport.plans.components import ARTICLE_COLUMNS
from revexport.plans.documents import ALL_DOCUMENTS_SQL, addressed, all_documents
from revexport.session import fresh_dir
from revexport.sources.tables import SourceTables

ARTICLE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype)
        for name, dtype in zip(
            ARTICLE_COLUMNS,
            [T.LongType(), T.LongType(), T.StringType(), T.LongType()]
            + [T.StringType()] * 8
            + [T.ArrayType(T.LongType())],
        )
    ]
)

STATUS_COLUMNS = ("kind", "component", "nid", "path", "status", "error")


def document_status_rows(status: DataFrame) -> DataFrame:
    """Status rows of written documents in the columns that documents and assets share."""
    parts = F.split(F.col("path"), "/")
    return status.select(
        F.lit("document").alias("kind"),
        parts.getItem(0).alias("component"),
        parts.getItem(1).try_cast("long").alias("nid"),
        "path",
        "status",
        "error",
    )


def asset_status_rows(status: DataFrame) -> DataFrame:
    """Status rows of copied assets in the same columns."""
    return status.select(F.lit("asset").alias("kind"), "component", "nid", F.col("dst").alias("path"), "status", "error")


def run_export(
    tables: SourceTables,
    out_root: str,
    asset_root: str,
    components: tuple[str, ...] = ("article", "author"),
    **selection,
) -> DataFrame:
    """Write documents and copy assets of ``components``; statuses of both, one row each.

    Columns: ``kind`` ('document' or 'asset'), ``component``, ``nid``, ``path`` (document path
    or asset target), ``status`` and ``error``. A failed document or copy never stops the run.
    """
    docs = all_documents(tables, **selection).where(F.col("component").isin(*components))
    doc_status = document_status_rows(write_document_tree(docs, out_root))
    manifest = asset_manifest_rows(tables, asset_root, **selection).where(F.col("component").isin(*components))
    return doc_status.unionByName(asset_status_rows(sync_assets(manifest, out_root)))


def rejects(statuses: DataFrame) -> DataFrame:
    """Rows of a run that did not succeed: failed documents, failed or rejected assets."""
    bad = F.col("status").isin("failed", "rejected")
    return statuses.where(bad).select(
        "kind", "component", "nid", "path", "status",
        F.coalesce(F.col("error"), F.when(F.col("status") == "rejected", F.lit("path escapes its folder"))).alias("reason"),
    )


DOCUMENT_SINK_STATUS_SQL = f"""
SELECT path, 'written' AS status, CAST(NULL AS VARCHAR) AS error FROM ({ALL_DOCUMENTS_SQL})
"""


def document_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written under a fresh folder of the shared directory; status per document."""
    docs = all_documents(SourceTables.parquet(spark, sf_dir))
    return write_document_tree(docs, fresh_dir(spark, "documents"))


def document_tree_readback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Article documents written to a fresh tree and read back into records."""
    root = fresh_dir(spark, "documents")
    docs = addressed(article_records(SourceTables.parquet(spark, sf_dir)), "article", ARTICLE_COLUMNS)
    write_document_tree(docs, root)
    return read_document_tree(spark, f"{root}/article", ARTICLE_RECORD_SCHEMA)
