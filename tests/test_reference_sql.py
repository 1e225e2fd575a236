"""Every job equals its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from revexport.plans import articles as A
from revexport.plans import assets as S
from revexport.plans import audits as X
from revexport.plans import authors as U
from revexport.plans import custom as C
from revexport.plans import documents as D
from revexport.plans import exports as W
from revexport.plans import incremental as I
from revexport.plans import outputs as O
from revexport.plans import tree_audit as T
from revexport.sources import snapshot as N
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (A.article_export, A.ARTICLE_RECORDS_SQL),
    (A.article_export_range, A.ARTICLE_RANGE_SQL),
    (A.article_export_page, A.ARTICLE_PAGE_SQL),
    (A.article_revision_export, A.ARTICLE_REVISION_RECORDS_SQL),
    (A.revision_match, A.REVISION_MATCH_SQL),
    (A.revision_collapse, A.REVISION_COLLAPSE_SQL),
    (A.revision_counts, A.REVISION_COUNTS_SQL),
    (A.articles_without_node, A.ARTICLES_WITHOUT_NODE_SQL),
    (A.versioned_fields, A.VERSIONED_FIELDS_SQL),
    (A.image_lookup, A.IMAGE_LOOKUP_SQL),
    (A.byline_collect, A.BYLINE_COLLECT_SQL),
    (A.ordered_bylines, A.ORDERED_BYLINES_SQL),
    (A.json_documents, A.JSON_DOCUMENTS_SQL),
    (A.article_bylines_resolved, A.ARTICLE_BYLINES_RESOLVED_SQL),
    (A.author_credit_counts, A.AUTHOR_CREDIT_COUNTS_SQL),
    (A.authors_without_credits, A.AUTHORS_WITHOUT_CREDITS_SQL),
    (A.stale_document_paths, A.STALE_DOCUMENT_PATHS_SQL),
    (A.field_row_dedup, A.FIELD_ROW_DEDUP_SQL),
    (A.normalize_text, A.NORMALIZE_TEXT_SQL),
    (U.author_export, U.AUTHOR_RECORDS_SQL),
    (U.author_export_range, U.AUTHOR_RANGE_SQL),
    (U.author_export_page, U.AUTHOR_PAGE_SQL),
    (U.author_current, U.AUTHOR_CURRENT_SQL),
    (U.author_revision_history, U.REVISION_HISTORY_SQL),
    (U.author_photo_lookup, U.PHOTO_LOOKUP_SQL),
    (D.all_export, D.ALL_DOCUMENTS_SQL),
    (D.document_paths, D.DOCUMENT_PATHS_SQL),
    (S.asset_manifest, S.ASSET_MANIFEST_SQL),
    (S.unsafe_asset_paths, S.UNSAFE_ASSET_PATHS_SQL),
    (S.asset_volume, S.ASSET_VOLUME_SQL),
    (X.dangling_file_refs, X.DANGLING_FILE_REFS_SQL),
    (X.dangling_byline_refs, X.DANGLING_BYLINE_REFS_SQL),
    (X.unreachable_field_values, X.UNREACHABLE_FIELD_VALUES_SQL),
    (X.orphan_field_rows, X.ORPHAN_FIELD_ROWS_SQL),
    (X.duplicate_field_rows, X.DUPLICATE_FIELD_ROWS_SQL),
    (X.unreferenced_files, X.UNREFERENCED_FILES_SQL),
    (X.content_type_inventory, X.CONTENT_TYPE_INVENTORY_SQL),
    (X.export_summary, X.EXPORT_SUMMARY_SQL),
    (C.custom_component, C.HEADLINE_SQL),
    (W.content_type_export, C.BLOGPOST_SQL),
    (I.incremental_article_export, I.INCREMENTAL_ARTICLES_SQL),
    (O.document_sink, O.DOCUMENT_SINK_STATUS_SQL),
    (O.document_tree_readback, A.ARTICLE_RECORDS_SQL),
    (N.source_snapshot, N.SOURCE_ROW_COUNTS_SQL),
    (N.source_scan, N.SOURCE_SCAN_SQL),
    (T.output_tree_audit, T.OUTPUT_TREE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql, json_columns=("json",))


ODD_CASES = [c for c in CASES if c[0] not in (O.document_sink, N.source_snapshot)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_equals_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_connection(odd_dir), sql, json_columns=("json",))


def test_approximate_counts_within_two_percent(spark, sf_dir, duck):
    got = {r["metric"]: r["value"] for r in X.approx_export_summary(spark, sf_dir).collect()}
    exact = dict(
        duck.sql(
            """
            SELECT 'articles', count(DISTINCT nid) FROM content_type_article
            UNION ALL SELECT 'credited_authors', count(DISTINCT field_byline_nid) FROM content_field_byline
            UNION ALL SELECT 'image_fids', count(DISTINCT field_master_image_fid) FROM content_field_master_image
            UNION ALL SELECT 'filepaths', count(DISTINCT filepath) FROM files
            """
        ).fetchall()
    )
    assert set(got) == set(exact)
    for metric, value in exact.items():
        assert abs(got[metric] - value) <= 0.02 * value, (metric, got[metric], value)
