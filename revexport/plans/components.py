"""Exportable components: a declarative spec folded into DataFrame joins.

A component names a revision table, the per-field tables whose values it exports, whether it
resolves a master image and collects bylines, and which revisions it exports (``'current'``: one
record per entity; ``'all'``: one per revision). Articles are one instance; users describe other
content types the same way and get the same selection, document and asset rules.

Plan shape, chosen so the plan holds at large scale:

1. Revision keys (``nid, vid, cur, title``) are resolved on the narrow revision table.
2. An id range is applied to every scan that carries ``nid``; a page is cut from the keys, and its own id
   range is applied to the scans that follow.
3. The master image id is attached and looked up in ``files`` while rows are still narrow.
4. Wide field values and bylines are attached last, each reduced to one row per
   ``(nid, vid)`` first, all joined on ``(nid, cur)`` so the growing record side keeps one hash
   partitioning and each field table is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revexport.functions.documents import document_path, json_document
from revexport.functions.text import decode_text
from revexport.operators.bylines import attach_bylines, collect_bylines
from revexport.operators.fields import KEY, attach_field, collect_values, dedup_field_rows
from revexport.operators.lookups import lookup_files
from revexport.operators.revisions import ALL, CURRENT, revision_keys
from revexport.operators.selection import paginate
from revexport.session import materialize
from revexport.sources.tables import SourceTables


@dataclass(frozen=True)
class FieldSpec:
    """One single-valued field table and the output name of each exported value column.

    ``decoders`` maps an output name to an expression applied to the stored value, for example
    :func:`revexport.functions.text.decode_text` for body bytes. With ``many`` the table holds several rows
    per revision, and each column becomes the array of its non-NULL values, ascending. Where the values are
    ``large``, an export of current revisions drops the rows of all others before it compares any.
    """

    table: str
    columns: Mapping[str, str]
    decoders: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    many: bool = False
    large: bool = False


@dataclass(frozen=True)
class ComponentSpec:
    """An exportable content type.

    A type with tables of its own declares their columns in ``schemas``; :meth:`tables` then reads and checks
    them like the built-in ones, and ranges and pages work on them. ``node_type`` limits the export to entities
    whose node has exactly this type. ``revision_columns`` maps columns of the revision table to output
    names; they come from the chosen revision, also where the node names another.

    ``columns`` fixes the record's column order; when empty, records hold ``nid, vid, title``,
    the revision and field outputs in spec order, the image columns, ``byline_ids`` and, for policy
    ``'all'``, ``is_current``. ``transform`` runs on the records before documents are made;
    ``assets`` maps the records to an asset manifest (``component, nid, src, dst, status``) that
    is copied after the documents are written.
    """

    name: str
    revision_table: str = "content_type_article"
    fields: tuple[FieldSpec, ...] = ()
    policy: str = CURRENT
    master_image: bool = False
    bylines: str | None = None
    columns: tuple[str, ...] = ()
    transform: Callable[[DataFrame], DataFrame] | None = None
    assets: Callable[[DataFrame], DataFrame] | None = None
    schemas: Mapping[str, T.StructType] = field(default_factory=dict)
    node_type: str | None = None
    revision_columns: Mapping[str, str] = field(default_factory=dict)

    def tables(self, spark: SparkSession, root: str) -> SourceTables:
        """The Parquet tables under ``root``, those that the spec declares included."""
        return SourceTables.parquet(spark, root, schemas=self.schemas)

    def record_columns(self) -> list[str]:
        if self.columns:
            cols = list(self.columns)
        else:
            cols = ["nid", "vid", "title", *self.revision_columns.values()]
            cols += [out for f in self.fields for out in f.columns.values()]
            if self.master_image:
                cols += ["master_image_filename", "master_image_filepath"]
            if self.bylines:
                cols.append("byline_ids")
        if self.policy == ALL and "is_current" not in cols:
            cols.append("is_current")
        return cols


ARTICLE_COLUMNS = (
    "nid", "vid", "data", "data_format", "title", "description", "alt_title", "alt_description",
    "social_title", "social_description", "master_image_filename", "master_image_filepath",
    "byline_ids",
)

ARTICLE_FIELDS = (
    FieldSpec(
        "content_field_article_text",
        {"field_article_text_value": "data", "field_article_text_format": "data_format"},
        {"data": decode_text},
        large=True,
    ),
    FieldSpec("content_field_dek", {"field_dek_value": "description"}),
    FieldSpec("content_field_alternate_title", {"field_alternate_title_value": "alt_title"}),
    FieldSpec("content_field_alternate_dek", {"field_alternate_dek_value": "alt_description"}),
    FieldSpec("content_field_social_title", {"field_social_title_value": "social_title"}),
    FieldSpec("content_field_social_dek", {"field_social_dek_value": "social_description"}),
)

ARTICLE = ComponentSpec(
    name="article",
    revision_table="content_type_article",
    fields=ARTICLE_FIELDS,
    master_image=True,
    bylines="id",
    columns=ARTICLE_COLUMNS,
)

ARTICLE_REVISIONS = ComponentSpec(
    name="article",
    revision_table="content_type_article",
    fields=ARTICLE_FIELDS,
    policy=ALL,
    master_image=True,
    bylines="id",
    columns=(*ARTICLE_COLUMNS, "is_current"),
)


def key_order() -> tuple:
    """Record order for pages: ``nid``, then ``vid`` with NULL first."""
    return (F.col("nid").asc(), F.col("vid").asc_nulls_first())


def reduced_field(tables: SourceTables, table: str, current: bool = False) -> DataFrame:
    """A single-valued field table reduced to one row per ``(nid, vid)``.

    With ``current`` only revisions that their node names are read on. This join and the reduction share one
    partitioning, so the values are still shuffled once.
    """
    rows = tables.table(table)
    if current:
        rows = rows.join(tables.table("node").select(*KEY), [*KEY], "left_semi")
    return dedup_field_rows(rows, tables.value_columns(table))


def component_keys(
    tables: SourceTables,
    spec: ComponentSpec,
    lo: int | None = None,
    hi: int | None = None,
    offset: int | None = None,
    number: int | None = None,
) -> tuple[SourceTables, DataFrame]:
    """The id-restricted tables and the (paged) revision keys of ``spec``."""
    t = tables.nid_between(lo, hi)
    revisions = t.table(spec.revision_table)
    if spec.node_type is not None:
        revisions = revisions.join(t.table("node").where(F.col("type") == spec.node_type), "nid", "left_semi")
    keys = revision_keys(revisions, t.table("node"), spec.policy)
    if offset or number is not None:
        # Pages follow the node ids, so a page is an id range for every table read later.
        keys = materialize(paginate(keys, key_order(), offset, number), tables.spark, "page")
        first, last = keys.agg(F.min("nid"), F.max("nid")).first()
        if first is not None:
            t = t.nid_between(first, last)
    return t, keys


def with_master_image(tables: SourceTables, keys: DataFrame) -> DataFrame:
    """Attach ``master_image_fid`` of the chosen revision and its file name and path."""
    image = reduced_field(tables, "content_field_master_image")
    with_fid = attach_field(keys, image, {"field_master_image_fid": "master_image_fid"})
    return lookup_files(
        with_fid,
        "master_image_fid",
        tables.table("files"),
        {"filename": "master_image_filename", "filepath": "master_image_filepath"},
    )


def with_fields(tables: SourceTables, keys: DataFrame, fields: tuple[FieldSpec, ...], policy: str = ALL) -> DataFrame:
    """Attach the outputs of each field spec, decoded where the spec says so.

    ``policy`` tells which revisions ``keys`` holds.
    """
    df = keys
    for f in fields:
        if f.many:
            for column, out in f.columns.items():
                df = attach_field(df, collect_values(tables.table(f.table), column), {column: out})
        else:
            df = attach_field(df, reduced_field(tables, f.table, f.large and policy == CURRENT), dict(f.columns))
        for out, decoder in f.decoders.items():
            df = df.withColumn(out, decoder(F.col(out)))
    return df


def component_records(
    tables: SourceTables,
    spec: ComponentSpec,
    lo: int | None = None,
    hi: int | None = None,
    offset: int | None = None,
    number: int | None = None,
) -> DataFrame:
    """Flat records of ``spec``: one per entity (policy ``'current'``) or per revision (``'all'``).

    ``lo``/``hi`` select an inclusive node id range and reach every scan; ``offset``/``number``
    select a page ordered by ``(nid, vid)``. Field values come from the chosen revision's own
    rows and are NULL when the node names no revision of the entity.
    """
    t, keys = component_keys(tables, spec, lo, hi, offset, number)
    df = keys
    if spec.revision_columns:
        rows = dedup_field_rows(t.table(spec.revision_table), list(spec.revision_columns))
        df = attach_field(df, rows, dict(spec.revision_columns), on="vid")
    if spec.master_image:
        df = with_master_image(t, df)
    # A range or page leaves few bodies, so the nodes are not read again to drop some of them.
    df = with_fields(t, df, spec.fields, spec.policy if t is tables else ALL)
    if spec.bylines:
        df = attach_bylines(df, collect_bylines(t.table("content_field_byline"), spec.bylines))
    return df.select(*spec.record_columns())


def component_documents(records: DataFrame, spec: ComponentSpec) -> DataFrame:
    """Addressed documents of ``spec``'s records: ``component, nid, vid, path, json``.

    The spec's ``transform`` runs first; the JSON object holds every record column with keys in
    sorted order and NULLs written as null.
    """
    df = spec.transform(records) if spec.transform else records
    cols = [c for c in df.columns]
    return df.select(
        F.lit(spec.name).alias("component"),
        "nid",
        "vid",
        document_path(spec.name, F.col("nid"), F.col("vid")).alias("path"),
        json_document(cols).alias("json"),
    )
