"""Declared schemas of the content-management source tables.

Every entity is a ``node``; each edit creates a revision (``vid``). Content types keep one row
per revision and optional attributes live in one table per field, keyed by ``(nid, vid)``.
Keys are 64-bit because the source keys are unsigned 32-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_B = T.BinaryType()
_TS = T.TimestampType()


def table_schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    """The schema of a table with these columns, all nullable."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


NODE = table_schema(
    ("nid", _L), ("vid", _L), ("type", _S), ("title", _S),
    ("status", _L), ("created", _TS), ("changed", _TS),
)

CONTENT_TYPE_ARTICLE = table_schema(
    ("vid", _L), ("nid", _L),
    ("field_audiovideo_embed_value", _S), ("field_in_depth_value", _S),
)

CONTENT_TYPE_AUTHOR = table_schema(
    ("vid", _L), ("nid", _L),
    ("field_author_title_value", _S), ("field_contrib_bio_value", _S),
    ("field_author_bio_value", _S), ("field_author_bio_short_value", _S),
    ("field_twitter_user_value", _S), ("field_photo_fid", _L),
)

FILES = table_schema(
    ("fid", _L), ("filename", _S), ("filepath", _S), ("filemime", _S),
    ("filesize", _L), ("status", _L), ("timestamp", _TS),
)

# Single-valued per-field tables: (table, value columns after nid and vid, in table order).
SINGLE_VALUED_FIELDS: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "content_field_dek": (("field_dek_value", _S),),
    "content_field_alternate_dek": (("field_alternate_dek_value", _S),),
    "content_field_alternate_title": (("field_alternate_title_value", _S),),
    "content_field_social_dek": (("field_social_dek_value", _S),),
    "content_field_social_title": (("field_social_title_value", _S),),
    "content_field_article_text": (("field_article_text_value", _B), ("field_article_text_format", _L)),
    "content_field_master_image": (("field_master_image_fid", _L), ("field_master_image_data", _S)),
}

CONTENT_FIELD_BYLINE = table_schema(("nid", _L), ("vid", _L), ("delta", _L), ("field_byline_nid", _L))

SCHEMAS: dict[str, T.StructType] = {
    "node": NODE,
    "content_type_article": CONTENT_TYPE_ARTICLE,
    "content_type_author": CONTENT_TYPE_AUTHOR,
    "files": FILES,
    "content_field_byline": CONTENT_FIELD_BYLINE,
    **{
        name: table_schema(("nid", _L), ("vid", _L), *values)
        for name, values in SINGLE_VALUED_FIELDS.items()
    },
}

# The column that splits each table into id ranges for partitioned reads.
PARTITION_KEYS: dict[str, str] = {name: ("fid" if name == "files" else "nid") for name in SCHEMAS}

# Tables whose rows belong to one article revision, keyed by (nid, vid).
FIELD_TABLES: tuple[str, ...] = (*SINGLE_VALUED_FIELDS, "content_field_byline")


def value_columns(table: str) -> list[str]:
    """Columns after ``nid`` and ``vid`` of a single-valued field table, in table order."""
    return [name for name, _ in SINGLE_VALUED_FIELDS[table]]
