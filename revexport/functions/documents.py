"""Column expressions that turn records into addressed JSON documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_SUFFIX = ".orig.json"


def json_document(columns: Iterable[str]) -> Column:
    """One JSON object holding ``columns`` with keys in sorted order and NULLs written as null.

    Spark's JSON writer leaves non-ASCII characters unescaped and writes arrays of longs as JSON
    arrays of integers, so the text equals a sorted-key dump of the record.
    """
    keys = sorted(columns)
    return F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"})


def id_text(col: Column) -> Column:
    """Plain decimal text of an id; ``'None'`` for NULL, as the document addresses spell it."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def document_path(component: str | Column, nid: Column, vid: Column) -> Column:
    """Address ``<component>/<nid>/<vid>.orig.json`` of one record's document."""
    comp = F.lit(component) if isinstance(component, str) else component
    return F.concat(comp, F.lit("/"), id_text(nid), F.lit("/"), id_text(vid), F.lit(DOCUMENT_SUFFIX))
