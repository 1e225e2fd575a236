"""Comparison of Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "node", "content_type_article", "content_type_author", "files", "content_field_dek",
    "content_field_alternate_dek", "content_field_alternate_title", "content_field_social_dek",
    "content_field_social_title", "content_field_article_text", "content_field_master_image",
    "content_field_byline",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*TABLES, "output_listing", "content_type_blogpost", "content_field_short_body", "content_field_related_articles"):
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_columns: bool):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, json_columns) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _json_key(text):
    """Parsed JSON with key order kept, so that key order and values are compared, not spacing."""
    if text is None:
        return None
    return json.dumps(json.loads(text), ensure_ascii=False, separators=(",", ":"))


def rows_of_spark(df, json_columns=()) -> Counter:
    cols = df.columns
    out = Counter()
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            vals.append(_json_key(v) if c in json_columns else _norm(v, False))
        out[tuple(vals)] += 1
    return out


def rows_of_duck(con, sql: str, json_columns=(), columns=None) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for r in rel.fetchall():
        vals = []
        for c, v in zip(names, r):
            vals.append(_json_key(v) if c in json_columns else _norm(v, False))
        out[tuple(vals)] += 1
    return out


def assert_same_rows(df, con, sql: str, json_columns=()):
    """The Spark DataFrame and the SQL give the same multiset of rows, column order included."""
    con_cols = con.sql(sql).columns
    assert list(df.columns) == list(con_cols), (df.columns, con_cols)
    got = rows_of_spark(df, json_columns)
    want = rows_of_duck(con, sql, json_columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
