"""Column functions: text decoding, id lists, asset path checks, document addresses."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revexport.functions import (
    decode_text,
    document_path,
    escape_reason,
    id_list_problem,
    parse_id_list,
    text_encoding,
)

CASES = [
    (b"\x43\x61\x66\xc3\xa9", "Café", "utf-8"),
    (b"\x43\x61\x66\xe9", "Café", "latin-1"),
    (b"\x93quoted\x94", "\x93quoted\x94", "latin-1"),  # no curly quotes invented
    (b"ends in \xe2\x82", "ends in \xe2\x82", "latin-1"),  # truncated multi-byte sequence
    (b"", "", "utf-8"),
    (None, None, None),
]


def _decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("b", T.BinaryType())]))
    return df.select(decode_text(F.col("b")).alias("t"), text_encoding(F.col("b")).alias("e")).collect()


def test_decode_cases(spark):
    got = _decode(spark, [c[0] for c in CASES])
    assert [(r["t"], r["e"]) for r in got] == [(c[1], c[2]) for c in CASES]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_decoding_round_trips(spark, values):
    for raw, row in zip(values, _decode(spark, values)):
        codec = "utf-8" if row["e"] == "utf-8" else "latin-1"
        assert row["t"].encode(codec) == raw


@pytest.mark.parametrize(
    "text,ids,problem",
    [
        ("3,17,17", [3, 17, 17], None),
        ("-5", [-5], None),
        (None, None, None),
        ("3,", None, "empty token"),
        ("3,x", None, "non-integer token"),
        (" 3", None, "non-integer token"),
        ("99999999999999999999", None, "integer out of range"),
    ],
)
def test_id_lists(spark, text, ids, problem):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_id_list(F.col("t")).alias("ids"), id_list_problem(F.col("t")).alias("p")).first()
    assert (row["ids"], row["p"]) == (ids, problem)


@pytest.mark.parametrize(
    "rel,reason",
    [("images/a.jpg", None), ("/srv/x", "absolute"), ("../x", "parent"), ("a/../b", "parent"),
     ("a..b/c", None), ("..hidden", None), ("", None)],
)
def test_escape_reason(spark, rel, reason):
    df = spark.createDataFrame([(rel,)], "r string")
    assert df.select(escape_reason(F.col("r"))).first()[0] == reason


def test_document_path_spells_null_vid(spark):
    df = spark.createDataFrame([(7, None), (4294967295, 12)], "nid bigint, vid bigint")
    got = [r[0] for r in df.select(document_path("author", F.col("nid"), F.col("vid"))).collect()]
    assert got == ["author/7/None.orig.json", "author/4294967295/12.orig.json"]
