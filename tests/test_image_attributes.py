"""Decoding of stored image attributes; the serialized texts are made up for the test."""

from __future__ import annotations

import pytest

from revexport.functions.attributes import string_attributes
from revexport.plans.image_attributes import master_image_attributes


@pytest.mark.parametrize(
    ("raw", "found"),
    [
        ('a:2:{s:3:"alt";s:5:"A cat";s:5:"title";s:0:"";}', {"alt": "A cat", "title": ""}),
        ('a:1:{s:3:"alt";s:9:"é";}{"\n;";}', {"alt": 'é";}{"\n;'}),
        ('a:2:{s:3:"alt";i:5;i:0;a:1:{s:3:"alt";s:1:"x";}}', {"alt": None}),
        ('a:2:{s:3:"alt";s:1:"x";s:3:"alt";s:1:"y";}', {"alt": "y"}),
        ("a:0:{}", {}),
        ("a:0:{} ", None),
        ('a:1:{s:3:"alt";s:9:"short";}', None),
        ('a:2:{s:3:"alt";s:1:"x";}', None),
        ('s:1:"x";', None),
        ("", None),
    ],
)
def test_string_attributes(raw, found):
    assert string_attributes(raw) == found


def test_every_image_has_attributes_or_a_reject(spark, odd_dir, tmp_path):
    rows = master_image_attributes(spark, odd_dir, str(tmp_path / "rejects")).collect()
    rejected = {r.nid for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert rows and len({r.nid for r in rows}) == len(rows)
    assert all(r.image_alt is None and r.image_title is None for r in rows if r.nid in rejected)
    assert any(r.image_alt for r in rows)
