"""Properties: pages and ranges tile the export; results do not depend on partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from revexport.plans.articles import article_records
from revexport.plans.authors import author_records
from revexport.sources.tables import SourceTables
from tests.compare import rows_of_spark


@settings(max_examples=3, deadline=None)
@given(size=st.integers(min_value=7, max_value=60))
def test_pages_tile_the_export(spark, small_dir, size):
    tables = SourceTables.parquet(spark, small_dir)
    full = rows_of_spark(article_records(tables))
    total = sum(full.values())
    seen = rows_of_spark(article_records(tables, offset=0, number=0))
    for offset in range(0, total, size):
        page = rows_of_spark(article_records(tables, offset=offset, number=size))
        assert not (set(page) & set(seen))
        seen += page
    assert seen == full


@settings(max_examples=3, deadline=None)
@given(cut=st.integers(min_value=0, max_value=200))
def test_ranges_tile_the_export(spark, small_dir, cut):
    tables = SourceTables.parquet(spark, small_dir)
    low = rows_of_spark(author_records(tables, lo=None, hi=10_000_000 + cut))
    high = rows_of_spark(author_records(tables, lo=10_000_000 + cut + 1, hi=None))
    assert low + high == rows_of_spark(author_records(tables))
    a_low = rows_of_spark(article_records(tables, lo=None, hi=cut))
    a_high = rows_of_spark(article_records(tables, lo=cut + 1, hi=None))
    assert a_low + a_high == rows_of_spark(article_records(tables))


def test_partitioning_does_not_change_results(spark, small_dir):
    tables = SourceTables.parquet(spark, small_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of_spark(article_records(tables))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = rows_of_spark(article_records(tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen
