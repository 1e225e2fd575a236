"""Single-valued per-field tables: reduction to one row per revision, and attachment to keys.

A field table should hold one row per revision, but sources repeat rows exactly or hold two
contradicting rows for one ``(nid, vid)``. Such a table is reduced to its smallest row, comparing
the value columns in table order, text and bytes by their bytes, with NULL lower than any value.
The reduction is an aggregate keyed on ``(nid, vid)``: it combines map-side and leaves the table
hash-partitioned on exactly the key the attaching join needs, so it adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("nid", "vid")


def _null_lowest_key(values: Sequence[str]) -> Column:
    """A struct ordering rows by ``values`` in turn, NULL lower than any value."""
    parts: list[Column] = []
    for i, name in enumerate(values):
        parts.append(F.col(name).isNotNull().alias(f"p{i}"))
        parts.append(F.col(name).alias(f"v{i}"))
    return F.struct(*parts)


def dedup_field_rows(table: DataFrame, values: Sequence[str], count_column: str | None = None) -> DataFrame:
    """One row per ``(nid, vid)`` of ``table``: its smallest row over ``values``, NULL lowest.

    With ``count_column`` the number of source rows of the pair is kept under that name.
    """
    aggs = [F.min(_null_lowest_key(values)).alias("_smallest")]
    if count_column:
        aggs.append(F.count(F.lit(1)).alias(count_column))
    g = table.groupBy(*KEY).agg(*aggs)
    cols = [*KEY, *[F.col(f"_smallest.v{i}").alias(name) for i, name in enumerate(values)]]
    if count_column:
        cols.append(count_column)
    return g.select(*cols)


def collect_values(table: DataFrame, column: str) -> DataFrame:
    """A multi-valued field table with one row per ``(nid, vid)``: the non-NULL values of ``column``.

    They stand in ascending order with repeats kept; a revision without any has NULL, not an empty array.
    """
    values = F.sort_array(F.collect_list(column))
    return table.groupBy(*KEY).agg(F.when(F.size(values) > 0, values).alias(column))


def attach_field(keys: DataFrame, field: DataFrame, columns: dict[str, str], on: str = "cur") -> DataFrame:
    """Left-join a reduced field table to ``keys`` on ``nid`` and the revision that column ``on`` of ``keys`` names.

    ``columns`` maps field columns to their output names. Rows whose ``cur`` is NULL, or whose
    revision has no field row, get NULLs. The join keys include ``nid``, so NULL ``cur`` values
    still hash apart and no partition collects them.
    """
    f = field.select(
        "nid", F.col("vid").alias(on), *[F.col(src).alias(dst) for src, dst in columns.items()]
    )
    return keys.join(f, ["nid", on], "left")


def duplicate_rows(table: DataFrame, name: str, values: Sequence[str]) -> DataFrame:
    """Revisions with several rows in one field table and how many distinct value tuples they hold.

    Columns: ``table, nid, vid, rows, distinct_values``; a NULL counts as one value.
    Rows are counted by key first, so values are read and compared only for the few repeated keys.
    """
    repeated = table.groupBy(*[F.col(k).alias(f"_{k}") for k in KEY]).count().where("count > 1")
    some = table.join(repeated, F.col("nid").eqNullSafe(F.col("_nid")) & F.col("vid").eqNullSafe(F.col("_vid")), "left_semi")
    tuple_key = F.struct(*[F.col(v) for v in values])
    per_tuple = some.groupBy(*KEY, tuple_key.alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_tuple.groupBy(*KEY)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_values"))
        .select(F.lit(name).alias("table"), *KEY, "rows", "distinct_values")
    )
