"""Selection of records by page: offset and count over a total order.

Pages of any size are cut in one way. The rows are range-partitioned and written once, each range is
counted (one row per partition is broadcast), and every row gets its position from its range's start
plus its rank inside the range. No task holds more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revexport.session import materialize


def check_page(offset: int | None, number: int | None) -> tuple[int, int | None]:
    offset = 0 if offset is None else offset
    if offset < 0 or (number is not None and number < 0):
        raise ValueError("page offset and number must not be negative")
    return offset, number


def with_position(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_position``: the 0-based index of each row in ``order`` (a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries come from a sample, so counts and ranks must use the same written copy.
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()), spark, "page-keys")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"),
    ).fillna(0, subset=["_start"])
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (
        ranged.join(F.broadcast(starts), "_range")
        .withColumn("_position", F.col("_start") + rank)
        .drop("_range", "_start")
    )


def paginate(df: DataFrame, order: Sequence[Column], offset: int | None = 0, number: int | None = None) -> DataFrame:
    """Rows ``offset .. offset + number - 1`` of ``df`` in ``order``; all rows after ``offset``
    when ``number`` is None. ``order`` must be a total order (end it with a unique key)."""
    offset, number = check_page(offset, number)
    if number == 0:
        return df.limit(0)
    if offset == 0 and number is None:
        return df
    positioned = with_position(df, order)
    cond = F.col("_position") >= offset
    if number is not None:
        cond = cond & (F.col("_position") < offset + number)
    return positioned.where(cond).drop("_position")
