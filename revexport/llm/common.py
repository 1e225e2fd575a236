"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def int_table(values: list[int]) -> Column:
    """A constant integer array that expressions index in constant time (``F.get``)."""
    return F.from_json(F.lit("[" + ",".join(map(str, values)) + "]"), "array<bigint>")


def member_filter(members: DataFrame, columns: list[str], bits: int = 1 << 20) -> Column:
    """A condition on ``columns``, true for all of ``members`` and, while they are few, for few others.

    It has a fixed size, one bit for each of ``bits`` hashes, and thins out a large table before a join.
    """
    bit = F.pmod(F.xxhash64(*columns), F.lit(bits))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("b") % 32).cast("int"))
    words = [0] * (bits // 32)
    for at, some in members.select(bit.alias("b")).groupBy(F.floor(F.col("b") / 32)).agg(F.bit_or(flag)).collect():
        words[at] = some
    found = F.get(int_table(words), F.floor(bit / 32).cast("int"))
    return F.call_function("shiftright", found, (bit % 32).cast("int")).bitwiseAND(F.lit(1)) == 1


def group_label(group: Column) -> Column:
    """A text that tells groups apart and is never NULL, so that tables join on it by plain equality."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def numbered(rows: DataFrame, group: str, order: list[str | Column], name: str, buckets: int = 256, bucket: Column | None = None) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``name``, which replaces one of that name.

    A group may hold most of all rows, so it is never brought together: rows are dealt into
    ``buckets`` by a hash of ``order``, numbered within their bucket, and shifted by the sizes of
    the group's earlier buckets. NULL groups are numbered like any other. ``order`` must tell rows
    apart for the numbering to be the same on every run; equal rows get different numbers. With a
    ``bucket`` of the caller's, numbers follow the buckets' own order. The rows themselves are shuffled once.
    """
    dealt = rows.select(
        F.struct(*[c for c in rows.columns if c != name]).alias("row"),
        group_label(F.col(group)).alias("label"),
        (F.pmod(F.xxhash64(*order), F.lit(buckets)) if bucket is None else bucket).alias("bucket"),
        F.struct(*order).alias("order"),
    )
    sizes = dealt.groupBy("label", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("label").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("label", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("label", "bucket").orderBy("order")) - 1
    return dealt.withColumn("within", within).join(starts, ["label", "bucket"]).select("row.*", (F.col("start") + F.col("within")).alias(name))


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``keys``; rows with a NULL key stay.

    Only rows that a fixed-size filter takes for members are shuffled, so few wide rows move while
    few are to go.
    """
    suspect = member_filter(keys, [key])
    return rows.where(~suspect).unionByName(rows.where(suspect).join(keys.select(key), key, "left_anti").select(*rows.columns))
