"""Rendezvous hashing of record keys over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.llm.common import numbered, read_table
from revexport.session import materialize

SHARDS = 16


def draw(key: Column, shard: int, weight: float) -> Column:
    """The key's waiting time at one shard: exponential with rate ``weight``, fixed by key and shard."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(uniform) / F.lit(float(weight))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) with the shortest waiting time for ``key``.

    Each shard gets keys in proportion to its weight. Adding a shard moves keys only into it,
    removing one moves only its keys, since no draw depends on another shard. Rows with a NULL key
    share one shard. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must hold at least one positive number per shard")
    return F.array_min(F.array(*[F.struct(draw(key, s, w).alias("t"), F.lit(s).alias("s")) for s, w in enumerate(weights)]))["s"]


def shard_documents(docs: DataFrame, weights: Sequence[float], next_weight: float = 1.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in a shard and give it a slot there, numbered from 0 without gaps.

    Returns one row per input row: the key as ``doc_id``, ``size`` (UTF-8 bytes plus one for the
    separator), ``text_crc32``, ``law``, ``shard``, ``slot``, and ``grown_shard``, its shard once a
    shard of ``next_weight`` is added. A NULL text counts as no bytes. Repeated rows each get a slot.
    An empty table gives an empty result; further columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, next_weight]).alias("grown_shard"),
    )
    placed = materialize(placed, docs.sparkSession, "shards")
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over :data:`SHARDS` equal shards."""
    return shard_documents(read_table(spark, sf_dir, "documents"), [1.0] * SHARDS)
