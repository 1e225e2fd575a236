"""File lookups: resolve a file id to its catalog row.

``files`` grows with the content, so it is never forced into a broadcast; the planner may still
broadcast it when its measured size is under the configured threshold. With one key column, all
rows without a file id would hash to one partition; instead the join key is ``(id, missing)``
and a missing id is replaced by a hash of the row, so those rows spread evenly and never match.
A single file serving many rows is a hot key on the probe side, which adaptive execution splits
(``spark.sql.adaptive.skewJoin.enabled``) because the lookup side holds one row per file id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_files(df: DataFrame, fid_column: str, files: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Left-join ``files`` on ``df[fid_column] == files.fid``, adding ``columns`` (source → name).

    Every row of ``df`` is kept once (``fid`` is unique in ``files``); the added columns are NULL
    when the id is NULL or names no file.
    """
    missing = F.col(fid_column).isNull()
    probe = df.select(
        "*",
        F.when(missing, F.xxhash64(*[F.col(c) for c in df.columns])).otherwise(F.col(fid_column)).alias("_key"),
        missing.alias("_missing"),
    )
    lookup = files.select(
        F.col("fid").alias("_key"),
        F.lit(False).alias("_missing"),
        *[F.col(s).alias(d) for s, d in columns.items()],
    )
    return probe.join(lookup, ["_key", "_missing"], "left").drop("_key", "_missing")
