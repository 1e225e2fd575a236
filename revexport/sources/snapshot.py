"""A consistent columnar copy of all source tables, laid out in id ranges.

Every table is first checked against its declared schema; a table whose columns or types differ
fails the job before anything is written. Each copy is then range-partitioned and sorted on its
id column, so every output file covers one id range and later range reads skip whole files by
their Parquet statistics. Row counts come from the written copies.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.operators.sinks import write_file_atomically
from revexport.session import fresh_dir, materialize
from revexport.sources.schemas import PARTITION_KEYS, SCHEMAS
from revexport.sources.tables import SourceTables, validate_schema
from revexport.storage import resolve_root


def snapshot_tables(tables: SourceTables, out_root: str, names: tuple[str, ...] = tuple(SCHEMAS)) -> DataFrame:
    """Write ``<out_root>/<table>`` for every table; returns ``table, rows`` of the copies."""
    spark = tables.spark
    frames = {name: tables.table(name) for name in names}
    for name, df in frames.items():
        validate_schema(name, df.schema)
    counts = []
    for name, df in frames.items():
        key = PARTITION_KEYS[name]
        path = f"{out_root.rstrip('/')}/{name}"
        df.repartitionByRange(F.col(key)).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table string, rows bigint")


def changed_rows(tables: SourceTables, since: str) -> SourceTables:
    """The rows of nodes changed at or after ``since``, and the files stored since then.

    The ids' range goes to the scans, so a source with an index on it reads little else.
    """
    moment = F.lit(since).cast("timestamp")
    ids = materialize(tables.table("node").where(F.col("changed") >= moment).select("nid").distinct(), tables.spark, "changed-nodes")
    first, last = ids.agg(F.min("nid"), F.max("nid")).first()
    changed = tables.nid_between(first, last).nid_in(ids)
    return changed.derive(lambda name, df: df.where(F.col("timestamp") >= moment) if name == "files" else df)


def refresh_snapshot(tables: SourceTables, earlier: str, out_root: str, since: str, names: tuple[str, ...] = tuple(SCHEMAS)) -> DataFrame:
    """Bring the snapshot under ``earlier`` up to date in ``out_root``, reading from the source only what changed since.

    Rows read anew replace all earlier rows of the same ``nid`` (``fid`` for files). Returns per table the rows
    ``refreshed``, those ``kept`` and all ``rows`` of the new copy. The earlier snapshot is not touched, so it
    stays usable if the run stops. The watermark for the next run is stored last, in ``<out_root>/_watermark.json``;
    a folder without it is incomplete.
    """
    spark, counts = tables.spark, []
    fresh = changed_rows(tables, since)
    for name in names:
        key, path = PARTITION_KEYS[name], f"{out_root.rstrip('/')}/{name}"
        rows = materialize(fresh.table(name), spark, f"changed-{name}")
        old = spark.read.schema(SCHEMAS[name]).parquet(f"{earlier.rstrip('/')}/{name}")
        stale = fresh.table("node") if name not in ("node", "files") else rows
        kept = old.join(stale.select(key).distinct(), key, "left_anti").select(old.columns)
        kept.unionByName(rows).repartitionByRange(F.col(key)).sortWithinPartitions(key).write.parquet(path)
        total, refreshed = spark.read.parquet(path).count(), rows.count()
        counts.append((name, refreshed, total - refreshed, total))
    latest = tables.table("node").agg(F.date_format(F.max("changed"), "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")).first()[0]
    fs, base = resolve_root(out_root)
    write_file_atomically(fs, f"{base}/_watermark.json", json.dumps({"watermark": latest or since}).encode("utf-8"), "mark")
    return spark.createDataFrame(counts, "table string, refreshed long, kept long, rows long")


def scan_summary(tables: SourceTables, names: tuple[str, ...] = tuple(SCHEMAS)) -> DataFrame:
    """Per table: ``rows`` and the smallest and largest id (``nid``; ``fid`` for ``files``).

    The id range is what partitioned reads split into strides; every table is read through its
    declared schema, so a drifted table fails here first. One aggregate per table, unioned.
    """
    parts = []
    for name in names:
        key = F.col(PARTITION_KEYS[name])
        parts.append(
            tables.table(name).agg(
                F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_id"), F.max(key).alias("max_id")
            ).select(F.lit(name).alias("table"), "rows", "min_id", "max_id")
        )
    return reduce(DataFrame.unionByName, parts)


SOURCE_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows, min({PARTITION_KEYS[name]}) AS min_id, "
    f"max({PARTITION_KEYS[name]}) AS max_id FROM {name}"
    for name in SCHEMAS
)


SOURCE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows FROM {name}" for name in SCHEMAS
)


def source_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts and id ranges of all twelve source tables, read with declared schemas."""
    return scan_summary(SourceTables.parquet(spark, sf_dir))


def source_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validated, range-partitioned copies of all twelve source tables with their row counts."""
    return snapshot_tables(SourceTables.parquet(spark, sf_dir), fresh_dir(spark, "snapshot"))
