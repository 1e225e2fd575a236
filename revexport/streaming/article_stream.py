"""Streaming article export: keep article records current while source rows keep arriving.

Rows of the eleven article source tables arrive as streams in any order, late ones included (a
field row before its revision, a node row after its fields). One Structured Streaming query reads
them all and, per micro-batch (``foreachBatch``):

1. appends the batch to a **change log** partitioned by table and id bucket, overwriting the
   batch's own folder so that a replayed batch writes the same rows again (exactly once). Master image
   rows are logged a second time by file id, as an index from files to articles;
2. finds the **touched** articles: node ids of the batch's rows, plus articles whose master image
   rows name a file id that arrived in the batch, looked up in the index's buckets of these files alone;
3. rebuilds those articles' records with the batch export (:func:`article_records`) from the log,
   reading only the touched id buckets (and the file-id buckets of their images), so the work
   follows the batch, not the whole history;
4. upserts the rebuilt records into the **article table** by ``nid``
   (:class:`revexport.plans.incremental.ArticleTable`), which rewrites only the hash buckets the
   batch touches, so a replayed batch leaves the table as it was;
5. rewrites the **documents** of records that changed, one JSON file each.

After all rows have been read the article table equals the batch export over the same rows. The
streaming checkpoint makes a restart resume without losing or repeating input. Every
``compact_every`` batches the change log is merged into one folder, without rewriting what earlier
merges wrote; later batches read the merged folders plus the batch folders after them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.operators.sinks import write_file_atomically
from revexport.plans.articles import article_records
from revexport.plans.components import ARTICLE, ARTICLE_COLUMNS
from revexport.plans.documents import addressed
from revexport.plans.incremental import ArticleTable, DocumentIndex, write_changed_documents
from revexport.session import fresh_dir, materialize
from revexport.sources.schemas import PARTITION_KEYS, SCHEMAS
from revexport.sources.tables import SourceTables
from revexport.storage import pinned_layout, resolve_root

ARTICLE_SOURCES: tuple[str, ...] = tuple(t for t in SCHEMAS if t != "content_type_author")

_SEP = "__"

# Index rows of the change log: image rows again, under the bucket of their file id.
_IMAGES = "content_field_master_image"
_IMAGES_BY_FILE = f"{_IMAGES}_by_file"
_IMAGE_FILE = f"{_IMAGES}{_SEP}field_master_image_fid"

# Tables with one row per key: of several versions received, the one of the latest batch counts, then
# the one with the latest time.
_VERSIONED: dict[str, tuple[str, str | None]] = {"node": ("nid", "changed"), "files": ("fid", "timestamp"), "content_type_article": ("vid", None)}


def _bucket(col, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets))


def _envelope(table: str, df: DataFrame, buckets: int) -> DataFrame:
    """Rows of one table in the shared change-log shape: table name, id bucket, prefixed columns."""
    key = PARTITION_KEYS[table]
    return df.select(
        F.lit(table).alias("_table"),
        _bucket(F.col(key), buckets).alias("_bucket"),
        *[F.col(c).alias(f"{table}{_SEP}{c}") for c in df.columns],
    )


def _unwrap(table: str, log: DataFrame) -> DataFrame:
    """One table's rows back from the change log, with its declared column names."""
    return log.where(F.col("_table") == table).select(
        *[F.col(f"{table}{_SEP}{f.name}").alias(f.name) for f in SCHEMAS[table].fields]
    )


def _current(table: str, log: DataFrame) -> DataFrame:
    """One table's rows as they stand now: the latest version of each row with a unique key."""
    if table not in _VERSIONED:
        return _unwrap(table, log)
    key, time = _VERSIONED[table]
    column = lambda name: F.col(f"{table}{_SEP}{name}")
    row = F.struct(*[column(f.name).alias(f.name) for f in SCHEMAS[table].fields])
    version = F.struct(F.col("_batch"), *([column(time)] if time else []), row.alias("row"))
    return log.where(F.col("_table") == table).groupBy(column(key)).agg(F.max(version).alias("v")).select("v.row.*")


def change_stream(spark: SparkSession, source: Callable[[str], tuple[str, str | None]], buckets: int) -> DataFrame:
    """The union of all article source streams in change-log shape.

    ``source(table)`` gives the folder new files of that table land in and an optional file
    name pattern; every stream is read with the table's declared schema.
    """
    streams = []
    for table in ARTICLE_SOURCES:
        folder, pattern = source(table)
        reader = spark.readStream.schema(SCHEMAS[table])
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        streams.append(_envelope(table, reader.parquet(folder), buckets))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


class ArticleStreamExport:
    """The streaming export's folders and its per-batch step."""

    def __init__(
        self,
        spark: SparkSession,
        state_root: str,
        compact_every: int = 50,
        log_buckets: int = 64,
        table_buckets: int = 256,
        out_root: str | None = None,
    ):
        """Documents go to ``out_root``, by default a folder of ``state_root``."""
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.log_path = f"{self.root}/log"
        layout = pinned_layout(self.root, {"log_buckets": log_buckets})
        self.log_buckets = int(layout["log_buckets"])
        self.records = ArticleTable(spark, f"{self.root}/records", buckets=table_buckets)
        self.documents = DocumentIndex(spark, f"{self.root}/document-index", buckets=table_buckets)
        self.out_root = out_root or f"{self.root}/documents"
        self.checkpoint = f"{self.root}/checkpoint"
        self.compact_every = compact_every

    def _snapshot(self) -> dict | None:
        fs, base = resolve_root(self.root)
        try:
            with fs.open_input_stream(f"{base}/_log_snapshot.json") as f:
                return json.loads(f.read().decode("utf-8"))
        except FileNotFoundError:
            return None

    def _batch_folders(self, after: int) -> list[str]:
        fs, base = resolve_root(self.log_path)
        found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        ids = sorted(int(f.base_name.split("=", 1)[1]) for f in found if f.base_name.startswith("_batch="))
        return [f"{self.log_path}/_batch={i}" for i in ids if i > after]

    def _batches(self, folders: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", self.log_path).parquet(*folders)

    def _log(self) -> DataFrame:
        """All source rows received so far: the merged folders plus the batch folders after them."""
        snap = self._snapshot()
        through = snap["through"] if snap else -1
        folders = self._batch_folders(through)
        parts = []
        if snap:
            parts += [self.spark.read.parquet(path) for path in snap["paths"]]
        if folders:
            parts.append(self._batches(folders))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def compact_log(self, through: int) -> None:
        """Merge the batch folders since the last merge, up to batch ``through``, into one folder."""
        merged = self._snapshot() or {"paths": [], "through": -1}
        folders = [f for f in self._batch_folders(merged["through"]) if int(f.rsplit("=", 1)[1]) <= through]
        if not folders:
            return
        path = f"{self.root}/log-merged-{uuid.uuid4().hex}"
        self._batches(folders).write.partitionBy("_table", "_bucket").parquet(path)
        pointer = {"paths": [*merged["paths"], path], "through": through}
        fs, base = resolve_root(self.root)
        write_file_atomically(fs, f"{base}/_log_snapshot.json", json.dumps(pointer).encode("utf-8"), "snap")

    def _by_file(self, rows: DataFrame) -> DataFrame:
        """The index rows of a batch: its master image rows that name a file."""
        images = rows.where((F.col("_table") == _IMAGES) & F.col(_IMAGE_FILE).isNotNull())
        return images.select(F.lit(_IMAGES_BY_FILE).alias("_table"), _bucket(F.col(_IMAGE_FILE), self.log_buckets).alias("_bucket"), f"{_IMAGES}{_SEP}nid", _IMAGE_FILE)

    def articles_of_files(self, log: DataFrame, fids: DataFrame) -> DataFrame:
        """``nid`` of the articles in ``log`` whose master image rows name one of ``fids`` (``fid``)."""
        buckets = [r[0] for r in fids.select(_bucket(F.col("fid"), self.log_buckets)).distinct().collect()]
        index = log.where((F.col("_table") == _IMAGES_BY_FILE) & F.col("_bucket").isin(buckets))
        return index.join(fids, F.col(_IMAGE_FILE) == F.col("fid"), "left_semi").select(F.col(f"{_IMAGES}{_SEP}nid").alias("nid"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch_path = f"{self.log_path}/_batch={batch_id}"
        batch.write.mode("overwrite").partitionBy("_table", "_bucket").parquet(batch_path)
        # The index is made from the written rows, since using the batch again would read its sources again.
        # It has all columns of the log, whose schema Spark takes from any one file.
        written = spark.read.parquet(batch_path)
        index = written.limit(0).unionByName(self._by_file(written), allowMissingColumns=True).drop("_table")
        index.write.mode("overwrite").partitionBy("_bucket").parquet(f"{batch_path}/_table={_IMAGES_BY_FILE}")
        arrived = spark.read.parquet(batch_path)
        log = self._log()

        nid_rows = [
            _unwrap(t, arrived).select("nid") for t in ARTICLE_SOURCES if t != "files"
        ]
        new_fids = _unwrap("files", arrived).select("fid")
        # Every table is filtered by these ids, so they are looked up once and written.
        found = reduce(DataFrame.unionByName, [*nid_rows, self.articles_of_files(log, new_fids)]).distinct()
        touched = materialize(found, spark, "touched-articles")
        buckets = [r[0] for r in touched.select(_bucket(F.col("nid"), self.log_buckets)).distinct().collect()]
        if not buckets:
            return

        def frame(table: str, in_buckets) -> DataFrame:
            return _current(table, log.where((F.col("_table") == table) & F.col("_bucket").isin(in_buckets)))

        # Files are bucketed by file id: read only the buckets of the touched articles' images.
        images = frame(_IMAGES, buckets).join(touched, "nid", "left_semi")
        image_fids = images.where(F.col("field_master_image_fid").isNotNull())
        file_buckets = [
            r[0] for r in image_fids.select(_bucket(F.col("field_master_image_fid"), self.log_buckets)).distinct().collect()
        ]
        frames = {t: frame(t, file_buckets if t == "files" else buckets) for t in ARTICLE_SOURCES}

        tables = SourceTables.from_frames(spark, frames).nid_in(touched)
        records = materialize(article_records(tables), spark, "stream-records")
        self.records.upsert(records)
        write_changed_documents(addressed(records, ARTICLE.name, ARTICLE_COLUMNS), self.out_root, self.documents)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact_log(batch_id)

    def start(self, source: Callable[[str], tuple[str, str | None]], available_now: bool = True, interval: str = "1 minute"):
        """Start the streaming query; ``available_now`` processes what has arrived, then stops."""
        writer = (
            change_stream(self.spark, source, self.log_buckets)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def current(self) -> DataFrame:
        """The article records as of the last processed batch."""
        current = self.records.read()
        if current is None:
            raise RuntimeError("no batch has produced article records yet")
        return current


def streaming_article_export(spark: SparkSession, sf_dir: str, buckets: int = 8) -> DataFrame:
    """Run the streaming export over the source tables in ``sf_dir`` until all rows are read.

    ``buckets`` should give about 128 MB of source rows per bucket.
    """
    export = ArticleStreamExport(spark, fresh_dir(spark, "article-stream"), log_buckets=buckets, table_buckets=buckets)
    # As a pattern, the address holds for a table of one file as well as for a folder of files.
    query = export.start(lambda table: (f"{sf_dir}/{{{table}.parquet}}", None))
    query.awaitTermination()
    return export.current()
