"""Document sinks: one file per document under an output root, or one table of documents.

The file-per-document sink runs on executors (``mapInArrow``): each task writes its documents
through ``pyarrow.fs`` (local disk, HDFS or object stores), first to a temporary name unique to
the task attempt and then renamed over the target, so a target is never left partly written and
a retried task rewrites the same bytes. Status rows are written once to a shared folder and read
back, so later actions never repeat the writes. Millions of small files are slow on any store;
:func:`write_document_table` is the scalable default and the tree is for consumers that need it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revexport.session import materialize, ship_package
from revexport.storage import resolve_root

WRITTEN = "written"
FAILED = "failed"
DOCUMENT_SUFFIX = ".orig.json"

# Concurrent file writes per task: writes wait on storage, not on the CPU.
IO_THREADS = 16

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def attempt_tag() -> str:
    """A name part unique to the running task attempt."""
    try:
        ctx = TaskContext.get()
        if ctx is not None:
            return f"{ctx.taskAttemptId()}-{uuid.uuid4().hex[:8]}"
    except Exception:
        pass
    return uuid.uuid4().hex


def open_in_folder(fs, path: str):
    """An output stream to ``path``, whose folder is made only where it is missing."""
    try:
        return fs.open_output_stream(path)
    except OSError:
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        return fs.open_output_stream(path)


def write_file_atomically(fs, target: str, data: bytes, tag: str) -> None:
    """Write ``data`` to ``target`` through a temporary sibling, replacing ``target``."""
    tmp = f"{target}.{tag}.tmp"
    try:
        with open_in_folder(fs, tmp) as out:
            out.write(data)
        fs.move(tmp, target)
    except BaseException:
        try:
            fs.delete_file(tmp)
        except Exception:
            pass
        raise


def each_file(fs, pool: ThreadPoolExecutor):
    """How to call a function for many files: local files hardly wait, so threads would only take turns."""
    return map if isinstance(fs, pafs.LocalFileSystem) else pool.map


def spread(rows: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` over ``partitions`` tasks, by default one for each shuffle partition.

    Rows that name files are short, but each costs file operations. Adaptive execution sees only their
    size and would leave them to a few tasks; it keeps a number of partitions that is asked for. Rows are
    dealt by a hash of the keys, since Spark drops a request for keys by which rows are dealt already.
    """
    return rows.repartition(partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*keys))


def _document_writer(root: str, threads: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_root(root)
        tag = attempt_tag()

        def one(pair):
            path, text = pair
            try:
                if path is None or text is None:
                    raise ValueError("document has no path or no content")
                target = f"{base}/{path}"
                if isinstance(fs, pafs.LocalFileSystem):
                    # Most documents are the first in their folder, and a failed attempt to open costs more than this.
                    fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                write_file_atomically(fs, target, text.encode("utf-8"), tag)
                return WRITTEN, None
            except Exception as exc:
                return FAILED, f"{type(exc).__name__}: {exc}"

        with ThreadPoolExecutor(max_workers=threads) as pool:
            each = each_file(fs, pool)
            for batch in batches:
                paths = batch.column("path").to_pylist()
                texts = batch.column("json").to_pylist()
                results = list(each(one, zip(paths, texts)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(paths, pa.string()),
                        pa.array([r[0] for r in results], pa.string()),
                        pa.array([r[1] for r in results], pa.string()),
                    ],
                    names=["path", "status", "error"],
                )

    return write


def write_document_tree(docs: DataFrame, root: str, threads: int = IO_THREADS, partitions: int | None = None) -> DataFrame:
    """Write each ``(path, json)`` row as the whole content of ``<root>/<path>``.

    Returns ``path, status, error`` rows ('written' or 'failed' with the message), computed once.
    Existing files at other paths are never touched. Each task writes with ``threads`` concurrent
    writers, and documents are spread over ``partitions`` tasks by their paths.
    """
    ship_package(docs.sparkSession)
    status = spread(docs.select("path", "json"), "path", partitions=partitions).mapInArrow(_document_writer(root, threads), STATUS_SCHEMA)
    return materialize(status, docs.sparkSession, "document-status")


def write_document_table(docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write documents as a table partitioned by component: the sink for very large exports."""
    docs.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("component").format(fmt).save(path)


def _entries(fs, folder: str) -> Iterator[tuple[str, bool]]:
    """Name, and whether it is a folder, of everything in ``folder`` that is not hidden."""
    if isinstance(fs, pafs.LocalFileSystem):
        with os.scandir(folder) as found:
            yield from ((e.name, e.is_dir()) for e in found if not e.name.startswith(("_", ".")))
        return
    for info in fs.get_file_info(pafs.FileSelector(folder)):
        if not info.base_name.startswith(("_", ".")):
            yield info.base_name, info.type == pafs.FileType.Directory


def _documents_in(fs, base: str, path: str) -> Iterator[str]:
    for name, is_folder in _entries(fs, f"{base}/{path}"):
        if is_folder:
            yield from _documents_in(fs, base, f"{path}/{name}")
        elif name.endswith(DOCUMENT_SUFFIX):
            yield f"{path}/{name}"


def _lister(root: str):
    """Replaces each folder by what lies in it; documents stay."""

    def found(fs, base: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bool]]:
        for batch in batches:
            for path, is_folder in zip(batch.column("path").to_pylist(), batch.column("folder").to_pylist()):
                if not is_folder:
                    yield path, False
                    continue
                for name, inner in _entries(fs, f"{base}/{path}"):
                    if inner or name.endswith(DOCUMENT_SUFFIX):
                        yield f"{path}/{name}", inner

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = found(*resolve_root(root), batches)
        while some := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some)], names=["path", "folder"])

    return entries


def _document_reader(root: str, threads: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_root(root)

        def one(path: str) -> str:
            with fs.open_input_stream(f"{base}/{path}") as f:
                return f.read().decode("utf-8", errors="replace")

        with ThreadPoolExecutor(max_workers=threads) as pool:
            each = each_file(fs, pool)
            for batch in batches:
                entries = zip(batch.column("path").to_pylist(), batch.column("folder").to_pylist())
                paths = (p for path, is_folder in entries for p in (_documents_in(fs, base, path) if is_folder else [path]))
                while some := list(islice(paths, 256)):
                    texts = list(each(one, some))
                    rows = [(path.removeprefix("./"), text) for path, text in zip(some, texts) if text.strip()]
                    yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.string()) for k in (0, 1)], names=["path", "json"])

    return read


def read_document_tree(spark, root: str, schema: T.StructType, threads: int = IO_THREADS, path: str | None = None) -> DataFrame:
    """Records read back from the ``*.orig.json`` documents under ``root``, one JSON object each, with ``schema``.

    Other files, images among them, are ignored, as are names starting with ``_`` or ``.``. Tasks list the
    folders and read the documents, so that neither the number of folders nor that of files burdens one place.
    ``path`` names a first column for each document's path below ``root``.
    """
    ship_package(spark)
    entries = spark.range(1, numPartitions=1).select(F.lit(".").alias("path"), F.lit(True).alias("folder"))
    for _ in range(2):
        entries = spread(entries.mapInArrow(_lister(root), "path string, folder boolean"), "path")
    texts = entries.mapInArrow(_document_reader(root, threads), "path string, json string")
    # As output of a generator, each document is parsed once and not for every column.
    return texts.select(*([F.col("path").alias(path)] if path else []), F.inline(F.array(F.from_json("json", schema))))
