"""Asset copying on executors: resumable, never overwriting, failures reported as rows.

Two jobs over the manifest, each written once to a shared folder:

1. **List**: executors list the folders that the manifest copies into. Targets found there become
   ``skipped`` and are never touched; no target is looked up on its own.
2. **Copy**: the other pending rows are grouped by source. Each source is read once, into a temporary
   sibling of its first target, and copied from there to the rest, within the output store. A file is linked
   or moved into place only if the target is still absent. A missing or unreadable source gives ``failed``
   and the job goes on; rejected rows are reported without any I/O.

Because the listing is recorded before copying, a retried copy task that finds a target written by
its failed earlier attempt still reports ``copied``. A source with very many targets is split over
several tasks, each of which reads it once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from revexport.operators.sinks import IO_THREADS, attempt_tag, each_file, open_in_folder, spread
from revexport.session import materialize, ship_package
from revexport.storage import arrow_address, resolve_root

COPIED = "copied"
SKIPPED = "skipped"
FAILED = "failed"
REJECTED = "rejected"
PENDING = "pending"

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("component", T.StringType()),
        T.StructField("nid", T.LongType()),
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

_CHUNK = 1 << 20

# About how many targets of one source a task copies to; a source with more is read again by other tasks.
TARGETS_PER_READ = 1000


def _exists(fs, path: str) -> bool:
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def _lister(out_root: str):
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_root(out_root)

        def names(folder: str) -> list[str]:
            found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}", allow_not_found=True))
            return [f"{folder}/{f.base_name}" for f in found]

        with ThreadPoolExecutor(max_workers=IO_THREADS) as pool:
            each = each_file(fs, pool)
            for batch in batches:
                found = [path for some in each(names, batch.column("folder").to_pylist()) for path in some]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["dst"])

    return files


class _SourceStores:
    """Filesystems for source URIs, one per scheme and authority, reused within a task."""

    def __init__(self):
        self._local = pafs.LocalFileSystem()
        self._cache: dict[str, tuple[pafs.FileSystem, str]] = {}

    def open(self, src: str):
        """``(filesystem, path)`` of a source. Names are taken as they are, with ``%`` and spaces."""
        src = arrow_address(src).removeprefix("file://")
        if "://" not in src:
            return self._local, src
        scheme, _, authority, name = src.split("/", 3)
        root = f"{scheme}//{authority}/"
        if root not in self._cache:
            fs, path = pafs.FileSystem.from_uri(root)
            self._cache[root] = (fs, path.rstrip("/"))
        fs, base = self._cache[root]
        return fs, f"{base}/{name}"


def _place(fs, tmp: str, target: str) -> bool:
    """Put ``tmp`` at ``target`` unless ``target`` exists; True when this call placed it."""
    if isinstance(fs, pafs.LocalFileSystem):
        try:
            os.link(tmp, target)
        except FileExistsError:
            return False
        finally:
            try:
                os.unlink(tmp)
            except FileNotFoundError:
                pass
        return True
    if _exists(fs, target):
        fs.delete_file(tmp)
        return False
    fs.move(tmp, target)
    return True


def _copier(out_root: str):
    def read(fs, path: str, out_fs, tmp: str) -> None:
        with fs.open_input_stream(path) as inp, open_in_folder(out_fs, tmp) as out:
            while chunk := inp.read(_CHUNK):
                out.write(chunk)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_fs, base = resolve_root(out_root)
        stores = _SourceStores()
        tag = attempt_tag()

        def outcome(src: str, row: dict, step: Callable[[], None], tmp: str) -> dict:
            try:
                step()
                return {**row, "src": src, "status": COPIED, "error": None}
            except Exception as exc:
                try:
                    out_fs.delete_file(tmp)
                except Exception:
                    pass
                return {**row, "src": src, "status": FAILED, "error": f"{type(exc).__name__}: {exc}"}

        def copies(src: str, targets: list[dict]) -> Iterator[dict]:
            """The file read for one target is placed last, since the other targets are copied from it."""
            held = None
            for row in targets:
                target = f"{base}/{row['dst']}"
                tmp = f"{target}.{tag}.tmp"

                def write() -> None:
                    if held:
                        out_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                        out_fs.copy_file(held[1], tmp)
                        _place(out_fs, tmp, target)
                    else:
                        read(*stores.open(src), out_fs, tmp)

                done = outcome(src, row, write, tmp)
                if held or done["status"] == FAILED:
                    yield done
                else:
                    held = (row, tmp, target)
            if held:
                yield outcome(src, held[0], lambda: _place(out_fs, *held[1:]), held[1])

        for batch in batches:
            rows = [row for src, targets in zip(batch.column("src").to_pylist(), batch.column("targets").to_pylist()) for row in copies(src, targets)]
            yield pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(STATUS_SCHEMA))

    return copy


def present_targets(manifest: DataFrame, out_root: str) -> DataFrame:
    """The files (``dst``) that stand in the folders of pending manifest rows, recorded once."""
    ship_package(manifest.sparkSession)
    folder = F.regexp_extract("dst", "^(.*)/[^/]*$", 1).alias("folder")
    folders = spread(manifest.where(F.col("status") == PENDING).select(folder).distinct(), "folder")
    return materialize(folders.mapInArrow(_lister(out_root), "dst string"), manifest.sparkSession, "asset-listing")


def sync_assets(manifest: DataFrame, out_root: str) -> DataFrame:
    """Copy every pending manifest asset to ``<out_root>/<dst>``; one status row per manifest row.

    Status: ``rejected`` (never read or written), ``skipped`` (target existed before the job),
    ``copied`` or ``failed`` (with ``error``). Targets that exist are never changed.
    """
    spark = manifest.sparkSession
    ship_package(spark)
    # Several steps read the manifest, which takes joins of wide tables to make.
    manifest = materialize(manifest.select("component", "nid", "src", "dst", "status"), spark, "manifest")
    present = present_targets(manifest, out_root).withColumn("present", F.lit(True))
    rows = manifest.join(present, "dst", "left")
    open_rows = (F.col("status") == PENDING) & F.col("present").isNull()
    status = F.when(F.col("status") == PENDING, F.lit(SKIPPED)).otherwise(F.lit(REJECTED))
    settled = rows.where(~open_rows).select("component", "nid", "src", "dst", status.alias("status"), F.lit(None).cast("string").alias("error"))
    waiting = rows.where(open_rows)
    reads = waiting.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / TARGETS_PER_READ).alias("reads"))
    part = F.pmod(F.xxhash64("dst"), F.col("reads")).alias("part")
    groups = waiting.join(reads, "src").groupBy("src", part).agg(F.collect_list(F.struct("component", "nid", "dst")).alias("targets"))
    copied = spread(groups, "src", "part").select("src", "targets").mapInArrow(_copier(out_root), STATUS_SCHEMA)
    return materialize(settled.unionByName(copied), spark, "asset-status")


def sync_with_retry(manifest: DataFrame, out_root: str, attempts: int = 3, before_retry=None) -> DataFrame:
    """Repeat :func:`sync_assets` for failed rows until none is left or ``attempts`` are used.

    Returns the final status of every manifest row with ``attempts``, the number of copy jobs
    the row took part in. ``before_retry(attempt)`` runs between attempts, e.g. to wait.
    The loop is over attempts, never over rows.
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    status = sync_assets(manifest, out_root).withColumn("attempts", F.lit(1))
    settled = status.where(F.col("status") != FAILED)
    failed = status.where(F.col("status") == FAILED)
    for attempt in range(2, attempts + 1):
        if failed.isEmpty():
            break
        if before_retry:
            before_retry(attempt)
        retry_rows = failed.select("component", "nid", "src", "dst", F.lit(PENDING).alias("status"))
        again = sync_assets(retry_rows, out_root).withColumn("attempts", F.lit(attempt))
        settled = settled.unionByName(again.where(F.col("status") != FAILED))
        failed = again.where(F.col("status") == FAILED)
    return settled.unionByName(failed)
