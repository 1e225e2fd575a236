"""Spark session settings and the shared working folder for written tables and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

from revexport.storage import resolve_root

# Settings the export jobs are planned for: adaptive execution re-plans joins from measured
# sizes and splits skewed partitions (one file or author may hold a large share of rows).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app: str = "revexport", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh temporary folder, since there the
    driver and executors share one machine; any other session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="revexport-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder path of :func:`shared_dir` for one run's output."""
    return f"{shared_dir(spark)}/revexport/{purpose}-{uuid.uuid4().hex}"


def materialize(df, spark: SparkSession, purpose: str, fmt: str = "parquet"):
    """Write ``df`` once to a fresh shared folder and return a DataFrame reading it back.

    Cuts lineage and pins results of jobs with side effects (file writes, copies) so that later
    actions read the recorded outcome instead of repeating the work.
    """
    path = fresh_dir(spark, purpose)
    df.write.format(fmt).save(path)
    return spark.read.format(fmt).load(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``revexport`` importable on executors that do not have it installed.

    Zips the package once per Spark application into the shared folder and adds it with
    ``addPyFile``, as one ships any local package. Jobs that run Python on executors call this.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = f"{fresh_dir(spark, 'package')}.zip"
    if archive.startswith(("/", "file:")):
        local = resolve_root(archive)[1]
        os.makedirs(os.path.dirname(local), exist_ok=True)
    else:
        local = os.path.join(tempfile.mkdtemp(prefix="revexport-pkg-"), "revexport.zip")
    with zipfile.ZipFile(local, "w") as z:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(local)
    _SHIPPED.add(sc.applicationId)
