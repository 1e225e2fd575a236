"""Named access to the source tables, read with declared schemas and validated before use."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from revexport.session import ship_package
from revexport.sources.schemas import SCHEMAS
from revexport.storage import resolve_root


class SchemaMismatch(ValueError):
    """A source table's columns or types differ from its declared schema."""


def schema_differences(declared: T.StructType, actual: T.StructType) -> list[str]:
    """Human-readable differences between a table's actual and declared columns and types."""
    wanted = {f.name: f.dataType for f in declared.fields}
    found = {f.name: f.dataType for f in actual.fields}
    problems = [f"missing column {c}" for c in wanted if c not in found]
    problems += [f"unexpected column {c}" for c in found if c not in wanted]
    problems += [
        f"column {c} is {found[c].simpleString()}, declared {wanted[c].simpleString()}"
        for c in wanted
        if c in found and found[c] != wanted[c]
    ]
    return problems


def validate_schema(name: str, actual: T.StructType, declared: T.StructType | None = None) -> None:
    problems = schema_differences(declared or SCHEMAS[name], actual)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def check_files(spark: SparkSession, name: str, path: str, declared: T.StructType) -> None:
    """Check the schema in the footer of every data file of a Parquet table.

    Spark reads a column that one file lacks as NULLs, so each file must have all of them. The files of a
    folder are checked on the executors. In a store that only Spark can open, Spark reads the footers, one file
    after the other.
    """
    try:
        fs, base = resolve_root(path)
        kind = fs.get_file_info(base).type
    except (OSError, ValueError, NotImplementedError):
        kind = None
    if kind == pafs.FileType.File:
        validate_schema(name, from_arrow_schema(pq.read_schema(base, filesystem=fs)), declared)
        return
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(path).select("path")
    if kind is None:
        for row in files.toLocalIterator():
            validate_schema(name, spark.read.parquet(row.path).schema, declared)
        return
    ship_package(spark)

    def differences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["path"]:
                store, at = resolve_root(file)
                found = schema_differences(declared, from_arrow_schema(pq.read_schema(at, filesystem=store)))
                if found:
                    yield pd.DataFrame({"file": [file], "problems": ["; ".join(found)]})

    for bad in files.mapInPandas(differences, "file string, problems string").limit(1).collect():
        raise SchemaMismatch(f"{name}: {bad.problems} (in {bad.file})")


def conform(name: str, df: DataFrame, declared: T.StructType | None = None) -> DataFrame:
    """Validate ``df`` against the declared schema of ``name`` and return its declared columns."""
    validate_schema(name, df.schema, declared)
    return df.select(*(declared or SCHEMAS[name]).names)


class SourceTables:
    """The source tables of one content database, read lazily by name.

    ``reader(name)`` returns the raw DataFrame of a table; every table is checked against its
    declared schema on first access, so a drifted source fails before any job writes output.
    ``schemas`` declares tables beyond the twelve built-in ones, such as those of another content type.
    ``derive`` returns a view of the same tables with a per-table transformation applied, which
    is how an id range reaches every scan.
    """

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame], schemas: Mapping[str, T.StructType] | None = None):
        self.spark = spark
        self.schemas = {**SCHEMAS, **(schemas or {})}
        self._reader = reader
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def parquet(
        cls, spark: SparkSession, root: str, pattern: str = "{root}/{name}.parquet", schemas: Mapping[str, T.StructType] | None = None
    ) -> SourceTables:
        """Tables stored as Parquet, one file or folder per table under ``root``.

        The columns and types in the footer of every data file are checked against the table's
        declared schema before the table is read with it.
        """
        declared = {**SCHEMAS, **(schemas or {})}

        def read(name: str) -> DataFrame:
            path = pattern.format(root=root.rstrip("/"), name=name)
            check_files(spark, name, path, declared[name])
            return spark.read.schema(declared[name]).parquet(path)

        return cls(spark, read, schemas)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame], schemas: Mapping[str, T.StructType] | None = None) -> SourceTables:
        """Tables given as DataFrames, for example rows built in memory or read from a stream."""
        declared = {**SCHEMAS, **(schemas or {})}
        return cls(spark, lambda name: conform(name, frames[name], declared[name]), schemas)

    def value_columns(self, name: str) -> list[str]:
        """The columns of a per-field table after its key."""
        return [c for c in self.schemas[name].names if c not in ("nid", "vid")]

    def table(self, name: str) -> DataFrame:
        if name not in self.schemas:
            raise KeyError(f"unknown source table {name}")
        if name not in self._frames:
            self._frames[name] = self._reader(name)
        return self._frames[name]

    def derive(self, fn: Callable[[str, DataFrame], DataFrame]) -> SourceTables:
        return SourceTables(self.spark, lambda name: fn(name, self.table(name)), self.schemas)

    def nid_between(self, lo: int | None, hi: int | None) -> SourceTables:
        """Keep rows with ``lo <= nid <= hi`` in every table that carries a node id.

        Applied at the scans, so Parquet and JDBC sources receive the predicate; ``files`` has no
        node id and is only ever looked up by file id.
        """
        if lo is None and hi is None:
            return self

        def restrict(name: str, df: DataFrame) -> DataFrame:
            if "nid" not in df.columns:
                return df
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("nid") >= F.lit(lo))
            if hi is not None:
                cond = cond & (F.col("nid") <= F.lit(hi))
            return df.where(cond)

        return self.derive(restrict)

    def nid_in(self, ids: DataFrame) -> SourceTables:
        """Keep rows whose ``nid`` occurs in the one-column DataFrame ``ids``.

        A left-semi join: the id set is shuffled (or broadcast by the planner when its measured
        size allows) and never collected to the driver.
        """
        keys = ids.select(F.col(ids.columns[0]).alias("nid")).distinct()

        def restrict(name: str, df: DataFrame) -> DataFrame:
            return df.join(keys, "nid", "left_semi") if "nid" in df.columns else df

        return self.derive(restrict)
