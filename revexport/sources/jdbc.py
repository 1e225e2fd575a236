"""Reading the source tables from a relational database over JDBC, in id-range partitions.

Each table is split on its id column (``nid``; ``fid`` for ``files``) into ``partitions``
strides between the column's smallest and largest value. Spark's JDBC source turns the strides
into ``WHERE`` clauses whose first and last partitions are open-ended and whose first partition
also takes NULL ids, so every row is read exactly once. The bounds come from one small
aggregate per table, pushed down to the database. Parallel reads do not share a database snapshot, so read from a quiet
replica or a dump when the source is being written to.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revexport.sources.schemas import PARTITION_KEYS, SCHEMAS
from revexport.sources.tables import SchemaMismatch, SourceTables, conform


def _is_integral(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return True
    return isinstance(dtype, T.DecimalType) and dtype.scale == 0 and dtype.precision <= 19


def jdbc_reader(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    partitions: int = 8,
    fetchsize: int = 10_000,
    table_names: dict[str, str] | None = None,
    schemas: Mapping[str, T.StructType] | None = None,
):
    """A reader function for :class:`SourceTables` backed by JDBC; ``schemas`` declares further tables."""
    declared = {**SCHEMAS, **(schemas or {})}
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    names = table_names or {}

    def read(name: str) -> DataFrame:
        db_table = names.get(name, name)
        key = PARTITION_KEYS.get(name, "nid")
        # MIN and MAX are pushed into the database, which quotes names in its own dialect.
        whole = spark.read.format("jdbc").options(url=url, dbtable=db_table, pushDownAggregate="true", **props)
        lo, hi = whole.load().agg(F.min(key), F.max(key)).first()
        if lo is None:
            raw = spark.read.jdbc(url, db_table, properties=props)
        else:
            raw = spark.read.jdbc(
                url,
                db_table,
                column=key,
                lowerBound=int(lo),
                upperBound=int(hi) + 1,
                numPartitions=max(1, min(partitions, int(hi) - int(lo) + 1)),
                properties=props,
            )
        # Database column names may differ in case and integer columns in width; map both onto
        # the declared schema. Any other difference fails the read.
        by_lower = {c.lower(): c for c in raw.columns}
        problems, cols = [], []
        for f in declared[name].fields:
            src = by_lower.get(f.name.lower())
            if src is None:
                problems.append(f"missing column {f.name}")
                continue
            found = raw.schema[src].dataType
            if found != f.dataType and not (f.dataType == T.LongType() and _is_integral(found)):
                problems.append(f"column {f.name} is {found.simpleString()}, declared {f.dataType.simpleString()}")
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
        return conform(name, raw.select(*cols), declared[name])

    return read


def jdbc_tables(spark: SparkSession, url: str, **options) -> SourceTables:
    """The source tables read from a JDBC database; see :func:`jdbc_reader` for the options."""
    return SourceTables(spark, jdbc_reader(spark, url, **options), options.get("schemas"))
