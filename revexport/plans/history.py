"""What each article revision changed against the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revexport.plans.articles import article_revision_records
from revexport.plans.components import ARTICLE_COLUMNS
from revexport.sources.tables import SourceTables

COMPARED = sorted(set(ARTICLE_COLUMNS) - {"nid", "vid", "title"})


def revision_changes(records: DataFrame, columns: list[str] = COMPARED) -> DataFrame:
    """One row per revision record: ``nid, vid, previous_vid, changed_fields, changes``.

    ``previous_vid`` is the next lower revision, NULL for the first, which is compared with NULLs.
    ``changed_fields`` names the ``columns`` that differ, in alphabetical order, and ``changes`` is a JSON
    object of their new values. Applying an article's changes in order gives back every revision.
    """
    # Each column has its own lag: a struct of them would be shuffled and sorted beside the columns, as a second copy.
    before = lambda c: F.lag(c).over(Window.partitionBy("nid").orderBy("vid"))
    pairs = records.select("nid", "vid", *columns, before("vid").alias("previous_vid"), *[before(c).alias(f"_before_{c}") for c in columns])
    changed = {c: ~F.col(c).eqNullSafe(F.col(f"_before_{c}")) for c in sorted(columns)}
    # Each member is written on its own, so that unchanged ones can be left out and NULLs kept.
    member = lambda c: F.regexp_extract(F.to_json(F.struct(c), {"ignoreNullFields": "false"}), r"(?s)^\{(.*)\}$", 1)
    return pairs.select(
        "nid",
        "vid",
        "previous_vid",
        F.array_compact(F.array(*[F.when(different, F.lit(c)) for c, different in changed.items()])).alias("changed_fields"),
        F.concat(F.lit("{"), F.concat_ws(",", *[F.when(different, member(c)) for c, different in changed.items()]), F.lit("}")).alias("changes"),
    )


def article_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The edit history of all articles, without a full copy per revision."""
    return revision_changes(article_revision_records(SourceTables.parquet(spark, sf_dir)))
