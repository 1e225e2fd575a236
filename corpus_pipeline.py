"""Turn raw documents into sharded training data: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, to be written before
the next one reads them. The first adds a unique key for every row, by which the later ones remove, since ids may
repeat or be NULL; the last drops it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.llm.common import numbered, read_table, without
from revexport.llm.contamination import contaminated_documents
from revexport.llm.mixing import mix_sources
from revexport.llm.near_duplicates import near_duplicate_classes
from revexport.llm.sharding import SHARDS, rendezvous_shard
from revexport.llm.toxicity import THRESHOLD, held_out, score_documents
from revexport.session import materialize

ROW_KEY = "_row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose toxicity score reaches the threshold, and give each row left a key."""
    scored = score_documents(docs, read_table(spark, sf_dir, "labels"), ~held_out())
    return scored.where(F.col("_toxicity") < THRESHOLD).select(*docs.columns, F.monotonically_increasing_id().alias(ROW_KEY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    classes = materialize(near_duplicate_classes(docs, key=ROW_KEY).withColumnRenamed("doc_id", ROW_KEY), spark, "classes")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)
    kept = classes.join(docs.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("class_id").agg(F.min(rank).alias("first"))
    gone = classes.select(ROW_KEY).join(kept.select(f"first.{ROW_KEY}"), ROW_KEY, "left_anti")
    return without(docs, materialize(gone, spark, "copies"), ROW_KEY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which a twentieth or more stands word for word in benchmark items."""
    found = materialize(contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"), key=ROW_KEY), spark, "contaminated")
    return without(docs, found.where("contaminated").select(F.col("doc_id").alias(ROW_KEY)), ROW_KEY)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring all documents into one order in which the sources follow their target weights.

    The order is that of the written files and of the rows in them.
    """
    order = mix_sources(docs.select(ROW_KEY, "source"), key=ROW_KEY).select(ROW_KEY, F.struct("slot", "place").alias("_mixed"))
    # Only keys and sources are scheduled. The texts move twice at any size: to their place, then into order.
    mixed = docs.join(order.hint("merge"), ROW_KEY)
    return mixed.repartitionByRange("_mixed").sortWithinPartitions("_mixed").select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents over shards by their id; ``slot`` keeps the order of the mix within a shard."""
    columns = [c for c in docs.columns if c not in ("shard", "slot", ROW_KEY)]
    try:
        rows = docs.select(*columns, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:  # rows that come from no file have no order to keep
        rows = docs.select(*columns, F.lit("").alias("_file"), F.col("doc_id").alias("_row"))
    placed = rows.withColumn("shard", rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS))
    return numbered(placed, "shard", ["_row"], "slot", bucket=F.col("_file")).select(*columns, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
