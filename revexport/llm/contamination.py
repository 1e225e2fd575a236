"""Find benchmark passages in training documents with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revexport.llm.common import int_table, read_table
from revexport.session import materialize

WINDOW = 13
SKETCH = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and all non-ASCII characters, with A-Z in lower case."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), lambda w: w != "")


def bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(SKETCH)).cast("int")


def term_counts(docs: DataFrame, text: str) -> list[int]:
    """How often terms occur in all documents, summed over terms that share one of 2^16 buckets."""
    counts = [0] * SKETCH
    terms = docs.select(F.explode(words(F.col(text))).alias("term"))
    for b, n in terms.groupBy(bucket(F.col("term")).alias("b")).count().collect():
        counts[b] = n
    return counts


def around(terms: str, at: Column, reach: int) -> list[Column]:
    """Up to ``reach`` words before position ``at`` (nearest first) and after it."""
    first = F.greatest(at - reach, F.lit(0))
    return [F.reverse(F.slice(terms, first + 1, at - first)).alias("left"), F.slice(terms, at + 2, reach).alias("right")]


def rarest_terms(items: DataFrame, counts: list[int], window: int, item: str, text: str) -> DataFrame:
    """The rarest term of every window of every item, with its position and the words around it."""
    rarity = int_table(counts)
    terms = items.select(F.col(item).alias("item_id"), words(F.col(text)).alias("terms")).where(F.size("terms") > 0).distinct()
    need = F.least(F.size("terms"), F.lit(window))
    windows = terms.select("item_id", "terms", need.alias("need"), F.explode(F.sequence(F.lit(0), F.size("terms") - need)).alias("start"))
    ranked = F.transform(
        F.slice("terms", F.col("start") + 1, F.col("need")),
        lambda t, i: F.struct(F.get(rarity, bucket(t)).alias("n"), t.alias("term"), (i + F.col("start")).alias("at")),
    )
    rarest = windows.select("item_id", "terms", "need", F.array_min(ranked)["at"].alias("at")).distinct()
    return rarest.select("item_id", "need", F.get("terms", F.col("at")).alias("term"), *around("terms", F.col("at"), window - 1))


def positional_index(docs: DataFrame, terms: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """One row per document: its word count and its postings of ``terms``.

    A posting holds the term's position and the words around it. A fixed-size filter may let other
    terms in; joining on the term removes them.
    """
    wanted = [0] * SKETCH
    for (b,) in terms.select(bucket(F.col("term"))).distinct().collect():
        wanted[b] = 1
    mask = int_table(wanted)
    split = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.coalesce(words(F.col(text)), F.array().cast("array<string>")).alias("terms"))
    places = F.filter(
        F.when(F.size("terms") > 0, F.sequence(F.lit(0), F.size("terms") - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.get(mask, bucket(F.get("terms", i))) == 1,
    )
    posting = F.transform(places, lambda i: F.struct(F.get("terms", i).alias("term"), i.alias("at"), *around("terms", i, window - 1)))
    return split.select("doc_id", "text_key", F.size("terms").cast("long").alias("n_words"), posting.alias("postings"))


def agreeing(a: str, b: str) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    miss = F.array_position(same, False)
    return F.when(miss > 0, miss - 1).otherwise(F.size(same)).cast("int")


def phrase_matches(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """Where documents repeat a window of an item word for word.

    The lists of a window's other terms are intersected in place: the words around a posting of the
    rarest term are compared, shifted to the same offsets, with those around the term in the item.
    Returns (doc_id, text_key, item_id, start, end), word positions with ``end`` exclusive.
    """
    postings = index.select("doc_id", "text_key", F.explode("postings").alias("p")).select("doc_id", "text_key", "p.*")
    theirs = rarest.select("item_id", "need", "term", F.col("left").alias("item_left"), F.col("right").alias("item_right"))
    joined = postings.join(theirs, "term").withColumns({"before": agreeing("left", "item_left"), "after": agreeing("right", "item_right")})
    return joined.where(F.col("before") + 1 + F.col("after") >= F.col("need")).select(
        "doc_id", "text_key", "item_id", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after") + 1).alias("end")
    )


def proximity_matches(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """Where all words near an item's rare term stand near it in a document too, in any order.

    Returns (doc_id, text_key, item_id, at): the position of the rare term in the document.
    """
    postings = index.select("doc_id", "text_key", F.explode("postings").alias("p")).select("doc_id", "text_key", "p.*")
    theirs = rarest.select("item_id", "term", F.concat("left", "right").alias("nearby"))
    near = F.size(F.array_except("nearby", F.concat("left", "right", F.array("term")))) == 0
    return postings.join(theirs, "term").where(near).select("doc_id", "text_key", "item_id", "at").distinct()


def contaminated_documents(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, share: float = 0.05, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """How much of each document stands word for word in benchmark items.

    A window is ``window`` consecutive words of an item, or a shorter item as a whole. Returns one row
    per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items`` and ``items_sha256`` (items that occur; the digest of their sorted, comma-joined ids)
    and ``contaminated``: some words are hit, and they are at least ``share`` of all.
    NULL and empty texts have no words; items without words match nothing. Repeated documents each get
    a row, items with the same id count as one, and a NULL id as an empty one. Further columns are
    ignored.
    """
    spark = docs.sparkSession
    rarest = materialize(rarest_terms(items, term_counts(docs, text), window, item, item_text), spark, "benchmark-terms")
    index = materialize(positional_index(docs, rarest, window, key, text), spark, "positional-index")
    found = phrase_matches(index, rarest).withColumn("item_id", F.coalesce(F.col("item_id").cast("string"), F.lit("")))
    places = found.groupBy("doc_id", "text_key", "start", "end").agg(F.collect_set("item_id").alias("items"))
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", covered))
    hits = places.withColumn("fresh", fresh).groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text")).agg(
        F.sum("fresh").alias("hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    n_hit = F.coalesce("hit", F.lit(0)).cast("long")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_text"))
    return index.select("doc_id", "text_key", "n_words").join(hits, same, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.lit(share) * F.col("n_words"))).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents against all benchmark items."""
    return contaminated_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
