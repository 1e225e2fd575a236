"""Remove near-duplicate lines across documents with an exact set-similarity join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revexport.llm.common import int_table, member_filter, read_table
from revexport.session import materialize

SKETCH = 1 << 16
# All characters up to \xBF but digits and letters, one by one: Java looks single characters up in a table but tries ranges in turn.
BETWEEN_WORDS = "[" + "".join(rf"\x{c:02X}" for c in range(0xC0) if not (c < 0x80 and chr(c).isalnum())) + "]+"
PLACE = ["doc_id", "line"]
OTHER = ["other_doc", "other_line"]
SKETCHES = ["odd_a", "odd_b"]
LINE = [*PLACE, "n", *SKETCHES]
LEADS = 4
CROWD = 512
# What is shuffled for a table is freed once it is written; dictionaries hold all words of a file, so that a word takes bits, not 8 bytes.
WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "parquet.dictionary.page.size": str(8 << 20)}


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once, with the settings of ``WRITING``, and read back."""
    conf = rows.sparkSession.conf
    before = {name: conf.get(name, None) for name in WRITING}
    for name, value in WRITING.items():
        conf.set(name, value)
    try:
        return materialize(rows, rows.sparkSession, purpose)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def word_hashes(text: Column) -> Column:
    """A hash of every word: runs of digits, ASCII letters and characters beyond Latin punctuation, in lower case."""
    return F.transform(F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), ""), lambda w: F.xxhash64(w))


def word_sets(lines: DataFrame) -> DataFrame:
    """Lines (``doc_id``, ``line``, ``body``) that have words, with their sets of word hashes in order."""
    # As output of a generator, the set is computed once and not again in each later filter.
    return lines.select(*PLACE, F.explode(F.array(F.sort_array(F.array_distinct(word_hashes(F.col("body")))))).alias("words")).where(F.size("words") > 0)


def rarity_ranks(lines: DataFrame) -> list[int]:
    """Rank 0 (rarest) to 65535 for each of 2^16 buckets of word hashes, by the count of their ``words`` in all lines."""
    buckets = lines.select(F.explode("words").alias("h")).groupBy(F.col("h").bitwiseAND(F.lit(SKETCH - 1)).alias("b"))
    counts = dict.fromkeys(range(SKETCH), 0) | {r[0]: r[1] for r in buckets.count().collect()}
    ranks = [0] * SKETCH
    for rank, b in enumerate(sorted(counts, key=counts.__getitem__)):
        ranks[b] = rank
    return ranks


def rare_first(words: str, ranks: list[int]) -> Column:
    """A set of word hashes as sorted numbers: a word's rarity rank in the upper 16 bits, the upper 48 bits of its hash below."""
    table = int_table([(rank - SKETCH // 2) << 48 for rank in ranks])
    return F.sort_array(F.transform(words, lambda h: F.get(table, h.bitwiseAND(F.lit(SKETCH - 1)).cast("int")).bitwiseOR(F.shiftrightunsigned(h, 16))))


def parities(words: str) -> list[Column]:
    """Two bitmaps of a set of words: each word flips one of 64 bits in the first, and every second word the same bit in the other."""
    at = lambda w: w.bitwiseAND(F.lit(63)).cast("int")
    flip = lambda value: lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", value(w), at(w)))
    values = [lambda w: F.lit(1).cast("long"), lambda w: F.shiftrightunsigned(w, 6).bitwiseAND(F.lit(1))]
    return [F.aggregate(words, F.lit(0).cast("long"), flip(value)).alias(c) for value, c in zip(values, SKETCHES, strict=True)]


def promising(similarity: float) -> Column:
    """Bitmap and length filters for two lines of ``n`` and ``other_n`` words, which differ in at least as many words as bits."""
    n, m = F.col("n"), F.col("other_n")
    every, second = (F.col(c).bitwiseXOR(F.col(f"other_{c}")) for c in SKETCHES)
    most = (n + m) * F.lit((1 - similarity) / (1 + similarity)) + 1e-9
    return (F.bit_count(every) <= most) & (F.bit_count(second) + F.bit_count(every.bitwiseXOR(second)) <= most) & (F.least(n, m) >= F.greatest(n, m) * similarity - 1e-9)


def first_shared(similarity: float) -> Column:
    """Whether words at ``i`` and ``other_i`` leave enough words behind them to be the first that two matching lines share."""
    n, i, m, j = (F.col(c) for c in ("n", "i", "other_n", "other_i"))
    return F.least(n - i, m - j) >= F.ceil((n + m) * F.lit(similarity / (1 + similarity)) - 1e-9)


def repeated_lines(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find lines to remove because an earlier line, by document id and line number, is a near copy.

    Two lines match if the Jaccard similarity of their sets of words is at least ``similarity``. Lines
    without a word always stay. Equal sets are joined once, whatever their number; sets too small to match
    any other than an equal one are not indexed. Words are ordered from rare to common, and only a line's first words, of which
    any match must share one, are indexed. Length, positional and bitmap filters thin out the pairs before
    their words are compared. Where more than ``CROWD`` lines share one of a line's commonest indexed words, it is first
    compared with the earliest of them, and only lines that find no match there with all others under each
    indexed word, so a group of many near copies costs a few comparisons each.

    Returns one row per document: ``doc_id``, ``n_lines`` (0 for NULL texts) and ``removed_lines``, the
    numbers from 0 of lines to remove. Documents with equal ids count as one; those with a NULL id keep
    all lines and are not compared. Further columns are ignored.
    """
    known = docs.where(F.col(key).isNotNull())
    bodies = known.select(F.col(key).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "body"))
    lines = stored(word_sets(bodies).withColumn("line_key", F.xxhash64("words")), "lines")
    ranks = rarity_ranks(lines)
    n = F.size("words")
    indexed = (n - F.ceil(n * F.lit(similarity) - 1e-9) + 1).cast("int")
    alone = n < (n + 1) * F.lit(similarity) - 1e-9
    # Plain numbers are aggregated by hashing; a struct of both would be sorted.
    in_doc = lines.groupBy("line_key", "doc_id").agg(F.min("line").alias("line"))
    first = in_doc.groupBy("line_key").agg(F.min("doc_id").alias("first_doc"), F.min_by("line", "doc_id").alias("first_line"))
    is_first = (F.col("doc_id") == F.col("first_doc")) & (F.col("line") == F.col("first_line"))
    later = (F.col("doc_id") > F.col("other_doc")) | ((F.col("doc_id") == F.col("other_doc")) & (F.col("line") > F.col("other_line")))

    def with_match(pairs: DataFrame) -> DataFrame:
        """Lines (first of their set) that match the earlier line of one of their pairs."""
        close = stored(pairs.where(promising(similarity) & later).select(*PLACE, *OTHER).distinct(), "line-pairs")
        wanted = close.select(*PLACE).union(close.select(*OTHER)).distinct()
        words = stored(lines.select(*PLACE, "words").where(member_filter(wanted, PLACE)).join(wanted, PLACE, "left_semi"), "line-words")
        both = close.join(words, PLACE).join(words.toDF(*OTHER, "other_words"), OTHER)
        common = F.size(F.array_intersect("words", "other_words"))
        equal = common >= (F.size("words") + F.size("other_words") - common) * F.lit(similarity) - 1e-9
        return stored(both.where(equal).select(*PLACE).distinct(), "near-lines")

    other = lambda c: dict(zip(PLACE, OTHER, strict=True)).get(c, f"other_{c}")
    # The commonest indexed words: many lines share one if they are near copies, or if it is common anywhere.
    last = F.slice("prefix", F.greatest(F.size("prefix") - LEADS + 1, F.lit(1)), LEADS)
    sets = lines.where(~alone).select("line_key", *PLACE, n.alias("n"), *parities("words"), F.slice(rare_first("words", ranks), F.lit(1), indexed).alias("prefix"))
    sets = stored(sets.join(first, "line_key").where(is_first).select(*LINE, "prefix"), "distinct-lines")
    crowded = sets.select(F.explode(last).alias("word")).groupBy("word").count().where(F.col("count") > CROWD)
    matched = None
    if not crowded.isEmpty():
        ends = F.transform(F.sequence(F.lit(0), F.least(F.size("prefix"), F.lit(LEADS)) - 1), lambda k: F.slice("prefix", F.size("prefix") - k, 2))
        ended = sets.select(*LINE, F.explode(ends).alias("end")).withColumn("word", F.col("end")[0]).where(member_filter(crowded, ["word"]))
        ended = ended.select(*LINE, F.explode(F.array(F.xxhash64("word"), F.xxhash64("end"))).alias("end"))
        lead = F.first(F.struct(*LINE)).over(Window.partitionBy("end").orderBy(*PLACE))
        matched = with_match(ended.withColumn("lead", lead).select(*LINE, *[F.col(f"lead.{c}").alias(other(c)) for c in LINE]))
        sets = sets.join(matched.withColumn("found", F.lit(True)), PLACE, "left")
    sets = sets.select(*LINE, "prefix", (F.col("found").isNull() if matched else F.lit(True)).alias("seeks"))
    postings = sets.select(*LINE, "seeks", F.posexplode("prefix").alias("i", "word")).repartition("word")
    others = postings.select("word", *[F.col(c).alias(other(c)) for c in [*LINE, "i"]], F.col("seeks").alias("other_seeks"))
    # A filter would move below the shuffle and make it a second one; with explode both sides read the same shuffled postings.
    seekers = postings.select("word", *LINE, "i", F.explode(F.when(F.col("seeks"), F.array(F.lit(True)))).alias("seeker"))
    # The bitmaps rule out most pairs at the least cost, so they come first.
    pairs = seekers.join(others, "word").where(promising(similarity) & first_shared(similarity) & (F.col("seeker") | F.col("other_seeks")))
    near = with_match(pairs)
    near = (near.union(matched).distinct() if matched else near).toDF("first_doc", "first_line").withColumn("near", F.lit(True))
    repeats = lines.select(*PLACE, "line_key").join(first, "line_key").join(near, ["first_doc", "first_line"], "left").where(F.col("near") | ~is_first)
    removed = repeats.groupBy(F.col("doc_id").alias("_doc")).agg(F.array_sort(F.collect_set("line")).alias("removed"))
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(F.split(F.col(text), "\n"))).cast("long")
    counted = docs.select(F.col(key).alias("doc_id"), n_lines.alias("n_lines"))
    return counted.join(removed, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i)), "\n")


def duplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate lines of all documents."""
    return repeated_lines(read_table(spark, sf_dir, "documents"))
