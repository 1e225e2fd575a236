"""Fingerprints of texts from closed syncmers of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
INNER = 2
SKETCH = 128


def with_anchors(docs: DataFrame, text: str, name: str, words: int = WORDS, inner: int = INNER) -> DataFrame:
    """Add the anchors of column ``text`` as ``name``: an array of ``position`` and ``hash``, by position.

    An anchor is a closed syncmer: a run of ``words`` words of which the run of ``inner`` words with the
    smallest hash stands first or last (ties count). Whether it is one depends on its own words alone, so two
    texts that share a passage share its anchors wherever it stands, and matching hashes align their positions.
    Any ``words - inner`` runs in a row hold an anchor. ``position`` is the number of its first word; blank words
    before and after the text give short texts anchors too, from position ``1 - words`` on. Words are what
    white space separates. A NULL text counts as an empty one, which has anchors of blank words.
    """
    if not 0 < inner < words - 1:
        raise ValueError("inner must be at least 1 and at most words - 2")
    blank = F.array_repeat(F.lit(0).cast("long"), words - 1)
    hashes = F.transform(F.split(F.trim(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: F.xxhash64(w))

    def run(column: str, start: Column, length: int) -> list[Column]:
        return [F.get(column, start + i) for i in range(length)]

    def closed(start: Column) -> Column:
        first, *middle, last = run("_inner", start, words - inner + 1)
        return F.least(first, last) <= (F.least(*middle) if len(middle) > 1 else middle[0])

    return (
        docs.withColumn("_words", F.concat(blank, hashes, blank))
        .withColumn("_inner", F.transform(F.sequence(F.lit(0), F.size("_words") - inner), lambda i: F.xxhash64(*run("_words", i, inner))))
        .withColumn("_starts", F.filter(F.sequence(F.lit(0), F.size("_words") - words), closed))
        .withColumn(name, F.transform("_starts", lambda i: F.struct((i - (words - 1)).alias("position"), F.hash(*run("_words", i, words)).alias("hash"))))
        .drop("_words", "_inner", "_starts")
    )


def sketch(anchors: str | Column, size: int = SKETCH) -> Column:
    """The ``size`` smallest different hashes of ``anchors``, ascending: a fair sample of any text's anchors."""
    hashes = F.col(anchors)["hash"] if isinstance(anchors, str) else anchors["hash"]
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def likeness(a: str, b: str, size: int = SKETCH) -> Column:
    """The share of anchors that two sketches have in common, of all that either has (0 to 1).

    Exact for texts of up to ``size`` anchors together, beyond that an unbiased estimate from ``size`` of them.
    """
    either = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    return F.size(F.array_intersect(either, F.array_intersect(a, b))) / F.size(either)


def sketch_text(hashes: str | Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key as ``doc_id``, ``n_chars`` (code points) and the ``fingerprint`` of its text.

    Equal texts have equal fingerprints; NULL texts count as empty. Further columns are ignored.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return with_anchors(rows, "text", "anchors").select("doc_id", F.char_length("text").cast("long").alias("n_chars"), sketch_text(sketch("anchors")).alias("fingerprint"))
