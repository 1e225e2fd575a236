"""Toxicity scores from boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.llm.common import numbered, read_table
from revexport.session import materialize, ship_package

TRAIN_ROWS = 30_000
LEXICON_ROWS = 5_000
THRESHOLD = 0.3
STEM = 5
LEXICON_WORTH = 50
# Parts in the order in which each class fills them: the trees and the calibration come first.
PARTS = (5, 8, 0, 1, 6, 2, 9, 3, 7, 4)

# Common insults in English, German, French and Spanish; training labels add to them.
INSULTS = """
idiot moron stupid dumb loser scum trash garbage worthless pathetic disgusting clown fool jerk creep freak
imbecile coward liar vermin filth bastard bitch asshole retard
dumm blöd trottel depp arschloch abschaum
imbécile crétin connard salaud ordure débile
idiota estúpido imbécil basura asqueroso tonto
""".split()
SECOND_PERSON = set("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes".split())

CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")
WORD = re.compile(r"[^\W_]+(?:[@$*!|'][^\W_]+)*")
SPELT_OUT = re.compile(r"\b(?:\w[ .\-_*]){3,}\w\b")
MIXED = re.compile(r"(?=.*[^\W\d_]).*[0-9@$*!|]")
PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i", "*": None})


def tokens(text: str) -> tuple[list[str], int, int]:
    """Lower-case words with disguises undone, how many were disguised, and letters spelt out one by one."""
    spelt = [re.sub(r"[\W_]", "", m) for m in SPELT_OUT.findall(text)]
    found, disguised = WORD.findall(text.lower()), 0
    for i, w in enumerate(found):
        if not w.isalpha() and MIXED.match(w):
            found[i], disguised = w.translate(PLAIN), disguised + 1
    return found + [w.lower() for w in spelt], disguised, len(spelt)


def entries(word: str) -> tuple[str, ...]:
    """What a lexicon may hold for a word: the word, and its first letters with a star."""
    return (word, f"{word[:STEM]}*") if len(word) > STEM else (word,)


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Dense features of one whole text; of a NULL text as of an empty one."""
    text = text or ""
    found, disguised, spelt = tokens(text)
    weights, places, you = [], [], []
    for i, w in enumerate(found):
        weight = lexicon.get(w) or (lexicon.get(f"{w[:STEM]}*") if len(w) > STEM else None)
        if weight:
            weights.append(weight)
            places.append(i)
        elif w in SECOND_PERSON:
            you.append(i)
    near, j = 0, 0
    for p in places:
        while j < len(you) and you[j] < p - 5:
            j += 1
        near += j < len(you) and you[j] <= p + 5
    n, chars = max(1, len(found)), max(1, len(text))
    return [
        math.log1p(len(weights)), 1000 * len(weights) / n, sum(weights) / math.sqrt(n), max(weights, default=0.0), float(len({found[p] for p in places})),
        1000 * near / n, sum(map(len, CAPITALS.findall(text))) / chars,
        (text.count("!") + text.count("?")) / chars, (text.count("*") + text.count("#") + text.count("$") + text.count("%")) / chars,
        disguised / n, float(spelt), math.log1p(len(found)),
    ]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with their log odds; :data:`INSULTS` always count.

    Near copies count once: among texts that share their smallest five-word hash, one is read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, toxic in zip(b["text"], b["toxic"], strict=True):
                found = tokens(text or "")[0]
                grams = [zlib.crc32(" ".join(found[i : i + 5]).encode()) for i in range(max(1, len(found) - 4))]
                rows.append((min(grams), int(toxic), sorted({e for w in set(found) for e in entries(w)})))
            yield pd.DataFrame(rows, columns=["gram", "toxic", "entries"])

    texts = labelled.mapInPandas(read, "gram long, toxic int, entries array<string>").dropDuplicates(["gram"])
    texts = materialize(texts, labelled.sparkSession, "toxic-words")
    sizes = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    counts = texts.select("toxic", F.explode("entries").alias("entry")).groupBy("entry").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    strong = counts.where("bad >= 4").select("entry", odds.alias("odds")).where("odds > 2.5").orderBy(F.desc("odds"), "entry").limit(LEXICON_ROWS)
    return {w: 4.0 for w in INSULTS} | {r[0]: r[1] for r in strong.collect()}


def lexicon_score(measures: Column) -> Column:
    """A score from :func:`features` alone: high if a hundredth of the words are insults, fewer if they address someone."""
    return 1 / (1 + F.exp((10 - measures[1] - measures[5]) / 4))


def score_documents(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability that each text is toxic, learnt from ``labels`` (``key``, ``toxic`` 0 or 1).

    Adds ``_toxicity`` to every row of ``docs``, NULL and empty texts included. Only labels of documents in ``docs``
    for which ``learn`` holds are used, at most :data:`TRAIN_ROWS` of them (those of the smallest key hash). Half of
    each class teach the lexicon (at most :data:`LEXICON_ROWS` entries, the most telling ones), three tenths the
    trees, the rest the calibration. :func:`lexicon_score` counts as much as :data:`LEXICON_WORTH` labels of the
    rarer class, so a few labels don't decide alone; with fewer than two labels of a class it is the score. Labels
    that are NULL are ignored; repeated rows get equal scores; an empty table gives an empty result. Further columns
    stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def measured(lexicon: dict[str, float]) -> Column:
        @F.pandas_udf("array<double>")
        def measure(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: features(t, lexicon))

        return measure(text)

    usable = labels.where(learn & F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col("toxic").cast("int").alias("toxic"))
    usable = usable.join(docs.select(F.col(key).alias("_key")), "_key", "left_semi")
    chosen = materialize(usable.orderBy(F.xxhash64("_key", F.lit("sample"))).limit(TRAIN_ROWS).distinct(), spark, "toxic-labels")
    sizes = {r[0]: r[1] for r in chosen.groupBy("toxic").count().collect()}
    rarer = min(sizes.get(0, 0), sizes.get(1, 0))
    if rarer < 2:
        return docs.withColumn("_toxicity", lexicon_score(measured(dict.fromkeys(INSULTS, 4.0))))
    part = F.get(F.array(*map(F.lit, PARTS)), (F.col("_number") % len(PARTS)).cast("int"))
    chosen = numbered(chosen, "toxic", ["_key"], "_number").select("_key", "toxic", part.alias("part"))
    # At most TRAIN_ROWS rows of three numbers.
    train = docs.select(F.col(key).alias("_key"), F.col(text)).join(F.broadcast(chosen), "_key").select(F.col(text), "toxic", "part")
    train = materialize(train, spark, "toxic-train")
    measures = measured(learn_lexicon(train.where("part < 5").select(F.col(text).alias("text"), "toxic")))
    known = materialize(train.where("part >= 5").select("toxic", "part", array_to_vector(measures).alias("_features")), spark, "toxic-features")
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", predictionCol="_class", maxIter=20, maxDepth=3, stepSize=0.2, seed=7)
    model = trees.fit(known.where("part < 8")).setRawPredictionCol("_margins").setProbabilityCol("_odds")
    margins = lambda rows: model.transform(rows).withColumn("_margin", vector_to_array("_margins")[1])
    steps = IsotonicRegression(labelCol="toxic", featuresCol="_margin", predictionCol="_calibrated").fit(margins(known.where("part >= 8")).select("toxic", "_margin"))
    scored = steps.transform(margins(docs.withColumn("_features", array_to_vector(measures))))
    # The steps of the calibration tie many texts; a hundredth of the trees' own probability orders them.
    score = 0.99 * F.col("_calibrated") + 0.01 / (1 + F.exp(-2 * F.col("_margin")))
    learnt = rarer / (rarer + LEXICON_WORTH)
    return scored.select(*docs.columns, (learnt * score + (1 - learnt) * lexicon_score(vector_to_array("_features"))).alias("_toxicity"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, a quarter of all by a hash of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score and whether it reaches :data:`THRESHOLD`."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scores = score_documents(docs, read_table(spark, sf_dir, "labels"), ~held_out()).withColumnRenamed("_toxicity", "score")
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
