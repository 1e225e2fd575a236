"""Find secrets in texts and tell them from look-alikes with a random forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revexport.session import materialize

TRAIN_ROWS = 20_000
DICTIONARY_ROWS = 500
SECRET = r"[A-Za-z0-9_+/\-]{16,}={0,2}"
# A run of letters alone counts from this length on.
LONG_RUN = 24
NAMED = r"(?i)(?:key|secret|token|passw|pwd|auth|credential|login)[a-z_]*[\"']?\s?[:=]+[\"']?"
CREDENTIAL_WORDS = r"(?i)key|secret|token|passw|pwd|auth|credential|bearer|login"
IDENTIFIER_WORDS = r"(?i)sha|md5|hash|commit|digest|checksum|uuid|guid|version|build|etag|revision"
SAMPLE_PATHS = r"(?i)test|example|sample|fixture|mock|docs?/|\.lock|\.sum"
FEATURES = ["length", "transitions", "digits", "symbols", "hexadecimal", "covered", "longest_word", "sample_path", "credential", "identifier"]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Strings that could be secrets.

    These are runs of a key alphabet with a letter: 16 or more characters with a digit, or :data:`LONG_RUN` without.
    Any other value counts too, whatever its length, if it follows a credential word and ``:`` or ``=``.
    Returns ``doc_id``, ``at`` (word position), ``candidate``, ``before`` (the two words before it and what
    surrounds the string in its own word), ``after`` (the next word) and ``path``.
    """
    words = docs.select(F.col(key).alias("doc_id"), F.col(path).alias("path"), F.split(F.col(text), r"\s+").alias("words"))
    run = lambda c: F.rlike(c, F.lit("[A-Za-z]")) & (F.rlike(c, F.lit("[0-9]")) | (F.char_length(c) >= LONG_RUN))
    word = lambda i: F.get("words", i)
    announced = lambda i: F.rlike(word(i - 1), F.lit("[:=][\"']?$")) & F.rlike(F.concat_ws(" ", word(i - 2), word(i - 1)), F.lit(NAMED + "$"))
    likely = lambda w: (F.char_length(w) >= 16) & F.rlike(w, F.lit(SECRET)) & run(w)
    possible = lambda i: likely(word(i)) | (F.rlike(word(i), F.lit("[:=]")) & F.rlike(word(i), F.lit(NAMED + "."))) | announced(i)
    found = words.where("words is not null").select("doc_id", "path", "words", F.explode(F.filter(F.sequence(F.lit(0), F.size("words") - 1), possible)).alias("at"))
    near = lambda shift: F.coalesce(F.get("words", F.greatest(F.col("at") + shift, F.lit(-1))), F.lit(""))
    found = found.select("doc_id", "path", "at", F.concat_ws(" ", near(-2), near(-1)).alias("prior"), near(0).alias("word"), near(1).alias("after"))
    runs = F.filter(F.regexp_extract_all("word", F.lit(SECRET), F.lit(0)), run)
    # The value without quotes and the punctuation after it.
    value = F.regexp_extract(F.regexp_replace("word", "^.*?" + NAMED, ""), "^[\"']?(.*?)[\"',;.]*$", 1)
    return (
        found.withColumn("candidate", F.explode(F.when(F.size(runs) > 0, runs).otherwise(F.array(value))))
        .where("candidate <> ''")
        .select("doc_id", "at", "candidate", F.concat_ws(" ", "prior", F.replace("word", "candidate", F.lit(" "))).alias("before"), "after", "path")
    )


def common_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of four or more letters in all documents."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text)), r"[^a-z]+")).alias("w")).where(F.char_length("w") >= 4)
    return [r[0] for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(DICTIONARY_ROWS).collect()]


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with their :data:`FEATURES`; NULL paths and neighbours count as empty."""
    c, n = F.col("candidate"), F.char_length("candidate")
    without = lambda pattern: F.char_length(F.regexp_replace(c, pattern, ""))
    runs = F.char_length(F.regexp_replace(c, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x"))
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    near = F.concat_ws(" ", "before", "after")
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return found.withColumns(
        {
            "length": n.cast("double"),
            "transitions": (runs - 1) / n,
            "digits": 1 - without("[0-9]") / n,
            "symbols": 1 - without("[^A-Za-z0-9]") / n,
            "hexadecimal": flag(c.rlike("^[0-9a-f-]+$")),
            "covered": 1 - F.char_length(F.regexp_replace(F.lower(c), known, "")) / n,
            "longest_word": F.coalesce(F.array_max(F.transform(F.regexp_extract_all(c, F.lit("[A-Z]?[a-z]+"), F.lit(0)), F.char_length)), F.lit(0)).cast("double"),
            "sample_path": flag(F.col("path").rlike(SAMPLE_PATHS)),
            "credential": flag(near.rlike(CREDENTIAL_WORDS)),
            "identifier": flag(near.rlike(IDENTIFIER_WORDS)),
        }
    )


def scan_secrets(docs: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source", threshold: float = 0.5) -> DataFrame:
    """All possible secrets in whole texts, each with the probability that it is one.

    ``findings`` holds labelled ones: ``candidate``, ``before``, ``after``, ``path`` and ``secret`` (0 or 1).
    At most :data:`TRAIN_ROWS` of them, those of the smallest hash, train a random forest on length,
    changes between kinds of characters, share covered by common words, path and neighbouring words.
    Returns ``doc_id``, ``at`` (word position), ``preview`` (four characters), ``finding_sha256``, ``score`` and ``secret``
    (``score`` reaches ``threshold``). Labels of NULL are ignored; without findings of both kinds every
    candidate counts as a secret with score 1. NULL and empty texts hold none; repeated rows are each
    scanned. Further columns are ignored.
    """
    spark = docs.sparkSession
    dictionary = common_words(docs, text)
    usable = findings.where(F.col("secret").isin(0, 1) & (F.char_length("candidate") > 0)).select("candidate", "before", "after", "path", F.col("secret").cast("int").alias("label"))
    train = usable.orderBy(F.xxhash64("candidate", "before", "after", "path")).limit(TRAIN_ROWS)
    train = materialize(described(train, dictionary), spark, "labelled-findings")
    found = described(candidates(docs, key, text, path), dictionary)
    if train.select("label").distinct().count() < 2:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=6, seed=11).fit(vectors.transform(train))
        scored = forest.transform(vectors.transform(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "doc_id", F.col("at").cast("long").alias("at"), F.left("candidate", F.lit(4)).alias("preview"), F.sha2("candidate", 256).alias("finding_sha256"), "score",
        (F.col("score") >= threshold).alias("secret"),
    )
