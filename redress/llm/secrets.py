"""Secret scan: candidates from texts, and a random forest that removes false positives.

A candidate is a run of 16 or more letters, digits and ``+ / _ -`` with a
digit in it: keys and tokens, but also card numbers, hashes and file names.
The forest learns from labelled findings which of them are secrets, by length,
changes between kinds of characters, the share covered by common words, the
path of the document and the words next to it. Everything runs as DataFrame
functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.session import stored

#: A run of candidate characters with a digit. The guard before it keeps long words cheap.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
DICTIONARY_WORDS = 1000
NEIGHBOUR_BINS = 48
#: At most so many labelled findings train the forest: those with the smallest hashes.
MAX_TRAINING_FINDINGS = 20_000
TREES, DEPTH = 30, 8

_CHANGE = "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
_TRIAL_PATH = "(?i)test|example|sample|fixture|mock|docs?/"


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``(doc_id, word, value, before, after, path)`` of every candidate.

    ``word`` is the number of its white-space separated word from 0, ``value``
    the run itself, ``before`` the two words before it and what stands before
    it in its own word, and ``after`` the next word. Null and empty texts have none.
    """
    words = docs.where(F.col(text).rlike(CANDIDATE)).select(
        F.col(doc_id).alias("doc_id"), F.col(path).cast("string").alias("path"), F.split(F.col(text), r"\s+").alias("words")
    )
    found = F.expr("filter(transform(words, (w, i) -> IF(length(w) >= 16, i, NULL)), i -> i IS NOT NULL)")
    words = words.withColumn("word", F.explode(found)).withColumn("own", F.col("words")[F.col("word")])
    near = [F.when(F.col("word") >= k, F.col("words")[F.greatest(F.col("word") - k, F.lit(0))]) for k in (2, 1)]
    after = F.when(F.col("word") + 1 < F.size("words"), F.col("words")[F.least(F.col("word") + 1, F.size("words") - 1)])
    found = words.select("doc_id", "path", "word", "own", *[x.alias(f"before_{k}") for k, x in enumerate(near)], after.alias("after"))
    found = found.withColumn("value", F.explode(F.regexp_extract_all("own", F.lit(f"({CANDIDATE})"), F.lit(1))))
    prefix = F.expr("substring(own, 1, locate(value, own) - 1)")
    return found.select(
        "doc_id", "word", "value", F.array_compact(F.array("before_0", "before_1", prefix)).alias("before"), "after", "path"
    )


def common_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of three to ten letters over all texts."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text)), r"\s+")).alias("word")).where(F.length("word").between(3, 10))
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("word").rlike("^[a-z]+$"))
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()]


def _features(words: list[str]) -> Column:
    value, length = F.col("value"), F.length("value")
    covered = F.regexp_replace(F.lower(value), "|".join(sorted(words, key=lambda w: (-len(w), w))) or "(?!)", "")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    numbers = [
        length,
        share(_CHANGE),
        1 - F.length(covered) / length,
        share("[0-9]"),
        share("[A-Z]"),
        share("[0-9a-f]"),
        share("[/_-]"),
        F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(36)),
        F.coalesce(F.col("path").rlike(_TRIAL_PATH), F.lit(False)).cast("int"),
    ]
    near = F.transform(F.array_compact(F.concat("before", F.array("after"))), lambda w: F.regexp_replace(F.lower(w), "[^a-z=:]", ""))
    bins = F.transform(F.filter(near, lambda w: F.length(w) > 0), lambda w: F.pmod(F.xxhash64(w), F.lit(NEIGHBOUR_BINS)))
    near_by = F.transform(F.sequence(F.lit(0), F.lit(NEIGHBOUR_BINS - 1)), lambda k: F.array_contains(bins, k.cast("long")).cast("double"))
    return array_to_vector(F.concat(F.array(*[x.cast("double") for x in numbers]), near_by))


def train(found: DataFrame, findings: DataFrame, words: list[str]) -> RandomForestClassificationModel | None:
    """Fit the forest on the candidates among labelled findings.

    ``findings`` has ``(doc_id, value, secret)``. Nulls are left out, and of a
    finding labelled both ways "secret" counts. Without findings of both kinds
    there is no forest, and every candidate counts as a secret.
    """
    labels = findings.where("doc_id IS NOT NULL AND value IS NOT NULL AND secret IS NOT NULL")
    labels = labels.groupBy("doc_id", "value").agg(F.max(F.col("secret").cast("int")).cast("double").alias("label"))
    rows = found.join(labels, ["doc_id", "value"]).orderBy(F.xxhash64("doc_id", "value"), "word").limit(MAX_TRAINING_FINDINGS)
    rows = stored(rows.select(_features(words).alias("features"), "label"), "labelled-findings")
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(rows)


def find_secrets(
    docs: DataFrame, findings: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source"
) -> DataFrame:
    """``(doc_id, word, value, score)`` of the candidates that are more likely secrets than not.

    ``score`` is the forest's share of votes. Repeated rows are scanned each
    for itself; other columns of ``docs`` are ignored.
    """
    found = stored(candidates(docs, doc_id, text, path), "secret-candidates")
    words = common_words(docs, text)
    forest = train(found, findings, words)
    if forest is None:
        return found.select("doc_id", "word", "value", F.lit(1.0).alias("score"))
    scored = forest.transform(found.withColumn("features", _features(words)))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select("doc_id", "word", "value", "score")
