"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of the n-grams of every training text are summed by Spark into one
small table (languages times bins), whose smoothed logarithms are broadcast.
Scoring adds up the entries of a text's n-grams, batch by batch in numpy.
Letters count in lower case; everything else separates words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.llm.frames import annotate
from redress.llm.tokens import TableMemo, text_slices

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BINS_LOG2 = 16
MAX_LANGUAGES = 512

_COUNTS = "lang string, bin int, n long"


@dataclass
class LanguageModel:
    """Log probabilities by language and n-gram bin, and the log share of each language."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray


_tables = TableMemo()


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is none."""
    if not _tables:
        table = np.zeros(sys.maxunicode + 1, np.uint32)
        for code in range(len(table)):
            if (char := chr(code)).isalpha():
                lower = char.lower()
                table[code] = ord(lower) if len(lower) == 1 else code
        _tables["letters"] = table
    return _tables["letters"]


def _letter_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, letters, offsets)`` by code point, for successive slices of the texts."""
    table = _letters()
    for first, data, offsets in text_slices(texts):
        points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
        heads = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=heads[1:])
        yield first, table[points], heads[offsets]


def _bins(letters: np.ndarray, order: int) -> np.ndarray:
    """The bin of the n-gram that begins at each place."""
    count = max(0, len(letters) - order + 1)
    value = np.full(count, order, np.uint32)
    for k in range(order):
        value = (value ^ letters[k : k + count]) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
    return value >> np.uint32(32 - BINS_LOG2)


def _inside(letters: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Whether the n-gram at each place has a letter at its start and stays in its text."""
    count = max(0, len(letters) - order + 1)
    keep = letters[:count] != 0
    for k in range(1, order):
        ends = offsets[1:] - k
        keep[ends[(ends >= 0) & (ends < count)]] = False
    return keep


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the n-grams of all rows that have a text and a language.

    Rows with a null in either are left out. Without any row the model has no
    language, and every text is ``und``. More than ``MAX_LANGUAGES`` distinct
    values raise a ValueError, for the table is broadcast.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    known = known.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    n_languages = known.select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"{n_languages} languages; the model table holds {MAX_LANGUAGES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for value in dict.fromkeys(langs):
                rows = np.flatnonzero(langs == value)
                documents[value] = documents.get(value, 0) + len(rows)
                total = totals.setdefault(value, np.zeros(1 << BINS_LOG2, np.int64))
                for _, letters, offsets in _letter_slices(batch.column(1).take(pa.array(rows))):
                    for order in ORDERS:
                        bins = _bins(letters, order)[_inside(letters, offsets, order)]
                        total += np.bincount(bins, minlength=len(total))
        for value, total in totals.items():
            used = np.flatnonzero(total)
            # Bin -1 holds the number of documents.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([value] * (len(used) + 1), pa.string()),
                    pa.array(np.append(used, -1), pa.int32()),
                    pa.array(np.append(total[used], documents[value]), pa.int64()),
                ],
                names=["lang", "bin", "n"],
            )

    counts = known.mapInArrow(count, _COUNTS).groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), 1 << BINS_LOG2))
    shares = np.zeros(len(languages))
    row = counts["lang"].map({value: k for k, value in enumerate(languages)}).to_numpy(np.int64)
    bins, n = counts["bin"].to_numpy(), counts["n"].to_numpy()
    shares[row[bins < 0]] = n[bins < 0]
    table[row[bins >= 0], bins[bins >= 0]] = n[bins >= 0]
    table += 0.5
    log_probability = np.log(table) - np.log(table.sum(axis=1, keepdims=True))
    return LanguageModel(languages, log_probability.astype(np.float32), np.log(shares / max(1.0, shares.sum())))


def score_texts(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The index of the likeliest language (-1: no letter, or no language learned) and its probability."""
    best, probability = np.full(len(texts), -1), np.zeros(len(texts))
    if not model.languages:
        return best, probability
    for first, letters, offsets in _letter_slices(texts):
        total = np.repeat(model.log_prior[:, None], len(offsets) - 1, axis=1)
        sums = np.zeros(len(letters) + 1)
        for order in ORDERS:
            bins, keep = _bins(letters, order), _inside(letters, offsets, order)
            for k, row in enumerate(model.log_probability):
                sums[:] = 0
                np.cumsum(row[bins] * keep, out=sums[1 : len(bins) + 1], dtype=np.float64)
                sums[len(bins) + 1 :] = sums[len(bins)]
                total[k] += sums[offsets[1:]] - sums[offsets[:-1]]
        np.cumsum(letters != 0, out=sums[1:])
        lettered = sums[offsets[1:]] > sums[offsets[:-1]]
        rows = slice(first, first + len(offsets) - 1)
        best[rows] = np.where(lettered, total.argmax(axis=0), -1)
        probability[rows] = np.where(lettered, 1 / np.exp(total - total.max(axis=0)).sum(axis=0), 0)
    return best, probability


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null, empty or without a letter is ``und`` with score 0.
    Ties go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_probability, model.log_prior))

    def compute(texts: pa.Array) -> list[pa.Array]:
        learned = LanguageModel(*shared.value)
        best, probability = score_texts(learned, texts)
        names = np.array([*learned.languages, UNDETERMINED], object)
        return [pa.array(names[best], pa.string()), pa.array(probability)]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return annotate(docs, text, fields, compute)
