"""Quality classifier: logistic regression on hashed word n-grams, trained by FTRL-proximal.

A text's features are its words and punctuation runs and the pairs of
neighbours, hashed into a fixed number of weights; a feature seen c times
among n counts sqrt(c / n), so texts of any length have unit length. The
follow-the-regularised-leader updates take one labelled text after another
and keep rare features at exactly zero. Scoring is a sparse dot product in
tasks that share the broadcast weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.llm.frames import annotate
from redress.llm.tokens import sequence_hashes, span_hashes, text_slices

WEIGHTS_LOG2 = 20
#: At most so many labelled texts train the model: those with the smallest hash of their id.
MAX_TRAINING_TEXTS = 10_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

#: White space 0, letters and digits (and all non-ASCII text) 1, punctuation 2.
_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1

#: The pair of a word and itself is one feature, whatever the word.
_REPEATED = np.uint64(0xA5A5A5A5A5A5A5A5)


def _feature_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(row, weight indexes, values)`` of each text that has a feature."""
    shift = np.uint64(64 - WEIGHTS_LOG2)
    for first, data, offsets in text_slices(texts):
        kind = _KIND[data]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = kind[1:] != kind[:-1]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        solid = kind[starts] != 0 if len(starts) else np.zeros(0, bool)
        starts, ends = starts[solid], ends[solid]
        single = span_hashes(data, starts, ends)
        pairs = sequence_hashes(single, 2)
        pairs[single[1:] == single[:-1]] = _REPEATED
        bounds = np.searchsorted(starts, offsets)
        for k in range(len(offsets) - 1):
            a, b = bounds[k], bounds[k + 1]
            if b > a:
                found = np.concatenate([single[a:b], pairs[a : b - 1]]) >> shift
                index, count = np.unique(found, return_counts=True)
                yield first + k, index.astype(np.int64), np.sqrt(count / len(found))


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights after FTRL-proximal updates over the examples; the last weight is the bias."""
    size = (1 << WEIGHTS_LOG2) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(index: np.ndarray) -> np.ndarray:
        lead = z[index]
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[index])) / ALPHA + L2)

    for _ in range(epochs):
        for (index, value), label in zip(examples, labels, strict=True):
            index, value = np.append(index, size - 1), np.append(value, 1.0)  # the bias
            w = weights(index)
            gradient = (_sigmoid(w @ value) - label) * value
            z[index] += gradient - (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / ALPHA * w
            n[index] += gradient**2
    return weights(np.arange(size))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "label") -> np.ndarray:
    """Fit the weights on labelled texts.

    ``labels`` has an id and a 0/1 label; other labels and nulls are left out,
    and of an id with several labels the smallest counts. At most
    ``MAX_TRAINING_TEXTS`` ids take part, so their texts fit the driver.
    Without labelled texts every weight is zero and every score 0.5.
    """
    chosen = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .withColumn("place", F.xxhash64("id"))
        .orderBy("place", "id")
        .limit(MAX_TRAINING_TEXTS)
    )
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, i.astype(np.int32).tobytes(), v.astype(np.float32).tobytes()) for row, i, v in _feature_slices(batch.column(1))]
            rows = pa.array([row for row, _, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(rows), batch.column(0).take(rows), pa.array([x[1] for x in found], pa.binary()), pa.array([x[2] for x in found], pa.binary())],
                names=["place", "label", "index", "value"],
            )

    found = (
        texts.select("label", "text", "place")
        .mapInArrow(features, "place long, label int, index binary, value binary")
        .toArrow()
    )
    # The arrays below are views of the table, which is not copied.
    order = pc.sort_indices(found, [("place", "ascending"), ("index", "ascending")]).to_pylist()
    indexes, values = found["index"], found["value"]
    examples = [(np.frombuffer(indexes[k].as_buffer(), np.int32), np.frombuffer(values[k].as_buffer(), np.float32)) for k in order]
    return fit_ftrl(examples, found["label"].to_numpy()[order])


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for each whole text.

    A text that is null or has no word gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def compute(texts: pa.Array) -> list[pa.Array]:
        w = shared.value
        total = np.full(len(texts), float(w[-1]))
        for row, index, value in _feature_slices(texts):
            total[row] += w[index] @ value
        return [pa.array(_sigmoid(total))]

    return annotate(docs, text, [T.StructField(column, T.DoubleType())], compute)
