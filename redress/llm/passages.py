"""Substring dedup: sentence spans that repeat across the corpus are removed, all but the first.

Texts are cut into pieces. From every piece a span runs on, and to every piece
one leads up, that is the shortest with at least 20 words. Spans with the same words are
the same; one that occurs more than once keeps its first occurrence (smallest
document id, then place), and the pieces that any other occurrence covers
are cut out of their texts.

A sentence ends after ``. ! ? ; : ,`` before white space, or at a line break.
Clauses count as sentences so that a passage quoted inside another sentence
still has most of its spans in common with its source. Where ten words pass
without such an end, the place between the two neighbours with the smallest
hash is one too. Pieces thus have at most ten words and depend only on the
words around them, so every repeated run of 50 words holds a whole span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.llm.frames import key_filter, may_hold, unused_name
from redress.llm.tokens import run_hashes, sequence_hashes, span_hashes, text_slices, word_bounds
from redress.session import stored

WORDS = 20
#: A piece has at most so many words.
PIECE_WORDS = 10

_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?;:,"]] = True


def _with_cuts(sentence_ends: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Whether a piece ends after each word; ``neighbours`` has the hash of each word and the next."""
    ends = sentence_ends.copy()
    if len(ends) >= PIECE_WORDS:
        value = np.append(neighbours | np.uint64(1), np.uint64(0))
        value[sentence_ends] = 0
        least = np.lib.stride_tricks.sliding_window_view(value, PIECE_WORDS).argmin(axis=1)
        ends[least + np.arange(len(least))] = True
    return ends


def _spans(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(row, span hashes, first piece, last piece, piece ends, sentence of each piece)`` of texts with a span.

    Piece ends are byte places in the text.
    """
    for first, data, offsets in text_slices(texts):
        starts, ends = word_bounds(data, offsets)
        hashes = span_hashes(data, starts, ends)
        line_breaks = np.concatenate([[0], np.cumsum(data == 10)])
        last_word = _STOP[data[ends - 1]] if len(ends) else np.zeros(0, bool)
        if len(ends):
            last_word[:-1] |= line_breaks[starts[1:]] > line_breaks[ends[:-1]]
        bounds = np.searchsorted(starts, offsets)
        last_word[bounds[1:][bounds[1:] > 0] - 1] = True
        cuts = _with_cuts(last_word, sequence_hashes(hashes, 2))
        for k in range(len(offsets) - 1):
            a, b = int(bounds[k]), int(bounds[k + 1])
            if b - a < WORDS:
                continue
            edges = np.append(0, np.flatnonzero(cuts[a:b]) + 1)
            count = len(edges) - 1
            onward = np.searchsorted(edges, edges + WORDS)
            back = np.searchsorted(edges, edges - WORDS, side="right") - 1
            begin, end = np.flatnonzero(onward <= count), np.flatnonzero(back >= 0)
            # A span that is the shortest both ways counts once.
            end = end[onward[back[end]] != end]
            begin, end = np.append(begin, back[end]), np.append(onward[begin], end)
            value = run_hashes(hashes[a:b], edges[begin], edges[end])
            sentence = np.cumsum(last_word[a:b])[edges[1:] - 1] - last_word[edges[1:] + a - 1]
            yield first + k, value, begin, end - 1, ends[edges[1:] + a - 1] - offsets[k], sentence


def _span_rows(batches: Iterator[pa.RecordBatch], repeated: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
        rows: list[tuple] = []
        size = 0
        for row, value, begin, end, _, _ in _spans(batch.column(1)):
            if repeated is not None:
                keep = may_hold(repeated, value)
                value, begin, end = value[keep], begin[keep], end[keep]
            if len(value):
                rows.append((np.full(len(value), ids[row]), np.full(len(value), keys[row]), value.view(np.int64), begin, end))
                size += len(value)
            if size > 100_000:
                yield _record(rows)
                rows, size = [], 0
        if rows:
            yield _record(rows)


def _record(rows: list[tuple]) -> pa.RecordBatch:
    doc, row, span, begin, end = (np.concatenate(x) for x in zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(row, pa.int64()), pa.array(span), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
        names=["id", "row", "span", "begin", "end"],
    )


_SPAN_ROW = "id long, row long, span long, begin int, end int"


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(row, spans)``: the first and last piece of each span that occurred before; ``texts`` has ``(id, text, row)``."""
    place = F.struct("id", "row", "begin")
    first = texts.mapInArrow(_span_rows, _SPAN_ROW).groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = stored(first.where("first < last").select("span", "first"), "repeated-spans")
    shared = texts.sparkSession.sparkContext.broadcast(key_filter(first, "span"))
    again = texts.mapInArrow(lambda batches: _span_rows(batches, shared.value), _SPAN_ROW)
    later = again.join(first, "span").where(place > F.col("first"))
    return later.groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``.

    ``sentences_removed`` has the number of sentences that were cut, wholly or in part.

    All rows stay: a text that repeats an earlier one whole becomes empty.
    Texts under 20 words, null texts and rows with a null
    id are left as they are. Equal rows count as one and lose the same passages.
    """
    count = "sentences_removed"
    kept = [c for c in docs.columns if c.lower() != count]
    key, found = unused_name(docs, "row_key"), unused_name(docs, "spans")
    row_key = F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id, text))
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), row_key.alias("row"))
    spans = repeated_spans(texts.where("id IS NOT NULL AND text IS NOT NULL"))
    spans = spans.select(F.col("row").alias(key), F.col("spans").alias(found))
    joined = docs.select(*kept).withColumn(key, row_key).join(spans, key, "left").drop(key)
    columns = [c for c in joined.columns if c != found]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(count, T.IntegerType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = dict(zip([*columns, found], batch.columns, strict=True))
            texts, removed = table[text], np.zeros(len(batch), np.int32)
            rows = np.flatnonzero(table[found].is_valid().to_numpy(zero_copy_only=False))
            if len(rows):
                changed = dict(_without(texts.take(pa.array(rows)), table[found].take(pa.array(rows))))
                values = texts.to_pylist()
                for k, (value, n) in changed.items():
                    values[rows[k]], removed[rows[k]] = value, n
                table[text] = pa.array(values, texts.type)
            yield pa.RecordBatch.from_arrays([*(table[c] for c in columns), pa.array(removed)], names=schema.names)

    return joined.mapInArrow(cut, schema)


def _without(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[int, tuple[str, int]]]:
    """The texts without the pieces of their spans, and how many sentences that changed."""
    for row, _, _, _, ends, sentence in _spans(texts):
        edge = np.zeros(len(ends) + 1, np.int64)
        for span in spans[row].as_py():
            edge[span["begin"]] += 1
            edge[span["end"] + 1] -= 1
        gone = np.cumsum(edge)[:-1] > 0
        data = texts[row].as_py().encode("utf-8")
        starts = np.concatenate([[0], ends[:-1]])
        ends = np.append(ends[:-1], len(data))
        kept = b"".join(data[a:b] for a, b, g in zip(starts, ends, gone, strict=True) if not g)
        yield row, (kept.decode("utf-8").lstrip() if gone[0] else kept.decode("utf-8"), len(np.unique(sentence[gone])))
