"""Benchmark decontamination: test items found inside documents by containment search.

An item is contained in a document when at least 75 % of its five-word
shingles occur there. MinHash estimates containment from the item's side: the
item keeps the shingles with the smallest hashes, and a document that contains
the item also has most of those, however long it is. One hit makes a candidate
if the document is long enough for the item, and
each candidate is then verified on all of the item's shingles. An item of fewer
than five words is contained where its words follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.llm.frames import annotate
from redress.llm.tokens import SHINGLE_WORDS, mix, sequence_hashes, shingle_sets, text_slices, words

PERCENT = 75
#: Smallest hashes kept per item. One hit makes a candidate: a contained item
#: has none with a chance of at most 0.25**16, and items with fewer shingles have all of them.
SAMPLE = 16
#: Items in one search; more are searched in blocks, each with a pass over the documents.
BLOCK_ITEMS = 20_000

_FRONT_BITS = 20


@dataclass
class ItemIndex:
    """The items of one block: ids, shingle sets, and their samples sorted by hash."""

    ids: np.ndarray
    sets: list[np.ndarray]
    hashes: np.ndarray
    owners: np.ndarray
    least_shingles: np.ndarray
    front: np.ndarray
    short: list[int]


def index_items(ids: np.ndarray, texts: pa.Array) -> ItemIndex:
    """Index items by their smallest shingle hashes; items without a word are left out.

    ``short`` has the lengths of items with fewer words than a shingle.
    """
    found = [(ids[row], shingles) for row, shingles in shingle_sets(texts) if len(shingles)]
    lengths = {int(n) for _, data, offsets in text_slices(texts) for n in np.diff(words(data, offsets)[1])}
    sets = [shingles for _, shingles in found]
    samples = [shingles[np.argsort(mix(shingles))[:SAMPLE]] for shingles in sets]
    hashes = np.concatenate(samples) if samples else np.zeros(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in samples])
    order = np.argsort(hashes, kind="stable")
    front = np.zeros(1 << _FRONT_BITS, bool)
    front[(hashes >> np.uint64(64 - _FRONT_BITS)).astype(np.int64)] = True
    # An item of n shingles needs a document with at least 75 % of n.
    least = np.array([-(-PERCENT * len(x) // 100) for x in sets], np.int64)
    return ItemIndex(np.array([x for x, _ in found], np.int64), sets, hashes[order], owners[order], least, front, sorted(lengths & set(range(1, SHINGLE_WORDS))))


def _matches(index: ItemIndex, shingles: np.ndarray) -> list[tuple[int, int, int]]:
    """``(item id, shared, size)`` of each contained item, by id."""
    near = shingles[index.front[(shingles >> np.uint64(64 - _FRONT_BITS)).astype(np.int64)]]
    if not len(near):
        return []
    left = np.searchsorted(index.hashes, near, side="left")
    right = np.searchsorted(index.hashes, near, side="right")
    owners = {int(x) for a, b in zip(left, right, strict=True) if b > a for x in index.owners[a:b]}
    found = []
    for owner in owners:
        if index.least_shingles[owner] <= len(shingles):
            own = index.sets[owner]
            shared = int(np.isin(own, shingles).sum())
            if 100 * shared >= PERCENT * len(own):
                found.append((int(index.ids[owner]), shared, len(own)))
    return sorted(found)


def _search(index: ItemIndex, texts: pa.Array) -> list[list[dict]]:
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for first, data, offsets in text_slices(texts):
        hashes, bounds = words(data, offsets)
        runs = sequence_hashes(hashes, SHINGLE_WORDS)
        for k in range(len(offsets) - 1):
            a, b = bounds[k], bounds[k + 1]
            if b > a:
                own = runs[a : max(a, b - SHINGLE_WORDS + 1)]
                own = np.concatenate([own, *(sequence_hashes(hashes[a:b], n) for n in index.short)])
                found[first + k] = [{"item_id": i, "shared": s, "size": n} for i, s, n in _matches(index, own)]
    return found


_MATCH = T.StructType(
    [T.StructField("item_id", T.LongType()), T.StructField("shared", T.LongType()), T.StructField("size", T.LongType())]
)


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", column: str = "items", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the array of items that each text contains: ``item_id``, ``shared`` and ``size``.

    Null or empty texts contain nothing, and an item without words is in no
    text. An item of fewer than five words has its whole word
    sequence as its one shingle. Repeated item ids are all searched.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    fields = [T.StructField(column, T.ArrayType(_MATCH))]
    result = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        index = index_items(part["id"].to_numpy(), part["text"].combine_chunks())
        shared = spark.sparkContext.broadcast(tuple(vars(index).values()))

        def compute(texts: pa.Array, shared=shared) -> list[pa.Array]:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("shared", pa.int64()), ("size", pa.int64())]))
            return [pa.array(_search(ItemIndex(*shared.value), texts), kind)]

        if block == 0:
            result = annotate(result, text, fields, compute)
        else:
            more = T.StructField(f"{column}_of_block", fields[0].dataType)
            result = annotate(result, text, [more], compute)
            result = result.withColumn(column, F.concat(column, more.name)).drop(more.name)
    return result
