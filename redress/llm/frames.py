"""Shared steps of the corpus operators: added columns and key filters."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.llm.tokens import mix


FILTER_BITS = 26
#: A filter of 64 MB, for the largest inputs.
MAX_FILTER_BITS = 29
#: A task packs so many keys at a time.
PACKED_KEYS = 1 << 21


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended while ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotate(
    df: DataFrame,
    text: str,
    fields: Sequence[T.StructField],
    compute: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """``df`` with one column per field, computed from batches of its text column.

    All other columns pass through. A column of ``df`` that bears the name of a
    field is replaced.
    """
    new = {field.name.lower() for field in fields}
    kept = [column for column in df.columns if column.lower() not in new]
    inputs = kept if text in kept else [*kept, text]
    schema = T.StructType([*df.select(*kept).schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(inputs.index(text))
            columns = [*batch.columns[: len(kept)], *compute(texts)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*inputs).mapInArrow(run, schema)


def key_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of ``2**bits`` bits with the bit of each LONG key set, for ``may_hold``.

    With very many keys it lets more rows through, so that it only ever saves
    work and an exact join decides.
    """
    place = F.shiftrightunsigned(F.col(column), 64 - bits)
    words = (
        keys.where(F.col(column).isNotNull())
        .select(F.shiftright(place, 6).cast("int").alias("word"), (place.bitwiseAND(F.lit(63))).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("value"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["value"].to_numpy()
    return bitmap.view(np.uint8)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be among those of the bitmap (never False for one that is)."""
    bits = int(bitmap.size * 8).bit_length() - 1
    place = keys >> np.uint64(64 - bits)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


class KeySpace(NamedTuple):
    """How repeated keys are searched: in ``2**part_bits`` parts, told apart by 32 more bits in each.

    The filter of those found has ``2**filter_bits`` bits.
    """

    part_bits: int
    filter_bits: int

    @classmethod
    def of(cls, keys: int) -> KeySpace:
        """For about so many keys: a part has up to four million, whatever their number, and a key two to four bits in the filter."""
        return cls(max(6, (keys >> 22).bit_length()), min(MAX_FILTER_BITS, max(16, keys.bit_length() + 1)))

    def fingerprints(self, keys: np.ndarray) -> np.ndarray:
        """What the filter of repeated keys knows of each key, as a number for ``may_hold``."""
        return mix(keys >> np.uint64(32 - self.part_bits))

    def packed(self, keys: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Sorted keys by part, as their differences: byte by byte, so that the many zeros compress."""
        keys = np.sort(keys >> np.uint64(32 - self.part_bits))
        bounds = np.searchsorted(keys, np.arange(1 << self.part_bits, dtype=np.uint64) << np.uint64(32))
        bounds = np.append(bounds, len(keys))
        for part in np.flatnonzero(np.diff(bounds)):
            own = keys[bounds[part] : bounds[part + 1]].astype(np.uint32)
            yield int(part), np.diff(own, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()

    def repeated(self, part: int, packed: Iterable[bytes]) -> np.ndarray:
        """The fingerprints of the keys that occur more than once in a part."""
        steps = [np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for x in packed]
        keys = np.sort(np.concatenate([np.cumsum(x, dtype=np.uint32) for x in steps]))
        again = np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.uint64)
        return mix((np.uint64(part) << np.uint64(32)) | again)


def repeated_key_filter(df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], space: KeySpace) -> np.ndarray:
    """The filter of all 64-bit keys that occur more than once in ``df``, for ``may_hold`` of their fingerprints.

    ``keys_of`` gives the keys of a batch. They are shuffled as packed sorted
    sets of about three bytes a key, and only repeated ones come out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                waiting.append(keys)
                count += len(keys)
                if count >= PACKED_KEYS:
                    yield packed(waiting)
                    waiting, count = [], 0
        if count:
            yield packed(waiting)

    def packed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        parts, values = zip(*space.packed(np.concatenate(waiting)), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(values, pa.binary())], names=["part", "keys"])

    def repeated(table: pa.Table) -> pa.Table:
        keys = space.repeated(table["part"][0].as_py(), (x.as_buffer() for x in table["keys"]))
        return pa.table({"key": keys.view(np.int64)})

    found = df.mapInArrow(pack, "part int, keys binary").groupBy("part").applyInArrow(repeated, "key long")
    return key_filter(found, "key", space.filter_bits)
