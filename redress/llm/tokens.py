"""Words and word shingles of whole texts as 64-bit numbers, computed on Arrow buffers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. The hash of a word is a
polynomial over its bytes, taken for all words at once from running sums, so
the cost is a few array operations however long the texts are. Texts are
worked in slices of about ``SLICE_BYTES``; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit (SplitMix64's finisher)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool = True) -> np.ndarray:
    codes = np.arange(256)
    if fold_case:
        codes[65:91] += 32
    return mix((codes + 1).astype(np.uint64) * np.uint64(_BASE))


class TableMemo(dict):
    """Tables made on first use. Tasks make their own instead of receiving them with the code."""

    def __reduce__(self) -> tuple:
        return TableMemo, ()


_VALUES = _byte_values()
#: For ``span_hashes`` that tell A-Z from a-z.
EXACT_VALUES = _byte_values(fold_case=False)
_powers = TableMemo()


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for the next slice."""
    if len(_powers.get("up", ())) < length:
        size = max(length, 2 * SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of successive slices; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of each word; words never cross a text's end."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(SEPARATOR[data], out=inside[:-1])
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    opens[cuts] = inside[cuts]
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & ~inside[1:]
    inner = cuts[cuts > 0]
    closes[inner - 1] = inside[inner - 1]
    return starts, np.flatnonzero(closes) + 1


def running_sums(data: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """The polynomial's sums up to each byte, from which any span is hashed."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def hashes_of_sums(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span, given the ``running_sums``."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """The hash of each byte span, whatever its place."""
    return hashes_of_sums(running_sums(data, values), starts, ends)


def run_hashes(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each run [begin, end) of word hashes in their order, whatever its place."""
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: text i has the word hashes ``hashes[bounds[i]:bounds[i + 1]]``."""
    starts, ends = word_bounds(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` neighbours."""
    count = max(0, len(hashes) - length + 1)
    total = np.full(count, length, np.uint64)
    for k in range(length):
        total = (total ^ hashes[k : k + count]) * np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    return mix(total)


def sketches(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers per set in which each member flips one bit, so no more bits differ than members do.

    ``size`` gives the number of members of the successive sets.
    """
    first = np.cumsum(size) - size
    bits = np.uint64(1) << (hashes >> np.uint64(58))
    high = (hashes >> np.uint64(57)) & np.uint64(1) == 1
    flips = [np.append(np.where(half, bits, np.uint64(0)), np.uint64(0)) for half in (high, ~high)]
    return np.stack([np.bitwise_xor.reduceat(x, first) for x in flips])


def shingle_sets(texts: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of every text.

    A text of fewer words than a shingle has its whole word sequence as one
    shingle; a text without words has none.
    """
    for first, data, offsets in text_slices(texts):
        hashes, bounds = words(data, offsets)
        runs = sequence_hashes(hashes, length)
        for k in range(len(offsets) - 1):
            a, b = bounds[k], bounds[k + 1]
            if b - a >= length:
                yield first + k, np.unique(runs[a : b - length + 1])
            else:
                yield first + k, sequence_hashes(hashes[a:b], int(b - a)) if b > a else runs[:0]
