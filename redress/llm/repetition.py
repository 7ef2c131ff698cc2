"""Periodic runs: stretches of text in which the same words repeat one after another.

A run is a longest possible stretch of words with a smallest period q, at
least two periods long. The method is a dictionary of basic factors: every
sequence of 1, 2, 4, 8, ... words gets a number, equal for equal sequences of
one text. If a run starts at word s, the sequence there returns q words later,
within twice its length, and the words before the two differ. Such pairs are
the proposals; those inside a run that is already going on have equal words
before them and are passed over, as whole arithmetic progressions. The
numbers then tell in a few steps how far each proposal extends.

Only sequences that occur again in their text are kept from one length to the
next, so plain prose costs little more than its words. All texts of a slice
are worked at once, and work and memory grow with n log n for n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from redress.llm.frames import annotate
from redress.llm.tokens import EXACT_VALUES, SEPARATOR, mix, span_hashes, text_slices, word_bounds

MIN_WORDS = 12


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal numbers from 1 on, and keys that occur once get 0."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = count > 1
    return (np.cumsum(again) * again)[number].astype(np.int32)


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """For each length 1, 2, 4, ...: the number of the sequence that starts at each word, 0 if it never occurs again."""
    names = [_numbered(words)]
    while names[-1].any():
        half, length = names[-1], 1 << (len(names) - 1)
        following = np.zeros_like(half)
        following[:-length] = half[length:]
        places = np.flatnonzero((half > 0) & (following > 0))
        names.append(np.zeros_like(half))
        names[-1][places] = _numbered((half[places].astype(np.int64) << 32) | following[places])
    return names[:-1]


def _proposals(names: np.ndarray, words: np.ndarray, length: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(place, period)`` where a sequence returns after ``least`` to ``2 * length - 1`` words, and the words before differ."""
    places = np.flatnonzero(names)
    places = places[np.argsort(names[places], kind="stable")]
    if not len(places):
        return
    before = words[places - 1]
    new = (before[1:] != before[:-1]) | (names[places[1:]] != names[places[:-1]])
    starts = np.flatnonzero(np.append(True, new))
    block_end = np.repeat(np.append(starts[1:], len(places)), np.diff(np.append(starts, len(places))))
    key = names[places].astype(np.int64) * (2 * len(names) + 2 * length + 2) + places
    low, high = np.searchsorted(key, key + least), np.searchsorted(key, key + 2 * length)
    own = np.flatnonzero(low < high)
    at, high = low[own], high[own]
    while len(own):
        end = np.minimum(block_end[at], high)
        differ = (before[at] != before[own]) | (places[own] == 0)  # The first word has none before it.
        count = np.where(differ, end - at, 0)
        first = np.repeat(own, count)
        other = np.repeat(at - np.cumsum(count) + count, count) + np.arange(len(first))
        yield places[first], places[other] - places[first]
        more = end < high
        own, at, high = own[more], end[more], high[more]


def _extended(factors: list[np.ndarray], place: np.ndarray, period: np.ndarray) -> np.ndarray:
    """How many words from ``place`` on equal those one period later."""
    same = np.zeros(len(place), np.int64)
    for level in range(len(factors) - 1, -1, -1):
        names = factors[level]
        inside = np.flatnonzero(place + same + period < len(names))
        own = names[(place + same)[inside]]
        equal = (own > 0) & (own == names[(place + same + period)[inside]])
        same[inside[equal]] += 1 << level
    return same


def runs(words: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of every run of at least ``min_words``, by start.

    ``words`` are numbers of words. Words of different texts must differ.
    """
    factors = basic_factors(words)
    # A shorter period shows as well in sequences of up to half the least length.
    lowest = max(0, (min_words // 2).bit_length() - 1)
    found = [np.zeros((3, 0), np.int64)]
    for level in range(lowest, len(factors)):
        length = 1 << level
        for place, period in _proposals(factors[level], words, length, 1 if level == lowest else length):
            whole = _extended(factors, place, period) + period
            keep = whole >= np.maximum(min_words, 2 * period)
            found.append(np.stack([place, whole, period])[:, keep])
    start, length, period = np.concatenate(found, axis=1)
    # Multiples of a run's smallest period have the same stretch.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return start[new], length[new], period[new]


_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())]
_RUN_ARROW = pa.struct([(name, pa.int64()) for name in _RUN.names])
_ARROW = [pa.int64(), pa.list_(_RUN_ARROW), pa.string()]


def _joined(data: np.ndarray, offsets: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given words of each text, joined by single spaces."""
    last = np.searchsorted(begin, offsets[1:])
    last = last[last > np.searchsorted(begin, offsets[:-1])] - 1
    # A word takes the separator after it along, unless it is its text's last one.
    stop = end + 1
    stop[last] -= 1
    edges = np.zeros(len(data) + 2, np.int8)
    edges[begin] += 1
    edges[stop] -= 1
    taken = np.cumsum(edges[: len(data)], dtype=np.int8) > 0
    text = data[taken]
    text[SEPARATOR[text]] = 32
    sizes = np.concatenate([[0], np.cumsum(taken)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes), pa.py_buffer(text))


def _repetition(data: np.ndarray, offsets: np.ndarray, min_words: int) -> list[pa.Array]:
    """Number of words, runs and collapsed text of each text of a slice."""
    begin, end = word_bounds(data, offsets)
    first = np.searchsorted(begin, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    words = mix(span_hashes(data, begin, end, EXACT_VALUES) + owner.astype(np.uint64))
    start, length, period = runs(words, min_words)
    repeats = np.zeros(len(begin) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + length, -1)
    kept = np.cumsum(repeats[:-1]) == 0
    found = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[owner[start]], length, period)], fields=list(_RUN_ARROW))
    bounds = pa.array(np.searchsorted(start, first), pa.int32())
    return [pa.array(np.diff(first)), pa.ListArray.from_arrays(bounds, found), _joined(data, offsets, begin[kept], end[kept])]


def find_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, the array ``runs`` (start, length, period) and the text ``collapsed``.

    Words are what stands between space, tab, line feed, vertical tab, form
    feed and carriage return, numbered from 0; they are compared exactly. In
    ``collapsed`` each run keeps its first period only, and the words left are
    joined by single spaces. A null or blank text has no words, no runs and an
    empty collapsed text. All rows stay; columns that bear the name of a new
    one are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        slices = [_repetition(data, offsets, min_words) for _, data, offsets in text_slices(texts)]
        return [pa.concat_arrays([pa.array([], kind), *(found[k] for found in slices)]) for k, kind in enumerate(_ARROW)]

    return annotate(docs, text, _FIELDS, compute)
