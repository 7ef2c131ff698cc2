"""Line dedup: an exact set-similarity join of lines, after which later matches are removed.

Lines match if the sets of their words have a Jaccard similarity of at least
0.8, so one changed word leaves most lines a match, and a short line matches
its exact repeats. The words of each line are put in one global order, that of
their hashes. Lines that match have most words in common, so many runs of a few
neighbours in this order are the same in both. These runs are the keys to search
by. A line that has fewer keys in common with all other lines together than with
any match is left out, which most lines are; that keeps the search in proportion
to the lines that do match, however large the corpus. Near copies mostly have the
same smallest or largest key, so these two keys link them first. After that only keys
that lines of different classes have in common are searched. Lines with such a key,
at places and of lengths that allow a match, are compared by sketches: each word
flips one of 128 bits, so no more bits differ than words do. What is left is
verified on all words. Matching lines form a class, which keeps its first line
(smallest document id, then place).

Repeats of one line are searched once: their text is gathered first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.llm.bloom import may_be_listed
from redress.llm.frames import KeySpace, key_filter, may_hold, repeated_key_filter, unused_name
from redress.llm.links import SMALL_BUCKET, groups, may_be_similar, similar_links, verified
from redress.llm.tokens import SEPARATOR, hashes_of_sums, mix, running_sums, sequence_hashes, sketches, text_slices, word_bounds
from redress.session import shared, stored, stored_result

PERCENT = 80
#: The keys of a line are its runs of so many words; lines of these sizes have them. Lines that match have one length in common.
RUNS = {2: (1, 7), 3: (6, 19), 4: (16, 1 << 62)}
#: About how many keys a line has; only the number of parts in which they are searched and the size of their filter depend on it.
KEYS_PER_LINE = 45


class Spans(NamedTuple):
    """The lines of a slice that have a word, and the hash of their text, in which A-Z count as a-z."""

    row: np.ndarray
    number: np.ndarray
    identity: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray
    sums: np.ndarray

    def where(self, keep: np.ndarray) -> Spans:
        return Spans(*(x[keep] for x in self[:-2]), *self[-2:])

    def texts(self) -> pa.Array:
        values = [self.data[a:b].tobytes() for a, b in zip(self.begin, self.end, strict=True)]
        return pa.array(values, pa.binary()).cast(pa.string())


class Lines(NamedTuple):
    """Lines with their distinct words in order of their hashes."""

    spans: Spans
    size: np.ndarray
    words: np.ndarray


def _line_spans(texts: pa.Array) -> Iterator[Spans]:
    """The lines of successive slices."""
    for first, data, offsets in text_slices(texts):
        begins = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
        begins = begins[begins < len(data)]
        if not len(begins):
            continue
        ends = np.append(begins[1:], len(data))
        own = np.flatnonzero(np.logical_or.reduceat(~SEPARATOR[data], begins))
        begin, end = begins[own], ends[own]
        end -= data[end - 1] == 10
        row = np.searchsorted(offsets, begin, side="right") - 1
        sums = running_sums(data)
        identity = hashes_of_sums(sums, begin, end).view(np.int64)
        yield Spans(row + first, own - np.searchsorted(begins, offsets[row]), identity, begin, end, data, sums)


def _by_line(line: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The places that sort by line, then by ``order``."""
    if not len(line) or line[-1] < 1 << 16:
        return np.argsort((line.astype(np.uint64) << np.uint64(48)) | (order >> np.uint64(16)))
    return np.lexsort((order, line))


def _line_slices(texts: pa.Array, wanted: Callable[[Spans], np.ndarray] | None = None) -> Iterator[Lines]:
    """The lines of successive slices, or the ``wanted`` ones, with their words."""
    for spans in _line_spans(texts):
        starts, ends = word_bounds(spans.data, np.append(spans.begin, len(spans.data)))
        line = np.repeat(np.arange(len(spans.begin)), np.diff(np.append(np.searchsorted(starts, spans.begin), len(starts))))
        if wanted:
            keep = wanted(spans)
            spans, of_kept = spans.where(keep), keep[line]
            starts, ends, line = starts[of_kept], ends[of_kept], (np.cumsum(keep) - 1)[line[of_kept]]
        if not len(line):
            continue
        words = hashes_of_sums(spans.sums, starts, ends)
        place = _by_line(line, words)
        words, line = words[place], line[place]
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (words[1:] != words[:-1])
        yield Lines(spans, np.bincount(line[new], minlength=len(spans.begin)), words[new])


def _keys(lines: Lines) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length of runs: the line of each key, its place in the line, the key, and how many keys a line shares with any match.

    A match with r words that only this line has, s that only the other has and
    c in common has r + s <= c * (100 - PERCENT) / PERCENT. A word of the first
    kind is in at most ``length`` runs, and one of the second parts one fewer.
    With up to five words a run, most runs are lost if only this line has words
    of its own, (100 - PERCENT) % of them.
    """
    first = np.cumsum(lines.size) - lines.size
    alone = first[lines.size == 1]
    for length, (least, most) in RUNS.items():
        keys = np.append(sequence_hashes(lines.words, length), np.zeros(length, np.uint64))
        keys[alone] = mix(lines.words[alone])
        count = np.where((lines.size >= least) & (lines.size <= most), np.maximum(lines.size - length + 1, 1), 0)
        line = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
        yield line, place, keys[first[line] + place], count - length * lines.size * (100 - PERCENT) // 100


def _searched(line: np.ndarray, shared: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """The places of the keys by which each line is searched, given which keys are ``repeated``.

    A line with fewer repeated keys than it shares with any match has none.
    Others need not be searched by all: the first key in common, in the order
    of words, has all other common ones behind it.
    """
    found = np.flatnonzero(repeated)
    count = np.bincount(line[found], minlength=len(shared))
    before = np.cumsum(count) - count
    own = line[found]
    return found[np.arange(len(found)) - before[own] <= count[own] - shared[own]]


def _with_possible_match(members: DataFrame) -> DataFrame:
    """The ``(key, id, size, group)`` of members that may match one of another group with the same key.

    A shared key at places i and j leaves at most min(i, j) common words before
    it and as many from it on as the shorter rest has. Sketches bound the words
    that differ. Large buckets are kept whole.
    """
    large = members.groupBy("key").agg(F.count("*").alias("bucket")).where(F.col("bucket") > SMALL_BUCKET).select("key")
    small = members.join(large, "key", "left_anti")
    one, other = small.alias("one"), small.alias("other")
    sizes = F.col("one.size") + F.col("other.size")
    before = F.least("one.place", "other.place")
    rest = F.least(F.col("one.size") - F.col("one.place"), F.col("other.size") - F.col("other.place"))
    enough = (100 + PERCENT) * (before + rest) >= PERCENT * sizes
    others = (F.col("one.key") == F.col("other.key")) & (F.col("one.group") != F.col("other.group"))
    possible = one.join(other, others & enough & may_be_similar("one.", "other.", PERCENT), "left_semi")
    return possible.unionByName(members.join(large, "key", "left_semi")).select("key", "id", "size", "group")


def _distinct_lines(texts: DataFrame, occurrences: DataFrame) -> tuple[DataFrame, Callable[[pa.RecordBatch], Iterator[Lines]]]:
    """A table of texts, and a function that reads every distinct line once from its batches.

    Lines that may occur again are gathered by their text, each as a text of
    its own that is ``alone``; the function passes over them elsewhere.
    """
    again = occurrences.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    repeated = shared(texts.sparkSession, key_filter(again, "line"))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for spans in _line_spans(batch.column(0)):
                spans = spans.where(may_hold(repeated.value, spans.identity.view(np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(spans.identity), spans.texts()], names=["id", "text"])

    def read(batch: pa.RecordBatch) -> Iterator[Lines]:
        alone = batch.column(1).to_numpy(zero_copy_only=False)
        return _line_slices(batch.column(0), lambda spans: alone[spans.row] | ~may_hold(repeated.value, spans.identity.view(np.uint64)))

    lines = texts.select("text").mapInArrow(gathered, "id long, text string").groupBy("id").agg(F.min("text").alias("text"))
    lines = stored(lines.select("text", F.lit(True).alias("alone")), "repeated-lines")
    return texts.select("text", F.lit(False).alias("alone")).unionByName(lines), read


def _searched_lines(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """``(id, text, size, sketch, sketch_2, keys, places)`` of each distinct line that may match another one."""
    texts, read = _distinct_lines(texts, occurrences)

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (key for lines in read(batch) for _, _, key, _ in _keys(lines))

    space = KeySpace.of(KEYS_PER_LINE * occurrences.count())
    repeated = shared(texts.sparkSession, repeated_key_filter(texts, keys, space))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in read(batch):
                found = []
                for line, place, key, common in _keys(lines):
                    at = _searched(line, common, may_hold(repeated.value, space.fingerprints(key)))
                    found.append((line[at], place[at], key[at]))
                line, place, key = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(line, kind="stable")
                own, first = np.unique(line[order], return_index=True)
                bounds = pa.array(np.append(first, len(line)), pa.int32())
                spans, bits = lines.spans.where(own), sketches(lines.words, lines.size)[:, own].view(np.int64)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in (key.view(np.int64), place.astype(np.int32))]
                columns = [pa.array(spans.identity), spans.texts(), pa.array(lines.size[own], pa.int32()), *map(pa.array, bits), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "size", "sketch", "sketch_2", "keys", "places"])

    schema = "id long, text string, size int, sketch long, sketch_2 long, keys array<long>, places array<int>"
    return texts.mapInArrow(searched, schema)


def _first_links(searched: DataFrame) -> DataFrame:
    """Links of lines to the first one that has the same smallest, or the same largest, key."""
    known = ["id", "size", "sketch", "sketch_2"]
    ends = searched.select(*known, F.explode(F.array(F.array_min("keys"), F.array_max("keys"))).alias("key"))
    hubs = ends.groupBy("key").agg(F.min(F.struct(*known)).alias("hub"))
    pairs = ends.alias("own").join(hubs, "key").where((F.col("own.id") != F.col("hub.id")) & may_be_similar("own.", "hub.", PERCENT))
    pairs = pairs.select(F.col("own.id").alias("a"), F.col("hub.id").alias("b")).distinct()
    return verified(pairs, searched.select("id", "text"), PERCENT, length=1)


def _open_members(searched: DataFrame, classes: DataFrame) -> DataFrame:
    """``(key, id, size, place, sketch, sketch_2, group)`` of the keys whose lines are not all in one class."""
    known = searched.drop("text").join(classes, "id", "left").withColumn("group", F.coalesce("group", "id"))
    known = stored(known, "grouped-lines")
    by_key = known.select(F.explode("keys").alias("key"), "group").groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    wanted = shared(known.sparkSession, key_filter(by_key.where("low < high"), "key"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).flatten()
            keep = np.flatnonzero(may_hold(wanted.value, keys.to_numpy().view(np.uint64)))
            own = pa.array(np.repeat(np.arange(len(batch)), batch.column(0).value_lengths().to_numpy())[keep])
            columns = [keys.take(pa.array(keep)), batch.column(1).flatten().take(pa.array(keep)), *(x.take(own) for x in batch.columns[2:])]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "place", "id", "size", "sketch", "sketch_2", "group"])

    known = known.select("keys", "places", "id", "size", "sketch", "sketch_2", "group")
    return known.mapInArrow(members, "key long, place int, id long, size int, sketch long, sketch_2 long, group long")


def line_classes(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """``(id, group)`` of each line that matches a different one.

    ``texts`` has the column ``text``, and ``occurrences`` the ``line`` of each of their lines.
    """
    spark = texts.sparkSession
    searched = stored_result(spark, lambda: _searched_lines(texts, occurrences), "searched-lines")
    classes = stored_result(spark, lambda: groups(stored(_first_links(searched), "first-links")), "first-classes")
    members = stored_result(spark, lambda: _open_members(searched, classes), "line-members")
    found = stored(_with_possible_match(members), "line-candidates")
    lines = searched.select("id", "text").join(found.select("id").distinct(), "id", "left_semi")
    links = similar_links(found, stored(lines, "candidate-lines"), PERCENT, length=1)
    return groups(links.unionByName(classes.select(F.col("id").alias("a"), F.col("group").alias("b"))))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", count: str = "lines_removed") -> DataFrame:
    """``docs`` without lines that match an earlier one, and their number in the column ``count``.

    All rows stay; a text may become empty. Null texts and rows with a null id
    are left as they are. Equal rows count as one and lose the same lines.
    """
    docs = docs.select(*[c for c in docs.columns if c.lower() != count.lower()])
    key, gone = unused_name(docs, "row_key"), unused_name(docs, "gone")
    row_key = F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id, text))
    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
    texts = texts.select(F.col(text).alias("text"), F.col(doc_id).cast("long").alias("id"), row_key.alias("row"))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _line_spans(batch.column(0)):
                rows = batch.select([1, 2]).take(pa.array(found.row))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found.number, pa.int32()), pa.array(found.identity)], names=["id", "row", "number", "line"])

    def first_lines(occurrences: DataFrame) -> DataFrame:
        firsts = occurrences.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        classes = line_classes(texts.select("text"), occurrences).select(F.col("id").alias("line"), "group")
        classes = classes.unionByName(classes.select(F.col("group").alias("line"), "group")).distinct()
        # Most lines occur once and match no other.
        firsts = firsts.join(classes, "line", "left").where("group IS NOT NULL OR first < last")
        return firsts.withColumn("group", F.coalesce("group", "line"))

    def later_matches() -> DataFrame:
        occurrences = stored(texts.mapInArrow(lines, "id long, row long, number int, line long"), "lines")
        firsts = stored_result(spark, lambda: first_lines(occurrences), "first-lines")
        kept = firsts.groupBy("group").agg(F.min("first").alias("kept"), F.max("last").alias("last")).where("kept < last")
        repeated = firsts.join(kept.select("group", "kept"), "group").select("line", "kept")
        later = occurrences.join(repeated, "line").where(place > F.col("kept"))
        return later.groupBy(F.col("row").alias(key)).agg(F.collect_set("number").alias(gone))

    spark, place = docs.sparkSession, F.struct("id", "row", "number")
    later = stored_result(spark, later_matches, "later-matches")

    # Only texts that may lose a line are shuffled.
    changes = unused_name(docs, "changes")
    marked = may_be_listed(docs.withColumn(key, row_key), key, later.select(key), changes)
    whole = marked.where(~F.col(changes)).withColumn(gone, F.lit(None).cast(later.schema[gone].dataType))
    joined = whole.unionByName(marked.where(changes).join(later, key, "left")).drop(key, changes)
    columns = [c for c in joined.columns if c != gone]
    schema = T.StructType([*docs.schema.fields, T.StructField(count, T.IntegerType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = dict(zip(joined_columns, batch.columns, strict=True))
            values, removed = table[text].to_pylist(), np.zeros(len(batch), np.int32)
            for row in np.flatnonzero(table[gone].is_valid().to_numpy(zero_copy_only=False)):
                numbers = set(table[gone][int(row)].as_py())
                values[row] = "\n".join(x for k, x in enumerate(values[row].split("\n")) if k not in numbers)
                removed[row] = len(numbers)
            table[text] = pa.array(values, table[text].type)
            yield pa.RecordBatch.from_arrays([*(table[c] for c in columns), pa.array(removed)], names=schema.names)

    joined_columns = joined.columns
    return joined.mapInArrow(cut, schema)
