"""MinHash near-dedup: SuperMinHash signatures, banding, verification and grouping.

SuperMinHash gives each shingle a random permutation of the signature's slots
and lets it bid ``k + u`` for the k-th of them, u being random below 1; a slot
keeps its lowest bid. The ranks of a shingle are correlated, which lowers the
variance against independent hashes, and since a bid of a later round never
beats one of an earlier round, a text is done as soon as all its slots are
taken: in most cases after the first round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.llm.frames import key_filter, may_hold
from redress.llm.links import groups, similar_links
from redress.llm.tokens import mix, shingle_sets
from redress.session import shared, stored, stored_result

PERCENT = 75
#: Two texts of similarity 0.75 share none of 21 bands of 3 slots with a chance of 1 in 100,000.
BANDS, BAND_SLOTS = 21, 3
SLOTS = BANDS * BAND_SLOTS
_RANK_SHIFT = np.uint64(58)
_STEP = 0xD1B54A32D192ED03


def super_min_hash(sets: list[np.ndarray]) -> np.ndarray:
    """One signature of ``SLOTS`` numbers for each non-empty set of hashes."""
    signature = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    flat = signature.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    order = np.zeros((0, SLOTS), np.uint8)
    for k in range(SLOTS):
        drawn = mix(items + np.uint64((k + 1) * _STEP % (1 << 64)))
        pick = k + (mix(drawn) % np.uint64(SLOTS - k)).astype(np.int64)
        if k == 0:
            slot = pick
        else:
            rows = np.arange(len(items))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, k]
        np.minimum.at(flat, owner * SLOTS + slot, (np.uint64(k) << _RANK_SHIFT) | (drawn >> np.uint64(6)))
        # Texts with a slot that nobody has bid for go on.
        waiting = (signature == np.iinfo(np.uint64).max).any(axis=1)[owner]
        if not waiting.any():
            break
        if k == 0:
            # A shingle's permutation is only drawn up if it takes more than one turn.
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (int(waiting.sum()), 1))
            order[np.arange(len(order)), pick[waiting]] = 0
        else:
            order = order[waiting]
        items, owner = items[waiting], owner[waiting]
    return signature


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and band keys of every text's shingle set."""
    band = np.arange(BANDS, dtype=np.uint64) * np.uint64(_STEP)
    for batch in batches:
        sizes, prints = np.zeros(len(batch), np.int64), np.zeros((len(batch), 2), np.uint64)
        keys = np.zeros((len(batch), BANDS), np.uint64)
        held: list[tuple[int, np.ndarray]] = []
        for row, shingles in shingle_sets(batch.column(1)):
            sizes[row] = len(shingles)
            if len(shingles):
                prints[row] = np.bitwise_xor.reduce(mix(shingles)), np.add.reduce(mix(shingles ^ np.uint64(_STEP)))
                held.append((row, shingles))
            if sum(len(x) for _, x in held[-256:]) > 50_000 or len(held) == 256 or row == len(batch) - 1:
                slots = super_min_hash([x for _, x in held])
                key = np.repeat(band[None, :], len(held), axis=0)
                for k in range(BAND_SLOTS):
                    key = mix(key ^ slots[:, k::BAND_SLOTS])
                keys[[r for r, _ in held]] = key
                held = []
        bounds = pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]), pa.int32())
        flat = pa.array(keys[sizes > 0].reshape(-1).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), *(pa.array(x) for x in prints.view(np.int64).T), pa.ListArray.from_arrays(bounds, flat)],
            names=["id", "size", "print_a", "print_b", "bands"],
        )


def _groups(named: DataFrame, signed: DataFrame) -> DataFrame:
    """``(id, group)`` of each document that is similar to another one."""
    # Equal sets are one candidate, under the smallest id.
    full = signed.where("size > 0 AND id IS NOT NULL")
    same = ["size", "print_a", "print_b"]
    classes = stored(full.groupBy(*same).agg(F.min("id").alias("first"), F.min("bands").alias("bands")), "equal-sets")
    copies = full.join(classes.drop("bands"), same).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    entries = classes.select(F.explode("bands").alias("key"), F.col("first").alias("id"), "size")
    repeated = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(entries.join(repeated, "key", "left_semi").groupBy("key", "id").agg(F.max("size").alias("size")), "band-members")
    wanted = shared(named.sparkSession, key_filter(members.select(F.xxhash64("id").alias("hash")).distinct(), "hash"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.select([0, 1]).filter(pa.array(may_hold(wanted.value, hashes)))

    texts = named.where("id IS NOT NULL AND text IS NOT NULL").withColumn("hash", F.xxhash64("id"))
    texts = stored(texts.mapInArrow(candidates, "id long, text string"), "candidate-texts")
    return groups(similar_links(members, texts, PERCENT).unionByName(copies))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Texts are linked if their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; ``component_id`` is the smallest id that a
    document is connected to, itself included, and ``kept`` marks that one. A
    text of fewer than five words has its word sequence as its one shingle; a
    text that is null or has no word has none and is linked with nothing. Rows
    that share an id are one document with several texts. A row with a null id
    is linked with nothing, has no component and is kept.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(named.mapInArrow(_sign, "id long, size long, print_a long, print_b long, bands array<long>"), "signatures")

    found = stored_result(docs.sparkSession, lambda: _groups(named, signed), "near-duplicates")
    result = signed.select("id", "size").join(found, "id", "left")
    component = F.coalesce("group", "id")
    return result.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
