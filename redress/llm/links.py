"""From rows that share keys to verified links and connected groups, without all pairs of a bucket.

Candidates come as ``(key, id, size)``: rows with a key in common may be
similar. In a group of a thousand near copies every pair shares keys, so pairs
are not listed. Instead each bucket has a hub, the member that shares the most
keys with others, and members are verified against it. Two members that both
link to the hub are in one group, whatever their own similarity. Members that
the hub does not reach are compared with the others of their bucket: in small
buckets pair by pair, in large ones by their differences from the hub, from
which the exact similarity of any two members follows inside the join. So a
join puts out links, not pairs, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.llm.tokens import SHINGLE_WORDS, shingle_sets, sketches
from redress.session import stored

#: Up to this size, the pairs that a bucket's hub leaves open are listed.
SMALL_BUCKET = 16


def may_be_similar(one: str, other: str, percent: int) -> Column:
    """Whether the ``sketch``, ``sketch_2`` and ``size`` of two sets allow a Jaccard similarity of ``percent`` %.

    The sets' columns have the names' beginnings ``one`` and ``other``.
    """
    first, second = (F.bit_count(F.col(one + name).bitwiseXOR(F.col(other + name))) for name in ("sketch", "sketch_2"))
    return (100 + percent) * (first + second) <= (100 - percent) * (F.col(f"{one}size") + F.col(f"{other}size"))


def verified(pairs: DataFrame, texts: DataFrame, percent: int, length: int = SHINGLE_WORDS) -> DataFrame:
    """The pairs ``(a, b)`` whose sets of shingles of ``length`` words have a Jaccard similarity of at least ``percent`` %.

    ``texts`` has ``(id, text)``. Of an id with several texts any may match.
    """
    own = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.select("a", "b").join(own, "a").join(other, "b").select("a", "b", "text_a", "text_b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for (row, x), (_, y) in zip(shingle_sets(batch.column(2), length), shingle_sets(batch.column(3), length), strict=True):
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep[row] = shared > 0 and 100 * shared >= percent * (len(both) - shared)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return joined.mapInArrow(check, "a long, b long").distinct()


def _apart(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What only the first, and only the second, of two sorted sets has."""
    place = np.searchsorted(other, own)
    shared = place < len(other)
    shared[shared] = other[place[shared]] == own[shared]
    return own[~shared], np.delete(other, place[shared])


def _differences(pairs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``(id, hub, size, common, sketch, sketch_2, lost, extra)``: the shingles that only the hub has, and only the member."""
    joined = pairs.join(texts, "id").join(texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, common, lost, extra = [], [], [], []
            for (_, own), (_, hub) in zip(shingle_sets(batch.column(2), length), shingle_sets(batch.column(3), length), strict=True):
                for values, found in zip((extra, lost), _apart(own, hub), strict=True):
                    values.append(found.view(np.int64))
                sets.append(own)
                common.append(len(own) - len(extra[-1]))
            if not sets:
                continue
            sizes = np.array([len(own) for own in sets])
            bits = sketches(np.concatenate(sets), sizes).view(np.int64)
            arrays = [pa.array(sizes), pa.array(common, pa.int64()), *map(pa.array, bits), *(pa.array(x, pa.list_(pa.int64())) for x in (lost, extra))]
            names = ["id", "hub", "size", "common", "sketch", "sketch_2", "lost", "extra"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names=names)

    schema = "id long, hub long, size long, common long, sketch long, sketch_2 long, lost array<long>, extra array<long>"
    return joined.select("id", "hub", "text", "hub_text").mapInArrow(compare, schema)


def _links_by_difference(members: DataFrame, texts: DataFrame, percent: int, length: int) -> DataFrame:
    """Links of the members that their hub does not reach; ``members`` has distinct ``(id, hub, near, group)``."""
    known = stored(_differences(members.select("id", "hub"), texts, length).join(members, ["id", "hub"]), "hub-differences")
    far = known.where(~F.col("near")).select("hub", *[F.col(c).alias(f"far_{c}") for c in known.columns if c not in ("hub", "near")])

    def similar(common: Column) -> Column:
        return (100 + percent) * common >= percent * (F.col("size") + F.col("far_size"))

    # Both sets hold the hub's shingles that neither has lost, and what both have besides.
    hub_size = F.col("common") + F.size("lost")
    at_most = F.least("common", "far_common") + F.least(F.size("extra"), F.size("far_extra"))
    exactly = hub_size - F.size(F.array_union("lost", "far_lost")) + F.size(F.array_intersect("extra", "far_extra"))
    possible = similar(at_most) & may_be_similar("known.", "far.far_", percent)
    others = (F.col("far.hub") == F.col("known.hub")) & (F.col("far.far_group") != F.col("known.group"))
    linked = others & possible & similar(exactly)
    far, known = far.alias("far"), known.alias("known")
    # One link to a member that the hub reaches joins the hub's group, so the first one found is enough.
    joining = far.join(known.where("near"), linked, "left_semi").select(F.col("far_id").alias("a"), F.col("hub").alias("b"))
    among = far.join(known.where("NOT near"), linked & (F.col("far_id") < F.col("id"))).select(F.col("far_id").alias("a"), F.col("id").alias("b"))
    return joining.unionByName(among)


def similar_links(members: DataFrame, texts: DataFrame, percent: int, length: int = SHINGLE_WORDS) -> DataFrame:
    """Links ``(a, b)`` that connect all members whose texts are similar and share a key.

    ``members`` has distinct ``(key, id, size)``, ``size`` being the number of
    distinct shingles of ``length`` words; ``texts`` has the ``(id, text)`` of all members.
    If members that are already connected have the same ``group``, no links within it are searched.
    """
    if "group" not in members.columns:
        members = members.withColumn("group", F.col("id"))
    counts = members.groupBy("key").agg(F.count("*").alias("bucket")).where("bucket > 1")
    members = stored(members.join(counts, "key"), "bucket-members")
    weight = members.groupBy("id").agg(F.sum("bucket").alias("weight"))
    hubs = members.join(weight, "id").groupBy("key").agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"), "id", "size", "group")).alias("hub"))
    hubs = hubs.select("key", F.col("hub.id").alias("hub"), F.col("hub.size").alias("hub_size"), F.col("hub.group").alias("hub_group"))
    members = stored(members.join(hubs, "key"), "bucket-hubs")

    similar_size = 100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size")
    to_hub = members.where((F.col("group") != F.col("hub_group")) & similar_size).select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    near = stored(verified(to_hub, texts, percent, length), "hub-links")

    reached = near.select(F.col("a").alias("id"), F.col("b").alias("hub"), F.lit(True).alias("near"))
    members = members.join(reached, ["id", "hub"], "left")
    members = members.withColumn("near", F.coalesce("near", F.col("group") == F.col("hub_group")))
    open_keys = members.where(~F.col("near") & (F.col("bucket") > 2)).select("key").distinct()
    members = stored(members.join(open_keys, "key", "left_semi"), "open-buckets")

    large = members.where(F.col("bucket") > SMALL_BUCKET).select("id", "hub", "near", "group").distinct()
    by_difference = stored(_links_by_difference(large, texts, percent, length), "difference-links")

    small = members.where((F.col("bucket") <= SMALL_BUCKET) & (F.col("id") != F.col("hub")))
    far = small.where(~F.col("near")).select("key", F.col("id").alias("far_id"), F.col("size").alias("far_size"), F.col("group").alias("far_group"))
    rest = far.join(small, "key").where(
        (F.col("far_group") != F.col("group"))
        & (F.col("near") | (F.col("far_id") < F.col("id")))
        & (100 * F.least("size", "far_size") >= percent * F.greatest("size", "far_size"))
    )
    rest = rest.select(F.least("id", "far_id").alias("a"), F.greatest("id", "far_id").alias("b")).distinct()
    return near.unionByName(by_difference).unionByName(stored(verified(rest, texts, percent, length), "other-links"))


def _joined_locally(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one partition's links: each id with the smallest id it is joined to."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    for batch in edges:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
    found = [(x, root(x)) for x in list(parent)]
    found = [(x, r) for x, r in found if x != r]
    yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.int64()), pa.array([r for _, r in found], pa.int64())], names=["a", "b"])


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id has one link at most to a smaller one, which has none itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").isEmpty()


def groups(links: DataFrame) -> DataFrame:
    """``(id, group)`` of every linked id: the smallest id that it is connected to.

    Union-find first joins what lies in one partition. Then, until every group
    is a star, each id is linked to the smallest of its neighbours, and so are
    those neighbours; that takes a few such rounds, and no task ever holds a
    group.
    """
    edges = stored(links.select("a", "b").where("a <> b").mapInArrow(_joined_locally, "a long, b long").distinct(), "group-links")
    while not _are_stars(edges):
        # a > b holds in every edge. Larger neighbours of an id move to its smallest neighbour...
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        wide = stored(wide, "group-links")
        # ... and then the smaller ones.
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        moved = wide.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(low.select("a", F.col("low").alias("b")).unionByName(moved).distinct(), "group-links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
