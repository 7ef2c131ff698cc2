"""Exact top-k search by inner product: M-trees searched best-first.

Components are floored to whole 64ths, so scores are whole numbers. An M-tree
needs a metric: each vector x gets one more component, sqrt(M - |x|^2) with M
the largest squared length, which makes all of equal length; then the highest
inner product is the smallest Euclidean distance.

The vectors are dealt over the cluster, and each part becomes trees of pages:
a page has a centre, a covering radius and its vectors' distances to the
centre. For a query the pages are visited by the smallest distance that any of
their vectors can have. Pages, and vectors within a page, that by the triangle
inequality can't beat the k-th best so far are never compared. Queries pass by
in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.session import stored

SCALE = 64
#: Vectors in a page, and in a tree.
PAGE, TREE = 256, 32_768
#: Queries that are broadcast at a time.
QUERY_BLOCK = 16_384
#: Distances are floating-point numbers; bounds give way by this much, scores are exact.
SLACK = 1e-6


def _whole(vector: str) -> Column:
    return F.transform(F.col(vector), lambda x: F.floor(SCALE * x.cast("double")))


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``(id, whole)``: one vector of whole 64ths for each id, without nulls and non-finite components."""
    bad = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True)))
    return clean.groupBy(F.col(vec_id).cast("long").alias("id")).agg(F.min(_whole(vector)).alias("whole"))


class MTree:
    """Pages of vectors around centres, with covering radii and distances to the centre."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.longest = longest
        points = self.lifted(self.vectors)
        self.pages = self._split(points, np.arange(len(ids)))
        self.centres = np.array([points[rows].mean(axis=0) for rows in self.pages])
        self.to_centre = [np.linalg.norm(points[rows] - c, axis=1) for rows, c in zip(self.pages, self.centres, strict=True)]
        for k, distance in enumerate(self.to_centre):
            near_first = np.argsort(distance)
            self.pages[k], self.to_centre[k] = self.pages[k][near_first], distance[near_first]
        self.radii = np.array([d[-1] for d in self.to_centre])

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest - (vectors**2).sum(axis=1)))
        return np.column_stack([vectors, rest])

    @staticmethod
    def _split(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Halve between two far vectors until the parts fit a page."""
        done, open_parts = [], [rows]
        while open_parts:
            rows = open_parts.pop()
            if len(rows) <= PAGE:
                done.append(rows)
                continue
            own = points[rows]
            one = own[np.argmax(((own - own[0]) ** 2).sum(axis=1))]
            other = own[np.argmax(((own - one) ** 2).sum(axis=1))]
            order = np.argsort(own @ (other - one), kind="stable")
            open_parts += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        return done

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids (-1: none) and scores of each query's best ``k`` vectors, its own id left out."""
        points = np.column_stack([queries, np.zeros(len(queries))])
        lengths = (queries**2).sum(axis=1)
        squares = lengths[:, None] + (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        to_pages = np.sqrt(np.maximum(0, squares))
        bounds = np.maximum(0, to_pages - self.radii)
        turns = np.argsort(bounds, axis=1)
        best_ids = np.full((len(queries), k), -1, np.int64)
        best = np.full((len(queries), k), -np.inf)
        reach = np.full(len(queries), np.inf)
        active = np.arange(len(queries))
        for turn in range(len(self.pages)):
            page = turns[active, turn]
            # Bounds rise from turn to turn: a query whose next page is out of reach is done.
            near = bounds[active, page] <= reach[active] + SLACK * (1 + reach[active].clip(max=1e9))
            active, page = active[near], page[near]
            if not len(active):
                break
            order = np.argsort(page, kind="stable")
            starts = np.flatnonzero(np.concatenate([[True], np.diff(page[order]) > 0]))
            for group in np.split(active[order], starts[1:]):
                self._visit(int(turns[group[0], turn]), group, queries, own_ids, lengths, to_pages, reach, best_ids, best)
        return best_ids, best

    def _visit(self, page: int, group: np.ndarray, queries, own_ids, lengths, to_pages, reach, best_ids, best) -> None:
        """Compare a page's vectors with the queries of ``group``, but for those that stored distances rule out."""
        k = best.shape[1]
        distance = self.to_centre[page]
        slack = SLACK * (1 + to_pages[group, page].max())
        low = (to_pages[group, page] - reach[group]).min() - slack
        high = (to_pages[group, page] + reach[group]).max() + slack
        rows = self.pages[page][np.searchsorted(distance, low) : np.searchsorted(distance, high, side="right")]
        if not len(rows):
            return
        score = queries[group] @ self.vectors[rows].T
        ids = np.broadcast_to(self.ids[rows], score.shape)
        score[ids == own_ids[group, None]] = -np.inf
        ids, score = np.concatenate([best_ids[group], ids], axis=1), np.concatenate([best[group], score], axis=1)
        order = np.lexsort((ids, -score), axis=1)[:, :k]
        best_ids[group], best[group] = np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)
        best_ids[group] = np.where(np.isfinite(best[group]), best_ids[group], -1)
        last = best[group, -1]
        reach[group] = np.where(np.isfinite(last), np.sqrt(np.maximum(0, lengths[group] + self.longest - 2 * last)), np.inf)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def _trees(batches: Iterator[pa.RecordBatch], longest: dict[int, float]) -> Iterator[MTree]:
    """Trees of at most ``TREE`` vectors, each of one number of components."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        lengths = batch.column(2).to_numpy()
        for length in np.unique(lengths):
            rows = pa.array(np.flatnonzero(lengths == length))
            part = held.setdefault(int(length), [])
            part.append((batch.column(0).take(rows).to_numpy(), _matrix(batch.column(1).take(rows))))
            if sum(len(ids) for ids, _ in part) >= TREE:
                yield MTree(*(np.concatenate(x) for x in zip(*held.pop(int(length)), strict=True)), longest[int(length)])
    for length, part in held.items():
        yield MTree(*(np.concatenate(x) for x in zip(*part, strict=True)), longest[length])


def top_by_inner_product(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the highest score for each query.

    ``queries`` says of an ``id`` whether its vector is a query; every other
    vector is a candidate. Ties go to the smaller id, and a query with fewer
    candidates has them all. Vectors that are null or hold a null or non-finite
    component take no part, and of an id with several vectors the smallest
    counts. Only vectors of equally many components are compared.
    """
    whole = whole_vectors(vectors, vec_id, vector).withColumn("length", F.size("whole")).where("length > 0")
    whole = stored(whole, "whole-vectors")
    square = F.aggregate("whole", F.lit(0).cast("long"), lambda total, x: total + x * x)
    longest = {row["length"]: float(row["square"]) for row in whole.groupBy("length").agg(F.max(square).alias("square")).collect()}
    asked = whole.where(queries)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    context = vectors.sparkSession.sparkContext
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        shared = context.broadcast((part["id"].to_numpy(), part["whole"].to_pylist(), part["length"].to_numpy()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, rows, lengths = shared.value
            for tree in _trees(batches, longest):
                same = np.flatnonzero(lengths == tree.vectors.shape[1])
                for a in range(0, len(same), 1024):
                    chosen = same[a : a + 1024]
                    best_ids, best = tree.search(np.array([rows[i] for i in chosen], np.float64), ids[chosen], k)
                    solid = best_ids >= 0
                    query = np.repeat(ids[chosen], k).reshape(best.shape)[solid]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query), pa.array(best_ids[solid]), pa.array(best[solid].astype(np.int64))], names=["query_id", "vec_id", "score"]
                    )

        hits = whole.select("id", "whole", "length").mapInArrow(search, "query_id long, vec_id long, score long")
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
