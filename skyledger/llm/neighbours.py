"""Nearest neighbours by largest inner product, with vantage-point trees.

Vectors are dealt into shards of a bounded size, each with a tree of its own. A node
halves its vectors by their angle to one of them, the vantage point. When a query
comes by, the triangle inequality bounds its angle to either half from below, and
halves that can't beat the neighbours found so far are left out. A factor above one
raises these bounds: fewer halves are searched and a few neighbours may be missed.

Angles order vectors of one length only. So every vector gets one more component that
brings it to the length of the longest in its shard; that of a query is zero. The
largest inner product is then the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD = 4096        # vectors in a tree
LEAF = 128          # vectors that are compared one by one
GROUP_SHARDS = 64   # shards that a task searches at most
LEAST_GROUPS = 16   # groups of shards, for tasks enough on a small table
QUERY_BLOCK = 65_536
# Raises the bounds; 1 is exact.
FACTOR = 1.5

INDEX = "ids array<long>, vectors binary, radius double, vantage array<int>, bounds array<double>"


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def plant(vectors: np.ndarray) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """A tree over some vectors: their new order, the longest one's length, vantage points and bounds.

    Node n has the children 2n + 1 and 2n + 2, the nearer and the farther half of its vectors in
    the new order. ``bounds`` has the least and the largest angle of both.
    """
    square = (vectors ** 2).sum(axis=1)
    radius = square.max() ** 0.5
    extra = np.sqrt(np.maximum(radius ** 2 - square, 0))
    order, vantage, bounds = np.arange(len(vectors)), {}, {}

    def split(node: int, first: int, last: int) -> None:
        if last - first <= LEAF:
            return
        own, point = order[first:last], order[first]
        angle = _angle((vectors[own] @ vectors[point] + extra[own] * extra[point]) / radius ** 2)
        sorted_, middle = np.argsort(angle, kind="stable"), (last - first) // 2
        order[first:last], angle = own[sorted_], angle[sorted_]
        vantage[node], bounds[node] = point, (angle[0], angle[middle - 1], angle[middle], angle[-1])
        split(2 * node + 1, first, first + middle)
        split(2 * node + 2, first + middle, last)

    split(0, 0, len(vectors))
    place = np.argsort(order)
    nodes = range(1 + max(vantage, default=-1))
    return (order, radius, np.array([place[vantage[n]] if n in vantage else 0 for n in nodes], np.int32),
            np.array([bounds.get(n, (0, 0, 0, 0)) for n in nodes]).reshape(-1, 4))


class Search:
    """The ``k`` nearest vectors of each query among all shards searched so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.ids, self.queries, self.k, self.factor = ids, queries, k, factor
        self.length = np.sqrt((queries ** 2).sum(axis=1))
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)
        self.compared = 0

    def add(self, ids: np.ndarray, vectors: np.ndarray, radius: float, vantage: np.ndarray, bounds: np.ndarray) -> None:
        """Search one more tree."""
        def visit(node: int, first: int, last: int, active: np.ndarray) -> None:
            if not len(active):
                return
            if last - first <= LEAF:
                self._compare(active, ids[first:last], vectors[first:last])
                return
            scale = self.length[active] * radius
            angle, middle = _angle(self.queries[active] @ vectors[vantage[node]] / scale), (last - first) // 2
            low, high, far_low, far_high = bounds[node]
            for child, a, b, least, most in ((2 * node + 1, first, first + middle, low, high),
                                             (2 * node + 2, first + middle, last, far_low, far_high)):
                reach = _angle(self.score[active, -1] / scale)
                gap = np.maximum(least - angle, angle - most)
                visit(child, a, b, active[gap * self.factor <= reach + 1e-6])
        visit(0, 0, len(ids), np.arange(len(self.ids)))

    def _compare(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        rough = self.queries[active] @ vectors.T
        rough[ids == self.ids[active, None]] = -np.inf
        self.compared += rough.size
        least = self.score[active, -1]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(rough, -self.k, axis=1)[:, -self.k])
        slack = 1e-9 * self.length[active] * np.sqrt((vectors ** 2).sum(axis=1).max())
        query, other = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
        if not len(query):
            return
        # A matrix product may round equal pairs differently; these sums don't, so ties stay ties.
        exact = np.concatenate([(self.queries[active[query[a: a + SHARD]]] * vectors[other[a: a + SHARD]]).sum(axis=1)
                                for a in range(0, len(query), SHARD)])
        rows = np.unique(query)
        owner = np.append(np.repeat(rows, self.k), query)
        score = np.append(self.score[active[rows]].ravel(), exact)
        found = np.append(self.found[active[rows]].ravel(), ids[other])
        order = np.lexsort((found, -score, owner))
        best = order[np.searchsorted(owner[order], rows)[:, None] + np.arange(self.k)]
        self.score[active[rows]], self.found[active[rows]] = score[best], found[best]


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows that have a finite vector other than zero."""
    lists = batch.column("vector")
    size = np.where(lists.is_valid().to_numpy(zero_copy_only=False),
                    lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), 0).astype(np.int64)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ids = batch.column("id").to_numpy(zero_copy_only=False)
    there, width = size > 0, size.max(initial=0)
    if (size[there] != width).any():
        raise ValueError("the vectors differ in length")
    vectors = flat.reshape(there.sum(), width)
    good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
    return ids[there][good], vectors[good]


def build_index(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """All vectors in trees of ``SHARD`` at most, a row each.

    Vectors that are null, empty, zero or hold null or infinite components or NaN are left out.
    Store the result to search it more than once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(_rows(batch))
                count += len(held[-1][0])
            while count >= SHARD or batch is None and count:
                ids, own = (np.concatenate(x) for x in zip(*(h for h in held if len(h[0]))))
                held, count = [(ids[SHARD:], own[SHARD:])], max(0, count - SHARD)
                order, radius, vantage, bounds = plant(own[:SHARD])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[:SHARD][order]]), pa.array([own[:SHARD][order].tobytes()]), pa.array([radius]),
                     pa.array([vantage], pa.list_(pa.int32())), pa.array([bounds.ravel()], pa.list_(pa.float64()))],
                    names=["ids", "vectors", "radius", "vantage", "bounds"])
    return _named(vectors, id_column, vector_column).mapInArrow(run, INDEX)


def _named(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    return vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))


def nearest(index: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int,
            factor: float = FACTOR) -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``index`` comes from ``build_index`` and must be stored. The score is the inner product in
    double precision; ties go to the smaller id. A query is no neighbour of itself. If there are
    fewer other vectors, all are returned. Queries without a usable vector have no rows.
    Blocks of queries meet groups of shards, so neither has to fit in a task as a whole.
    """
    queries = _named(queries, id_column, vector_column)
    groups = max(LEAST_GROUPS, -(-index.count() // GROUP_SHARDS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    # Both sides number blocks and groups in the same type: only then are equal numbers dealt alike.
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    shard = F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(groups))
    left = queries.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), numbers(groups).alias("group"))
    right = index.select("*", numbers(blocks).alias("block"), shard.alias("group"))

    def search(queries: pa.Table, shards: pa.Table) -> pa.Table:
        parts = [_rows(batch) for batch in queries.to_batches()]
        parts = [p for p in parts if len(p[0])]
        hits = []
        if parts and len(shards):
            one = Search(*(np.concatenate(x) for x in zip(*parts)), k, factor)
            for row in range(len(shards)):
                ids, data, radius, vantage, bounds = (shards.column(c)[row] for c in
                                                      ("ids", "vectors", "radius", "vantage", "bounds"))
                ids = ids.values.to_numpy()
                one.add(ids, np.frombuffer(data.as_buffer(), np.float64).reshape(len(ids), -1), radius.as_py(),
                        vantage.values.to_numpy(), bounds.values.to_numpy().reshape(-1, 4))
            hits = np.nonzero(one.score > -np.inf)
            hits = one.ids[hits[0]], one.found[hits], one.score[hits]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), hits or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)])))

    cell = ["block", "group"]
    hits = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    return best_of(hits, k)


def best_of(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's hits from all groups of shards."""
    first: Column = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
    return (hits.groupBy("query_id").agg(first.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score")))
