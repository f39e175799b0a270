"""Approximate nearest neighbours by a forest of random-projection trees.

Every node of a tree cuts its vectors at the median along a random direction. A query descends all trees through
one priority queue, which holds the branches not taken, by how far the query lies beyond their cuts. The rows of
the leaves that it reaches are ranked by their exact distance.

The trees are grown on a bounded sample, all rows are indexed. How many leaves a search opens is measured on the
sample too, so that the wanted share of true neighbours is found: few where vectors form groups, more than half of
a tree where they are spread evenly, as no index of this kind can tell near from far there.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import Blocks, firsts, leaf_counts, matrix, sample, usable

#: Trees, sampled vectors in a leaf, indexed rows in a block, and queries compared with a block at once.
TREES, LEAF, BLOCK, QUERIES = 4, 32, 8192, 256
#: The share of true neighbours to find on the sample, and the queries that measure it.
TARGET, TRIALS = 0.96, 200


class Forest:
    """``TREES`` complete trees; the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.depth = max(0, int(np.log2(max(len(vectors), 1) / leaf))) if len(vectors) > leaf else 0
        self.leaves, inner = 1 << self.depth, (1 << self.depth) - 1
        self.ways = rng.normal(size=(trees, inner, vectors.shape[1]))
        self.ways /= np.linalg.norm(self.ways, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, inner))
        for ways, cuts in zip(self.ways, self.cuts):
            node = np.zeros(len(vectors), dtype=np.int64)
            for i in range(inner):
                own = np.flatnonzero(node == i)
                along = vectors[own] @ ways[i]
                cuts[i] = np.median(along) if len(own) else 0
                node[own] = 2 * i + 1 + (along > cuts[i])
        self.opened = trees * self.leaves

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered throughout the forest."""
        out = np.empty((len(vectors), len(self.ways)), dtype=np.int64)
        for t, (ways, cuts) in enumerate(zip(self.ways, self.cuts)):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, ways[node]) > cuts[node])
            out[:, t] = node - (self.leaves - 1) + t * self.leaves
        return out

    def reached(self, vector: np.ndarray):
        """The forest's leaves, nearest first: the sum of squared distances to the cuts crossed on the way."""
        beyond = (self.ways @ vector - self.cuts).tolist()
        queue = [(0.0, t, 0) for t in range(len(beyond))]
        inner = self.leaves - 1
        while queue:
            far, t, node = heapq.heappop(queue)
            own = beyond[t]
            while node < inner:
                side = own[node]
                taken = 2 * node + 1 + (side > 0)
                heapq.heappush(queue, (far + side * side, t, 4 * node + 3 - taken))
                node = taken
            yield node - inner + t * self.leaves

    def search(self, vector: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
        """The leaves to open for ``k`` neighbours, where ``counts`` are the rows of all leaves."""
        found, held = [], np.zeros(len(self.ways), dtype=np.int64)
        for leaf in self.reached(vector):
            found.append(leaf)
            held[leaf // self.leaves] += counts[leaf]
            # The leaves of one tree share no rows, so that tree alone has enough.
            if len(found) >= self.opened and held.max() > k:
                break
        return np.array(found, dtype=np.int64)

    def measure(self, vectors: np.ndarray, k: int, target: float = TARGET) -> None:
        """Open as many leaves as it takes to find ``target`` of the true ``k`` neighbours of some vectors."""
        if len(vectors) <= k + 1:
            return
        own, steps = self.place(vectors), []
        for i in np.linspace(0, len(vectors) - 1, min(TRIALS, len(vectors))).astype(int):
            away = ((vectors - vectors[i]) ** 2).sum(1)
            away[i] = np.inf
            near = np.argpartition(away, k)[:k]
            order = np.empty(own.shape[1] * self.leaves, dtype=np.int64)
            order[np.fromiter(self.reached(vectors[i]), np.int64, len(order))] = np.arange(len(order))
            steps.append(order[own[near]].min(1))
        self.opened = int(np.quantile(np.concatenate(steps), target, method="higher")) + 1


def fit(vectors: DataFrame, k: int = 10, key: str = "vec_id", column: str = "embedding") -> Forest:
    """A forest for ``vectors (<key>, <column>)``, grown on about ``vectors.SAMPLE`` of them."""
    known = sample(usable(vectors, column), key, column)
    forest = Forest(known)
    forest.measure(known, k)
    return forest


def _nearest(rows: np.ndarray, ids: np.ndarray, near: np.ndarray, query: np.ndarray, own: int, k: int):
    """Ids and exact distances of the ``k`` rows nearest to ``query``, given rough squared distances ``near``."""
    near[ids == own] = np.inf
    if k < len(near):
        near = np.where(near <= np.partition(near, k - 1)[k - 1] + 1e-9 * (1 + query @ query), near, np.inf)
    at = np.flatnonzero(near < np.inf)
    away = np.sqrt(((rows[at] - query) ** 2).sum(1))
    best = np.lexsort((ids[at], away))[:k]
    return ids[at][best], away[best]


def search(vectors: DataFrame, queries: DataFrame, forest: Forest, k: int = 10, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` nearest found of the other ``vectors`` for each row of ``queries``, both ``(<key>, <column>)``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the Euclidean distance ``score``; nearest first, ties to
    the smaller id; all others where there are fewer than ``k``. Null and zero vectors, those with null or
    non-finite components or of another length, and null ids take no part. Repeated rows count as one, empty tables
    give an empty result, other columns are left out.
    """
    real = lambda df: usable(df.select(F.col(key).cast("long").alias("id"), F.col(column).alias("v")).dropna(), "v").where(F.exists("v", lambda x: x != 0))
    rows = firsts(real(vectors).dropDuplicates(["id"]), "id", ["v"], k + 1).checkpoint()
    counts = leaf_counts(rows.select("v"), lambda batch: forest.place(matrix(batch.column(0)).astype(np.float64)), len(forest.ways) * forest.leaves)
    blocks = Blocks(counts, BLOCK, len(forest.ways))
    kind = rows.schema["v"].dataType.simpleString()

    def index(batches):
        for batch in batches:
            leaf = forest.place(matrix(batch.column("v")).astype(np.float64))
            at = np.repeat(np.arange(len(leaf)), leaf.shape[1])
            ids = batch.column("id").to_numpy()[at]
            moved = batch.column("v").take(pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(blocks.of(leaf.ravel(), ids)), pa.array(leaf.ravel()), pa.array(ids), moved], ["block", "leaf", "id", "v"])

    def ask(batches):
        for batch in batches:
            at, to, opened = [], [], []
            for i, v in enumerate(matrix(batch.column("v")).astype(np.float64)):
                leaf, block = blocks.holding(forest.search(v, counts, k))
                order = np.argsort(block, kind="stable")
                first = np.flatnonzero(np.diff(block[order], prepend=-1))
                at += [i] * len(first)
                to += block[order][first].tolist()
                opened += np.split(leaf[order], first[1:])
            yield pa.RecordBatch.from_arrays([pa.array(to, pa.int64()), batch.column("id").take(pa.array(at, pa.int64())), batch.column("v").take(pa.array(at, pa.int64())), pa.array(opened, pa.list_(pa.int64()))], ["block", "id", "v", "leaves"])

    def compare(own: pa.Table, asked: pa.Table) -> pa.Table:
        out = [[], [], []]
        if own.num_rows and asked.num_rows:
            values, ids, leaf = matrix(own.column("v")).astype(np.float64), own.column("id").to_numpy(), own.column("leaf").to_numpy()
            low, squares = leaf.min(), (values**2).sum(1)
            leaf = leaf - low
            for start in range(0, asked.num_rows, QUERIES):
                part = asked.slice(start, QUERIES)
                points = matrix(part.column("v")).astype(np.float64)
                rough = squares - 2 * points @ values.T + (points**2).sum(1)[:, None]
                for query, point, near, opened in zip(part.column("id").to_pylist(), points, rough, part.column("leaves").to_pylist()):
                    seen = np.zeros(leaf.max() + 1, dtype=bool)
                    opened = np.array(opened) - low
                    seen[opened[(opened >= 0) & (opened < len(seen))]] = True
                    held = seen[leaf]
                    found, away = _nearest(values[held], ids[held], near[held], point, query, k)
                    for column, new in zip(out, ([query] * len(found), found.tolist(), away.tolist())):
                        column += new
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], ["query_id", "vec_id", "score"])

    placed = rows.mapInArrow(index, f"block long, leaf long, id long, v {kind}").groupBy("block")
    asked = real(queries).dropDuplicates(["id"]).mapInArrow(ask, f"block long, id long, v {kind}, leaves array<long>").groupBy("block")
    found = placed.cogroup(asked).applyInArrow(compare, "query_id long, vec_id long, score double")
    # A row may be found in several trees.
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
