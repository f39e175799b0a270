"""Hard negatives from embeddings, by exact search in an R-tree.

Vectors are packed by the sort-tile-recursive rule: sorted along one dimension and cut into slabs, each slab along the
next, down to leaves of near rows. A leaf's smallest box around its vectors bounds their inner products with any other
vector, coordinate by coordinate. A search opens leaves in the order of their upper bounds and leaves out those that
lie outside its score window or strictly below the last place of what it has found.

The tree is a table with one row for each subtree of a few thousand vectors. Searches first visit the subtree that
promises most, and then only those that can still improve on it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.session import cut_lineage

from .vectors import Blocks, firsts, leaf_counts, matrix, sample, usable

#: Vectors in a leaf and, unless that makes more than ``SUBTREES`` of them, in a subtree.
LEAF, SUBTREE, SUBTREES = 128, 8192, 1 << 15
WIDEST = 1 << 62


class Tiles:
    """Sort-tile-recursive cuts of ``values`` into about ``wanted`` tiles of equal size."""

    def __init__(self, values: np.ndarray, wanted: int):
        self.count = 0
        self.root = self._cut(values, np.argsort(-values.std(0), kind="stable").tolist() if len(values) else [], wanted)

    def _cut(self, values: np.ndarray, dimensions: list[int], wanted: int):
        if wanted <= 1 or not dimensions or len(values) < 2:
            self.count += 1
            return self.count - 1
        slabs = int(np.ceil(wanted ** (1 / len(dimensions)) - 1e-9))
        along = values[:, dimensions[0]]
        cuts = np.unique(np.sort(along)[np.arange(1, slabs) * len(along) // slabs])
        slab = np.searchsorted(cuts, along, "right")
        return dimensions[0], cuts, [self._cut(values[slab == i], dimensions[1:], -(-wanted // slabs)) for i in range(len(cuts) + 1)]

    def place(self, values: np.ndarray) -> np.ndarray:
        """The tile of each row."""
        out, left = np.zeros(len(values), dtype=np.int64), [(self.root, np.arange(len(values)))]
        while left:
            node, own = left.pop()
            if isinstance(node, int):
                out[own] = node
            elif len(own):
                slab = np.searchsorted(node[1], values[own, node[0]], "right")
                left += [(below, own[slab == i]) for i, below in enumerate(node[2])]
        return out


def _pack(rows: pa.Table) -> pa.Table:
    """One subtree: its rows by leaf, where each leaf begins, and the boxes of the leaves and of the whole."""
    x = matrix(rows.column("x"))
    leaf = Tiles(x.astype(np.float64), -(-len(x) // LEAF)).place(x)
    order = np.argsort(leaf, kind="stable")
    starts = np.flatnonzero(np.diff(leaf[order], prepend=-1))
    x = x[order]
    low, high = np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)
    one = lambda values: pa.array([np.asarray(values).ravel()], pa.list_(pa.int64()))
    columns = {"low": low.min(0), "high": high.max(0), "starts": starts, "lows": low, "highs": high, "ids": rows.column("id").to_numpy()[order], "labels": rows.column("label").to_numpy()[order], "values": x}
    return pa.table({"block": rows.column("block").slice(0, 1), **{name: one(own) for name, own in columns.items()}})


def bounds(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest inner product that each point can have with a vector in each box."""
    up, down = np.maximum(points, 0), np.minimum(points, 0)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    # Rounding matters only beyond 53 bits; the bounds then give way a little.
    return least - 1e-12 * np.abs(least), most + 1e-12 * np.abs(most)


class Subtree:
    """A packed subtree, ready to be searched."""

    def __init__(self, packed: pa.Table):
        of = lambda name: matrix(packed.column(name))[0]
        self.ids, self.labels, self.starts = of("ids"), of("labels"), of("starts")
        d = len(of("low"))
        self.whole = of("values").reshape(-1, d)
        self.values = self.whole.astype(np.float64)
        self.low, self.high = (of(name).astype(np.float64).reshape(-1, d) for name in ("lows", "highs"))
        self.sizes = np.diff(self.starts, append=len(self.ids))
        self.largest = float(np.abs(self.values).max())

    def scores(self, held: np.ndarray, point: np.ndarray) -> np.ndarray:
        """The exact inner products of ``point`` with the rows ``held``."""
        most = self.largest * float(np.abs(point.astype(np.float64)).sum())
        if most < 2.0**53:
            return (self.values[held] @ point.astype(np.float64)).astype(np.int64)
        if most < 2.0**63:
            return self.whole[held] @ point
        raise OverflowError("an inner product does not fit in 64 bits; use a smaller scale")

    def best(self, point: np.ndarray, own: int, label: int, same: bool, lows: list[int], highs: list[int], k: int):
        """For each score window the ``k`` best rows of the same or of other labels, as positions and scores."""
        least, most = (b[0] for b in bounds(point[None].astype(np.float64), self.low, self.high))
        queue = np.argsort(-most, kind="stable")
        floors, highs = np.array(lows), np.array(highs)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(lows)
        at, step = 0, 1
        while at < len(queue) and most[queue[at]] >= floors.min():
            # Leaves are opened in growing numbers, so that far searches take few steps.
            leaves = queue[at : at + step]
            at, step = at + step, 2 * step
            open_ = ((most[leaves, None] >= floors) & (least[leaves, None] <= highs)).any(1)
            leaves = leaves[open_]
            n = self.sizes[leaves]
            held = np.repeat(self.starts[leaves] - np.cumsum(n) + n, n) + np.arange(n.sum())
            held = held[((self.labels[held] == label) == same) & (self.ids[held] != own)]
            scores = self.scores(held, point)
            for w, (places, values) in enumerate(found):
                fit = (scores >= floors[w]) & (scores <= highs[w])
                if fit.any():
                    places, values = np.append(places, held[fit]), np.append(values, scores[fit])
                    order = np.lexsort((self.ids[places], -values))[:k]
                    found[w] = places[order], values[order]
                    if len(order) == k:
                        floors[w] = values[order[-1]]
        return found


def _visited(tree: DataFrame, asked: DataFrame, low: np.ndarray, high: np.ndarray, names: np.ndarray, same: bool, k: int, first: bool) -> DataFrame:
    """What searches find in the subtree that promises most (``first``) or in all others that can matter."""

    def route(batches):
        for batch in batches:
            points = matrix(batch.column("x")).astype(np.float64)
            least, most = bounds(points, low, high)
            top = most.argmax(1) if len(points) else np.zeros(0, np.int64)
            if first:
                at, to = np.arange(len(top)), top
            else:
                useful = np.zeros(most.shape, dtype=bool)
                for i, (lows, highs) in enumerate(zip(batch.column("lows").to_pylist(), batch.column("highs").to_pylist())):
                    for a, b in zip(lows, highs):
                        useful[i] |= (most[i] >= a) & (least[i] <= b)
                useful[np.arange(len(top)), top] = False
                at, to = np.nonzero(useful)
            moved = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(names[to]), *moved.columns], ["block", *moved.schema.names])

    def search(own: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if own.num_rows and queries.num_rows:
            subtree = Subtree(own)
            points = matrix(queries.column("x"))
            for point, query in zip(points, queries.drop_columns(["x"]).to_pylist()):
                found = subtree.best(point, query["id"], query["label"], same, query["lows"], query["highs"], k)
                for w, (places, scores) in enumerate(found):
                    for column, new in zip(out, ([query["id"]] * len(places), [w] * len(places), subtree.ids[places].tolist(), scores.tolist())):
                        column += new
        return pa.table([pa.array(c, pa.int64()) for c in out], ["id", "window", "found", "score"])

    sent = asked.mapInArrow(route, "block long, id long, label long, x array<long>, lows array<long>, highs array<long>")
    return tree.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(search, "id long, window long, found long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("id", "window").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _best(tree: DataFrame, boxes: tuple, asked: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each search and score window of ``asked (id, label, x, lows, highs)``."""
    near = _ranked(_visited(tree, asked, *boxes, same, k, True), k).checkpoint()
    full = near.where(F.col("rank") == k).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("_last"))
    # What has k rows already only looks for scores as high as its last one.
    raised = F.transform("lows", lambda low, w: F.greatest(low, F.element_at("_last", w.cast("long"))))
    left = asked.join(full, "id", "left").withColumn("lows", F.when(F.col("_last").isNull(), F.col("lows")).otherwise(raised)).select(*asked.columns)
    return _ranked(near.drop("rank").unionByName(_visited(tree, left, *boxes, same, k, False)), k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256, key: str = "vec_id", column: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for each of ``anchors`` and its positives; both tables have ``<key>, <column>, <label>``.

    Components are rounded down to multiples of ``1 / scale``, as whole numbers; a score is the inner product of two
    such vectors. An anchor's positives are the ``positives`` other rows of its label that score highest. For each of
    them the result has the ``negatives`` highest-scoring rows of other labels whose score lies between the two
    ``percent`` of the positive's; ties go to the smaller id, and fewer rows come where there are no more.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id or label and vectors that are null, of another length or hold null or
    non-finite numbers take no part. Repeated rows count as one, empty tables give an empty result, other columns are
    left out. Scores beyond 64 bits are an error.
    """
    whole = F.transform("v", lambda v: F.floor(v.cast("double") * F.lit(float(scale))).cast("long"))
    clean = lambda df: usable(df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(column).alias("v")).dropna(), "v").select("id", "label", whole.alias("x")).dropDuplicates(["id"])
    rows = firsts(clean(vectors), "id", ["x", "label"], max(positives, negatives) + 1).checkpoint()
    n = rows.count()
    size = max(SUBTREE, n // SUBTREES)
    # Tiles are finer than subtrees, which so stay compact when several share one.
    tiles = Tiles(sample(rows, "id", "x"), 4 * -(-n // size))
    blocks = Blocks(leaf_counts(rows.select("x"), lambda batch: tiles.place(matrix(batch.column(0))), tiles.count), size)

    def deal(batches):
        for batch in batches:
            to = blocks.of(tiles.place(matrix(batch.column("x"))), batch.column("id").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(to), *batch.columns], ["block", *batch.schema.names])

    lists = ", ".join(f"{name} array<long>" for name in ("low", "high", "starts", "lows", "highs", "ids", "labels", "values"))
    tree = cut_lineage(vectors.sparkSession, rows.mapInArrow(deal, "block long, id long, label long, x array<long>").groupBy("block").applyInArrow(_pack, f"block long, {lists}"), "box-tree")
    boxes = tree.select("block", "low", "high").toArrow()
    boxes = tuple(matrix(boxes.column(c)).astype(np.float64) if n else np.zeros((0, 1)) for c in ("low", "high")) + (boxes.column("block").to_numpy(),)
    one = lambda value: F.array(F.lit(value).cast("long"))
    asked = clean(anchors).withColumns({"lows": one(-WIDEST), "highs": one(WIDEST)}).checkpoint()
    if not n:
        asked = asked.limit(0)
    good = _best(tree, boxes, asked, True, positives).select("id", "found", "score", "rank").checkpoint()
    low, high = percent
    window = good.select("id", F.struct("rank", F.expr(f"(score * {low} + pmod(score * -{low}, 100)) div 100 as low"), F.expr(f"(score * {high} - pmod(score * {high}, 100)) div 100 as high")).alias("w"))
    windows = window.groupBy("id").agg(F.sort_array(F.collect_list("w")).alias("w")).select("id", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    bad = _best(tree, boxes, asked.drop("lows", "highs").join(windows, "id"), False, negatives)
    bad = bad.select(F.col("id").alias("anchor_id"), (F.col("window") + 1).alias("_of"), "rank", F.col("found").alias("negative_id"), F.col("score").alias("negative_score"))
    good = good.select(F.col("id").alias("anchor_id"), F.col("rank").alias("_of"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return bad.join(good, ["anchor_id", "_of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
