"""Search, whitening and hard negatives on vectors, against plain NumPy on rows made up for the tests."""

from collections import defaultdict

import numpy as np
import pytest

from sensorflow.llm import hard_negatives, projection_forest, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def grouped(n, d=8, groups=12, seed=1):
    """Vectors around some centres, with copies, ties and a large group of equal ones."""
    rng = np.random.default_rng(seed)
    out = (rng.normal(size=(groups, d))[rng.integers(0, groups, n)] + 0.3 * rng.normal(size=(n, d))).round(2)
    out[n // 2 : n // 2 + n // 5] = out[0]
    return out.astype(np.float32)


def frame(spark, values, labels=None):
    labels = np.arange(len(values)) % 3 if labels is None else labels
    rows = [(i, v.tolist(), int(label), "clash") for i, (v, label) in enumerate(zip(values, labels))]
    d = len(values[0])
    nan, inf = float("nan"), float("inf")
    odd = [(9001, None, 1, ""), (9002, [nan] * d, 1, ""), (9003, [None] + [1.0] * (d - 1), 1, ""), (9004, [inf] + [1.0] * (d - 1), 2, ""), (9005, [1.0], 1, ""), (9006, [], 1, "")]
    return spark.createDataFrame([*rows, rows[min(3, len(rows) - 1)], *odd, (None, [1.0] * d, None, "")], SCHEMA)


@pytest.mark.parametrize("block", [64, projection_forest.BLOCK])
def test_forest_finds_most_neighbours_with_exact_distances(spark, monkeypatch, block):
    monkeypatch.setattr(projection_forest, "BLOCK", block)
    values = grouped(1200)
    df = frame(spark, values).union(spark.createDataFrame([(9007, [0.0] * 8, 1, "")], SCHEMA))
    k = 7
    forest = projection_forest.fit(df, k)
    assert forest.opened < forest.leaves * len(forest.ways)
    got = defaultdict(list)
    for r in projection_forest.search(df, df.where("vec_id % 20 = 0 or vec_id > 9000"), forest, k).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    assert sorted(got) == list(range(0, 1200, 20))
    whole, hits = values.astype(float), 0
    for q, own in got.items():
        away = np.sqrt(((whole - whole[q]) ** 2).sum(1))
        best = sorted((away[i], i) for i in range(len(whole)) if i != q)[:k]
        assert own == sorted(own) and len(own) == k and q not in [i for _, i in own]
        assert all(s == pytest.approx(away[i], abs=1e-12) for s, i in own)
        hits += len({i for _, i in own} & {i for _, i in best})
    assert hits >= 0.9 * k * len(got)


def test_forest_returns_all_others_where_there_are_few(spark):
    df = frame(spark, grouped(6))
    rows = projection_forest.search(df, df.where("vec_id = 0"), projection_forest.fit(df, 10), 10).collect()
    assert sorted(r.vec_id for r in rows) == [1, 2, 3, 4, 5]
    none = df.limit(0)
    assert projection_forest.search(none, none, projection_forest.fit(none, 10), 10).count() == 0
    assert projection_forest.search(df, none, projection_forest.fit(df, 10), 10).count() == 0


def test_the_queue_reaches_every_leaf_in_order_of_distance():
    rng = np.random.default_rng(3)
    values = rng.normal(size=(600, 5))
    forest = projection_forest.Forest(values, trees=3, leaf=20)
    query = rng.normal(size=5)
    order = list(forest.reached(query))
    assert sorted(order) == list(range(3 * forest.leaves))
    assert {forest.place(query[None])[0, t] for t in range(3)} == set(order[:3])

    def far(leaf):
        t, node = divmod(leaf, forest.leaves)
        node, total = node + forest.leaves - 1, 0.0
        while node:
            above = (node - 1) // 2
            side = forest.ways[t, above] @ query - forest.cuts[t, above]
            total += side**2 * ((side > 0) != (node == 2 * above + 2))
            node = above
        return total

    assert [far(leaf) for leaf in order] == pytest.approx(sorted(far(leaf) for leaf in order))


@pytest.mark.parametrize("flat", [False, True])
def test_whitening_equals_a_decomposition_of_the_covariance(spark, flat):
    values = grouped(500, seed=4)
    if flat:  # two directions without any variance of their own
        values[:, 6], values[:, 7] = values[:, 0], 0.5
    rows = whitening.whiten(frame(spark, values).where("vec_id is not null")).collect()
    x = np.floor(256 * values.astype(np.float64)).astype(np.int64)
    known = np.unique(x, axis=0)
    n, sums = len(known), known.sum(0)
    e, axes = np.linalg.eigh(np.cov(known.T, bias=True))
    e, axes = e[::-1], axes[:, ::-1]
    assert len(rows) == 4 * 501
    signs = {}
    for r in rows:
        j = r.component - 1
        want = (x[r.vec_id] - sums / n) @ axes[:, j] / np.sqrt(e[j])
        signs.setdefault(j, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(signs[j] * want, abs=1e-9)
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(e[j] / e.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_whitening_of_few_rows(spark):
    df = frame(spark, grouped(2, seed=6)).where("vec_id is not null")
    assert {r.component for r in whitening.whiten(df).collect()} == {1}
    assert whitening.whiten(df.where("vec_id = 0")).count() == 0
    assert whitening.whiten(df.limit(0)).count() == 0


@pytest.mark.parametrize("subtree", [64, hard_negatives.SUBTREE])
def test_hard_negatives_equal_a_full_scan(spark, monkeypatch, subtree):
    monkeypatch.setattr(hard_negatives, "SUBTREE", subtree)
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    values = grouped(700, seed=7)
    labels = np.random.default_rng(8).integers(0, 4, 700)
    labels[5] = 9  # alone with its label
    df = frame(spark, values, labels)
    got = {tuple(r) for r in hard_negatives.mine(df, df.where("vec_id % 25 = 5 or vec_id > 9000")).collect()}
    x = np.floor(256 * values.astype(np.float64)).astype(np.int64)
    want = set()
    for a in range(5, 700, 25):
        scores = (x @ x[a]).tolist()
        ranked = sorted((i for i in range(700) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            fit = [i for i in ranked if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want |= {(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(fit[:3], 1)}
    assert got == want and want
    assert hard_negatives.mine(df.limit(0), df.limit(0)).count() == 0


def test_boxes_bound_their_inner_products():
    rng = np.random.default_rng(9)
    values, points = rng.integers(-50, 50, (400, 6)), rng.integers(-50, 50, (30, 6)).astype(float)
    tiles = hard_negatives.Tiles(values.astype(float), 10)
    own = tiles.place(values)
    assert tiles.count >= 10 and np.bincount(own).max() <= 60
    low, high = (np.array([f(values[own == t], axis=0) for t in range(tiles.count)]) for f in (np.min, np.max))
    least, most = hard_negatives.bounds(points, low, high)
    scores = points @ values.T
    for t in range(tiles.count):
        assert (scores[:, own == t] >= least[:, [t]]).all() and (scores[:, own == t] <= most[:, [t]]).all()


def test_blocks_hold_what_their_leaves_hold():
    counts = np.array([5, 0, 900, 40, 3])
    blocks = vectors.Blocks(counts, 100)
    leaf = np.repeat(np.arange(5), counts)
    block = blocks.of(leaf, np.arange(len(leaf)))
    pairs = set(zip(*(c.tolist() for c in blocks.holding(np.arange(5)))))
    assert set(zip(leaf.tolist(), block.tolist())) <= pairs and np.bincount(block).max() < 150
