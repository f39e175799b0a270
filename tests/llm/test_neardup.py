"""The exact end of the near-duplicate search, on sets and texts made up for the tests."""

import random

from sensorflow.llm import neardup
from sensorflow.llm.components import components
from tests.llm.test_corpus import frame


def smallest_reachable(n, links):
    group = list(range(n))
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    return group


def test_groups_joined_by_any_pair_of_members_are_found(spark):
    """Some links are known beforehand; the rest must follow, whichever members they run between."""
    rng = random.Random(31)
    sets = []
    for _ in range(12):
        own = set(rng.sample(range(10**6), 30))
        for _ in range(25):
            own = (own - set(rng.sample(sorted(own), 2))) | {rng.randrange(10**6) for _ in range(2)}
            sets.append(own)
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    known = smallest_reachable(len(sets), rng.sample(links, len(links) // 12))
    items = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "id long, items array<long>")
    label = spark.createDataFrame([(i, g) for i, g in enumerate(known)], "node long, component long")
    own = neardup._grouped(neardup._rarest(items, 80), label).checkpoint()
    found = neardup._confirmed(neardup._across(own, 80), items, 80).collect()
    assert len(set(known)) > len(set(smallest_reachable(len(sets), links)))
    assert smallest_reachable(len(sets), [*enumerate(known), *((r.u, r.v) for r in found)]) == smallest_reachable(len(sets), links)


def test_a_large_group_of_near_copies_costs_few_comparisons(spark, monkeypatch):
    rng = random.Random(32)
    text = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = text(60)
    copied = passage + text(60)
    texts = []
    for _ in range(1500):
        words = list(copied)
        words[rng.randrange(120)] = text(1)[0]
        texts.append(" ".join(words))
    texts += [" ".join(passage + text(60)) for _ in range(300)]
    compared, of = [], neardup._confirmed

    def counted(pairs, sets, percent):
        pairs = pairs.checkpoint()
        compared.append(pairs.count())
        return of(pairs, sets, percent)

    monkeypatch.setattr(neardup, "_confirmed", counted)
    rows = neardup.groups(frame(spark, texts), 2).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: 0 if i < 1500 else i for i in range(1800)}
    assert sum(compared) < 20 * len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 51)], "u long, v long")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}
