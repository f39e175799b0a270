"""Near-duplicate documents by MinHash: one permutation, banded buckets, star-shaped links.

Each text becomes the set of its word runs. One hash function deals the set over ``BINS`` bins and
keeps each bin's smallest value; an empty bin borrows from the first filled one in its own random
order (optimal densification). Bands of bins name the buckets in which similar sets meet. Within a
bucket every set is linked to a hub instead of to every other set. All links are confirmed on the full
sets, and rounds with other hubs follow for sets that share a bucket but no group yet.

Sets that share a long passage meet in buckets where hardly any hub is like them. So the sets of all buckets
that still hold several groups go through an exact join in the end: two sets that are alike share one of
their rarest items (prefix filter), are of similar size (size filter) and have enough items left after the
shared one (positional filter). These filters are applied to whole groups before their members are paired.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .texts import SMALL, mix, runs, slices

#: A pair at similarity 0.8 misses all 50 bands of 5 bins with a chance of about 2e-9.
BANDS, ROWS = 50, 5
BINS = BANDS * ROWS
#: Rounds of comparisons: in each, one bucket of so many takes part. The first ones join most sets, so
#: that few pairs are left when all buckets do.
ROUNDS = (4, 1)
#: How common an item is gets counted by its first so many bits.
CELL_BITS = 20
#: Keys with so many pairs of groups for each group are thinned out by hubs before all pairs are compared.
CROWDED = 8
#: For each bin, the order in which it asks the others when it is empty.
ORDER = np.random.default_rng(7).random((BINS, BINS), dtype=np.float32).argsort(1)


def signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One-permutation MinHash, without empty bins, of each set: one row of ``BINS`` values.

    ``values`` has the sorted distinct hashes of all sets, one set after the other, and ``counts`` their
    sizes, none of them 0.
    """
    bins = ((values >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    cells = np.repeat(np.arange(len(counts)) * BINS, counts) + bins
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
    out = np.zeros(len(counts) * BINS, dtype=np.uint64)
    filled = np.zeros(len(out), dtype=bool)
    out[cells[first]] = values[first]
    filled[cells[first]] = True
    empty = np.flatnonzero(~filled)
    for turn in range(BINS):
        if not len(empty):
            break
        own = empty % BINS
        asked = empty - own + ORDER[own, turn]
        found = filled[asked]
        out[empty[found]] = out[asked[found]]
        empty = empty[~found]
    return out.reshape(len(counts), BINS)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets; null for an empty one) and the
    bucket keys ``bands`` of every row of ``docs (doc_id, text)``."""
    salt = mix(np.arange(BINS, dtype=np.uint64))

    def of(batches):
        for part in slices(batches):
            values, n = runs(part.column("text"), width)
            some = n > 0
            keys, bands = np.full(len(n), None, dtype=object), np.full(len(n), None, dtype=object)
            if some.any():
                starts = (np.cumsum(n) - n)[some]
                halves = [np.add.reduceat(mix(values ^ s), starts).tolist() for s in salt[:2]]
                keys[some] = [f"{a:016x}{b:016x}" for a, b in zip(*halves)]
                drawn = mix(signatures(values, n[some]) ^ salt).reshape(-1, BANDS, ROWS).sum(2)
                at = np.flatnonzero(some)
                for i, row in zip(at.tolist(), mix(drawn).view(np.int64)):
                    bands[i] = row
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(keys, pa.string()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(of, "doc_id long, n_shingles long, set_key string, bands array<long>")


def _sets(docs: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """``id`` and the set ``items`` of the documents in ``needed (id)``."""

    def of(batches):
        for part in slices(batches):
            values, n = runs(part.column("text"), width)
            items = pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), items], ["id", "items"])

    own = docs.select("doc_id", "text").join(needed, F.col("doc_id") == F.col("id"), "left_semi")
    return own.mapInArrow(of, "id long, items array<long>").dropDuplicates(["id"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(u, v)`` whose full sets are at least ``percent`` % alike; ``pairs`` is read several times."""
    first, second = sets.select(F.col("id").alias("u"), F.col("items").alias("_a")), sets.select(F.col("id").alias("v"), F.col("items").alias("_b"))
    if pairs.count() <= SMALL:
        # Only sets that are compared leave their place.
        pairs, second = F.broadcast(pairs), second.join(F.broadcast(pairs.select("v").distinct()), "v", "left_semi")
    both = first.join(pairs, "u").join(second, "v").withColumn("_same", F.size(F.array_intersect("_a", "_b")))
    return both.where(100 * F.col("_same") >= percent * (F.size("_a") + F.size("_b") - F.col("_same"))).select("u", "v")


def groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs (doc_id, text)`` whose sets of ``width``-word runs are at least
    ``percent`` % alike, directly or by a chain of such links.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable, its own
    included) and ``kept`` (true for that one). Texts without words have an empty set and are linked
    with nothing. Rows with a null id are linked with nothing. Repeated rows are one group. A very long text
    is one set like any other, and an empty table gives an empty result. Other columns are left out.
    """
    known = sketches(docs, width).checkpoint()
    # Equal sets are one node, named by the smallest id.
    nodes = known.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    members = nodes.select("id", "n", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.min("id").alias("_low"), F.max("id").alias("_high")).where("_low < _high").select("key")
    # What stands alone in all its buckets drops out here.
    met = members.join(shared, "key").checkpoint()
    needed = met.select("id").distinct().checkpoint()
    # The texts stay where they are if the ids of those to compare fit in every task.
    sets = _sets(docs, F.broadcast(needed) if needed.count() <= SMALL else needed, width).checkpoint()
    label = None
    for step, part in enumerate(ROUNDS):
        label = _linked(_stars(met.where(F.pmod("key", F.lit(part)) == 0), label, step, percent), label, sets, percent)
    label = _finished(met, label, sets, percent)
    if label is None:
        label = known.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).limit(0)
    whole = known.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id")).join(label, F.col("id") == F.col("node"), "left")
    whole = whole.select(F.col("set_key").alias("_key"), F.coalesce("component", "id").alias("_component"))
    out = known.select("doc_id", "n_shingles", "set_key").join(whole, F.col("set_key") == F.col("_key"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def _linked(pairs: DataFrame, label: DataFrame | None, sets: DataFrame, percent: int) -> DataFrame | None:
    """The groups ``label (node, component)`` after joining those that a pair of ``pairs`` links."""
    pairs = pairs.checkpoint()
    if pairs.isEmpty():
        return label
    found = _confirmed(pairs, sets, percent)
    if label is not None:
        # Earlier links count as their groups, which are stars already.
        found = found.unionByName(label.select(F.col("node").alias("u"), F.col("component").alias("v")))
    return components(found).checkpoint()


def _finished(met: DataFrame, label: DataFrame | None, sets: DataFrame, percent: int) -> DataFrame | None:
    """The groups after comparing all sets of the buckets that still hold several groups."""
    met = _grouped(met, label)
    left = met.join(_shared(met), "key", "left_semi").select("id").distinct()
    rare = _rarest(sets.join(left, "id", "left_semi").checkpoint(), percent).checkpoint()
    last = None
    for step in itertools.count(len(ROUNDS)):
        own = _grouped(rare, label)
        held = own.select("key", "c").distinct().groupBy("key").count().where("count > 1")
        n, squares = held.agg(F.sum("count"), F.sum(F.col("count").cast("double") * F.col("count"))).first()
        if n is None:
            return label
        # Hubs join most of a large family with few pairs; they go on while that helps.
        if squares <= CROWDED * n or last is not None and squares > last / 2:
            break
        last = squares
        label = _linked(_stars(rare, label, step, percent), label, sets, percent)
    return _linked(_across(own.join(held.select("key"), "key", "left_semi"), percent), label, sets, percent)


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest items of each set, one of which any two sets share that are alike.

    Returns ``key`` (the item), ``id``, the set's size ``n``, the item's place ``at`` in the set, rarest
    first, and ``few``: whether the item is also among the fewer that do for the smaller set of a pair.
    """
    cell = F.shiftrightunsigned("item", 64 - CELL_BITS)
    counts = sets.select(F.explode("items").alias("item")).groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    often = np.zeros(1 << CELL_BITS, dtype=np.int64)
    often[counts.column("cell").to_numpy()] = counts.column("n").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(often)

    def of(batches):
        for batch in batches:
            lists = batch.column("items")
            n = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            items = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((items, shared.value[items.view(np.uint64) >> np.uint64(64 - CELL_BITS)], row))
            at = np.arange(len(items)) - (np.cumsum(n) - n)[row]
            # Of n items, a set shares percent % with any that is alike, and more with one of its size or larger.
            many, few = n - -(-percent * n // 100), n - -(-2 * percent * n // (100 + percent))
            keep = at <= many[row]
            row, at = row[keep], at[keep]
            columns = [items[order[keep]], batch.column("id").to_numpy()[row], n[row], at, at <= few[row]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id", "n", "at", "few"])

    return sets.select("id", "items").mapInArrow(of, "key long, id long, n long, at long, few boolean")


def _across(own: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different groups that share a key and may be alike, from ``_rarest`` with groups ``c``.

    The members of a group that have a key and about the same size are paired as one with those of other
    groups, so a large group costs nothing within itself and is unfolded only where a link is possible.
    """
    own = own.withColumn("k", F.floor(F.log("n") * 100)).withColumn("rest", F.col("n") - F.col("at")).checkpoint()
    named = lambda rows, end: rows.select(*[F.col(c).alias(f"{end}_{c}") for c in rows.columns])
    alike = lambda group: group.groupBy("key", "c", "k").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("rest").alias("rest"))
    same = lambda a, b, *columns: [F.col(f"{a}_{c}") == F.col(f"{b}_{c}") for c in columns]

    def near(low: str, high: str, other_low: str, other_high: str, rest: str, other_rest: str) -> Column:
        size = f"{low} <= {other_high} and {high} * 100 >= {other_low} * {percent}"
        return F.expr(f"{size} and least({rest}, {other_rest}) * {100 + percent} >= ({low} + greatest({low}, {other_low})) * {percent}")

    small, large = own.where("few"), own
    met = named(alike(small), "s").join(named(alike(large), "l"), [*same("s", "l", "key"), F.expr("s_c != l_c"), near("s_low", "s_high", "l_low", "l_high", "s_rest", "l_rest")])
    met = met.join(named(small, "u"), [*same("s", "u", "key", "c", "k"), near("u_n", "u_n", "l_low", "l_high", "u_rest", "l_rest")])
    met = met.join(named(large, "v"), [*same("l", "v", "key", "c", "k"), near("u_n", "u_n", "v_n", "v_n", "u_rest", "v_rest")])
    return met.select(F.greatest("u_id", "v_id").alias("u"), F.least("u_id", "v_id").alias("v")).distinct()


def _grouped(met: DataFrame, label: DataFrame | None) -> DataFrame:
    """``met`` with the group ``c`` of every ``id``."""
    if label is None:
        return met.withColumn("c", F.col("id"))
    own = label.select(F.col("node").alias("id"), "component")
    return met.join(own, "id", "left").withColumn("c", F.coalesce("component", "id")).drop("component")


def _shared(met: DataFrame) -> DataFrame:
    """The keys that hold several groups."""
    return met.groupBy("key").agg(F.min("c").alias("_low"), F.max("c").alias("_high")).where("_low < _high").select("key")


def _stars(met: DataFrame, label: DataFrame | None, step: int, percent: int) -> DataFrame:
    """Pairs of each bucket's hub and those of its sets that are of similar size and not yet in its group.

    The first hub is the bucket's smallest id, which is often the same in many buckets; later ones are
    drawn anew for every bucket, so that two sets which share buckets get to meet.
    """
    met = _grouped(met, label).select("key", "id", "n", "c")
    draw = F.xxhash64("id", "key", F.lit(step)) if step else F.col("id")
    hubs = met.groupBy("key").agg(F.min("c").alias("_low"), F.max("c").alias("_high"), F.min(F.struct(draw.alias("draw"), F.col("id").alias("hub"), F.col("n").alias("hub_n"), F.col("c").alias("hub_c"))).alias("h"))
    pairs = met.join(hubs.where("_low < _high").select("key", "h.hub", "h.hub_n", "h.hub_c"), "key")
    pairs = pairs.where(f"c != hub_c and least(n, hub_n) * 100 >= greatest(n, hub_n) * {percent}")
    return pairs.select(F.greatest("id", "hub").alias("u"), F.least("id", "hub").alias("v")).distinct()
