"""Best-fit packing of texts into training sequences of several permitted lengths.

Texts are measured in UTF-8 bytes plus one end mark, as byte-level models read them. A text longer
than the longest permitted sequence is cut into pieces of that length and a rest.

Where a piece goes depends on nothing but its length, so the packing is planned over the number of
pieces of each length: at most one row per permitted length, however large the corpus. The plan is
exactly what best-fit decreasing gives piece by piece. Every piece then finds its place from its
length and its number among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import numbered

CAPACITIES = (2048, 4096, 8192)
PLACE = "sequence long, position long, capacity long, used long"


def sequence_cost(capacity: int) -> float:
    """What a sequence costs to train on: a part in proportion to its length, one that grows with
    its square (attention), and a fixed one."""
    return capacity * (1 + capacity / 65536) + 128


def _open_size(length: int, left: dict[int, int], ascending: list[int], capacities, cost) -> int:
    """The permitted size whose cost is least for each byte it would hold, were it opened for
    ``length`` and filled with the longest pieces still waiting."""
    best = None
    for capacity in (c for c in capacities if c >= length):
        room, at = capacity, bisect_left(ascending, length)
        while at >= 0 and room >= ascending[0]:
            size = ascending[at]
            room -= size * min(left[size], room // size)
            at = min(at - 1, bisect_left(ascending, room + 1) - 1)
        used = capacity - room
        price = cost(next(c for c in capacities if c >= used)) / used
        if best is None or price < best[0]:
            best = price, capacity
    return best[1]


def plan(counts: dict[int, int], capacities=CAPACITIES, cost=sequence_cost) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``counts[length]`` pieces of each length; longest first, each into the fullest open
    sequence that has room, else into a new one of the least-cost size.

    Returns placements ``(length, first piece, first sequence, pieces a sequence, position)`` and
    runs of like sequences ``(first sequence, capacity, used)``, with each capacity reduced to the
    smallest permitted one that holds the contents.
    """
    capacities = sorted(capacities)
    left, ascending = dict(counts), sorted(counts)
    open_rooms: list[int] = []
    runs: dict[int, list[tuple[int, int, int]]] = {}
    placed, total = [], 0

    def keep(room: int, first: int, n: int, used: int) -> None:
        if room not in runs:
            insort(open_rooms, room)
            runs[room] = []
        runs[room].append((first, n, used))

    for length in sorted(counts, reverse=True):
        waiting, done = counts[length], 0
        while waiting:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                size = _open_size(length, left, ascending, capacities, cost)
                n = -(-waiting // (size // length))
                keep(size, total, n, 0)
                total += n
                continue
            room = open_rooms[at]
            first, n, used = runs[room].pop()
            if not runs[room]:
                del runs[room], open_rooms[at]
            each = room // length
            if waiting >= each:
                take = min(n, waiting // each)
            else:
                take, each = 1, waiting
            placed.append((length, done, first, each, used))
            keep(room - each * length, first, take, used + each * length)
            if take < n:
                keep(room, first + take, n - take, used)
            done += take * each
            waiting -= take * each
        left[length] = 0
        ascending.pop()
    full = [(first, next(c for c in capacities if c >= used), used) for own in runs.values() for first, _, used in own]
    return np.array(placed, dtype=np.int64).reshape(-1, 5), np.array(sorted(full), dtype=np.int64).reshape(-1, 3)


def pieces(docs: DataFrame, capacity: int, payload: bool) -> DataFrame:
    """One row per piece: ``piece`` number, first byte ``start``, ``length`` with the end mark,
    and with ``payload`` its ``bytes``. A null or empty text is one piece that is only an end mark."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")

    def piece(i):
        own = [i.alias("piece"), (i * capacity).alias("start"), F.least(F.col("_size") - i * capacity, F.lit(capacity)).cast("int").alias("length")]
        return F.struct(*own, *([F.col("_data").substr((i * capacity + 1).cast("int"), F.lit(capacity)).alias("bytes")] if payload else []))

    cut = F.transform(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_size") - 1) / capacity)), piece)
    sized = docs.select("doc_id", F.octet_length(data).cast("long").alias("_bytes"), *([data.alias("_data")] if payload else []))
    return sized.withColumn("_size", F.col("_bytes") + 1).select("doc_id", F.explode(cut).alias("_p")).select("doc_id", "_p.*")


def pack(docs: DataFrame, capacities=CAPACITIES, cost=sequence_cost, payload: bool = False) -> DataFrame:
    """Pack every text of ``docs (doc_id, text)`` into sequences of the permitted ``capacities``.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, its ``sequence``, the
    ``position`` there, and the sequence's ``capacity`` and ``used`` bytes; with ``payload`` also the
    ``bytes``. Pieces of a sequence fill it from 0 to ``used`` without gaps. Other columns are left
    out. Repeated rows and null ids are packed like any other; no rows give no rows.
    """
    cut = pieces(docs, max(capacities), payload)
    counts = {r["length"]: r["n"] for r in pieces(docs, max(capacities), False).groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    placed, runs = plan(counts, capacities, cost)
    # The plan's size depends on the permitted lengths alone, not on the number of texts.
    shared = docs.sparkSession.sparkContext.broadcast((placed[np.lexsort((placed[:, 1], placed[:, 0]))], runs))

    @F.pandas_udf(PLACE)
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        rules, full = shared.value
        key = rules[:, 0] << 44 | rules[:, 1]
        rule = rules[np.searchsorted(key, length.to_numpy(np.int64) << 44 | number.to_numpy(np.int64), "right") - 1]
        nth = number.to_numpy() - rule[:, 1]
        sequence = rule[:, 2] + nth // rule[:, 3]
        run = full[np.searchsorted(full[:, 0], sequence, "right") - 1]
        return pd.DataFrame({"sequence": sequence, "position": rule[:, 4] + nth % rule[:, 3] * rule[:, 0], "capacity": run[:, 1], "used": run[:, 2]})

    order = [F.col("doc_id"), F.col("piece")]
    return numbered(cut, "length", order, "_number").withColumn("_place", place("length", "_number")).select(*cut.columns, "_place.*")
