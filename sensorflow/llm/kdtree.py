"""K-d tree sharding: documents into shards of nearly equal size, like next to like.

A node is split at a weighted median along the dimension in which its documents spread widest, until
its share is one shard. Medians are found by histograms: sum the bytes by the leading digit of the
coordinate, keep the digit in which the median lies, and go on with the next. Each histogram has at
most a few thousand rows per node, whatever the corpus holds, and only the chosen digit of each node
comes back to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .numbering import numbered

#: Bits of a digit, and the part of a node that a group of equal texts must exceed to be divided
#: between two shards.
DIGIT, WHOLE_GROUP = 12, 0.002

#: A place has 24 bits of the coordinate and the text's CRC-32, so equal texts have equal places.
PLACE_BITS = 60


def dimensions(text: Column) -> dict[str, Column]:
    """Metadata from 0 to 1 that the tree may split on: length, share of non-ASCII text, line length."""
    n = F.octet_length(text)
    scaled = lambda x, most: F.least(F.greatest(x, F.lit(0.0)), F.lit(most)) / most
    return {
        "length": scaled(F.log2(n + F.lit(1.0)), 32.0),
        "script": scaled((n - F.char_length(text)) / F.greatest(n, F.lit(1)), 0.5),
        "lines": scaled(F.log2(F.lit(1.0) + n / (F.lit(1.0) + n - F.octet_length(F.translate(text, "\n", "")))), 32.0),
    }


def _by_node(values: dict) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("node")]


def _cut(rows: DataFrame, shares: dict[int, float], dimension: dict[int, str]) -> dict[int, tuple[int, int]]:
    """For each node the ``(place, draw)`` up to which documents go left, so that the left side gets
    the node's share of the bytes."""
    place = F.coalesce(*[F.when(_by_node(dimension) == name, F.col(name)) for name in set(dimension.values())])
    rows = rows.where(F.col("node").isin(*shares)).select("node", "size", place.alias("place"), "draw")
    wanted, whole, found = {}, {}, {}
    prefix = {node: 0 for node in shares}
    steps = [("place", PLACE_BITS - DIGIT * i) for i in range(1, PLACE_BITS // DIGIT + 1)] + [("draw", DIGIT), ("draw", 0)]
    for column, shift in steps:
        if not prefix:
            break
        first = column == "place" and shift == PLACE_BITS - DIGIT
        here = rows.where(F.col("node").isin(*prefix))
        if column == "draw":
            here = here.where(F.col("place") == _by_node({node: found[node][0] for node in prefix}))
        if not first and (column, shift) != ("draw", DIGIT):
            here = here.where(F.shiftright(column, shift + DIGIT) == _by_node(prefix))
        sums = here.groupBy("node", F.shiftright(column, shift).alias("digit")).agg(F.sum("size").alias("own"))
        upto = F.sum("own").over(Window.partitionBy("node").orderBy("digit"))
        sums = sums.select("node", "digit", "own", upto.alias("upto"), F.sum("own").over(Window.partitionBy("node")).alias("all"))
        goal = F.col("all") * _by_node(shares) if first else _by_node({node: float(wanted[node]) for node in prefix})
        for r in sums.where((F.col("upto") >= goal) & (F.col("upto") - F.col("own") < goal)).collect():
            node, before = r["node"], r["upto"] - r["own"]
            if first:
                whole[node], wanted[node] = r["all"], r["all"] * shares[node]
            wanted[node] -= before
            prefix[node] = r["digit"]
            last = r["digit"] if wanted[node] * 2 >= r["own"] else r["digit"] - 1
            if column == "draw":
                found[node] = found[node][0], last
                if not shift:
                    del prefix[node]
            elif not shift:
                # Only equal texts are left here; a small group stays whole.
                found[node] = r["digit"], 0
                if r["own"] <= WHOLE_GROUP * whole[node]:
                    found[node] = last, 1 << 2 * DIGIT
                    del prefix[node]
    return found


def shard(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Assign every row of ``docs (doc_id, text)`` to a shard of about ``target_bytes``, or to one
    of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``shard`` from 0
    and ``slot``, the row's gapless number in its shard. Equal texts stay together unless their
    group is large against a shard; such a group is divided by document. A null text counts as an
    empty one. Other columns are left out; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    names = list(dimensions(text))
    places = [(F.floor(c * ((1 << 24) - 1)).cast("long") * (1 << 32) + crc).alias(k) for k, c in dimensions(text).items()]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 2 * DIGIT))
    rows = docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), crc.alias("text_crc32"), *places, draw.alias("draw"), F.lit(1).alias("node")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaves = {1: shards or max(1, math.ceil(total / target_bytes))}
    while split := [node for node, n in leaves.items() if n > 1]:
        shares = {node: leaves[node] // 2 / leaves[node] for node in split}
        spread = rows.where(F.col("node").isin(*split)).groupBy("node").agg(*[F.stddev_pop(c).alias(c) for c in names]).collect()
        dimension = {r["node"]: max(names, key=lambda c: r[c]) for r in spread}
        cuts = _cut(rows, {node: shares[node] for node in dimension}, dimension) if dimension else {}
        for node in split:
            n = leaves.pop(node)
            leaves |= {node * 2: n // 2, node * 2 + 1: n - n // 2}
        if cuts:
            place = F.coalesce(*[F.when(_by_node(dimension) == name, F.col(name)) for name in set(dimension.values())])
            last, drawn = (_by_node({node: cut[i] for node, cut in cuts.items()}) for i in (0, 1))
            left = (place < last) | (place == last) & (F.col("draw") <= drawn)
            moved = F.when(F.col("node").isin(*cuts), F.col("node") * 2 + F.when(left, 0).otherwise(1)).otherwise(F.col("node"))
            rows = rows.withColumn("node", moved).checkpoint()
    order = sorted(leaves, key=lambda node: bin(node)[3:])
    placed = rows.select("doc_id", "size", "text_crc32", _by_node({node: i for i, node in enumerate(order)}).alias("shard"))
    return numbered(placed, "shard", [F.col("doc_id"), F.col("text_crc32")], "slot")
