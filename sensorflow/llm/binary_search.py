"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, each with its own index. A search looks up segments that differ from the
query's in 0 bits, then 1, then 2, and so on. Once all segments have been searched to radius ``r``, every
code within a distance of ``segments * (r + 1) - 1`` has been seen; when the k-th best lies within that,
the answer is complete.

Equal codes are searched once. Codes and queries are dealt out in blocks, and every query block meets every
code block, so no task holds more than one of each.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a code's segment, and codes and queries in a block.
SEGMENT, CODE_BLOCK, QUERY_BLOCK = 16, 65_536, 2048


def codes(vectors: DataFrame, bits: int = 64, column: str = "embedding") -> DataFrame:
    """``id`` and 64-bit ``code`` of every row of ``vectors (vec_id, <column>)``: the signs of the first
    ``bits`` values. Vectors that are null, shorter or hold a null are left out."""

    def of(batches):
        for batch in batches:
            own = batch.column(1).to_pylist()
            good = [i for i, v in enumerate(own) if v is not None and len(v) >= bits and None not in v[:bits]]
            signs = np.array([own[i][:bits] for i in good], dtype=np.float32).reshape(-1, bits) > 0
            packed = np.packbits(np.pad(signs, ((0, 0), (0, 64 - bits))), axis=1).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(good, pa.int64())), pa.array(packed)], ["id", "code"])

    return vectors.select("vec_id", column).mapInArrow(of, "id long, code long")


@lru_cache
def _flips(radius: int) -> np.ndarray:
    return np.array([sum(1 << i for i in own) for own in combinations(range(SEGMENT), radius)], dtype=np.int64)


class Index:
    """One block of distinct codes, indexed by each of their segments."""

    def __init__(self, own: np.ndarray):
        self.codes = own
        parts = own.view(np.uint16).reshape(-1, 64 // SEGMENT).astype(np.int64)
        self.order = [np.argsort(parts[:, s], kind="stable") for s in range(parts.shape[1])]
        self.first = [np.searchsorted(parts[o, s], np.arange((1 << SEGMENT) + 1)) for s, o in enumerate(self.order)]

    def nearest(self, query: int, k: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the codes at least as near as the k-th best row; a code stands for
        ``weights`` rows."""
        query = np.array([query], dtype=np.int64)
        parts = query.view(np.uint16).astype(np.int64)
        seen = np.zeros(len(self.codes), dtype=bool)
        at, away = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for radius in range(SEGMENT + 1):
            for part, order, first in zip(parts, self.order, self.first):
                bucket = part ^ _flips(radius)
                begin, n = first[bucket], first[bucket + 1] - first[bucket]
                begin, n = begin[n > 0], n[n > 0]
                if not len(n):
                    continue
                place = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                new = order[place]
                new = new[~seen[new]]
                seen[new] = True
                at = np.append(at, new)
                away = np.append(away, np.bitwise_count((self.codes[new] ^ query).view(np.uint64)).astype(np.int64))
            covered = len(parts) * (radius + 1) - 1
            near = away <= covered
            if weights[at[near]].sum() >= k:
                break
        order = np.argsort(away, kind="stable")
        kept = np.cumsum(weights[at[order]]) - weights[at[order]] < k
        last = away[order[kept]].max() if kept.any() else -1
        near = away <= last
        return at[near], away[near]


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors (id, code)`` nearest to each row of ``queries (id, code)``, itself
    excluded, by Hamming distance, then id.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``distance``; fewer than ``k`` rows where there are
    no more others. Rows with a null id or code take no part; repeated rows count as one.
    """
    vectors, queries = (d.select("id", "code").dropna().distinct() for d in (vectors, queries))
    # Of equal codes only the k + 1 smallest ids can be in an answer, the query's own among them.
    ids = vectors.withColumn("_n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("_n") <= k + 1)
    known = ids.groupBy("code").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    asked = queries.select("code").distinct().checkpoint()
    n, m = max(1, -(-known.count() // CODE_BLOCK)), max(1, -(-asked.count() // QUERY_BLOCK))
    deal = lambda d, own, other, a, b: d.withColumn(a, F.pmod(F.xxhash64("code"), F.lit(own))).withColumn(b, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))))

    def block(code: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(code):
            index, weights = Index(code["code"].to_numpy(np.int64)), code["rows"].to_numpy(np.int64)
            for q in query["code"].tolist():
                at, away = index.nearest(q, k + 1, weights)
                out.append(pd.DataFrame({"query": q, "code": index.codes[at], "distance": away}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "code": [], "distance": []})

    found = deal(known, n, m, "a", "b").groupBy("a", "b").cogroup(deal(asked, m, n, "b", "a").groupBy("a", "b")).applyInPandas(block, "query long, code long, distance long")
    near = found.join(ids.select("code", "id"), "code")
    best = near.withColumn("_n", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))).where(F.col("_n") <= k + 1)
    pairs = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(best.select("query", "id", "distance"), "query").where("query_id != id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("long").alias("rank"), "id", "distance")
