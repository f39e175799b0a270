"""Columns of vectors: which rows hold usable ones, as matrices inside tasks, and blocks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import mix

#: For fitting an index: about so many vectors are brought to the driver.
SAMPLE = 20_000


def usable(df: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is not null, holds only finite numbers and is as long as the first such one."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    good = df.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, number))
    first = good.select(F.size(column)).first()
    return good.where(F.size(column) == first[0]) if first else good


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column without nulls, one a row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sample(df: DataFrame, key: str, column: str, rows: int = SAMPLE) -> np.ndarray:
    """About ``rows`` vectors, all where there are fewer, chosen by the hash of ``key``."""
    n = df.count()
    if n > rows:
        df = df.where(F.pmod(F.xxhash64(F.col(key), F.lit(23)), F.lit(1 << 20)) < int((1 << 20) * rows / n))
    found = df.select(column).toArrow().column(0)
    return matrix(found).astype(np.float64) if len(found) else np.zeros((0, 1))


def firsts(df: DataFrame, key: str, by: list[str], n: int) -> DataFrame:
    """The rows with the ``n`` smallest values of ``key`` among those equal in ``by``.

    No others can be among the best ``n`` of a search that puts smaller keys first in a tie.
    """
    rank: Column = F.row_number().over(Window.partitionBy(*by).orderBy(key))
    return df.withColumn("_n", rank).where(F.col("_n") <= n).drop("_n")


class Blocks:
    """Deals rows into blocks of about ``rows``: small leaves share one, large ones are spread over several.

    The leaves may belong to several ``trees`` of equal size, which share no block.
    """

    def __init__(self, counts: np.ndarray, rows: int, trees: int = 1):
        self.counts, self.rows = counts, rows
        own = counts.reshape(trees, -1)
        before = -(-own.sum(1) // rows) * rows
        self.start = (np.cumsum(own, axis=1) - own + (np.cumsum(before) - before)[:, None]).ravel()

    def of(self, leaf: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The block of each row, by its leaf and key."""
        place = mix(keys.astype(np.uint64)) % np.maximum(self.counts[leaf], 1).astype(np.uint64)
        return (self.start[leaf] + place.astype(np.int64)) // self.rows

    def holding(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of one of ``leaves`` and a block that may hold rows of it."""
        leaves = leaves[self.counts[leaves] > 0]
        first, last = self.start[leaves] // self.rows, (self.start[leaves] + self.counts[leaves] - 1) // self.rows
        n = last - first + 1
        return np.repeat(leaves, n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def leaf_counts(df: DataFrame, place, leaves: int) -> np.ndarray:
    """How many rows fall into each leaf; ``place`` takes a batch and returns leaf numbers."""

    def of(batches):
        n = np.zeros(leaves, dtype=np.int64)
        for batch in batches:
            n += np.bincount(place(batch).ravel(), minlength=leaves)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["leaf", "n"])

    found = df.mapInArrow(of, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(leaves, dtype=np.int64)
    counts[found.column("leaf").to_numpy()] = found.column("n").to_numpy()
    return counts
