"""Whole texts as NumPy arrays inside tasks, and small frame helpers the text operators share.

Tasks receive Arrow batches. ``slices`` cuts a batch into runs of rows with a bounded number of
text bytes, so memory stays bounded whatever the batch holds; one very long text is a run of its
own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
#: So many ids, 8 bytes each, may be sent to every task.
SMALL = 1_000_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: What a byte counts in the hash of a word: nothing for white space, the same for both cases.
LETTERS = np.where(SPACE, 0, LOWER.astype(np.uint64) + 1).astype(np.uint64)
BASE = 0xD1342543DE82EF95
BLOCK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n`` - 1 of ``base``, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(BASE, BLOCK)
INVERSE = _powers(pow(BASE, -1, 1 << 64), BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads 64-bit integers evenly."""
    x = x + GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the offset at which each one begins.

    Has one more offset than texts. A null text has no bytes.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in runs whose texts have at most ``limit`` bytes, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words of each text.

    Words are what stands between ASCII white space, with A-Z lower-cased.
    """
    data, offsets = utf8(texts)
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    # A polynomial in BASE over the whole run of texts; dividing by the power at its start gives a word
    # the same value wherever it stands.
    value = LETTERS[data]
    steps = len(data) // BLOCK + 1
    value *= np.multiply.outer(_powers(pow(BASE, BLOCK, 1 << 64), steps), POWERS).ravel()[: len(data)]
    back = _powers(pow(BASE, -BLOCK, 1 << 64), steps)[starts // BLOCK] * INVERSE[starts % BLOCK]
    return mix(np.add.reduceat(value, starts) * back), np.diff(np.searchsorted(starts, offsets))


def runs(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all runs of ``width`` words, sorted and distinct within each text, one text
    after the other, and how many each text has.

    A text with fewer words has its whole word sequence as the only run; one without words none.
    """
    hashes, counts = words(texts)
    starts = np.cumsum(counts) - counts
    value = np.zeros(len(hashes), dtype=np.uint64)
    short = (counts > 0) & (counts < width)
    for j in range(width):
        salted = mix(hashes + np.uint64(j + 1) * GOLDEN)
        value[: max(len(hashes) - width + 1, 0)] += salted[j : j + max(len(hashes) - width + 1, 0)]
        if j == 0:
            whole = counts[short].astype(np.uint64)
        longer = counts[short] > j
        whole[longer] += salted[starts[short][longer] + j]
    value[starts[short]] = whole
    sizes = np.where(short, 1, np.maximum(counts - width + 1, 0))
    ends = np.cumsum(sizes)
    value = mix(value[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)])
    for end, n in zip(ends.tolist(), sizes.tolist()):
        value[end - n : end].sort()
    new = np.ones(len(value), dtype=bool)
    new[1:] = value[1:] != value[:-1]
    new[(ends - sizes)[sizes > 0]] = True
    upto = np.append(0, np.cumsum(new))
    return value[new], upto[ends] - upto[ends - sizes]


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, rows: int, by: str | None = None, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df``, or of each value of ``by``, chosen by the hash of ``key``.

    All rows where there are fewer. For fitting models only: the same rows come back on every read, and
    no sort is needed.
    """
    group = F.col(by) if by else F.lit("")
    sizes = {r["g"]: r["n"] for r in df.groupBy(group.cast("string").alias("g")).agg(F.count(F.lit(1)).alias("n")).collect()}
    limits = [F.lit(x) for g, n in sizes.items() if g is not None and n > rows for x in (g, int((1 << 20) * rows / n))]
    if not limits:
        return df
    limit = F.coalesce(F.create_map(*limits)[group.cast("string")], F.lit(1 << 20))
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 20)) < limit)


def labelled(docs: DataFrame, labels: DataFrame, column: str, rows: int, each: bool = False) -> DataFrame:
    """``doc_id``, ``text`` and the 0 or 1 in ``column`` of about ``rows`` labelled documents, or of
    ``rows`` of each label; bounded, so that the labels can be sent to every task."""
    known = labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(column).cast("int").alias(column))
    known = bounded_sample(known, rows, column if each else None).dropDuplicates(["doc_id"])
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(known), "doc_id")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among ``ids (doc_id)``, null ones included.

    The texts stay where they are if the ids fit in every task; otherwise both sides are shuffled.
    """
    ids = ids.select("doc_id").where("doc_id is not null").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= SMALL else ids, "doc_id", "left_anti").select(*docs.columns)
