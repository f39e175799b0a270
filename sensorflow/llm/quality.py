"""Quality scores from a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and each bin adds a number to the score; so do the cells of a
few pairs of features. The tables are learned by cyclic boosting: one shallow tree after the other on one
feature at a time, then on pairs. Scoring is a sum of table look-ups, and the tables can be read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .texts import labelled, slices, utf8, words

FEATURES = ("length", "signs", "capitals", "digits", "blanks", "other_letters", "word_length", "distinct_words", "repeated_words", "commonest_word", "line_words", "distinct_lines")
BINS, COARSE = 32, 8
#: Labelled rows that the model is learned from, at most.
SAMPLE_ROWS = 20_000


def features(texts: pa.Array) -> np.ndarray:
    """One row per text with the values of ``FEATURES``; all 0 for a text without words."""
    data, offsets = utf8(texts)
    n = len(texts)
    size = np.maximum(np.diff(offsets), 1)
    upto = lambda mask: np.diff(np.append(0, np.cumsum(mask))[offsets])
    letters = (data | 32 >= 97) & (data | 32 <= 122) | (data >= 128)
    digits, blanks = (data >= 48) & (data <= 57), (data == 32) | (data >= 9) & (data <= 13)
    hashes, counts = words(texts)
    out = np.zeros((n, len(FEATURES)), dtype=np.float32)
    out[:, 0] = np.log1p(counts)
    out[:, 1] = upto(~letters & ~digits & ~blanks) / size
    out[:, 2] = upto((data >= 65) & (data <= 90)) / size
    out[:, 3] = upto(digits) / size
    out[:, 4] = upto(blanks) / size
    out[:, 5] = upto(data >= 128) / size
    out[:, 6] = np.log1p((size - upto(blanks)) / np.maximum(counts, 1))
    lines = upto(data == 10) + 1
    out[:, 10] = np.log1p(counts / lines)
    end = np.cumsum(counts)
    for i in np.flatnonzero(counts).tolist():
        own = hashes[end[i] - counts[i] : end[i]]
        _, often = np.unique(own, return_counts=True)
        # Against the square root of the length, as long texts repeat more words.
        out[i, 7] = len(often) / counts[i] * np.log1p(counts[i])
        out[i, 8] = np.count_nonzero(own[1:] == own[:-1]) / counts[i]
        out[i, 9] = often.max() / counts[i] if counts[i] > 1 else 0
        if lines[i] > 1:
            rows = bytes(data[offsets[i] : offsets[i + 1]]).split(b"\n")
            out[i, 11] = 1 - len(set(rows)) / len(rows)
    out[counts == 0] = 0
    return out


def _leaf(g: float, h: float) -> float:
    return -g / (h + 5.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """A shallow tree over ordered bins with gradients ``g`` and ``h``: its value for each bin."""
    out = np.full(len(g), _leaf(g.sum(), h.sum()))
    if depth and len(g) > 1:
        a, b = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = a**2 / (b + 5.0) + (g.sum() - a) ** 2 / (h.sum() - b + 5.0)
        at = int(gain.argmax()) + 1
        if gain[at - 1] > g.sum() ** 2 / (h.sum() + 5.0) + 1e-9:
            out[:at], out[at:] = _tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)
    return out


@dataclass
class Additive:
    """``cuts`` between the bins of each feature, their ``tables``, and ``pairs`` of features with the
    coarse cells' tables."""

    base: float
    cuts: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]] = field(default_factory=list)
    cells: np.ndarray = field(default_factory=lambda: np.zeros((0, COARSE * COARSE)))

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], "right") for i, c in enumerate(self.cuts)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        z = self.base + self.tables[np.arange(len(self.cuts)), b].sum(1)
        for (i, j), own in zip(self.pairs, self.cells):
            z += own[b[:, i] * COARSE // BINS * COARSE + b[:, j] * COARSE // BINS]
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def train(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.2, pairs: int = 6) -> Additive:
    """Boost the tables on features ``x`` and labels ``y``; the same input gives the same model."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    cuts = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for i in range(x.shape[1])]
    model = Additive(float(np.log(share / (1 - share))), cuts, np.zeros((x.shape[1], BINS)))
    if not len(x) or y.min() == y.max():
        return model
    b = model.bins(x)
    z = np.full(len(x), model.base)

    def slopes():
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        return p - y, np.maximum(p * (1 - p), 1e-6)

    for _ in range(rounds):
        for i in range(x.shape[1]):
            g, h = slopes()
            step = rate * _tree(np.bincount(b[:, i], g, BINS), np.bincount(b[:, i], h, BINS), 2)
            model.tables[i] += step
            z += step[b[:, i]]
    g, h = slopes()
    coarse = b * COARSE // BINS
    cell = {(i, j): coarse[:, i] * COARSE + coarse[:, j] for i, j in combinations(range(x.shape[1]), 2)}
    gain = {k: (np.bincount(c, g, COARSE**2) ** 2 / (np.bincount(c, h, COARSE**2) + 5.0)).sum() for k, c in cell.items()}
    model.pairs = sorted(gain, key=lambda k: (-gain[k], k))[:pairs]
    model.cells = np.zeros((len(model.pairs), COARSE**2))
    for _ in range(rounds // 3):
        for own, k in zip(model.cells, model.pairs):
            g, h = slopes()
            g2, h2 = (np.bincount(cell[k], v, COARSE**2).reshape(COARSE, COARSE) for v in (g, h))
            # One split on the first feature, then one on the second in either half.
            first = _tree(g2.sum(1), h2.sum(1), 1)
            at = int(np.argmax(first != first[0])) or COARSE
            step = np.concatenate([np.tile(_tree(g2[a:z_].sum(0), h2[a:z_].sum(0), 1), (z_ - a, 1)) for a, z_ in ((0, at), (at, COARSE)) if a < z_]).ravel() * rate
            own += step
            z += step[cell[k]]
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Additive:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, quality)``, from at most about ``rows``."""
    known = labelled(docs, labels, "quality", rows)

    def of(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(list(features(part.column("text"))), pa.list_(pa.float32()))], ["doc_id", "quality", "x"])

    seen = known.mapInArrow(of, "doc_id long, quality int, x array<float>").toPandas().sort_values("doc_id", kind="stable")
    x = np.stack(seen["x"].to_list()) if len(seen) else np.zeros((0, len(FEATURES)), dtype=np.float32)
    return train(x, seen["quality"].to_numpy())


def score(docs: DataFrame, model: Additive, name: str = "quality_score") -> DataFrame:
    """Every row of ``docs`` with all its columns and, as ``name``, a score from 0 to 1.

    Null and empty texts are scored as texts without words.
    """

    def of(batches):
        for part in slices(batches):
            values = pa.array(model.score(features(part.column("text"))), pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, name])

    return docs.mapInArrow(of, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
