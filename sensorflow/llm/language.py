"""The languages of a text as a mixture.

Every language is a distribution over byte n-grams of letters. Expectation-maximisation estimates in
what proportions they make up a text; the set of languages kept is the one with the best likelihood
after a penalty for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import LOWER, bounded_sample, slices, utf8

#: N-grams are counted by a hash of this many bits.
BITS, GRAM = 16, 4
#: Rows of each language that are learned from, at most.
SAMPLE_ROWS = 4000
STEPS = 8
#: What a language must add to the log likelihood, for each doubling of the text. N-grams overlap, so
#: each letter counts ``GRAM`` times.
PENALTY = 0.5 * GRAM
UNKNOWN = "und"

#: Letters lower-cased; all other ASCII is a blank; bytes of other letters stay.
LETTER = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: the text's number, the n-gram's hash and its count."""
    raw, offsets = utf8(texts)
    if not len(raw):
        return (np.zeros(0, dtype=np.int64),) * 3
    # A blank before and two after each text, so that a single letter makes an n-gram.
    before = (GRAM - 1) * np.arange(len(offsets))
    data = np.full(len(raw) + before[-1], 32, dtype=np.uint32)
    data[np.arange(len(raw)) + np.repeat(before[:-1] + 1, np.diff(offsets))] = LETTER[raw]
    offsets = offsets + before
    packed = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(packed)]
    whole = text == np.repeat(np.arange(len(texts)), np.diff(offsets))[3:]
    # What begins with two blanks tells nothing.
    keep = whole & (packed & 0xFFFF != 0x2020)
    code = (packed[keep] * np.uint32(2654435761) >> np.uint32(32 - BITS)).astype(np.int64)
    key, count = np.unique(text[keep] << BITS | code, return_counts=True)
    return key >> BITS, key & (1 << BITS) - 1, count


@dataclass
class Languages:
    """Names and, for each language, a row with the probability of every n-gram hash."""

    names: list[str]
    table: np.ndarray

    def mixture(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The proportion of each language in each text, and which texts have n-grams at all."""
        text, code, count = grams(texts)
        shares = np.full((len(texts), len(self.names)), 1 / max(1, len(self.names)), dtype=np.float32)
        some = np.zeros(len(texts), dtype=bool)
        if not len(text) or not self.names:
            return shares, some
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        own, size = text[first], np.diff(np.append(first, len(text)))
        some[own] = True
        # A row per language, so that every step runs over whole rows.
        likely, count = np.take(self.table, code, axis=1), count.astype(np.float32)
        total = np.add.reduceat(count, first)

        def mixed(now: np.ndarray) -> np.ndarray:
            return [np.repeat(share, size) * p for share, p in zip(now, likely)]

        def refined(now: np.ndarray, steps: int) -> np.ndarray:
            for _ in range(steps):
                parts = mixed(now)
                weight = count / np.maximum(sum(parts), 1e-30)
                now = np.stack([np.add.reduceat(part * weight, first) for part in parts]) / total
            return now

        now = refined(np.ascontiguousarray(shares[own].T), STEPS)
        rank = np.argsort(np.argsort(-now, axis=0, kind="stable"), axis=0, kind="stable")
        best = np.full(len(own), -np.inf)
        chosen = now
        for n in range(1, len(self.names) + 1):
            tried = np.where(rank < n, np.maximum(now, 1e-6), 0).astype(np.float32)
            tried /= tried.sum(0)
            fit = np.add.reduceat(count * np.log(np.maximum(sum(mixed(tried)), 1e-30)), first)
            fit = fit - PENALTY * (n - 1) * np.log2(total + 1)
            chosen = np.where(fit > best, tried, chosen)
            best = np.maximum(fit, best)
        shares[own] = refined(chosen, 3).T
        return shares, some


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> Languages:
    """Learn from ``labelled (doc_id, text, lang)``, at most about ``rows`` rows of each language."""
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    names = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not names:
        return Languages([], np.zeros((0, 1 << BITS), dtype=np.float32))

    def count(batches):
        for part in slices(batches):
            text, code, n = grams(part.column("text"))
            lang = np.array([names.index(x) for x in part.column("lang").to_pylist()])[text] if len(text) else text
            key, at = np.unique(lang << BITS | code, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.bincount(at, n, len(key)).astype(np.int64))], ["key", "n"])

    sample = bounded_sample(known, rows, "lang")
    counts = sample.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(len(names) << BITS, 0.5)
    table[counts["key"].to_numpy()] += counts["n"].to_numpy()
    table = table.reshape(len(names), -1)
    return Languages(names, (table / table.sum(1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, model: Languages) -> DataFrame:
    """For every row of ``docs (doc_id, text)``: ``lang_pred``, the language with the largest part,
    ``score``, that part, and ``languages``, the map of all languages kept and their parts.

    A text without a letter, or null, is ``und`` with score 0 and an empty map; so is every text when
    the model knows no language. Repeated rows give repeated rows; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches):
        model = shared.value
        for part in slices(batches):
            texts = part.column("text")
            shares, _ = model.mixture(texts)
            names, scores, maps = [], [], []
            for text, own in zip(texts.to_pylist(), shares.tolist()):
                if not text or not model.names or not any(c.isalpha() for c in text):
                    names.append(UNKNOWN), scores.append(0.0), maps.append([])
                    continue
                score = max(own)
                names.append(model.names[own.index(score)]), scores.append(min(1.0, score))
                maps.append([(k, v) for k, v in zip(model.names, own) if v > 1e-3])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(maps, pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "languages"])

    return docs.select("doc_id", "text").mapInArrow(of, "doc_id long, lang_pred string, score double, languages map<string,double>")
