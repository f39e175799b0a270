"""Toxicity scores from a weighted lexicon.

Entries are words or word beginnings with a weight. Texts are folded first: letter case, look-alike
letters of other scripts, and digits or signs written for letters. One Aho-Corasick pass finds all
entries; those inside an exception phrase don't count. The weights found are divided by the root of the
number of words, and a logistic curve turns that density into a score.

``fit`` learns entries, weights and curve from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import labelled, slices

#: Cyrillic and Greek letters that look like Latin ones, and what digits and signs stand for.
LETTERS = "аеорсухіјѕԁոգաαορντικ"
LOOKALIKES = str.maketrans(LETTERS, "aeopcyxijsdngwaopvtik")
ANY_LOOKALIKE = re.compile(f"[{LETTERS}]")
SIGNS = b"!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"
WRITTEN = bytes.maketrans(b"013457@$" + SIGNS, b"oieastas" + b" " * len(SIGNS))

#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "class clown", "clown fish", "sore loser", "pond scum", "soap scum")

#: Labelled rows of each class that the lexicon is learned from, at most.
SAMPLE_ROWS = 4000
BEGINNINGS = (5, 6, 7)


def folded(text: str) -> str:
    """The words of a text, folded, between single blanks and with a blank at both ends."""
    text = text.lower().encode().translate(WRITTEN).decode()
    if ANY_LOOKALIKE.search(text):
        text = text.translate(LOOKALIKES)
    return f" {' '.join(text.split())} "


@dataclass
class Lexicon:
    """``weights`` of entries (`` word `` or `` beginning``), and the curve's ``slope`` and ``middle``."""

    weights: dict[str, float]
    slope: float = 1.0
    middle: float = 0.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def matcher(self):
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            automaton.add_word(folded(phrase), (len(folded(phrase)), None))
        automaton.make_automaton()
        return automaton

    def density(self, automaton, text: str) -> float:
        """Weight found against the text's length, on a logarithmic scale.

        Chance hits scatter with the root of the number of words, so that is what they are held against.
        """
        text = folded(text)
        best: dict[int, tuple[int, float]] = {}
        spared: list[tuple[int, int]] = []
        for end, (length, weight) in automaton.iter(text) if len(automaton) else ():
            start = end + 1 - length
            if weight is None:
                spared.append((start, end))
            elif length > best.get(start, (0, 0.0))[0]:
                best[start] = length, weight
        total = sum(w for at, (_, w) in best.items() if not any(a <= at < b for a, b in spared))
        return math.log1p(10 * total / math.sqrt(text.count(" ") + 9))

    def score(self, density):
        return 1 / (1 + np.exp(-np.clip(self.slope * (np.asarray(density) - self.middle), -50, 50)))


def _densities(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    fields = [f for f in docs.schema.fields if f.name in keep]

    def of(batches):
        automaton = lexicon.matcher()
        for part in slices(batches):
            values = [lexicon.density(automaton, t or "") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in fields], pa.array(values, pa.float64())], [*[f.name for f in fields], "density"])

    return docs.select("text", *[f.name for f in fields]).mapInArrow(of, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in fields], "density double"]))


def _terms(batches):
    """In how many texts of each class a word or beginning stands."""
    for part in slices(batches):
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
            own = set()
            for word in set(folded(text).split()):
                if len(word) > 2 and word.isalpha():
                    own.add(f" {word} ")
                    own.update(f" {word[:n]}" for n in BEGINNINGS if n <= len(word))
            for term in own:
                counts.setdefault(term, [0, 0])[toxic] += 1
        terms = list(counts)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *[pa.array([counts[t][i] for t in terms], pa.int64()) for i in (0, 1)]], ["term", "clean", "toxic"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, exceptions=EXCEPTIONS) -> Lexicon:
    """Learn a lexicon from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``, from at most about
    ``rows`` rows of each class.

    An entry must stand in several toxic texts and be much likelier there than in others. Without toxic
    or without other rows the lexicon is empty.
    """
    known = labelled(docs, labels, "toxic", rows, each=True)
    sizes = Counter({r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()})
    if not sizes[0] or not sizes[1]:
        return Lexicon({}, middle=1.0, exceptions=exceptions)
    odds = F.log(F.col("toxic") / sizes[1] / ((F.col("clean") + 2) / sizes[0]))
    terms = known.mapInArrow(_terms, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    terms = terms.where(F.col("toxic") >= max(3, sizes[1] // 200)).withColumn("weight", odds).where("weight >= 1.6")
    # The sample bounds the number of terms.
    found = {r["term"]: r["weight"] for r in terms.orderBy(F.desc("weight"), "term").collect()}
    # A longer entry adds nothing where its beginning is as telling.
    weights = {t: w for t, w in found.items() if not any(found.get(t[: n + 1], -1) >= w - 0.5 for n in BEGINNINGS if n + 1 < len(t.rstrip()))}
    lexicon = Lexicon(weights, exceptions=exceptions)
    seen = _densities(known, lexicon, ["toxic"]).select("toxic", "density").toPandas()
    x, y = seen["density"].to_numpy(), seen["toxic"].to_numpy()
    weight = np.where(y == 1, 0.5 / sizes[1], 0.5 / sizes[0])
    a, b = 1.0, -1.0
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -50, 50)))
        g, h = weight * (p - y), weight * p * (1 - p)
        hessian = np.array([[(h * x * x).sum() + 1e-4, (h * x).sum()], [(h * x).sum(), h.sum() + 1e-4]])
        step = np.linalg.solve(hessian, [(g * x).sum() + 1e-4 * a, g.sum() + 1e-4 * b])
        a, b = a - np.clip(step[0], -2, 2), b - np.clip(step[1], -2, 2)
    return Lexicon(weights, float(max(a, 1e-3)), float(-b / max(a, 1e-3)), exceptions)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and toxicity ``score`` from 0 to 1 of every row of ``docs (doc_id, text)``.

    Null and empty texts hold no entries and score lowest. Repeated rows give repeated rows; other
    columns are left out.
    """
    z = F.lit(lexicon.slope) * (F.col("density") - F.lit(lexicon.middle))
    return _densities(docs, lexicon, ["doc_id"]).select("doc_id", (1 / (1 + F.exp(-z))).alias("score"))
