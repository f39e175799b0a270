"""Finding benchmark items in documents, small edits included.

With an error budget of ``k`` edits an item is cut into ``k + 1`` pieces; whatever the edits, one piece
stands unchanged in the text. All pieces of all items are found in one pass over a text, and around each
hit the bit-parallel distance of Myers tells whether the item is there within its budget.

White space counts as one blank and letter case is ignored.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import slices

#: Edits allowed for each character of an item.
ERRORS = 0.08
#: Characters of items that one pass searches for; larger benchmarks take several passes.
BLOCK_CHARS = 4_000_000


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def masks(item: str) -> dict[str, int]:
    """For each character the bits of its places in ``item``."""
    out: dict[str, int] = {}
    for i, c in enumerate(item):
        out[c] = out.get(c, 0) | 1 << i
    return out


def nearest(item: dict[str, int], length: int, text: str) -> int:
    """The least edit distance between the item and any part of ``text``."""
    full, top = (1 << length) - 1, 1 << length - 1
    up, down, score, best = full, 0, length, length
    for c in text:
        eq = item.get(c, 0)
        x = eq | down
        diagonal = (((x & up) + up) ^ up) | x
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
            if score < best:
                best = score
        # A match may begin anywhere, so nothing is carried into the first row.
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
    return best


class Finder:
    """Finds items ``(item_id, text)`` in texts."""

    def __init__(self, items: list[tuple[int, str]], errors: float = ERRORS):
        self.items, pieces = [], {}
        for item_id, text in items:
            text = normal(text or "")
            if not text:
                continue
            budget = int(len(text) * errors)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), b))
            self.items.append((item_id, len(text), budget, masks(text)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The distance of every item that ``text`` holds within its budget."""
        found: dict[int, int] = {}
        if not self.items:
            return found
        text, seen = normal(text), {}
        for end, places in self.automaton.iter(text):
            for n, offset in places:
                item_id, length, budget, bits = self.items[n]
                begin = end + 1 - offset
                if found.get(item_id) == 0 or seen.get(n) == begin:
                    continue
                seen[n] = begin
                distance = nearest(bits, length, text[max(0, begin - budget) : begin + length + budget])
                if distance <= min(budget, found.get(item_id, budget)):
                    found[item_id] = distance
        return found


def contaminated(docs: DataFrame, items: DataFrame, errors: float = ERRORS) -> DataFrame:
    """The items of ``items (item_id, text)`` that each row of ``docs (doc_id, text)`` holds.

    Returns ``doc_id``, ``item_id`` and ``distance`` in edits, one row for each pair. Null and empty
    texts hold nothing, and null or blank items are found nowhere. Repeated rows give repeated rows.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    dealt = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    out = None
    for block in range(max(blocks, 1)):
        own = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.where(dealt == block).collect()])

        def search(batches, own=own):
            finder = Finder(own.value, errors)
            for part in slices(batches):
                rows = [(i, item, d) for i, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()) if text for item, d in finder.find(text).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "item_id", "distance"])

        found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, "doc_id long, item_id long, distance long")
        out = found if out is None else out.unionByName(found)
    return out
