"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the plain cases. They skip a number that runs into its neighbour, since the whole run fails
its check. A character-level tagger, trained on windows around spans the patterns are sure of, reads every
text in overlapping windows; what it marks in addition is kept when it is valid by itself.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import bilstm
from .texts import bounded_sample, slices, utf8

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

#: Bytes of a window, bytes that neighbouring windows share, and windows read at once.
WINDOW, SHARED, AT_ONCE = 256, 32, 1024
#: Rows whose texts training windows are cut from, and windows used, at most.
SAMPLE_ROWS, SAMPLE_WINDOWS, TRAIN_WINDOW = 4000, 6000, 64


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = ord(c) - 48
        total += n if i % 2 == 0 else n * 2 - 9 * (n > 4)
    return total % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a match of the kind's pattern is one: octets, digits and check digit in order."""
    if kind == "ip":
        return all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in text.split("."))
    digits = re.sub("[^0-9]", "", text) if kind != "email" else ""
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def patterned(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what the patterns find, by kind and place."""
    found, last = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < m.start():
                last = m.end()
                found.append(("email", start, last))
    for kind, pattern in NUMBERS.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each window, and the byte at which its text ends; every text starts a new one."""
    size = np.diff(offsets)
    n = np.where(size > 0, np.maximum(1, -(-(size - SHARED) // (WINDOW - SHARED))), 0)
    text = np.repeat(np.arange(len(size)), n)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    return offsets[text] + nth * (WINDOW - SHARED), offsets[text + 1]


def marked(model: bilstm.Tagger, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The tag of every byte. Where two windows overlap, each has the say on its own half."""
    tags = np.zeros(len(data) + WINDOW, np.int8)
    starts, ends = windows(data, offsets)
    padded = np.append(data, np.full(WINDOW, 32, np.uint8))
    inner = np.arange(WINDOW)
    for at in range(0, len(starts), AT_ONCE):
        first, end = starts[at : at + AT_ONCE], ends[at : at + AT_ONCE]
        place = first[None] + inner[:, None]
        x = np.where(place < end, padded[place], 32)
        own = model.tags(x)
        begins = np.isin(first, offsets)
        mine = (place < end) & ((inner[:, None] >= SHARED // 2) | begins) & ((inner[:, None] < WINDOW - SHARED // 2) | (first + WINDOW >= end))
        tags[place[mine]] = own[mine]
    return tags[: len(data)]


#: What may stand before and after the @ of a marked address, which is at most so long (RFC 5321).
ADDRESS_BEFORE, ADDRESS_AFTER = re.compile(r"[\w.%+-]+$"), re.compile(r"[\w-]+(\.[\w-]+)+")
LONGEST_ADDRESS = 254


def added(text: str, base: list[tuple[str, int, int]], hints: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
    """Spans from marked stretches ``(tag, start, end)`` that are valid and touch no other span.

    A marked address is the whole word around its @, so letters that the pattern doesn't know may stand in it.
    """
    out, taken = [], []
    for a, b in sorted((a, b) for _, a, b in base):
        if taken and a < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(b, taken[-1][1]))
        else:
            taken.append((a, b))
    for tag, start, end in hints:
        kind = KINDS[tag - 1]
        if kind == "email":
            sign = text.find("@", start, end)
            word = ADDRESS_BEFORE.search(text, max(0, sign - LONGEST_ADDRESS), sign) if sign >= 0 else None
            rest = ADDRESS_AFTER.match(text, sign + 1, sign + LONGEST_ADDRESS) if word else None
            if not rest:
                continue
            start, end = word.start(), rest.end()
        else:
            while start < end and text[start] not in "+0123456789":
                start += 1
            while end > start and text[end - 1] not in "0123456789":
                end -= 1
            if not (NUMBERS[kind].fullmatch(text, start, end) and valid(kind, text[start:end])):
                continue
        # The spans taken are sorted and apart, so only the next one before the end can touch.
        at = bisect_left(taken, (end,))
        if not at or taken[at - 1][1] <= start:
            taken.insert(at, (start, end))
            out.append((kind, start, end))
    return out


def spans(texts: pa.Array, model: bilstm.Tagger) -> list[tuple[list, list]]:
    """For each text the patterns' spans and all spans, by kind and place."""
    data, offsets = utf8(texts)
    tags = marked(model, data, offsets)
    change = np.flatnonzero(np.diff(np.concatenate([[0], tags, [0]])))
    hints: dict[int, list] = {}
    bounds = np.unique(np.concatenate([change, offsets])) if len(change) else change
    order = lambda own: sorted(own, key=lambda s: (KINDS.index(s[0]), s[1]))
    # From bytes to characters: continuation bytes don't count.
    chars = np.append(0, np.cumsum(data & 0xC0 != 0x80)) if len(change) else None
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if tags[a]:
            i = int(np.searchsorted(offsets, a, "right")) - 1
            hints.setdefault(i, []).append((int(tags[a]), int(chars[a] - chars[offsets[i]]), int(chars[b] - chars[offsets[i]])))
    out = []
    for i, text in enumerate(texts.to_pylist()):
        base = patterned(text) if text else []
        out.append((order(base), order(base + added(text, base, hints[i])) if i in hints else order(base)))
    return out


def fit(docs: DataFrame, rows: int = SAMPLE_ROWS, limit: int = SAMPLE_WINDOWS) -> bilstm.Tagger:
    """Train the tagger on windows cut from about ``rows`` rows of ``docs (doc_id, text)``.

    Half of them lie around a span that the patterns find, half anywhere.
    """

    def cut(batches):
        for part in slices(batches):
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                if not text:
                    continue
                raw, found = text.encode(), patterned(text)
                rng = np.random.default_rng(int(hashlib.md5(raw).hexdigest()[:8], 16))
                tags = np.zeros(len(raw) + TRAIN_WINDOW, np.uint8)
                places = []
                for kind, a, b in found[:8]:
                    at = len(text[:a].encode())
                    tags[at : at + b - a] = KINDS.index(kind) + 1
                    places.append(max(0, at - int(rng.integers(0, TRAIN_WINDOW - 8))))
                for kind, a, b in found[8:]:
                    at = len(text[:a].encode())
                    tags[at : at + b - a] = KINDS.index(kind) + 1
                places.append(int(rng.integers(0, len(raw))))
                own = np.frombuffer(raw + b" " * TRAIN_WINDOW, np.uint8)
                yield pa.RecordBatch.from_pydict({"x": [own[p : p + TRAIN_WINDOW].tobytes() for p in places], "y": [tags[p : p + TRAIN_WINDOW].tobytes() for p in places]})

    sample = bounded_sample(docs.select(F.col("doc_id"), "text"), rows).mapInArrow(cut, "x binary, y binary")
    # The order of the sample decides the batches, so it is fixed by the windows themselves.
    seen = sample.distinct().orderBy(F.xxhash64("x", "y")).limit(limit).collect()
    x, y = (np.frombuffer(b"".join(bytes(r[c]) for r in seen), np.uint8).reshape(-1, TRAIN_WINDOW) for c in ("x", "y"))
    return bilstm.train(x, y, len(KINDS) + 1)


def _told(own: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in own)


def find(docs: DataFrame, model: bilstm.Tagger) -> DataFrame:
    """Personal data in every row of ``docs (doc_id, text)``.

    Returns ``doc_id``, lists ``base`` (what the patterns find) and ``spans`` (all), each of ``kind``,
    ``start`` and ``end`` in characters, ordered by kind, then place. Null and empty texts have none.
    Repeated rows give repeated rows; other columns are left out.
    """
    item = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches):
        for part in slices(batches):
            found = spans(part.column("text"), shared.value)
            lists = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own[i]] for own in found], item) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], ["doc_id", "base", "spans"])

    kind = "array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id long, base {kind}, spans {kind}")


def masked(docs: DataFrame, model: bilstm.Tagger) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Where spans overlap, one mask covers them all. All other columns stay as they are.
    """
    names, at = docs.columns, docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches):
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            for i, (_, own) in enumerate(spans(part.column("text"), shared.value)):
                out, last = [], 0
                for kind, a, b in sorted(own, key=lambda s: (s[1], -s[2])):
                    if a >= last:
                        out += [texts[i][last:a], f"<{kind.upper()}>"]
                    last = max(last, b)
                if own:
                    texts[i] = "".join(out) + texts[i][last:]
            columns = list(part.columns)
            columns[at] = pa.array(texts, part.column("text").type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(of, docs.schema)
