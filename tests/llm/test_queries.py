"""The corpus jobs over stored tables with odd rows, column by column against plain Python; and texts made up here."""

import hashlib
import re
import zlib

from sensorflow.llm import language, pii, queries
from sensorflow.sources.tables import table
from tests.conftest import data_dir
from tests.llm.test_corpus import frame, made


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(k, *m.span()) for k, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m.group())]


def test_personal_data_counts_and_digest(spark):
    base = data_dir("odd")
    texts = {r.doc_id: r.text or "" for r in table(spark, base, "documents").collect()}
    rows = queries.personal_data(spark, base).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        found = plain_spans(texts[r.doc_id])
        told = [f"{k}:{a}:{b}" for k, a, b in found]
        assert [r[f"n_{k}"] for k in pii.KINDS] == [sum(f[0] == k for f in found) for k in pii.KINDS]
        assert r.base_sha256 == hashlib.sha256(",".join(told).encode()).hexdigest()
        assert set(told) <= set(r.spans.split(",")) | {""}


def test_folds_and_thresholds(spark):
    base = data_dir("odd")
    for job, folds, out, least in ((queries.document_quality, 5, 0, 0.3), (queries.document_toxicity, 3, 1, 0.7)):
        rows = job(spark, base).collect()
        assert len(rows) == table(spark, base, "documents").count()
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == out)
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)


def test_marked_addresses_that_the_pattern_misses():
    text = "Schreib ann@exämple.de, bob@mail.example.com oder @niemand."
    at = text.index("@")
    base = pii.patterned(text)
    hints = [(1, at - 1, at + 4), (1, text.index("bob"), text.index(" oder")), (1, text.index("@niemand"), len(text))]
    assert [text[a:b] for _, a, b in pii.added(text, base, hints)] == ["ann@exämple.de"]


def test_the_shortest_texts_have_a_language(spark):
    rows = [(i, f"{t} ja.", "one") for i, t in enumerate(made(60, 41, 10))] + [(i + 100, f"{t} 是 是", "two") for i, t in enumerate(made(60, 42, 10))]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = {r.doc_id: r.lang_pred for r in language.identify(frame(spark, ["是", "Ja.", "", "7", None]), model).collect()}
    assert found == {0: "two", 1: "one", 2: "und", 3: "und", 4: "und"}
