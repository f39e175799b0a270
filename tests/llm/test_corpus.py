"""The corpus operators against plain Python on small rows made up for the tests."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sensorflow.llm import binary_search, decontamination, kdtree, language, licenses, neardup, packing, pii, quality, toxicity

WORDS = "river stone cloud paper green window silver garden yellow bridge market winter letter doctor simple travel".split()


def made(n, seed=1, least=0, most=60):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(least, most))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", " \n\t", "a", "A a", "é" * 3000, "x " * 20000, *made(40), *made(5)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, "no id here", "clash")], "doc_id long, text string, length string")


def test_packing_places_every_byte_once(spark, odd):
    rows = packing.pack(odd, (64, 256, 1024), payload=True).collect()
    whole, bins = defaultdict(dict), defaultdict(list)
    for r in rows:
        whole[r.doc_id].setdefault(r.piece, bytes(r.bytes))
        bins[r.sequence].append(r)
    for doc in odd.where("doc_id is not null").collect():
        assert b"".join(whole[doc.doc_id][i] for i in sorted(whole[doc.doc_id])) == (doc.text or "").encode()
    for own in bins.values():
        at = 0
        for r in sorted(own, key=lambda r: r.position):
            assert r.position == at
            at += r.length
        assert at == own[0].used <= own[0].capacity
        assert own[0].capacity == min(c for c in (64, 256, 1024) if c >= at)
    assert packing.pack(odd.limit(0)).count() == 0


def test_packing_equals_best_fit_decreasing_item_by_item():
    rng = random.Random(3)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    rooms = []
    for n in sorted(lengths, reverse=True):
        fit = [i for i, room in enumerate(rooms) if room >= n]
        if not fit:
            rooms.append(100)
            fit = [len(rooms) - 1]
        rooms[min(fit, key=lambda i: rooms[i])] -= n
    placed, runs = packing.plan(counts, (100,))
    assert int(placed[:, 2].max()) < len(rooms) and sorted(100 - r for r in rooms)[0] == runs[:, 2].min()


def test_nearest_codes_equal_a_full_scan(spark):
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 1 << 62, 400)
    codes[50:120] = codes[0]
    rows = [(i, int(c)) for i, c in enumerate(codes)]
    df = spark.createDataFrame([*rows, rows[3], (None, 5), (999, None)], "id long, code long")
    got = defaultdict(list)
    for r in binary_search.search(df, df.where("id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.id))
    assert len(got) == 20
    for q, own in got.items():
        assert own == sorted(((int(c) ^ int(codes[q])).bit_count(), i) for i, c in rows if i != q)[:7]


def test_codes_leave_out_broken_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, -1.0]), (2, None), (3, [1.0]), (4, [None, 1.0])], "vec_id long, embedding array<float>")
    assert [r.id for r in binary_search.codes(df, bits=2).collect()] == [1]


# Made-up personal data; the card numbers only have a right check digit.
PRIVATE = "Write to ann.lee@mail.example.com or 10.0.255.7, not 10.0.256.7; card 4111 1111 1111 1111, call +1 (212) 555-0100."


def test_patterns_find_each_kind():
    found = [(k, PRIVATE[a:b]) for k, a, b in pii.patterned(PRIVATE)]
    assert found == [("email", "ann.lee@mail.example.com"), ("ip", "10.0.255.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]


def test_email_pattern_equals_its_plain_form():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices("ab.@-+ é", k=rng.randint(0, 24)))
        assert [(a, b) for k, a, b in pii.patterned(text) if k == "email"] == [m.span() for m in plain.finditer(text)]


def test_personal_data_is_masked_and_other_columns_stay(spark, odd):
    texts = [f"{t} {PRIVATE}" for t in made(150, seed=8)]
    model = pii.fit(frame(spark, texts))
    docs = spark.createDataFrame([(1, f"é {PRIVATE}", "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in pii.masked(docs, model).collect()}
    assert rows[1].text == "é Write to <EMAIL> or <IP>, not 10.0.256.7; card <CARD>, call <PHONE>."
    assert (rows[2].text, rows[3].text, rows[3].spans) == (None, "", "z")
    found = {r.doc_id: r for r in pii.find(docs, model).collect()}
    assert {tuple(s) for s in found[1].base} <= {tuple(s) for s in found[1].spans}
    assert pii.find(odd, model).count() == odd.count()


def test_tagger_slopes_match_differences():
    from sensorflow.llm.bilstm import Tagger

    rng = np.random.default_rng(2)
    model = Tagger.fresh(3)
    x, y = rng.integers(0, 255, (7, 4)), rng.integers(0, 3, (7, 4))
    _, slopes = model.slopes(x, y)
    for w, g in zip(model.weights(), slopes):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, step = w[at], 1e-2
        w[at] = old + step
        up, _ = model.slopes(x, y)
        w[at] = old - step
        down, _ = model.slopes(x, y)
        w[at] = old
        assert g[at] == pytest.approx((up - down) / (2 * step), rel=0.05, abs=1e-3)


def test_quality_learns_from_labels(spark, odd):
    good = made(150, seed=11, least=20)
    bad = [" ".join(w for w in t.split() for _ in range(4)) for t in good]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    docs = frame(spark, good + bad)
    model = quality.fit(docs, labels.where("doc_id % 5 != 0"))
    scored = quality.score(docs.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.doc_id < 150) for r in scored]) > 0.95
    assert quality.score(odd, model).where("quality_score between 0 and 1").count() == odd.count()
    assert quality.fit(docs.limit(0), labels).score(np.zeros((1, len(quality.FEATURES)), np.float32)).shape == (1,)


def test_shards_are_even_and_slots_have_no_gaps(spark, odd):
    docs = frame(spark, made(900, seed=12) + ["the same text again"] * 600)
    shards = defaultdict(list)
    for r in kdtree.shard(docs, shards=6).collect():
        shards[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert len(sizes) == 6 and max(sizes) < 1.1 * min(sizes)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    assert kdtree.shard(odd, target_bytes=20000).count() == odd.count()
    assert kdtree.shard(odd.limit(0), shards=4).count() == 0


def test_languages_and_their_mixture(spark, odd):
    other = [t.translate(str.maketrans("aeiou", "öäüyø")) for t in made(120, seed=14, least=20)]
    rows = [(i, t, "one") for i, t in enumerate(made(120, seed=13, least=20))] + [(i + 200, t, "two") for i, t in enumerate(other)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [made(1, 15, 30)[0], other[0], made(1, 16, 50)[0] + " " + other[1] + " " + other[2], "12 + 3", None]
    found = {r.doc_id: r for r in language.identify(frame(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 3, 4)] == ["one", "two", "und", "und"]
    assert set(found[0].languages) == {"one"} and set(found[2].languages) == {"one", "two"}
    assert language.identify(odd, model).count() == odd.count()


def test_license_phrases_equal_a_scan_over_words(spark, odd):
    texts = ["The MIT-License; mit license", "CC BY cc by", "é mit license2 gnu General public LICENSE", None, "", "...", "apache\nlicense"]
    for r in licenses.scan(frame(spark, texts)).collect():
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        at = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        places = sorted(i for i, _ in at)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), places[0] if at else None, places[-1] if at else None)
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
    assert licenses.scan(odd).count() == odd.count()


def test_notice_join_equals_comparing_all_lines(spark):
    rng = random.Random(17)
    sets = [(label, set(re.split(licenses.BETWEEN_WORDS, text.lower())) - {""}) for label, text in licenses.NOTICES]
    lines = []
    for label, text in licenses.NOTICES * 4:
        lines.append(" ".join(w for w in text.split() if rng.random() > 0.18) + " and more")
    want = {(i, label) for i, line in enumerate(lines) for label, words in sets if len(words & set(re.split(licenses.BETWEEN_WORDS, line.lower()))) >= 0.8 * len(words)}
    assert {(r.doc_id, r.label) for r in licenses.held_notices(frame(spark, lines)).collect()} == want


def test_words_of_notices_are_counted_in_every_text(spark):
    texts = ["Software, software"] * 6000 + ["the software", "granted", None, ""]
    assert licenses.texts_with(frame(spark, texts), ["granted", "hereby", "software"]) == {"granted": 1, "hereby": 0, "software": 6001}


def test_notices_are_found_across_lines_and_not_in_scattered_words(spark):
    wrapped, scattered = [], []
    for _, text in licenses.NOTICES:
        words = text.split()
        for before in (0, 30, 75):
            half = len(words) // 2
            wrapped.append(" ".join(["river"] * before + words[:half]) + "\n * " + " ".join(words[half:] + ["stone"] * 90))
        scattered.append(" ".join(f"{w} river stone cloud" for w in words))
    found = defaultdict(set)
    for r in licenses.held_notices(frame(spark, wrapped + scattered)).collect():
        found[r.doc_id].add((r.label, r.share))
    assert found == {i: {(licenses.NOTICES[i // 3][0], 1.0)} for i in range(len(wrapped))}


def test_toxic_words_are_found_in_disguise(spark, odd):
    clean = made(200, seed=18, least=10)
    docs = frame(spark, clean + [f"{t} blockhead nitwit" for t in made(100, seed=19, least=10)])
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(300)], "doc_id long, toxic int")
    lexicon = toxicity.fit(docs, labels)
    lexicon.exceptions = ("nitwit award blockhead award",)
    texts = ["you 8 bl0ckhead nitw1t", clean[0], "the nitwit award blockhead award of the year", None]
    scores = {r.doc_id: r.score for r in toxicity.score(frame(spark, texts), lexicon).collect()}
    assert scores[0] >= 0.7 > max(scores[1], scores[2], scores[3])
    assert toxicity.score(odd, lexicon).count() == odd.count()


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(20)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=n)) for n in (rng.randint(1, 90), rng.randint(0, 40)))
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            last, row[0] = row[0], 0
            for i, d in enumerate(item, 1):
                last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (c != d))
            best = min(best, row[-1])
        assert decontamination.nearest(decontamination.masks(item), len(item), text) == best


def test_leaks_are_found_with_edits(spark, odd):
    item = made(1, 21, 30)[0]
    edited = item[:20] + "#" + item[21:70] + item[72:]
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    texts = [f"before {item.upper()} after", f"x {edited}\n y", made(1, 22, 30)[0], None]
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.contaminated(frame(spark, texts), items).collect()}
    assert found == {(0, 7): 0, (1, 7): 3}
    assert decontamination.contaminated(odd, items).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_comparing_all_pairs(spark, odd, width):
    rng = random.Random(23)
    texts = [r.text for r in odd.where("doc_id is not null").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]
    for t in made(25, 24, 40):
        for _ in range(4):
            words = t.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "other"
            texts.append(" ".join(words))
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.groups(frame(spark, texts), width).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert neardup.groups(odd, width).count() == odd.count()
    assert neardup.groups(odd.limit(0), width).count() == 0


@pytest.mark.parametrize("crowded", [0, neardup.CROWDED])
def test_near_duplicates_are_found_among_texts_with_the_same_passage(spark, monkeypatch, crowded):
    monkeypatch.setattr(neardup, "CROWDED", crowded)
    rng = random.Random(25)
    text = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    texts, want = [], {}
    for _ in range(4):
        passage = text(100)
        # Only the last two are 80 % alike; the others have more words of their own.
        for own in [40] * 700 + [10] * 2:
            want[len(texts)] = len(texts) - (own == 10 and len(texts) % 702 == 701)
            texts.append(f"{passage} {text(own)}")
    assert {r.doc_id: r.component_id for r in neardup.groups(frame(spark, texts), 2).collect()} == want
