"""Licence notices in texts: set phrases, and an exact similarity join against known notices.

A text holds a notice when a stretch of it, about as long as the notice, has at least the share
``containment`` of the notice's distinct words; line breaks don't matter. Texts are cut into overlapping
blocks, so that every stretch lies whole in one. The join orders words by the number of texts that hold them,
rarest first. A block that qualifies must share one of the notice's first words (prefix filter), have
enough known words (length filter) and enough left after the shared one (positional filter); what remains
is checked stretch by stretch.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words, letter case aside.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a licence, and the licence's label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Sentences of well-known licence notices, and the licence's label.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

#: A stretch may be so many times as long as the notice, for words put in between.
SLACK = 1.25


def lowered(text: Column) -> Column:
    """Text with A-Z lower-cased and nothing else changed."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _phrase_starts(words: Column, phrase: str) -> Column:
    """The places in ``words`` at which the phrase's words stand one after the other."""
    parts = phrase.split()

    def here(i):
        same = F.lit(True)
        for j, part in enumerate(parts):
            same &= F.get(words, i + j) == part
        return F.coalesce(same, F.lit(False))

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)


def phrase_places(docs: DataFrame, phrases=PHRASES) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: ``n_words``, ``n_base`` phrase places, the ``first_word``
    and ``last_word`` at which one begins, and the phrases' ``base_labels``."""
    # A text without a phrase's words side by side needs no look at its word positions.
    likely = "|".join(BETWEEN_WORDS.join(p.split()) for p in phrases)
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", F.split(text, BETWEEN_WORDS).alias("_all"), text.rlike(f"(?i){likely}").alias("_likely"))
    edge = lambda w: (F.coalesce(w, F.lit("")) == "").cast("int")
    n = F.when(F.size("_all") == 1, 1 - edge(F.get("_all", F.lit(0)))).otherwise(F.size("_all") - edge(F.get("_all", F.lit(0))) - edge(F.element_at("_all", -1)))
    words = F.when(F.col("_likely"), F.transform(F.filter("_all", lambda w: w != ""), lowered))
    found = split.select("doc_id", n.cast("long").alias("n_words"), words.alias("_words"))
    places = F.array(*[F.struct(F.lit(label).alias("label"), _phrase_starts(F.col("_words"), phrase).alias("at")) for phrase, label in phrases.items()])
    found = found.select("doc_id", "n_words", F.when(F.size("_words") > 0, places).alias("_places"))
    at = F.flatten(F.transform("_places", lambda p: p["at"]))
    labels = F.transform(F.filter("_places", lambda p: F.size(p["at"]) > 0), lambda p: p["label"])
    found = found.select("doc_id", "n_words", at.alias("_at"), F.coalesce(labels, F.array().cast("array<string>")).alias("base_labels"))
    return found.select("doc_id", "n_words", F.coalesce(F.when(F.col("_at").isNotNull(), F.size("_at")), F.lit(0)).cast("long").alias("n_base"), F.array_min("_at").cast("long").alias("first_word"), F.array_max("_at").cast("long").alias("last_word"), "base_labels")


def _blocks(text: Column, step: int) -> Column:
    """The words of a text in blocks of twice ``step`` words, one every ``step`` words."""
    cut = lambda words: F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - step, F.lit(1)), F.lit(step)), lambda i: F.slice(words, i, 2 * step))
    # As an array's only item, the words are split once and not for every block.
    return F.flatten(F.transform(F.array(F.filter(F.split(F.lower(text), BETWEEN_WORDS), lambda w: w != "")), cut))


def texts_with(docs: DataFrame, known: list[str]) -> dict[str, int]:
    """In how many texts of ``docs`` each of the ``known`` words stands, counted over all of them."""
    held = F.array_intersect(F.lit(known), F.split(F.lower("text"), BETWEEN_WORDS))
    # One row per known word at most.
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()
    return dict.fromkeys(known, 0) | {r["word"]: r["n"] for r in counts}


def held_notices(docs: DataFrame, notices=NOTICES, containment: float = 0.8) -> DataFrame:
    """Every notice that a text of ``docs (doc_id, text)`` holds: ``doc_id``, ``label`` and the largest
    ``share`` of the notice's words in one stretch."""
    parts = [(label, [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]) for label, text in notices]
    sets = [(label, set(words), math.ceil(SLACK * len(words))) for label, words in parts]
    known = sorted(set().union(*(words for _, words, _ in sets)))
    needed = [math.ceil(containment * len(words) - 1e-9) for _, words, _ in sets]
    step = max(length for _, _, length in sets)

    often = texts_with(docs, known)
    order = sorted(known, key=lambda w: (often[w], w))
    index = []
    for i, ((label, words, length), n) in enumerate(zip(sets, needed)):
        ranked = [w for w in order if w in words]
        index += [(w, i, label, length, n, len(ranked) - at, ranked) for at, w in enumerate(ranked[: len(ranked) - n + 1])]
    index = docs.sparkSession.createDataFrame(index, "word string, notice int, label string, length int, needed int, rest int, words array<string>")
    blocks = docs.where(F.col("text").isNotNull()).select("doc_id", F.explode(_blocks(F.col("text"), step)).alias("_block"))
    blocks = blocks.withColumn("_own", F.array_intersect(F.lit(order), "_block"))
    hits = blocks.where(F.size("_own") >= min(needed)).select("*", F.posexplode("_own").alias("_at", "word")).join(F.broadcast(index), "word")
    hits = hits.where((F.col("rest") >= F.col("needed")) & (F.size("_own") - F.col("_at") >= F.col("needed")))
    hits = hits.where(F.size(F.array_intersect("_own", "words")) >= F.col("needed"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_block") - F.col("length") + 1, F.lit(1)), F.lit(1))
    both = F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(F.slice("_block", i, F.col("length")), "words"))))
    found = hits.select("doc_id", "label", "needed", "words", both.alias("_both")).where(F.col("_both") >= F.col("needed"))
    return found.groupBy("doc_id", "label").agg(F.max(F.col("_both") / F.size("words")).alias("share"))


def scan(docs: DataFrame, notices=NOTICES, phrases=PHRASES, containment: float = 0.8) -> DataFrame:
    """Licence findings for each row of ``docs (doc_id, text)``.

    Returns what ``phrase_places`` does, with ``labels`` of phrases and notices together, both as
    sorted comma-joined text, and ``score``: 1 where a phrase stands, else the largest share of a
    notice found, else 0. Null and empty texts have no words and no labels. Rows with the same id
    share their notices. Other columns are left out.
    """
    found = held_notices(docs, notices, containment).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("label").alias("_labels"), F.max("share").alias("_share"))
    both = phrase_places(docs, phrases).join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    union = F.concat("base_labels", F.coalesce("_labels", F.array().cast("array<string>")))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0)))
    return both.select("doc_id", "n_words", "n_base", "first_word", "last_word", text(F.col("base_labels")).alias("base_labels"), text(union).alias("labels"), score.alias("score"))
