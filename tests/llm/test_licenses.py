"""Licence notices against a plain search of the words, and notices with changed words."""

from __future__ import annotations

import random
import re

from roadpulse.llm.licenses import LICENCE_NAMES, NOTICES, find_licences

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def words_of(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def places(text):
    """(label, first word) of every licence name, by comparing at each word."""
    words = words_of(text)
    return sorted(
        (label, at) for label, phrase in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()
    )


def found_in(spark, texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = sorted(find_licences(docs).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    return rows


def test_every_place_of_a_name(spark):
    pick = random.Random(11)
    parts = ["MIT", "License", "license", "Apache", "general", "public", "General-Public", "LICENSE,", "x", "é", "mit\nlicense", "licenses", "İ"]
    texts = [None, "", " ... ", "mit license", "summit license", "\x00mit\x00license"] + [
        " ".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(150)
    ]
    texts += [texts[10], "Apache License and the MIT License.\n" * 3000]
    for text, row in zip(texts, found_in(spark, texts)):
        names = sorted((found.label, found.start) for found in row.licences if found.notice < len(LICENCE_NAMES))
        assert names == places(text)
        assert row.n_words == len(words_of(text))


def test_notices_are_found_with_their_place_and_though_changed(spark):
    texts = [f"Some words before. {notice.wording.upper()}!" for notice in NOTICES]
    for notice, row in zip(NOTICES, found_in(spark, texts)):
        assert (notice.label, 3) in {(found.label, found.start) for found in row.licences}
        assert all(0 < found.share <= 1 for found in row.licences)
    changed = NOTICES[0].wording.replace("to any person obtaining a copy", "to all who get one")
    kept, lacking, *_ = found_in(spark, [changed, NOTICES[0].wording.replace("without restriction", "as agreed"), *["other words"] * 300])
    assert [found.label for found in kept.licences] == ["mit"]
    assert lacking.licences == []


def test_no_documents(spark, no_docs):
    assert find_licences(no_docs).collect() == []
