"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from roadpulse.llm import collocations
from roadpulse.llm.collocations import mine_collocations


def expected(rows, least, top):
    uses, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            uses.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    held = {key: n for key, n in uses.items() if n >= least and len(key[1]) > 1}
    found = {lang: [] for lang in total}
    for (lang, words), a in held.items():
        inside = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(n >= a and at == lang and len(longer) > len(words) and inside(longer) for (at, longer), n in held.items()):
            continue
        cuts = [(uses[lang, words[:k]], uses[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], start=1)
    )


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: few words, common pairs, odd characters, repeated rows, one word in a third of all places."""
    pick = random.Random(9)
    words = ["the"] * 6 + ["The", "new", "york", "times", "é", "\x01x", "\x00", "a b", "漢字", "of", "the new", "new york times", "ice cream van man"]
    ends = [" ", " ", " ", "  ", "\t", ". ", "\n", ", ", "\r\n", "!"]
    rows = [(pick.choice(["en", "en", "EN", "de", None, "und"]), "".join(pick.choice(words) + pick.choice(ends) for _ in range(pick.randint(0, 60)))) for _ in range(150)]
    return rows + rows[:20] + [("en", None), ("en", ""), ("fr", " . "), ("en", "the new york " * 400)]


@pytest.mark.parametrize("listed_words, scanned", [(500_000, 1 << 20), (6, 1), (1, 1 << 20)])
def test_equals_counting_every_phrase(spark, texts, monkeypatch, listed_words, scanned):
    monkeypatch.setattr(collocations, "SCANNED_WINDOWS", scanned)
    docs = spark.createDataFrame(texts, "lang string, text string")
    found = mine_collocations(docs, least=5, top=40, listed_words=listed_words)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(row) for row in found.collect()) == expected(texts, 5, 40)


def test_no_documents(spark, no_docs):
    assert mine_collocations(no_docs).collect() == []
