"""Licence notices in texts, found through a positional index of their rarest words.

Each notice of a fixed list is indexed by the places of its rarest words,
judged by how many documents hold them. A text's words are looked up there;
every hit says where the notice would begin. Where enough of a notice's words
agree on one beginning, its mandatory phrases are looked for in that stretch
of the text, and the notice is reported if all stand there.

A text is scanned in one pass of DataFrame expressions, without a join or a
shuffle. The index has one entry for a few words of each notice, whatever the
corpus holds.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of each notice, so many of its rarest words are indexed: the fewest in any case, the others if few documents hold them.
FEWEST_INDEXED, MOST_INDEXED, RARE_SHARE = 4, 8, 0.01
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its wording in lower case, and the phrases that must stand in it."""

    label: str
    wording: str
    phrases: tuple[str, ...]

    @property
    def words(self) -> list[str]:
        return self.wording.split(" ")


def names(label: str, phrase: str) -> Notice:
    """A short phrase that counts only as it is."""
    return Notice(label, phrase, (phrase,))


LICENCE_NAMES = (
    names("mit", "mit license"),
    names("apache", "apache license"),
    names("gpl", "general public license"),
)

#: The opening or decisive sentence of well-known public licences.
NOTICES = (
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        ("hereby granted free of charge", "without restriction"),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("with or without fee",),
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
        ("source and binary forms", "following conditions are met"),
    ),
    Notice(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at http www "
        "apache org licenses license 2 0",
        ("in compliance with the license", "apache org licenses"),
    ),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation",
        ("redistribute it and or modify it", "general public license"),
    ),
    Notice(
        "lgpl",
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by "
        "the free software foundation",
        ("lesser general public license",),
    ),
    Notice(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ("mozilla public license",),
    ),
    Notice("cc-by", "licensed under cc by 4 0", ("cc by 4 0",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
    Notice("cc0", "cc0 1 0 universal public domain dedication", ("cc0 1 0",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)


def text_words(text: Column | str) -> Column:
    """Words of a text with A-Z as a-z: runs of letters, digits and characters beyond ASCII. Null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), _CAPITALS + _BETWEEN, _CAPITALS.lower() + " " * len(_BETWEEN))
    return F.array_remove(F.split(plain, " "), "")


def document_counts(docs: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """How many documents hold each of the given words; the empty word counts all documents."""
    listed = F.split(F.lit(" ".join(words)), " ")
    # explode() would add a filter on the array's size, for which Spark splits the text once more
    held = docs.select(F.explode_outer(F.array_append(F.array_intersect(text_words("text"), listed), F.lit(""))).alias("word"))
    return {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}


def _index(notices: Sequence[Notice], documents: dict[str, int]) -> tuple[dict[str, list[dict]], list[dict]]:
    """Postings of each notice's rarest words, and what to check once a notice's place is known.

    A notice that is its own mandatory phrase needs its rarest word only, as
    the whole phrase is compared at every hit. Others need two words that agree.
    """
    postings, checks = {}, []
    held = lambda word: documents.get(word, 0)
    for number, notice in enumerate(notices):
        words, exact = notice.words, notice.phrases == (notice.wording,)
        rarest = sorted(set(words), key=lambda word: (held(word), words.index(word)))[: 1 if exact else MOST_INDEXED]
        rarest = [word for k, word in enumerate(rarest) if k < FEWEST_INDEXED or held(word) <= RARE_SHARE * held("")]
        for word in rarest:
            postings.setdefault(word, []).append({"notice": number, "place": words.index(word)})
        checks.append(
            {
                "label": notice.label,
                "indexed": len(rarest),
                "needed": min(2, len(rarest)),
                "length": len(words),
                "slack": 0 if exact else len(words) // 4,
                "phrases": [f" {phrase} " for phrase in notice.phrases],
            }
        )
    return postings, checks


def find_licences(docs: DataFrame, notices: Sequence[Notice] = LICENCE_NAMES + NOTICES) -> DataFrame:
    """``docs`` (``text``, ...) with ``n_words`` and ``licences``, the notices found in the whole text.

    An entry of ``licences`` has the notice's number in ``notices``, its
    ``label``, the place of its first word (``start``, from 0; negative if the
    notice's beginning is missing) and the ``share`` of its indexed words found
    at their places. Entries are ordered by notice and start. A null or empty
    text has none. Each row is judged by its text alone, so repeated rows get
    equal entries. Columns of ``docs`` named like the added ones are replaced;
    all others stay. Store the result before filtering on ``licences``: Spark
    would scan the texts again for the filter.
    """
    postings, checks = _index(notices, document_counts(docs, sorted({word for notice in notices for word in notice.words})))
    places = F.from_json(F.lit(json.dumps(postings)), "map<string, array<struct<notice: int, place: int>>>")
    check = F.from_json(
        F.lit(json.dumps(checks)),
        "array<struct<label: string, indexed: int, needed: int, length: int, slack: int, phrases: array<string>>>",
    )
    of = lambda hit: F.get(check, hit["notice"])
    begins = lambda word: F.transform(
        F.element_at(places, word["word"]), lambda p: F.struct(p["notice"].alias("notice"), (word["at"] - p["place"]).alias("start"))
    )
    at = lambda i: F.get("_hits", i)

    docs = docs.withColumn("_words", text_words("text"))
    docs = docs.withColumn("_rare", F.array_intersect("_words", F.split(F.lit(" ".join(postings)), " ")))
    placed = F.transform("_words", lambda word, i: F.struct(word.alias("word"), i.alias("at")))
    rare = F.filter(placed, lambda word: F.array_contains("_rare", word["word"]))
    docs = docs.withColumn("_hits", F.when(F.size("_rare") > 0, F.sort_array(F.flatten(F.transform(rare, begins)))))
    # equal hits are neighbours now: a place is agreed on if the hit that completes the needed number is the same
    agreed = F.filter("_hits", lambda hit, i: (at(i + of(hit)["needed"] - 1) == hit) & ~F.coalesce(at(i - 1) == hit, F.lit(False)))
    docs = docs.withColumn("_agreed", F.when(F.size("_hits") > 0, agreed))

    def stretch(hit: Column) -> Column:
        first = F.greatest(hit["start"] - of(hit)["slack"], F.lit(0))
        length = hit["start"] + of(hit)["length"] + of(hit)["slack"] - first
        return F.concat(F.lit(" "), F.array_join(F.slice("_words", first + 1, length), " "), F.lit(" "))

    stands = lambda hit: F.forall(of(hit)["phrases"], lambda phrase: F.contains(stretch(hit), phrase))
    same = lambda hit: F.size(F.filter(F.slice("_hits", F.array_position("_hits", hit).cast("int"), MOST_INDEXED), lambda h: h == hit))
    entry = lambda hit: F.struct(
        hit["notice"].alias("notice"), of(hit)["label"].alias("label"), hit["start"].alias("start"), (same(hit) / of(hit)["indexed"]).alias("share")
    )
    none = F.array().cast("array<struct<notice: int, label: string, start: int, share: double>>")
    found = F.when(F.size("_agreed") > 0, F.transform(F.filter("_agreed", stands), entry))
    docs = docs.withColumns({"n_words": F.size("_words").cast("long"), "licences": F.coalesce(found, none)})
    return docs.drop("_words", "_rare", "_hits", "_agreed")
