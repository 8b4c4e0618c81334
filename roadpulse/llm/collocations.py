"""Word sequences that occur together more often than their parts would by chance.

Every place in the texts gives one window: its word and up to four that follow.
Sorted, windows that begin alike are neighbours, so a single scan of that
stream counts all phrases of one to five words. Spark sorts it by ranges, which
also divides phrases that begin with a very common word or pair. The counts are
then read in two orders, by the first and by the last words of each phrase, and
merge-joined with themselves: for the two parts of every cut, and for the
phrases that are one word longer.

In the windows a word is a number in the list of the most frequent words, which
has a fixed greatest size. Phrases with other words are counted by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.intermediates import written
from roadpulse.llm.word_hashes import SPACES, HashIndex, Words, mix, split_words, text_slices

LONGEST = 5
#: Twenty bits hold a word's number; 0 stands for no word.
LISTED_WORDS = 500_000
COUNT_BYTES = 6 << 20
SCANNED_WINDOWS = 1 << 20

_BITS = 20
_USES_BITS = 24
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = SPACES | _BREAKS


def _pieces_and_keys(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Words of a slice of documents, each one's piece, its 64-bit key in its language, and the languages."""
    words = split_words(batch["text"], _BETWEEN)
    marks = np.searchsorted(np.flatnonzero(_BREAKS[words.data]), words.begins)
    texts = np.repeat(np.arange(batch.num_rows), np.diff(words.starts))
    langs = batch["lang"].dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big") for lang in langs.dictionary.to_pylist()]
    keys = mix(words.hashes ^ np.array(seeds, np.uint64)[langs.indices.to_numpy()[texts]])
    return words, marks + texts * (len(words.data) + 1), keys, langs.take(pa.array(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of the distinct words of each slice; a null word has the uses of all words of its language."""
    for batch in text_slices(batches, "text", COUNT_BYTES):
        words, _, keys, langs = _pieces_and_keys(batch)
        which, keys = pd.factorize(keys)
        first, uses = np.zeros(len(keys), np.int64), np.bincount(which, minlength=len(keys))
        first[which] = np.arange(len(which))
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(first)).dictionary_decode(), pa.array(keys.view(np.int64)), words.spelled(first), pa.array(uses)],
            names=["lang", "key", "word", "uses"],
        )
        totals = pc.value_counts(langs.dictionary_decode())
        none = pa.nulls(len(totals))
        yield pa.RecordBatch.from_arrays(
            [totals.field("values"), none.cast(pa.int64()), none.cast(pa.binary()), totals.field("counts")], names=["lang", "key", "word", "uses"]
        )


def _windows(listed):
    """Arrow function: the windows of listed words as (first three, last two and uses), each distinct one once a slice."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(listed.value)
        for batch in text_slices(batches, "text", COUNT_BYTES):
            _, pieces, keys, _ = _pieces_and_keys(batch)
            numbers = index.find(keys).astype(np.int64) + 1
            for at in range(0, len(numbers), 1 << (_USES_BITS - 1)):
                yield _packed_windows(numbers, pieces, at, min(len(numbers), at + (1 << (_USES_BITS - 1))))

    return windows


def _packed_windows(numbers: np.ndarray, pieces: np.ndarray, start: int, end: int) -> pa.RecordBatch:
    places = np.arange(start, end)[numbers[start:end] > 0]
    head, tail, open_ = numbers[places] << 2 * _BITS, np.zeros(len(places), np.int64), np.ones(len(places), bool)
    for k in range(1, LONGEST):
        next_ = np.minimum(places + k, len(numbers) - 1)
        open_ &= (places + k < len(numbers)) & (pieces[next_] == pieces[places]) & (numbers[next_] > 0)
        part = np.where(open_, numbers[next_], 0)
        if k < 3:
            head |= part << (2 - k) * _BITS
        else:
            tail |= part << (4 - k) * _BITS
    order = np.argsort(head)
    head, tail = head[order], tail[order]
    same = head[1:] == head[:-1]
    ties = np.flatnonzero(np.append(same, False) | np.append(False, same)[: len(head)]) if len(head) else order
    tail[ties] = tail[ties][np.lexsort((tail[ties], head[ties]))]
    new = np.flatnonzero(np.append(True, ~same | (tail[1:] != tail[:-1]))[: len(head)])
    uses = np.diff(np.append(new, len(head)))
    return pa.RecordBatch.from_arrays([pa.array(head[new]), pa.array(tail[new] << _USES_BITS | uses)], names=["head", "tail"])


def _prefix_counts(least: int):
    """Arrow function over sorted windows: uses of every phrase that begins a window.

    A phrase whose windows all lie inside one run is counted in full, and left
    out if it is too rare. Those at a run's edges may go on in the next run and
    are always given; the caller adds them up.
    """

    def count(head: np.ndarray, tail: np.ndarray) -> pa.RecordBatch:
        sums = np.concatenate([[0], np.cumsum(tail & ((1 << _USES_BITS) - 1))])
        words, found = (head, tail >> _USES_BITS), []
        for length in range(1, LONGEST + 1):
            cut = (max(0, 3 - length) * _BITS, min(2, LONGEST - length) * _BITS)
            first, last = (part >> bits << bits for part, bits in zip(words, cut))
            new = np.flatnonzero((first[1:] != first[:-1]) | (last[1:] != last[:-1])) + 1
            starts, ends = np.append(0, new), np.append(new, len(head))
            uses = sums[ends] - sums[starts]
            final = (first if length <= 3 else last)[starts] >> cut[length > 3] & ((1 << _BITS) - 1)
            keep = (final > 0) & ((uses >= least) | (starts == 0) | (ends == len(head)))
            found.append((first[starts[keep]], last[starts[keep]], uses[keep]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], names=["head", "tail", "uses"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, rows = [], 0
        for batch in batches:
            run.append(batch)
            rows += batch.num_rows
            if rows >= SCANNED_WINDOWS:
                yield count(*_columns(run))
                run, rows = [], 0
        if rows:
            yield count(*_columns(run))

    return scan


def _columns(run: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([batch[name].to_numpy() for batch in run]) for name in ("head", "tail"))


def _spelled(words):
    """Arrow function: phrases of word numbers as (lang, phrase, length)."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, texts = words.value
        for batch in batches:
            head, tail = (batch[name].to_numpy() for name in ("head", "tail"))
            numbers = [head >> 2 * _BITS, head >> _BITS, head, tail >> _BITS, tail]
            numbers = [of & ((1 << _BITS) - 1) for of in numbers]
            parts = [texts.take(pa.array(of - 1, mask=of == 0)) for of in numbers]
            phrase = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
            length = sum((of > 0).astype(np.int32) for of in numbers)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(numbers[0] - 1)), phrase, pa.array(length), batch["uses"]], names=["lang", "phrase", "length", "uses"])

    return spell


def _unlisted_phrases(listed):
    """Arrow function: every phrase that holds a word outside the list, by its text; each occurrence once."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(listed.value)
        for batch in text_slices(batches, "text"):
            words, pieces, keys, langs = _pieces_and_keys(batch)
            places, before = np.flatnonzero(index.find(keys) < 0), -1
            near = np.unique(np.clip(places[:, None] + np.arange(1 - LONGEST, LONGEST), 0, max(0, len(keys) - 1)))
            text = dict(zip(near.tolist(), words.spelled(near).cast(pa.string()).to_pylist()))
            piece, of, found, lengths = dict(zip(near.tolist(), pieces[near].tolist())), [], [], []
            for place in places.tolist():
                for start in range(max(before + 1, place - LONGEST + 1), place + 1):
                    if piece[start] == piece[place]:
                        for end in range(place, min(start + LONGEST, len(keys))):
                            if piece[end] != piece[place]:
                                break
                            of.append(place)
                            found.append(" ".join([text[k] for k in range(start, end + 1)]))
                            lengths.append(end - start + 1)
                before = place
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(of, pa.int64())).dictionary_decode(), pa.array(found, pa.string()), pa.array(lengths, pa.int32())],
                names=["lang", "phrase", "length"],
            )

    return phrases


def phrase_counts(docs: DataFrame, least: int = 100, listed_words: int = LISTED_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words used at least ``least`` times, and the words of each language.

    Returns (``lang``, ``phrase``, ``length``, ``uses``) and (``lang``, ``n``).
    See ``mine_collocations`` for what counts as a word and a phrase.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = docs.mapInArrow(_count_words, "lang string, key long, word binary, uses long").groupBy("lang", "key", "word")
    words = written(words.agg(F.sum("uses").alias("uses")).where(F.col("word").isNull() | (F.col("uses") >= least)), "frequent-words")
    totals = words.where("word is null").select("lang", F.col("uses").alias("n"))
    top = words.where("word is not null").orderBy(F.desc("uses"), "lang", "word").limit(listed_words + 1).toArrow().combine_chunks()
    complete, top = len(top) <= listed_words, top[:listed_words]
    listed = spark.sparkContext.broadcast(top["key"].to_numpy().view(np.uint64))
    names = spark.sparkContext.broadcast(tuple(top[name].cast(pa.string()).combine_chunks() for name in ("lang", "word")))

    windows = docs.mapInArrow(_windows(listed), "head long, tail long").repartitionByRange("head", "tail").sortWithinPartitions("head", "tail")
    counts = windows.mapInArrow(_prefix_counts(least), "head long, tail long, uses long").groupBy("head", "tail").agg(F.sum("uses").alias("uses"))
    found = counts.where(F.col("uses") >= least).mapInArrow(_spelled(names), "lang string, phrase string, length int, uses long")
    if not complete:
        others = docs.mapInArrow(_unlisted_phrases(listed), "lang string, phrase string, length int")
        others = others.groupBy("lang", "phrase", "length").agg(F.count("*").alias("uses"))
        found = found.unionByName(others.where(F.col("uses") >= least))
    return written(found, "phrase-counts"), totals


def mine_collocations(docs: DataFrame, least: int = 100, top: int = 2000, listed_words: int = LISTED_WORDS) -> DataFrame:
    """The ``top`` collocations of each ``lang`` in ``docs`` (``lang``, ``text``).

    Words are runs without white space; A-Z count as a-z, and no phrase crosses
    a line end or one of ``.,;:!?``. A phrase of two to five words used ``a``
    times, at least ``least``, is cut where ``1000 * a * n / (l * r)`` is
    lowest, rounded down, and leftmost among equals: ``l`` and ``r`` are the
    uses of its parts, ``n`` all words of the language. Phrases that occur
    only inside one longer phrase are left out. Ordered by score, uses and
    phrase. A null ``lang`` is ``und``, a null text is empty. Repeated rows
    count as often as they stand there.
    """
    counts, totals = phrase_counts(docs, least, listed_words)
    phrases = counts.where("length > 1").join(totals, "lang").withColumn("words", F.split("phrase", " "))
    words = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"first": words(F.lit(1), F.col("k")), "rest": words(F.col("k") + 1, F.col("length"))}).drop("words", "length")
    for part, uses in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("uses").alias(uses)).hint("merge"), ["lang", part])
    exact = lambda number: f"cast({number} as decimal(19, 0))"
    score = F.expr(f"({exact('1000 * uses')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    lowest = cuts.groupBy("lang", "phrase", "uses", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # a phrase within one two words longer is also within one a single word longer
    shorter = F.array(words(F.lit(1), F.col("length") - 1), words(F.lit(2), F.col("length") - 1))
    longer = phrases.where("length > 2").select("lang", F.explode(shorter).alias("phrase"), "uses")
    longer = longer.groupBy("lang", "phrase").agg(F.max("uses").alias("longer_uses"))
    own = lowest.join(longer.hint("merge"), ["lang", "phrase"], "left").where("longer_uses is null or longer_uses < uses")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    own = own.select("lang", "phrase", F.col("uses").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
