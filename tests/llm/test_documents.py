"""Operators over documents against brute-force versions and exact round trips."""

from __future__ import annotations

import json
import math
import re
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm import likelihood, mixing, quality, shards, token_files, toxicity, word_pieces
from roadpulse.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = WORD.findall(text or "")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, size):
    sets = {i: _shingles(t, size) for i, t in rows}
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = component[j], component[i]
                component = {k: min(old, new) if c in (old, new) else c for k, c in component.items()}
    got = near_duplicates(docs, size).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_quality_counts(docs, rows, spark):
    got = {r.doc_id: r for r in quality.judge_quality(docs, docs.where("doc_id <= 40").select("doc_id")).collect()}
    for i, text in rows:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {p for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        assert (got[i].n_dup_lines, got[i].n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert got[i].base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert all(got[i].kept for i in range(1, 41))


def test_quality_tells_plain_words_apart(spark):
    """Prose and keyword lists are made up for the test, all in lower-case words without marks."""
    pick = random.Random(7)
    prose = "the river ran past old houses and people walked along it in evening light while boats came home".split()
    spam = "cheap pills casino bonus free loans click winner deal offer discount credit rates best online buy now".split()
    texts = [(i, " ".join(pick.choices(spam if i % 4 == 0 else prose, k=120))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    judged = quality.judge_quality(docs, docs.where("doc_id < 100 and doc_id % 4 != 0").select("doc_id")).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in judged)


def test_mix_reaches_targets(docs, rows):
    mixed = mixing.mix_sources(docs).collect()
    by_source: dict = {}
    for r in mixed:
        assert r.size == len(WORD.findall(r.text or "")) and 0 <= r.copies <= 2
        by_source.setdefault(r.source, []).append(r)
    assert len(mixed) == len(rows)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    for group in by_source.values():
        assert group[0].source_size == sum(r.size for r in group) and group[0].target <= 2 * group[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in group) - group[0].target) <= max(r.size for r in group)


def test_shards_hold_every_document_once(docs, rows, scratch):
    got = shards.write_shards(docs, f"{scratch}/shards", shards=4, bucket_bytes=20_000).collect()
    assert sorted((r.doc_id, r.text) for r in got) == rows if None not in dict(rows).values() else len(got) == len(rows)
    places = {k: sorted(r.slot for r in got if r.shard == k) for k in range(4)}
    assert all(slots == list(range(len(slots))) for slots in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1


def test_encoding_equals_the_tokenizer(docs, rows, vocabulary_path):
    tokenizer, vocabulary = Tokenizer.from_file(vocabulary_path), word_pieces.read_vocabulary(vocabulary_path)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    encoded = {r.doc_id: r.token_ids for r in word_pieces.encode_documents(docs, vocabulary).collect()}
    assert encoded == expected
    pieces = word_pieces.WordPieces(vocabulary)
    for ids in expected.values():
        assert pieces.decode(np.array(ids, np.uint32)) == tokenizer.decode(ids, skip_special_tokens=False)


def test_encoded_documents_decode_again(docs, rows, vocabulary_path):
    tokenizer, vocabulary = Tokenizer.from_file(vocabulary_path), word_pieces.read_vocabulary(vocabulary_path)
    decoded = word_pieces.decode_documents(word_pieces.encode_documents(docs, vocabulary).select("doc_id", "token_ids"), vocabulary)
    expected = {i: tokenizer.decode(tokenizer.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False) for i, t in rows}
    assert {r.doc_id: r.decoded for r in decoded.collect()} == expected


def test_words_merged_side_by_side_equal_single_ones(vocabulary_path):
    pieces = word_pieces.WordPieces(word_pieces.read_vocabulary(vocabulary_path))
    pick = random.Random(3)
    words = ["".join(pick.choices("aeinrst", k=k)) for k in (1, 2, 3, 4, 7, 8, 31, 32, 62, 63, 64, 65, 500) for _ in range(9)]
    symbols = [[*map(int, pieces.inner[[*map(ord, word)]])] for word in words]
    together = pieces.tree.merge_all(np.concatenate(symbols), np.array([*map(len, words)]))
    assert together == [pieces.tree.merge(s) for s in symbols]
    assert pieces.tree.merge_all(np.zeros(0, np.int64), np.zeros(0, np.int64)) == []


def test_token_files_read_back(docs, rows, vocabulary_path):
    tokenizer, vocabulary = Tokenizer.from_file(vocabulary_path), word_pieces.read_vocabulary(vocabulary_path)
    got = {r.doc_id: r for r in token_files.token_file_digests(token_files.write_token_files(docs, vocabulary, 2)).collect()}
    start = 0
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


class _Counted:
    """A tokenizer that counts the strings it is asked to encode."""

    def __init__(self, tokenizer):
        self.tokenizer, self.model, self.asked = tokenizer, self, 0

    def encode_batch_fast(self, texts, **options):
        self.asked += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)

    def tokenize(self, word):
        self.asked += 1
        return self.tokenizer.model.tokenize(word)


def test_token_files_merge_a_word_once_whatever_marks_it_has(vocabulary_path):
    encoder = token_files._Encoder(word_pieces.read_vocabulary(vocabulary_path))
    encoder.tokenizer = counted = _Counted(encoder.tokenizer)
    words, marks = ["river", "\u00e9t\u00e9", "stra\u00dfe", "boats"], ["", ",", ".", "!", "?", ";", ":", ")"]
    runs = [form + mark for word in words for form in (word, word.capitalize(), word.upper()) for mark in marks]
    encoder.encode(pa.array([" ".join(runs)]))
    assert counted.asked <= len(words) + len(marks) + 1


def test_token_files_split_runs_as_the_tokenizer_does(vocabulary_path):
    """The runs are made up for the test: every mix of letters, marks and digits, some beyond the plain ones."""
    tokenizer, pick = Tokenizer.from_file(vocabulary_path), random.Random(5)
    letters = [chr(c) for c in range(33, 0x180)] + ["\u0301", "\u0331", "\u00a0", "\u03a3", "\u4e2d", "\u2019", "<|endoftext|>"]
    parts = letters + ["'s", "'LL", "'t", "'", "S"] * 20
    texts = ["", *letters, *("".join(pick.choices(parts, k=pick.randint(2, 9))) for _ in range(5000)), ""]
    ids, ends = token_files._Encoder(word_pieces.read_vocabulary(vocabulary_path)).encode(pa.array(texts))
    for text, start, end in zip(texts, [0, *ends], ends):
        assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, width), width, 130, 777) == ids[130:777]).all()


def test_toxicity_finds_planted_words(spark):
    """The insults are made-up words; every third document holds one."""
    texts = [(i, f"plain words number {i} again and again" + (" you blargh" if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame([*texts, (300, None), (301, "Blargh!")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 3 == 0 and r.doc_id < 300 or r.doc_id == 301) for r in scored)


def test_likelihood_counts_and_is_finite(docs, rows, vocabulary_path):
    scored = likelihood.score_texts(docs.withColumn("training", F.col("doc_id") % 2 == 0), word_pieces.read_vocabulary(vocabulary_path))
    tokens = {i: [*(s.lower() for s in WORD.findall(t or "")), ""] for i, t in rows if i != 67}
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == len(rows) and all(np.isfinite(r.score) and r.score < 0 for r in got.values())
    assert all(got[i].n_tokens == len(t) for i, t in tokens.items())


def test_base_score_equals_brute_force(spark, vocabulary_path):
    texts = ["one two Two\tthree", "two four", "", None, "five \u00c9t\u00e9 one", "two \u00a0 six"]
    docs = spark.createDataFrame([(i, text, i not in (2, 5)) for i, text in enumerate(texts)], "doc_id long, text string, training boolean")
    tokens = [[*(word.lower() if word.isascii() else word for word in WORD.findall(text or "")), None] for text in texts]
    seen = Counter(token for i in (0, 1, 3, 4) for token in tokens[i])
    total = seen.total()
    for row in likelihood.score_texts(docs, word_pieces.read_vocabulary(vocabulary_path)).collect():
        of = tokens[row.doc_id]
        base = sum(math.log10((seen[token] + 1) / (total + len(seen) + 1)) for token in of)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(of), sum(token in seen for token in of), total)
        assert row.base_score == pytest.approx(base)


def test_repeated_rows_have_equal_likelihoods(spark, vocabulary_path, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", 2)
    rows = [(1, "one two three two", True), (2, "five six seven", True), (2, "five six seven", True), (3, "five six seven", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    scored = likelihood.score_texts(docs, word_pieces.read_vocabulary(vocabulary_path)).where("doc_id > 1").collect()
    assert len(scored) == 3 and {r.n_known for r in scored} == {4}
    assert [r.score for r in scored] == pytest.approx([scored[0].score] * 3)


def test_subword_lattice_adds_up_all_segmentations():
    pieces = [(b"a", False), (b"b", False), (b"ab", False), (b"a", True), (b"b", True), (b"ab", True)]
    chance = np.array([0.1, 0.2, 0.1, 0.2, 0.3, 0.1])
    lattice = likelihood.PieceFinder(pieces).lattice(pa.array([b"abab", b"ab"]))
    inner, final = {b"a": 0.1, b"b": 0.2, b"ab": 0.1}, {b"b": 0.3, b"ab": 0.1}
    start = inner[b"a"] * inner[b"b"] + inner[b"ab"]
    ending = inner[b"a"] * final[b"b"] + final[b"ab"]
    assert np.exp(lattice.log_probability(np.log(chance))) == pytest.approx([start * ending, ending])


def test_long_words_and_pieces_are_spelled_whole(vocabulary_path):
    vocabulary = word_pieces.read_vocabulary(vocabulary_path)
    assert len(likelihood.vocabulary_pieces(vocabulary)) == len(json.loads(vocabulary)["model"]["vocab"])
    pieces = [(b"a", False), (b"a" * 13, False), (b"a", True), (b"a" * 70, True)]
    chance, sums = np.array([0.4, 0.2, 0.3, 0.1]), [1.0]
    for end in range(1, 100):
        sums.append(0.4 * sums[end - 1] + (0.2 * sums[end - 13] if end >= 13 else 0))
    for size in (20, 64, 65, 100):
        lattice = likelihood.PieceFinder(pieces).lattice(pa.array([b"a" * size]))
        expected = 0.3 * sums[size - 1] + (0.1 * sums[size - 70] if size >= 70 else 0)
        assert np.exp(lattice.log_probability(np.log(chance))[0]) == pytest.approx(expected)
        assert lattice.expected_uses(np.log(chance), np.array([True])) @ [1, 13, 1, 70] == pytest.approx(size)


def test_empty_tables(no_docs, vocabulary_path, scratch):
    vocabulary = word_pieces.read_vocabulary(vocabulary_path)
    labels = no_docs.select("doc_id", F.lit(1).alias("toxic"))
    results = [
        near_duplicates(no_docs),
        quality.judge_quality(no_docs, no_docs),
        mixing.mix_sources(no_docs),
        shards.write_shards(no_docs, f"{scratch}/none"),
        word_pieces.encode_documents(no_docs, vocabulary),
        token_files.token_file_digests(token_files.write_token_files(no_docs, vocabulary, 2)),
        toxicity.score_toxicity(no_docs, toxicity.learn_toxicity(no_docs, labels)),
        likelihood.score_texts(no_docs.withColumn("training", F.lit(True)), vocabulary),
    ]
    assert [df.count() for df in results] == [0] * len(results)
