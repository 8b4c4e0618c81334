"""Likelihood of texts under a word model that spells unseen words with subwords.

The pieces of an existing BPE vocabulary are the edges of a lattice over the
bytes of a word: a path is a segmentation into inner pieces and one final
piece. A unigram score per piece weights the paths, and a forward recursion in
log space adds up all of them, which gives the word's marginal probability.
The scores are fitted to the distinct words of the training texts by a few
rounds of expectation maximisation. The edges are found once and stored; each
round only adds them up.

A text is words, each followed by the next, and one end. With ``c`` uses of a
word among ``N`` training tokens and the lattice's probability ``p``, a word
has probability ``(c + S * p) / (N + S)``, where ``S`` is the number of words
seen once: the better the training texts cover the language, the less is left
to the lattice.

The ``FREQUENT_WORDS`` most frequent words go to every task as one table of
fixed size. All other words are joined with the full vocabulary by hash.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.intermediates import written
from roadpulse.llm.word_hashes import HashIndex, mix, split_words, text_slices

FREQUENT_WORDS = 500_000
FITTING_ROUNDS = 3
COUNT_BYTES = 16 << 20
#: Most bytes of words in one block of lattices, and about how many bytes of blocks a task reads at once.
LATTICE_BYTES = 1 << 18
LATTICE_FILE_BYTES = 16 << 20

#: What is stored of each block of lattices: totals of the words' uses, and arrays with their types.
_TOTALS = ("all_uses", "used_words", "words_used_once")
_ARRAYS = {"hash": np.int64, "uses": np.int64, "lengths": np.int32, "arriving": np.uint16, "piece": np.int32}

_BYTE = np.uint64(0x100000001B3)
_FINAL = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(vocabulary: str) -> list[tuple[bytes, bool]]:
    """The pieces of a byte-level ``tokenizers`` BPE file as (bytes, whether it ends a word)."""
    model = json.loads(vocabulary)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    suffix = model["end_of_word_suffix"]
    pieces = [(name.removesuffix(suffix), name.endswith(suffix)) for name in model["vocab"]]
    return [(bytes(spelled[c] for c in name), final) for name, final in pieces if name]


class Lattice:
    """All segmentations of several words, as edges between places.

    The words lie longest first. Place ``starts[k] + w`` is the one after ``k``
    bytes of word ``w``, so a step from one ``k`` to the next covers one range
    of places, and every edge comes after those that lead to its source.
    ``piece`` names the piece of each edge, sorted by the place where it ends;
    ``arriving`` is the number of edges that end at each place. The length of
    its piece tells where an edge begins.
    """

    def __init__(self, lengths: np.ndarray, arriving: np.ndarray, piece: np.ndarray, piece_lengths: np.ndarray):
        self.lengths, self.arriving, self.piece, self.starts = lengths, arriving, piece, _place_starts(lengths)
        self.ends = self.starts[lengths] + np.arange(len(lengths))
        after = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        self.target = target = np.repeat(np.arange(len(arriving)), arriving)
        after = after[target]
        self.source = target - self.starts[after] + self.starts[after - piece_lengths[piece]]
        self.first = np.flatnonzero(np.diff(target, prepend=-1))
        self.many = np.diff(self.first, append=len(target))
        edges, places = np.searchsorted(target, self.starts), np.searchsorted(target[self.first], self.starts)
        self.steps = [*zip(edges[1:].tolist(), edges[2:].tolist(), places[1:].tolist(), places[2:].tolist())]

    def _forward(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithm of the summed weights of all paths to each place, and over each edge."""
        sums, paths = np.full(self.starts[-1], -np.inf), scores[self.piece]
        sums[: len(self.lengths)] = 0
        with np.errstate(divide="ignore"):
            for start, end, first, last in self.steps:
                if start == end:
                    continue
                paths[start:end] += sums[self.source[start:end]]
                path, opens = paths[start:end], self.first[first:last] - start
                most = np.maximum(np.maximum.reduceat(path, opens), -1e300)
                weights = np.exp(path - np.repeat(most, self.many[first:last]))
                sums[self.target[self.first[first:last]]] = most + np.log(np.add.reduceat(weights, opens))
        return sums, paths

    def log_probability(self, scores: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each word, given that of each piece."""
        return self._forward(scores)[0][self.ends]

    def expected_uses(self, scores: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """How often each piece is used in the ``counted`` words, averaged over their segmentations."""
        sums, paths = self._forward(scores)
        uses, passed = np.exp(paths - np.maximum(sums, -1e300)[self.target]), np.zeros(len(sums))
        passed[self.ends] = counted
        for start, end, _, _ in reversed(self.steps):
            uses[start:end] *= passed[self.target[start:end]]
            np.add.at(passed, self.source[start:end], uses[start:end])
        return np.bincount(self.piece, uses, len(scores))


def _place_starts(lengths: np.ndarray) -> np.ndarray:
    """First place after each number of bytes, for words sorted from the longest; then the number of places."""
    reached = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0) + 1))
    return np.concatenate([[0], np.cumsum(reached)])


class PieceFinder:
    """Finds the pieces of a vocabulary in words."""

    def __init__(self, pieces: list[tuple[bytes, bool]]):
        keys = np.zeros(len(pieces), np.uint64)
        for k, (piece, final) in enumerate(pieces):
            key = 0
            for byte in piece:
                key = (key * int(_BYTE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
            keys[k] = (key + final * int(_FINAL)) & 0xFFFFFFFFFFFFFFFF
        self.index = HashIndex(mix(keys))
        self.lengths = np.array([len(piece) for piece, _ in pieces])

    def lattice(self, words: pa.Array) -> Lattice:
        """The lattice of binary ``words``, which are sorted from the longest and not empty."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        values = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64) + np.uint64(1)
        lengths = np.diff(offsets)
        starts, word = _place_starts(lengths), np.repeat(np.arange(len(words)), lengths)
        before = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], lengths)
        left = np.repeat(lengths, lengths) - before
        at, key, found, used = np.arange(len(values)), np.zeros(len(values), np.uint64), [], frozenset(self.lengths.tolist())
        for length in range(1, max(used, default=0) + 1):
            more = left[at] >= length
            at = at[more]
            key = key[more] * _BYTE + values[at + (length - 1)]
            if length in used:
                piece = self.index.find(mix(key + (left[at] == length) * _FINAL))
                there = piece >= 0
                begin, piece = at[there], piece[there]
                found.append((starts[before[begin] + length] + word[begin], piece))
        target, piece = (np.concatenate(part) for part in zip(*found))
        arriving = np.bincount(target, minlength=starts[-1])
        return Lattice(lengths, arriving, piece[np.argsort(target, kind="stable")], self.lengths)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice of documents with their uses in training documents."""
    for batch in text_slices(batches, "text", COUNT_BYTES):
        words = split_words(batch["text"])
        training = np.repeat(batch["training"].to_numpy(zero_copy_only=False), np.diff(words.starts))
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        uses = np.bincount(which, training, len(hashes)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), words.spelled(first), pa.array(uses)], names=["hash", "word", "uses"])


def _find_lattices(pieces: list[tuple[bytes, bool]]):
    """Arrow function: the lattices of blocks of words, with the words' hashes and uses and the totals of each block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PieceFinder(pieces)
        for batch in text_slices(batches, "word", LATTICE_BYTES):
            batch = batch.take(pc.sort_indices(pc.binary_length(batch["word"]), [("", "descending")]))
            lattice, uses = finder.lattice(batch["word"]), batch["uses"].to_numpy()
            totals = [int(uses.sum()), int((uses > 0).sum()), int((uses == 1).sum())]
            arrays = zip([batch["hash"].to_numpy(), uses, lattice.lengths, lattice.arriving, lattice.piece], _ARRAYS.values())
            stored = [pa.array([of]) for of in totals + [values.astype(kind).tobytes() for values, kind in arrays]]
            yield pa.RecordBatch.from_arrays(stored, names=[*_TOTALS, *_ARRAYS])

    return find


def _lattices(batches: Iterator[pa.RecordBatch], piece_lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, Lattice]]:
    """Hashes, uses and lattice of each stored block of words."""
    for batch in batches:
        for row in range(batch.num_rows):
            arrays = [np.frombuffer(batch[name][row].as_buffer(), of) for name, of in _ARRAYS.items()]
            yield arrays[0], arrays[1], Lattice(*arrays[2:], piece_lengths)


def _fit_pieces(lattices: DataFrame, lengths: np.ndarray) -> np.ndarray:
    """Log-probability of each piece, fitted to the distinct words of the training texts; ``lengths`` are those of the pieces."""
    scores = -2.0 * lengths
    for _ in range(FITTING_ROUNDS):
        scores = scores - np.log(np.exp(scores).sum())

        def expect(batches: Iterator[pa.RecordBatch], scores=scores) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(scores))
            for _, uses, lattice in _lattices(batches, lengths):
                expected += lattice.expected_uses(scores, uses > 0)
            used = np.flatnonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(expected[used])], names=["piece", "uses"])

        uses = np.full(len(lengths), 1e-3)
        for piece, total in lattices.select(*_ARRAYS).mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses")).collect():
            uses[piece] += total
        scores = np.log(uses / uses.sum())
    return scores


def _score_words(frequent, end: tuple[float, float, int]):
    """Arrow function: per document the sums over frequent words, and its other words as (hash, uses)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known, base, model = frequent.value
        index = HashIndex(hashes)
        for batch in text_slices(batches, "text"):
            words = split_words(batch["text"])
            place = index.find(words.hashes)
            found = place >= 0
            document = np.repeat(np.arange(batch.num_rows), np.diff(words.starts))
            sums = [np.bincount(document[found], of[place[found]], batch.num_rows) for of in (known, base, model)]
            rare, their = words.hashes[~found].view(np.int64), np.searchsorted(document[~found], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    pa.array(np.diff(words.starts) + 1),
                    pa.array(sums[0].astype(np.int64) + end[2]),
                    pa.array(sums[1] + end[0]),
                    pa.array(sums[2] + end[1]),
                    pa.ListArray.from_arrays(pa.array(their, pa.int32()), pa.array(rare)),
                ],
                names=["row", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    return score


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``training`` boolean): its likelihood in log10.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one word unigram) and ``score`` (the model's). Words are lower-cased
    in A-Z. A null text is empty and still has its end. Every row is scored,
    repeated ones too. Without training texts all words are left to the lattice.
    """
    docs = docs.select("doc_id", F.coalesce("training", F.lit(False)).alias("training"), "text")
    pieces = vocabulary_pieces(vocabulary)
    counted = docs.select("training", "text").mapInArrow(_count_words, "hash long, word binary, uses long")
    words = counted.groupBy("hash", "word").agg(F.sum("uses").alias("uses"))
    schema = ", ".join([*(f"{name} long" for name in _TOTALS), *(f"{name} binary" for name in _ARRAYS)])
    lattices = written(words.mapInArrow(_find_lattices(pieces), schema), "word-lattices", **{"parquet.block.size": LATTICE_FILE_BYTES})
    texts = docs.where("training").count()
    total, distinct, once = (of or 0 for of in lattices.agg(*map(F.sum, _TOTALS)).first())
    total, distinct, spare = total + texts, distinct + (texts > 0), max(1, once)
    lengths = np.array([len(piece) for piece, _ in pieces])
    scores = _fit_pieces(lattices, lengths)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, uses, lattice in _lattices(batches, lengths):
            spelled = lattice.log_probability(scores)
            model = np.logaddexp(np.log(np.maximum(uses, 1e-300)), np.log(spare) + spelled) - np.log(total + spare)
            base = np.log10((uses + 1) / (total + distinct + 1))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (hashes, uses, base, model / np.log(10)))], names=["hash", "uses", "base", "model"])

    words = written(lattices.select(*_ARRAYS).mapInArrow(spell, "hash long, uses long, base double, model double"), "word-scores")
    top = words.orderBy(F.desc("uses"), "hash").limit(FREQUENT_WORDS).toArrow()
    known = (top["uses"].to_numpy() > 0).astype(np.float64)
    frequent = docs.sparkSession.sparkContext.broadcast((top["hash"].to_numpy().view(np.uint64), known, top["base"].to_numpy(), top["model"].to_numpy()))
    end = (float(np.log10((texts + 1) / (total + distinct + 1))), float(np.log10(max(texts, 0.5) / (total + spare))), int(texts > 0))

    numbered = docs.withColumn("row", F.struct("doc_id", "training", F.monotonically_increasing_id().alias("place")))
    schema = f"row {numbered.schema['row'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = written(numbered.select("row", "text").mapInArrow(_score_words(frequent, end), schema), "frequent-word-scores")
    rare = scored.select("row", F.explode("rare").alias("hash")).join(words, "hash")
    parts = rare.select("row", F.lit(0).alias("n_tokens"), (F.col("uses") > 0).cast("long").alias("n_known"), F.col("base").alias("base_score"), F.col("model").alias("score"))
    sums = ["n_known", "base_score", "score"]
    rare = parts.groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in sums])
    out = scored.drop("rare").join(rare, "row", "left")
    out = out.withColumns({c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in sums})
    return out.select("row.doc_id", "row.training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
