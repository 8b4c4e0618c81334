"""BPE encoding and decoding of whole texts with an existing vocabulary.

The merges of a word are found with a segment tree over its adjacent pairs.
A leaf holds the rank of the merge of one pair, the root the least of them,
leftmost first. A merge changes three leaves at most, so a word of n symbols
takes n log n steps however long it is. The trees of many short words are rows
of one numpy table and merge side by side.

Words repeat, so each task keeps the results of the words it met last. Text
between white space is encoded on its own: no rule of the supported tokenizers
reaches across white space.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roadpulse.llm.word_hashes import HashIndex, distinct_runs, text_slices

#: Memory that a task may fill with encoded runs, about; a run takes so many bytes and so many for each character.
KEPT_BYTES, RUN_BYTES, CHARACTER_BYTES = 160 << 20, 400, 12
SHORT_WORD = 63
TABLE_LEAVES = 1 << 17
_NO_MERGE = 1 << 62


class PairTree:
    """Merges the symbols of one word, lowest rank first and leftmost among equals.

    ``merges`` maps a pair to the rank of its merge, ``made`` a rank to the new symbol.
    """

    def __init__(self, merges: dict[tuple[int, int], int], made: list[int]):
        self.merges, self.made = merges, made
        self.pairs = HashIndex(np.array([a << 32 | b for a, b in merges], np.uint64))
        self.ranks = np.array([*merges.values(), _NO_MERGE], np.int64)
        self.symbols = np.array(made, np.int64)

    def merge(self, symbols: list[int]) -> list[int]:
        count = len(symbols)
        rank_of, made, leaves = self.merges.get, self.made, 1 << max(0, count - 2).bit_length()
        # A leaf is rank * count + place, so the least leaf is the leftmost of the lowest rank.
        ranks = [rank_of(pair) for pair in zip(symbols, symbols[1:])]
        tree = [_NO_MERGE] * leaves + [_NO_MERGE if r is None else r * count + i for i, r in enumerate(ranks)]
        tree += [_NO_MERGE] * (2 * leaves - len(tree))
        for i in range(leaves - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left < right else right
        symbols, after, before = [*symbols, -1], [*range(1, count + 1)], [*range(-1, count)]
        while tree[1] != _NO_MERGE:
            rank, i = divmod(tree[1], count)
            gone, prior = after[i], before[i]
            symbols[i], symbols[gone], after[i] = made[rank], -1, after[gone]
            before[after[gone]] = i
            for place, pair in (
                (gone, None),
                (i, (symbols[i], symbols[after[i]])),
                (prior, (symbols[prior], symbols[i])),
            ):
                if 0 <= place < count - 1:
                    found = rank_of(pair)
                    value, node = _NO_MERGE if found is None else found * count + place, place + leaves
                    while node and tree[node] != value:
                        tree[node] = value
                        beside = tree[node ^ 1]
                        if beside < value:
                            value = beside
                        node >>= 1
        return [s for s in symbols if s >= 0]

    def merge_all(self, symbols: np.ndarray, counts: np.ndarray) -> list[list[int]]:
        """``merge`` for many words: their symbols end to end, and how many each has."""
        starts, found = np.cumsum(counts) - counts, [[]] * len(counts)
        for k in np.flatnonzero(counts > SHORT_WORD):
            found[k] = self.merge(symbols[starts[k] : starts[k] + counts[k]].tolist())
        leaves = 4
        while leaves <= SHORT_WORD + 1:
            fit = np.flatnonzero((counts < leaves) & (counts >= (leaves // 2 if leaves > 4 else 1)))
            for part in np.split(fit, range(TABLE_LEAVES // leaves, len(fit), TABLE_LEAVES // leaves)):
                used = np.arange(leaves) < counts[part, None]
                table = np.full((len(part), leaves), -1, np.int64)
                table[used] = symbols[(starts[part, None] + np.arange(leaves))[used]]
                self._merge_table(table)
                left = table >= 0
                ids, ends = table[left].tolist(), np.cumsum(left.sum(axis=1)).tolist()
                for k, start, end in zip(part.tolist(), [0, *ends], ends):
                    found[k] = ids[start:end]
            leaves *= 2
        return found

    def _leaf_values(self, left: np.ndarray, right: np.ndarray, places: np.ndarray, leaves: int) -> np.ndarray:
        pairs = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        ranks = self.ranks[self.pairs.find(pairs)]
        return np.where(ranks == _NO_MERGE, _NO_MERGE, ranks * leaves + places)

    def _merge_table(self, table: np.ndarray) -> None:
        """Merge the symbols of each row in place; -1 stands for none, as always in the last column."""
        rows, leaves = table.shape
        places = np.arange(leaves)
        trees = np.full((rows, 2 * leaves), _NO_MERGE)
        firsts = self._leaf_values(table[:, :-1].ravel(), table[:, 1:].ravel(), np.tile(places[:-1], rows), leaves)
        trees[:, leaves:-1] = firsts.reshape(rows, leaves - 1)
        level = leaves // 2
        while level:
            trees[:, level : 2 * level] = np.minimum(trees[:, 2 * level : 4 * level : 2], trees[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        after, before = np.tile(places + 1, rows), np.tile(places - 1, rows)
        before[::leaves] = leaves - 1
        symbols, tree = table.reshape(-1), trees.reshape(-1)
        row = np.flatnonzero(trees[:, 1] != _NO_MERGE) * leaves
        while len(row):
            rank, i = np.divmod(tree[2 * row + 1], leaves)
            gone, prior = after[row + i], before[row + i]
            beyond = after[row + gone]
            symbols[row + i], symbols[row + gone] = self.symbols[rank], -1
            after[row + i], before[row + beyond] = beyond, i
            left, right = np.concatenate([row + i, row + prior]), np.concatenate([row + beyond, row + i])
            values = self._leaf_values(symbols[left], symbols[right], np.concatenate([i, prior]), leaves)
            node, root = np.concatenate([i, prior, gone]) + leaves, np.tile(2 * row, 3)
            tree[root + node] = np.concatenate([values, np.full(len(row), _NO_MERGE)])
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                below = root + 2 * node
                tree[root + node] = np.minimum(tree[below], tree[below + 1])
            row = row[tree[2 * row + 1] != _NO_MERGE]


class WordPieces(dict):
    """Encodes and decodes texts with a BPE vocabulary that marks word ends.

    Takes the text of a ``tokenizers`` JSON file with a byte-level BPE model.
    As a mapping it gives, for a run of text without white space that it has
    learned, its ids as 32-bit numbers, their decimal text and the decoded
    text, the latter two with a space before each piece.
    """

    #: What the tokenizer's split pattern does to printable ASCII text in lower case.
    _PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        model = parsed["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.tree = PairTree(ranks, [ids[a + b] for a, b in pairs])
        letters = [name for name in ids if len(name) == 1]
        self.inner, self.last = np.zeros((2, max(map(ord, letters)) + 1), np.int64)
        for letter in letters:
            self.inner[ord(letter)], self.last[ord(letter)] = ids[letter], ids[letter + end]
        self.special = {t["content"]: [t["id"]] for t in parsed["added_tokens"]}
        self.merged = dict(self.special)
        self.names = {i: name for name, i in ids.items()} | {i: name for name, (i,) in self.special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.rules, self.held = Tokenizer.from_str(vocabulary), 0

    def _words(self, run: str) -> list[str]:
        """Words of a run after the tokenizer's own normaliser and splitter; special tokens stay whole."""
        if run.isascii() and run.isprintable() and "<|" not in run:
            return self._PLAIN.findall(run.lower())
        words: list[str] = []
        for part in self.marks.split(run) if self.marks else [run]:
            if part in self.special:
                words.append(part)
            elif part:
                words += [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]
        return words

    @staticmethod
    def _size(runs: list[str]) -> int:
        return RUN_BYTES * len(runs) + CHARACTER_BYTES * sum(map(len, runs))

    def forget(self) -> None:
        """Free the memory of all runs and words learned so far."""
        self.clear()
        self.merged, self.held = dict(self.special), 0

    def learn(self, runs: list[str]) -> None:
        """Encode the runs that are new; all of ``runs`` can be looked up afterwards."""
        new = [run for run in runs if run not in self]
        if self and self.held + self._size(new) > KEPT_BYTES:
            self.forget()
            new = runs
        self.held += self._size(new)
        split = [self._words(run) for run in new]
        words = [*set(chain.from_iterable(split)).difference(self.merged)]
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbols, ends = self.inner[letters], np.cumsum(counts) - 1
        symbols[ends] = self.last[letters[ends]]
        merged, names = self.merged, self.names
        merged.update(zip(words, self.tree.merge_all(symbols, counts)))
        for run, parts in zip(new, split):
            ids = merged[parts[0]] if len(parts) == 1 else [i for word in parts for i in merged[word]]
            self[run] = array("I", ids).tobytes(), "".join([f" {i}" for i in ids]), "".join([" " + names[i] for i in ids])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; none for null."""
        runs, places, starts = distinct_runs(texts)
        self.learn(runs)
        ids, places = [self[run][0] for run in runs], places.tolist()
        return [np.frombuffer(b"".join([ids[k] for k in places[a:b]]), np.uint32) for a, b in zip(starts, starts[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The pieces of the ids, joined by a space, as a tokenizer without a decoder gives them."""
        return " ".join([self.names[i] for i in ids.tolist()])


@lru_cache(maxsize=1)
def _tables(vocabulary: str) -> WordPieces:
    return WordPieces(vocabulary)


@contextmanager
def _pieces(vocabulary: str) -> Iterator[WordPieces]:
    """The worker process's encoder. Its tables outlast the task, the words that the task met do not."""
    pieces = _tables(vocabulary)
    try:
        yield pieces
    finally:
        pieces.forget()


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, which goes to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` (``text``, ...) with ``token_ids``, the ids of the whole text.

    A null or empty text has an empty list. A column named ``token_ids`` is
    replaced; all others stay.
    """
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _pieces(vocabulary) as pieces:
            for batch in text_slices(batches, "text"):
                ids = [found.astype(np.int32) for found in pieces.encode(batch["text"])]
                yield batch.append_column("token_ids", pa.array(ids, pa.list_(pa.int32())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(encode, f"{fields}, token_ids array<int>")


def decode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` (``token_ids``, ...) with ``decoded``, the pieces of the ids joined by a space.

    A null or empty list gives an empty text. A column named ``decoded`` is
    replaced; all others stay.
    """
    docs = docs.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _pieces(vocabulary) as pieces:
            for batch in text_slices(batches, "token_ids"):
                texts = [pieces.decode(np.array(ids.as_py() or [], np.int64)) for ids in batch["token_ids"]]
                yield batch.append_column("decoded", pa.array(texts, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(decode, f"{fields}, decoded string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text; returns doc_id, n_tokens and SHA-256 of the ids and of the decoded text.

    The ids are hashed as decimal numbers joined by a space. Null counts as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _pieces(vocabulary) as pieces:
            for batch in text_slices(batches, "text"):
                runs, places, starts = distinct_runs(batch["text"])
                pieces.learn(runs)
                ids, numbers, names = zip(*[pieces[run] for run in runs]) if runs else ([], [], [])
                ends = np.concatenate([[0], np.cumsum(np.array([len(i) // 4 for i in ids], np.int64)[places])])
                counts, places, sums = np.diff(ends[starts]), places.tolist(), ([], [])
                for start, end in zip(starts, starts[1:]):
                    for texts, found in zip((numbers, names), sums):
                        found.append(hashlib.sha256("".join([texts[k] for k in places[start:end]])[1:].encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(sums[0], pa.string()), pa.array(sums[1], pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
