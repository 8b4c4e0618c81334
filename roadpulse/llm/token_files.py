"""Token files: the ids of all documents, bit-packed in blocks, in ascending order of document.

A file is Parquet with one row per block. ``packed`` holds the ids of the
block's documents end to end, each in the fewest bits that the vocabulary
needs. ``doc_ids`` and ``ends`` (ids up to and with each document) give random
access. ``part`` and ``before`` place the block: ids of earlier parts are
summed when reading, so writers need not know of each other.

64 ids of width w fill w 64-bit words exactly, so packing and unpacking are
numpy operations on columns of such groups.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.intermediates import written
from roadpulse.llm.word_hashes import distinct_runs, text_slices

KEPT_WORDS = 1_000_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """The ids in ``width`` bits each; the last group is filled up with zeros."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(groups), width), np.uint64)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        words[:, word] |= groups[:, k] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= groups[:, k] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a block; only the groups that hold them are read."""
    words = np.frombuffer(packed, np.uint64).reshape(-1, width)[start // 64 : -(-end // 64)]
    groups = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        ids = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            ids = ids | (words[:, word + 1] << np.uint64(64 - shift))
        groups[:, k] = ids & mask
    return groups.reshape(-1)[start % 64 : start % 64 + end - start]


class _Encoder(dict):
    """Ids of runs of text without white space, as 32-bit numbers; the runs met last are kept.

    Most runs are a word with a capital or marks. Where the tokenizer's rules
    allow, the words of plain runs are cut out here, so that the tokenizer
    merges each word once, whatever stands around it.
    """

    #: Printable ASCII but ``<``, which opens special tokens, and Latin letters that normalising only turns to lower case.
    _PLAIN = re.compile("[!-;=-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+")
    _NORMALISERS = ["NFC", "Replace", "Lowercase"]
    _SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    #: What that pattern does to plain text in lower case.
    _WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u017f]+|[0-9]|[^a-z0-9\u00df-\u017f]+")

    def __init__(self, vocabulary: str):
        # Spark runs a task on each core, so threads within a task would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splits_plainly = self._splits_plainly(json.loads(vocabulary))
        if self.splits_plainly:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.spelling = {c: split(chr(c))[0][0] for c in range(0xDF, 0x180) if c != 0xF7}

    def _splits_plainly(self, parsed: dict) -> bool:
        """Whether ``_WORDS`` cuts plain runs as the tokenizer does."""
        normalisers = (parsed["normalizer"] or {}).get("normalizers", [])
        splitters = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [])
        return (
            [n["type"] for n in normalisers] == self._NORMALISERS
            and normalisers[1]["pattern"] == {"Regex": r"\s+"}
            and [s["type"] for s in splitters] == ["Split", "ByteLevel"]
            and (splitters[0]["pattern"], splitters[0]["behavior"], splitters[0]["invert"]) == ({"Regex": self._SPLIT}, "Removed", True)
            and not (splitters[1]["add_prefix_space"] or splitters[1]["use_regex"])
            and all("<" in token["content"] for token in parsed["added_tokens"])
        )

    def learn(self, runs: list[str]) -> None:
        """Encode the runs that are new; all of ``runs`` can be looked up afterwards."""
        new = [run for run in runs if run not in self]
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            new = runs
        is_plain, words_of = self._PLAIN.fullmatch, self._WORDS.findall
        plain = {run: words_of(run.lower()) for run in new if is_plain(run)} if self.splits_plainly else {}
        other = [run for run in new if run not in plain]
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.update((run, array("I", e.ids).tobytes()) for run, e in zip(other, found))
        merge = self.tokenizer.model.tokenize
        for word in set(chain.from_iterable(plain.values())).difference(self):
            self[word] = array("I", [piece.id for piece in merge(word.translate(self.spelling))]).tobytes()
        for run, words in plain.items():
            self[run] = self[words[0]] if len(words) == 1 else b"".join([self[word] for word in words])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text ends."""
        runs, places, starts = distinct_runs(texts)
        self.learn(runs)
        ids = pa.array([self[run] for run in runs], pa.large_binary())
        _, offsets, data = ids.take(pa.array(places)).buffers()
        ends = np.frombuffer(offsets, np.int64)[starts[1:]] // 4
        return np.frombuffer(data or b"", np.uint32, ends[-1]), ends


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> _Encoder:
    return _Encoder(vocabulary)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``), add ``end_id`` to each document, and write token files.

    Returns the files' blocks. A null text has the end id only. Rows with the
    same id all stay, next to each other; rows without an id come first. The
    files lie under ``spark.checkpoint.dir``.
    """
    size = Tokenizer.from_str(vocabulary).get_vocab_size(with_added_tokens=True)
    width = max(size - 1, end_id).bit_length()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text"):
            ids, ends = encoder.encode(batch["text"])
            packed = pack(np.insert(ids, ends, end_id), width)
            ends = ends + np.arange(1, len(ends) + 1)
            values = [part, before, width, batch["doc_id"].to_pylist(), ends, packed]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, fields)], schema=fields)
            before += int(ends[-1])

    fields = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(
        ordered.mapInArrow(encode, "part int, before long, width int, doc_ids array<long>, ends array<long>, packed binary"), "token-files"
    )


def token_file_digests(blocks: DataFrame) -> DataFrame:
    """Read token files back: per document its start among all ids, number of ids and their CRC-32 as 32-bit numbers."""
    ids = blocks.groupBy("part").agg(F.max(F.col("before") + F.element_at("ends", -1)).alias("ids"))
    ahead = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    placed = blocks.join(written(ids.select("part", ahead.alias("ahead")), "token-parts"), "part")
    placed = placed.select((F.col("ahead") + F.col("before")).alias("start"), "width", "doc_ids", "ends", "packed")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                ends = np.array(block["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(block["packed"], block["width"], 0, int(ends[-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return placed.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
