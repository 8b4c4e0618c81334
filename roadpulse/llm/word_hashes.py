"""Hashes of the words and shingles of whole texts, computed on Arrow buffers with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z. No Python object is made
for a word, so a text costs a few numpy passes over its bytes. Hashes have 64
bits and are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
WINDOW_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII characters but letters and digits; bytes above 127 belong to other letters.
NOT_LETTERS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


def _powers(of: int, count: int) -> np.ndarray:
    powers = np.full(count, of, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_VALUE = _byte_values()
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_UP, _DOWN = _powers(_BASE, WINDOW_BYTES), _powers(_INVERSE, WINDOW_BYTES)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text, or entries of lists, one row at least."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        sizes = pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def distinct_runs(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct runs of ``texts`` between ASCII white space.

    Also gives each run's place among them, in order of the texts, and the first
    run of each text (one entry more than texts). A null text has none that
    holds a character.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    runs, starts = split.flatten().dictionary_encode(), split.offsets.to_numpy()
    return runs.dictionary.to_numpy(zero_copy_only=False).tolist(), runs.indices.to_numpy(), starts - starts[0]


@dataclass
class Words:
    """The words of several texts: hashes in order, each text's first word (one entry more than texts), and bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def spelled(self, which: np.ndarray) -> pa.BinaryArray:
        """The bytes of some words, with A-Z as a-z."""
        lengths = self.ends[which] - self.begins[which]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(offsets[-1]) + np.repeat(self.begins[which] - offsets[:-1], lengths)
        spelled = _LOWER[self.data[places]]
        return pa.Array.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(spelled)])


def split_words(texts: pa.Array, between: np.ndarray = SPACES) -> Words:
    """All words of ``texts``; ``between`` marks the bytes that separate words. A null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data if data is not None else b"", np.uint8)[starts[0] : starts[-1]]
    starts = starts - starts[0]
    opens = np.zeros(len(data) + 1, bool)
    opens[starts] = True
    parts, at = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while at < len(data):
        end = _window_end(data, opens, between, at)
        begins, ends, hashes = _window_words(data[at:end], opens[at:end], between)
        parts.append((begins + at, ends + at, hashes))
        at = end
    begins, ends, hashes = (np.concatenate(p) for p in zip(*parts))
    return Words(hashes, np.searchsorted(begins, starts), begins, ends, data)


def _window_end(data: np.ndarray, opens: np.ndarray, between: np.ndarray, at: int) -> int:
    """Where the window that starts at ``at`` ends, so that no word is cut."""
    width = WINDOW_BYTES
    while at + width < len(data):
        cuts = np.flatnonzero(between[data[at + 1 : at + width]] | opens[at + 1 : at + width])
        if len(cuts):
            return at + 1 + int(cuts[-1])
        width *= 2
    return len(data)


def _window_words(data: np.ndarray, opens: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word: its bytes as a polynomial, read off running sums."""
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    word = ~between[data]
    breaks = opens[1:] | ~word[1:] | ~word[:-1]
    begins = np.flatnonzero(word & np.concatenate([[True], breaks]))
    ends = np.flatnonzero(word & np.concatenate([breaks, [True]])) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * up[: len(data)], dtype=np.uint64)])
    polynomial = (sums[ends] - sums[begins]) * down[begins]
    return begins, ends, mix(polynomial + (ends - begins).astype(np.uint64))


class HashIndex:
    """Finds the places of many 64-bit keys in a fixed list of distinct keys, by table look-ups only.

    Keys that lose their slot to another go on to the next, smaller table.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables = keys, []
        left = np.arange(len(keys), dtype=np.int32)
        while len(left):
            bits = (2 * len(left)).bit_length() + 1
            table = np.full(1 << bits, -1, np.int32)
            slots = self._slots(keys[left], bits)
            table[slots] = left
            self.tables.append((bits, table))
            left = left[table[slots] != left]

    def _slots(self, keys: np.ndarray, bits: int) -> np.ndarray:
        return (keys * np.uint64(_BASE + 2 * bits)) >> np.uint64(64 - bits)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Each key's place in the list, -1 if it is not there."""
        found, todo = np.full(len(wanted), -1, np.int32), np.arange(len(wanted))
        for bits, table in self.tables:
            place = table[self._slots(wanted[todo], bits)]
            hit = (place >= 0) & (self.keys[place] == wanted[todo])
            found[todo[hit]] = place[hit]
            todo = todo[~hit & (place >= 0)]
        return found


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives none.
    """
    hashes = words.hashes
    runs = [mix(hashes)]
    for k in range(1, size):
        more = max(0, len(hashes) - k)
        runs.append(mix(runs[-1][:more] * _SHINGLE + hashes[k:]))
    for start, end in zip(words.starts, words.starts[1:]):
        count = min(size, end - start)
        yield np.unique(runs[count - 1][start : end - count + 1]) if count else hashes[:0]
