"""Rearrange texts for fill-in-the-middle training: prefix, suffix, then the middle to predict.

Cuts lie between lines. A text is read as UTF-8 in blocks of fixed size, and a
Fenwick tree keeps how many line ends and code points each block holds. A
descent through the tree finds the block of a cut and what comes before it; the
cut's exact place is then looked for in that block alone. The text is never
split into lines, so very long texts need no more memory than their bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.word_hashes import text_slices

BLOCK_BYTES = 4096


@dataclass(frozen=True)
class Markers:
    """What stands before each part. Every marker begins with a character that none holds elsewhere."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def pattern(self) -> str:
        return "|".join(map(re.escape, (self.prefix, self.suffix, self.middle)))


MARKERS = Markers()


class LineBlocks:
    """Counts of line ends and code points in the blocks of one text, as a Fenwick tree."""

    def __init__(self, data: bytes, block: int = BLOCK_BYTES):
        self.data, self.block = data, block
        count = -(-len(data) // block)
        self.lines, self.points = [0] * (count + 1), [0] * (count + 1)
        for k in range(1, count + 1):
            self.lines[k] += data.count(b"\n", (k - 1) * block, k * block)
            self.points[k] += self._points((k - 1) * block, k * block)
            above = k + (k & -k)
            if above <= count:
                self.lines[above] += self.lines[k]
                self.points[above] += self.points[k]
        ended, left = 0, count
        while left:
            ended, left = ended + self.lines[left], left & (left - 1)
        self.total = ended + (len(data) > 0 and not data.endswith(b"\n"))

    def _points(self, start: int, end: int) -> int:
        """Code points that begin in a stretch of bytes."""
        part = self.data[start:end]
        return len(part) if part.isascii() else int(np.count_nonzero((np.frombuffer(part, np.uint8) & 0xC0) != 0x80))

    def cut(self, lines: int) -> tuple[int, int]:
        """Where the first ``lines`` lines end, in bytes and in code points."""
        if not lines:
            return 0, 0
        at, ended, points = 0, 0, 0
        step = 1 << (len(self.lines) - 1).bit_length()
        while step:
            beyond = at + step
            if beyond < len(self.lines) and ended + self.lines[beyond] < lines:
                at, ended, points = beyond, ended + self.lines[beyond], points + self.points[beyond]
            step >>= 1
        start = place = min(at * self.block, len(self.data))
        for _ in range(lines - ended):
            place = self.data.find(b"\n", place) + 1 or len(self.data)
        return place, points + self._points(start, place)


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12)]


def _rearranged(data: bytes, draws: list[int], moved_percent: int, suffix_first_percent: int, markers: tuple[bytes, ...]):
    """One text's row: lines, form, code points of prefix and middle, output."""
    blocks = LineBlocks(data)
    if not data or draws[2] % 100 >= moved_percent or any(marker in data for marker in markers):
        return blocks.total, "plain", None, None, data
    first, second = sorted(draw % (blocks.total + 1) for draw in draws[:2])
    (start, before), (end, until) = blocks.cut(first), blocks.cut(second)
    prefix, middle, suffix = markers[0] + data[:start], data[start:end], markers[1] + data[end:]
    suffix_first = draws[3] % 100 < suffix_first_percent
    parts = (suffix, prefix) if suffix_first else (prefix, suffix)
    return blocks.total, "spm" if suffix_first else "psm", before, until - before, b"".join([*parts, markers[2], middle])


def fill_in_middle(
    docs: DataFrame, seed: int = 7, moved_percent: int = 100, suffix_first_percent: int = 50, markers: Markers = MARKERS
) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ...) with each whole text cut in three at line ends and rearranged.

    Adds ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars`` (code
    points) and ``output``. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``: the text as it was, for empty texts,
    texts that hold a marker, and those beyond ``moved_percent``. Null counts as
    empty. The cuts depend on ``seed`` and ``doc_id`` alone, so reruns agree and
    repeated rows give equal outputs. Columns of ``docs`` named like the added
    ones are replaced; all others stay.
    """
    added = ("n", "form", "prefix_chars", "middle_chars", "output")
    docs = docs.drop(*added)
    marks = tuple(marker.encode() for marker in (markers.prefix, markers.suffix, markers.middle))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, ids = batch["text"].cast(pa.large_binary()), batch["doc_id"]
            rows = [
                _rearranged(text.as_py() or b"", _draws(seed, doc_id.as_py()), moved_percent, suffix_first_percent, marks)
                for text, doc_id in zip(texts, ids)
            ]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(rearrange, f"{fields}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column | str, form: Column | str, markers: Markers = MARKERS) -> Column:
    """The original text, rebuilt from ``output`` and ``form``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = lambda k: F.get(F.split(output, markers.pattern), k)
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
