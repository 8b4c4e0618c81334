"""Fill-in-the-middle texts against line splitting by pattern, and rebuilt exactly."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.fill_in_middle import LineBlocks, fill_in_middle, restored_text


def expected(doc_id, text, seed=7):
    """Lines by pattern, and the parts joined as the form says."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [1, 2, 3, 7, 4096])
def test_every_cut_is_where_the_lines_end(block):
    pick = random.Random(3)
    for _ in range(60):
        text = "".join(pick.choices("ab\n\né漢😀 ", k=pick.randint(0, 40)))
        lines, blocks = re.findall(r"[^\n]*\n|[^\n]+", text), LineBlocks(text.encode(), block)
        assert blocks.total == len(lines)
        for k in range(len(lines) + 1):
            before = "".join(lines[:k])
            assert blocks.cut(k) == (len(before.encode()), len(before))


def test_outputs_and_rebuilt_texts(spark, rows):
    odd = ["\n", "\n\n\n", "no end", "end\n", "a\r\nb\rc\n", "has <S> in it\nand more", "<P", "x<\nS>\n<", "é\n漢字\n" * 5000, "a\n<M", "\x00\n\x00"]
    rows = rows + list(enumerate(odd * 4, start=1000)) + [(1000, "\n"), (None, "a\nb")]
    docs = spark.createDataFrame([(i, t, "kept", "?") for i, t in rows], "doc_id long, text string, extra string, form string")
    out = fill_in_middle(docs).withColumn("restored", restored_text("output", "form"))
    assert out.columns == ["doc_id", "text", "extra", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
    found = sorted(((r.doc_id or -1, r.text or "", r.extra, tuple(r[3:8]), r.restored) for r in out.collect()), key=repr)
    wanted = sorted(((i or -1, t or "", "kept", expected(i, t), t or "") for i, t in rows), key=repr)
    assert found == wanted
    assert {r[3][1] for r in found} == {"plain", "psm", "spm"}


def test_some_texts_stay_plain(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    plain = fill_in_middle(docs, moved_percent=70).where("form = 'plain'").count()
    assert 80 <= plain <= 160


def test_no_documents(spark, no_docs):
    assert fill_in_middle(no_docs).collect() == []
