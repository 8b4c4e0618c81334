"""Every stage of the corpus pipeline on documents with columns named like the stages' own."""

from __future__ import annotations

import random

import corpus_pipeline

CLASHING = ["kept", "score", "n_words", "evidence", "toxicity", "size", "copies", "origin", "target"]


def test_stages_return_all_columns_unchanged(spark, tmp_path, monkeypatch):
    pick, words = random.Random(4), [a + b for a in ("ba", "ko", "li", "mu", "ter") for b in ("ra", "ne", "dil", "fo", "gan")]
    texts = [" ".join(pick.choices(words, k=90)) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", None, "", "too few words", "same words here " * 40]
    rows = [(i, text, "en", pick.choice(["a", "b", None]), 7, *[f"{c} of {i}" for c in CLASHING]) for i, text in enumerate(texts)]
    names = ["doc_id", "text", "lang", "source", "n_chars", *CLASHING]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    original = {row[0]: row for row in rows}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == names, name
        kept = [tuple(row) for row in out.collect()]
        assert kept and all(row == original[row[0]] for row in kept), name
        if name == "quality rules":
            assert {row[0] for row in kept} == set(range(62))
        if name == "near duplicates":
            assert {row[0] for row in kept} == set(range(len(texts))) - {60, 61}

    docs.drop(*CLASHING).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*names[:5], "token_ids"]
    assert {row.doc_id for row in out.collect()} <= set(range(60))
