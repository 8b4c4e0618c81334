"""Small tables of invented documents for the tests of the training-data operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    """Texts made up for the tests: near copies, ties, null, empty, one word, odd characters, one very long."""
    pick = random.Random(5)
    words = [a + b for a in ("ba", "ko", "li", "mu", "ter", "son") for b in ("ra", "ne", "dil", "fo", "gan")]
    texts: list[str | None] = [" ".join(pick.choices(words, k=pick.randint(60, 200))) for _ in range(40)]
    for text in texts[:10]:
        changed = text.split()
        changed[len(changed) // 2] = "changed"
        texts += [" ".join(changed), text.upper()]
    texts += [None, "", " \n\t", "word", "Word", "two words", "　İΣ é\x1cx <|endoftext|>", "line one\nline one\n" * 30]
    texts.append(" ".join(pick.choices(words, k=40_000)))
    return list(enumerate(texts, start=1))


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", pick, 0) for (i, t), pick in zip(rows, ["a", "b", None, "a"] * 20)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
