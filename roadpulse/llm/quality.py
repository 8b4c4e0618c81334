"""Quality rules: counts that mark broken text, and a likelihood ratio of words and their shapes.

The method's verdict compares two multinomials over hashed n-grams: one of
documents trusted as good, one of the whole corpus. A document's score is the
log-likelihood ratio of its n-grams, per word. Each word gives three of them:

- the lower-cased word and its pair with the next one, which tell spam, keyword
  lists and boilerplate from trusted prose;
- the pair of their shapes: runs of lower-case letters become ``a``, of
  capitals ``A``, of digits ``0``, and everything else stays. Shapes are few,
  so markup, tables and shouting stand out even in words never seen before.

Everything is DataFrame expressions, evaluated in one pass per document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHAPE_BUCKETS = 4096
WORD_BUCKETS = 16384
BUCKETS = SHAPE_BUCKETS + WORD_BUCKETS
LEAST_SCORE = -1.0
#: So many trusted documents describe good text well enough; their ids go to every task.
TRUSTED_DOCUMENTS = 200_000

_BLANKS = "\t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str, instead: str = "") -> Column:
    """The text with each of the characters replaced; plain search is faster than a pattern here."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(instead))
    return text


def _split(text: Column) -> Column:
    """Words of a text whose only white space is the space."""
    return F.array_remove(F.split(text, " "), "")


def word_shapes(text: Column) -> Column:
    """The words of the text with runs of letters and digits reduced to their kind."""
    shapes = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\p{L}\p{M}&&[^\p{Lu}]]+", "a")
    shapes = F.regexp_replace(F.regexp_replace(shapes, r"\p{Lu}+", "A"), r"\p{N}+", "0")
    return _split(_without(shapes, _BLANKS, " "))


def _with_buckets(docs: DataFrame) -> DataFrame:
    """Add ``_grams``: the hash buckets of each word, each pair of neighbouring words and each pair of their shapes."""
    words = _split(_without(F.lower(F.coalesce("text", F.lit(""))), _BLANKS, " "))
    docs = docs.withColumns({"_shapes": word_shapes(F.col("text")), "_hashes": F.transform(words, lambda word: F.hash(word))})
    shapes = F.transform("_shapes", lambda shape, i: F.pmod(F.hash(shape, F.get("_shapes", i + 1)), F.lit(SHAPE_BUCKETS)))
    of_words = lambda hashed: F.pmod(hashed, F.lit(WORD_BUCKETS)) + SHAPE_BUCKETS
    single = F.transform("_hashes", of_words)
    pairs = F.transform("_hashes", lambda word, i: of_words(F.hash(word, F.get("_hashes", i + 1))))
    return docs.withColumn("_grams", F.concat(shapes, single, pairs)).drop("_shapes", "_hashes")


def gram_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each bucket between the trusted documents and all documents.

    ``trusted`` holds the ``doc_id`` of documents known to be good; at most
    ``TRUSTED_DOCUMENTS`` of them are used, chosen by a hash of the id. All
    documents are counted, in one pass without a shuffle of their texts. The list
    has ``BUCKETS`` entries whatever the corpus holds. One is added to each
    count after the corpus is scaled to the size of the trusted documents, so
    n-grams too rare to judge weigh about 0. Without trusted documents all
    weights are 0, so the score rejects nothing.
    """
    good = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    grams = _with_buckets(docs.select("doc_id", "text")).drop("text").join(F.broadcast(good.withColumn("_good", F.lit(1))), "doc_id", "left")
    # explode() would add a filter on the array's size, which Spark evaluates below the join, shapes and all
    counts = grams.select("_good", F.explode_outer("_grams").alias("bucket")).where("bucket is not null").groupBy("bucket")
    found = {r["bucket"]: (r["n"], r["good"]) for r in counts.agg(F.count("*").alias("n"), F.count("_good").alias("good")).collect()}
    every, good_ones = sum(n for n, _ in found.values()), sum(g for _, g in found.values())
    if not good_ones:
        return [0.0] * BUCKETS
    share = good_ones / every
    return [math.log((good + 1) / (share * n + 1)) for n, good in (found.get(b, (0, 0)) for b in range(BUCKETS))]


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 3-word window that occurs at least twice in the text.

    Windows are compared by 64-bit hash; the shorter ones at the end equal no other. Only texts with a repeated window are
    sorted: equal windows are neighbours then, and their positions cover words.
    """
    window = lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
    docs = docs.withColumn("_windows", F.transform("_words", window))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    same = lambda w, j: (w["h"] == F.get("_placed", j - 1)["h"]) | (w["h"] == F.get("_placed", j + 1)["h"])
    at = F.transform(F.filter("_placed", lambda w, j: F.coalesce(same(w, j), F.lit(False))), lambda w: w["i"])
    covered = F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2))))
    docs = docs.withColumn("n_repeat_words", F.coalesce(F.when(F.col("_placed").isNotNull(), F.size(covered)), F.lit(0)).cast("long"))
    return docs.drop("_windows", "_placed")


def judge_quality(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ...) with the counts, ``score``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    repeated 3-word windows. ``kept``: not ``base_failed`` and a score of at
    least ``least_score``, the log-likelihood ratio per word. A null
    text has no words. Each row is judged by its text alone, so repeated rows
    and ids get equal verdicts. Columns of ``docs`` named like the added ones
    are replaced; all others stay.
    """
    # one literal text: a literal array would be an expression for each bucket
    weights = F.split(F.lit(",".join(map(repr, gram_weights(docs, trusted)))), ",").cast("array<double>")
    docs = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("_spaced", _without(F.col("_text"), _BLANKS, " ")).withColumn("_words", _split(F.col("_spaced")))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("_lines", lines)
    docs = docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(_without(F.col("_spaced"), " ")).cast("long"),
            "n_symbols": (F.length("_text") - F.length(_without(F.col("_text"), _SYMBOLS))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    docs = _with_buckets(_repeated_words(docs.drop("_text", "_spaced", "_lines"))).drop("_words")
    total = F.aggregate("_grams", F.lit(0.0), lambda sum_, b: sum_ + F.get(weights, b))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    docs = docs.withColumn("score", F.coalesce(F.try_divide(total, F.col("n_words")), F.lit(0.0))).drop("_grams")
    return docs.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))
