"""Mixing sources to target weights by capped water-filling.

The mix holds ``share`` times the words of all documents. Each source's target
is in proportion to its weight, but at most ``most_repeats`` times its own
words; what a capped source cannot take is dealt again over the others by
weight. That fixed point has a closed form over the sources sorted by
``cap / weight``, so it needs no iteration.

A target of, say, 1.3 times a source's words means: every document once, and
0.3 of the source a second time. The second time goes to documents in the
order of a seeded hash until the words of the target are reached. The place in
that order where it stops is found in two steps, sums per hash range and then
keys of one range, so no task orders a whole source.

Everything is DataFrame expressions. The outcome is a few numbers per source,
which the documents are joined with, so texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.intermediates import written

WEIGHTS = (5, 2, 1)
RANGE_BITS = 47


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most_repeats: int) -> DataFrame:
    """Add ``target``, the words each source gives, to ``(origin, source_size)``.

    Sources take ``weights`` in turn, ordered by code point with null last.
    """
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("origin.source"))) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("rank") % len(weights) + 1)
    caps = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_repeats))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    below = filling.rowsBetween(Window.unboundedPreceding, -1)
    above = filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("cap").over(below), F.lit(0.0))) / F.sum("weight").over(above)
    levels = caps.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return levels.select("origin", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def _reached(sums: DataFrame, by: str) -> DataFrame:
    """Add ``before``: the words of the source's rows ahead of each row in the order of ``by``."""
    ahead = Window.partitionBy("origin").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn("before", F.coalesce(F.sum("size").over(ahead), F.lit(0)))


def _helpings(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often all its documents are taken (``whole``), and up to which key once more (``upto``)."""
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    targets = targets.withColumn("whole", whole)
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    sized = sized.withColumn("range", F.shiftright("key", RANGE_BITS))
    ranges = _reached(sized.groupBy("origin", "range").agg(F.sum("size").alias("size")), "range")
    last = ranges.join(targets, "origin").where("before <= rest and rest < before + size")
    last = last.select("origin", "range", (F.col("rest") - F.col("before")).alias("left"))
    keys = sized.join(last, ["origin", "range"]).groupBy("origin", "key", "left").agg(F.sum("size").alias("size"))
    within = _reached(keys, "key").where("before + size / 2 <= left").groupBy("origin").agg(F.max("key").alias("within"))

    out = targets.join(last, "origin", "left").join(within, "origin", "left")
    upto = F.coalesce("within", F.shiftleft("range", RANGE_BITS) - 1, F.lit(-1))
    return out.select("origin", "source_size", "target", "whole", upto.alias("upto"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most_repeats: int = 2, seed: int = 11
) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text``, ...) with size, source_size, target and copies.

    ``copies`` says how often the mix takes the document, at most
    ``most_repeats``. A null text, or one without words, has size 0. Documents
    without a source form a source of their own. Rows with the same source and
    id are taken together. Reruns agree. Columns of ``docs`` named like the
    added ones are replaced; all others stay.
    """
    docs = docs.drop("origin", "size", "source_size", "target", "copies", "whole", "upto")
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    docs = docs.withColumn("origin", F.struct("source")).withColumn("size", word_count("text"))
    sized = written(docs.select("origin", key.alias("key"), "size"), "document-sizes")
    sources = sized.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sources, weights, share, most_repeats), "source-targets")
    mixed = docs.join(written(_helpings(sized, targets), "source-helpings"), "origin")
    copies = F.col("whole") + F.when(key <= F.col("upto"), 1).otherwise(0)
    return mixed.withColumn("copies", F.least(copies, F.lit(most_repeats))).drop("origin", "whole", "upto")


def repeated(mixed: DataFrame) -> DataFrame:
    """Each row of a mix as often as it is taken, without the columns the mix added."""
    rows = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.drop("_copy", "size", "source_size", "target", "copies")
