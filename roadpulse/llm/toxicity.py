"""Toxicity: significant toxic passages by maximum-scoring segments.

Learning: in a bounded sample of labelled documents, each word's log-odds
between toxic and clean documents, with a Dirichlet prior in proportion to how
common the word is, tells which words are significantly toxic. These words and
"any other word" make two distributions; a word scores its log-likelihood
ratio between them.

Scoring: a linear-time scan finds all maximal scoring segments of a text. As
scores are log-likelihood ratios, the number of segments scoring at least S
that chance gives in a text of n words follows an extreme-value law with rate
n * exp(-S). The significant passages of a document add up to its evidence,
which a logistic curve, fitted on the same sample, turns into a score from 0
to 1.

A word is a run of letters and digits, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.word_hashes import NOT_LETTERS, HashIndex, split_words, text_slices

SAMPLE_DOCUMENTS = 20_000
PRIOR_DOCUMENTS = 50.0
SIGNIFICANT = 3.5
NO_PASSAGE = -12.0


@dataclass
class ToxicityModel:
    """Toxic words with their scores, the score of any other word, and the logistic curve."""

    words: np.ndarray
    scores: np.ndarray
    other: float
    slope: float = 1.0
    offset: float = 0.0


def passages(scores: np.ndarray, places: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score).

    ``scores`` are those of the toxic words, at ``places``; each word between
    them scores ``other``, which is negative. Takes time linear in the number
    of toxic words (Ruzzo and Tompa's algorithm).
    """
    # each segment: first and last word, sums before and up to its end, and the nearest earlier one with a lower sum before it
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for score, place in zip(scores.tolist(), places.tolist()):
        total += other * (place - last - 1)
        begin, low, total, last = place, total, total + score, place
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                break
            begin, _, low, _, before = found[at]
            del found[at:]
            at = before
        found.append((begin, place, low, total, at))
    return [(begin, end, high - low) for begin, end, low, high, _ in found]


def _evidence(texts: pa.Array, model: ToxicityModel, index: HashIndex) -> np.ndarray:
    """Per text, the score of its significant passages less what chance gives in as many words."""
    words = split_words(texts, NOT_LETTERS)
    found = index.find(words.hashes)
    places = np.flatnonzero(found >= 0)
    firsts = np.searchsorted(places, words.starts)
    evidence = np.full(len(texts), NO_PASSAGE)
    for k in np.flatnonzero(np.diff(firsts)):
        inside = places[firsts[k] : firsts[k + 1]]
        scored = np.array([s for _, _, s in passages(model.scores[found[inside]], inside - words.starts[k], model.other)])
        chance = np.log(words.starts[k + 1] - words.starts[k])
        evidence[k] = max(NO_PASSAGE, scored.max() - chance + np.maximum(0, np.sort(scored)[:-1] - chance).sum())
    return evidence


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents each word occurs, and how often, per slice of the sample."""
    for batch in text_slices(batches, "text"):
        words, toxic = split_words(batch["text"], NOT_LETTERS), batch["toxic"].to_numpy()
        document = np.repeat(np.arange(batch.num_rows), np.diff(words.starts))
        order = np.lexsort((document, words.hashes))
        hashes, document = words.hashes[order], document[order]
        new_word = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        new_pair = new_word | np.concatenate([[True], document[1:] != document[:-1]])[: len(hashes)]
        starts = np.flatnonzero(new_word)
        if len(starts):
            is_toxic = toxic[document] == 1
            columns = [np.add.reduceat(x.astype(np.int64), starts) for x in (new_pair & is_toxic, new_pair & ~is_toxic, is_toxic, ~is_toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[starts].view(np.int64)), *map(pa.array, columns)], names=["word", *_COUNTS])


_COUNTS = ["toxic_docs", "clean_docs", "toxic_words", "clean_words"]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small ridge."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - 1e-2 * weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), gradient)
    return float(weights[0]), float(weights[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``sample`` labelled documents are used, chosen by a hash of
    the id, so that the choice is the same in every run. Labels that are null
    do not count; of several labels for an id the highest does. Without
    examples of both kinds every document gets the share of toxic labels.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = 1 + labels.count() // sample
    chosen = F.broadcast(labels.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(parts)) == 0))
    examples = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("toxic").cast("long"))

    counted = examples.mapInArrow(_word_counts, "word long, " + ", ".join(f"{c} long" for c in _COUNTS))
    counted = counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    sizes = examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (int(n or 0) for n in sizes)
    if not toxic or not clean:
        share = (toxic + 0.5) / (toxic + clean + 1)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.0, float(np.log(share / (1 - share))))
    prior = PRIOR_DOCUMENTS * (F.col("toxic_docs") + F.col("clean_docs")) / (toxic + clean)
    odds = lambda docs_, n: F.log((F.col(docs_) + prior) / (n + PRIOR_DOCUMENTS + 1 - F.col(docs_) - prior))
    spread = F.sqrt(1 / (F.col("toxic_docs") + prior) + 1 / (F.col("clean_docs") + prior))
    strength = (odds("toxic_docs", toxic) - odds("clean_docs", clean)) / spread
    totals = counted.agg(F.sum("toxic_words"), F.sum("clean_words")).first()
    found = counted.where((strength >= SIGNIFICANT) & (F.col("toxic_docs") >= 5)).orderBy("word").toPandas()

    in_toxic, in_clean = (found["toxic_words"].to_numpy() + 0.5) / (totals[0] + 1), (found["clean_words"].to_numpy() + 0.5) / (totals[1] + 1)
    other = float(min(-1e-6, np.log((1 - in_toxic.sum()) / (1 - in_clean.sum()))))
    model = ToxicityModel(found["word"].to_numpy().view(np.uint64), np.log(in_toxic / in_clean), other)
    positive = model.scores > 0
    model.words, model.scores = model.words[positive], model.scores[positive]
    scored = _with_evidence(examples, model, "toxic").select("toxic", "evidence").toPandas()
    model.slope, model.offset = _logistic(scored["evidence"].to_numpy(), scored["toxic"].to_numpy(np.float64))
    return model


def _with_evidence(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the evidence of the text."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(model.words)
        for batch in text_slices(batches, "text"):
            yield batch.select(list(keep)).append_column("evidence", pa.array(_evidence(batch["text"], model, index)))

    fields = "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in keep)
    return docs.select(*keep, *[c for c in ["text"] if c not in keep]).mapInArrow(weigh, f"{fields}evidence double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (``text``, ...) with ``toxicity``, from 0 to 1.

    A null or empty text has no passage and scores like any text without one.
    Columns named ``toxicity`` or ``evidence`` are replaced; all others stay.
    """
    docs = docs.drop("toxicity", "evidence")
    curve = 1 / (1 + F.exp(-(F.col("evidence") * model.slope + model.offset)))
    return _with_evidence(docs, model, *docs.columns).withColumn("toxicity", curve).drop("evidence")
