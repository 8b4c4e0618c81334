"""Exact top-k search by inner product, in three phases with a uniform threshold.

1. Every task scores its share of the vectors against the queries and sends a
   short list of its best scores per query. The k-th best score of all lists
   is a safe cutoff: at least k vectors reach it.
2. The cutoffs go to every task, which sends the vectors that reach them.
3. Those few are scored again in exact integers and ranked.

Without the cutoffs each task would have to send k vectors per query; with
them, little more than k are sent per query in all. Queries are taken
``QUERY_BLOCK`` at a time, and a block's result is stored before the next one,
which bounds what the driver holds and sends to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.intermediates import written

QUERY_BLOCK = 16384
SCORES_AT_ONCE = 1 << 22


def _usable(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _scaled(vectors: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """Rows of ``floor(scale * x)``; shorter vectors are filled with zeros, longer ones cut to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if width is None:
        width = int(lengths.max(initial=0))
    rows = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows[row[place < width], place[place < width]] = values[place < width]
    return rows


def _best(ids: np.ndarray, queries: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best entries of each query, repeated ones once: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, queries))
    again = np.logical_and.reduce([part[order[1:]] == part[order[:-1]] for part in (ids, scores, queries)])
    order = np.concatenate([order[:1], order[1:][~again]])
    firsts = np.searchsorted(queries[order], queries[order])
    return order[np.arange(len(order)) - firsts < k]


def _local_lists(query_ids: np.ndarray, wanted: np.ndarray, cutoffs: np.ndarray, k: int, scale: int):
    """Arrow function: of the task's vectors, the k best per query that reach the query's cutoff."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        step = max(1, SCORES_AT_ONCE // max(1, len(query_ids)))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            ids, rows = batch["vec_id"].to_numpy(), _scaled(batch["embedding"], scale, wanted.shape[1])
            scores = wanted @ rows.T
            least = cutoffs
            _, distinct = np.unique(ids, return_index=True)
            if len(distinct) > k:  # a vector below the k-th of its batch cannot be among the k best
                once = scores if len(distinct) == len(ids) else scores[:, distinct]
                least = np.maximum(cutoffs, np.partition(once, -k - 1, axis=1)[:, -k - 1])
            slack = 1e-12 * np.abs(least, where=np.isfinite(least), out=np.zeros(len(least))) + 0.5
            query, row = np.nonzero((scores >= (least - slack)[:, None]) & (query_ids[:, None] != ids[None, :]))
            exact = np.einsum("ij,ij->i", wanted[query].astype(np.int64), rows[row].astype(np.int64))
            best = tuple(np.concatenate(pair) for pair in zip(best, (query, ids[row], exact)))
            kept = _best(best[1], best[0], best[2], k)
            best = tuple(part[kept] for part in best)
        if len(best[0]):
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[best[0]]), *map(pa.array, best[1:])], names=["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; components
    are taken as ``floor(scale * x)``. Ties go to the smaller id. A query does
    not find vectors with its own id. Rows with a null id, or with a vector
    that is null or holds a null or non-finite component, take no part.
    Vectors of different lengths are compared as if filled up with zeros.
    Repeated rows are found, and asked for, once. With fewer than ``k`` other
    vectors, all are returned.
    """
    usable = lambda df: df.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & _usable("embedding"))
    vectors, queries = usable(vectors), written(usable(queries), "queries")
    lists = "query_id long, vec_id long, score long"
    depth = max(1, -(-2 * k // max(1, vectors.rdd.getNumPartitions())))
    blocks = 1 + queries.count() // QUERY_BLOCK
    found = []
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        if not asked.num_rows:
            continue
        ids, wanted = asked["vec_id"].to_numpy(), _scaled(asked["embedding"].combine_chunks(), scale)
        open_ = np.full(len(ids), -np.inf)
        local = vectors.mapInArrow(_local_lists(ids, wanted, open_, depth, scale), lists).dropDuplicates()
        ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"))))
        safe = {r["query_id"]: r["score"] for r in ranked.where(F.col("rank") == k).collect()}
        cutoffs = np.array([safe.get(i, -np.inf) for i in ids.tolist()], np.float64)
        found.append(written(vectors.mapInArrow(_local_lists(ids, wanted, cutoffs, k, scale), lists), "nearest-lists"))
    if not found:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    out = reduce(DataFrame.unionByName, found).dropDuplicates().withColumn("rank", rank).where(F.col("rank") <= k)
    return out.select("query_id", "rank", "vec_id", "score")
