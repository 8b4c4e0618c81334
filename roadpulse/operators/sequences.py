"""Ordered scans (previous row, running sums and maxima) that scale with hot keys.

A window partitioned only by a key such as a road link sends all of that
key's rows to one task; with one link holding a third of the feed, that task
becomes the whole job. These helpers split each key's ordered series into
blocks (a day, a range of ids), run the window inside each block, and stitch
blocks together through a small per-block summary. The summary has one row per
block, so its own window stays small however many rows the blocks hold.

All helpers need an order that is unique within a key and a block column that
never decreases along that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], *extra: str):
    cols = [*keys, *extra]
    return Window.partitionBy(*cols) if cols else Window


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: str,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row of the same key.

    The first row of a key gets NULLs. ``block`` must be non-NULL.
    """
    w = _window(keys, block).orderBy(order)
    out = df.withColumn("_seq_rn", F.row_number().over(w))
    for c in carry:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    last = df.groupBy(*keys, block).agg(F.max_by(F.struct(*carry), F.col(order)).alias("_seq_last"))
    wb = _window(keys).orderBy(block)
    last = last.select(*keys, block, F.lag("_seq_last").over(wb).alias("_seq_prev_block"))
    out = out.join(last, [*keys, block], "left")
    for c in carry:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_seq_rn") == 1, F.col("_seq_prev_block")[c]).otherwise(F.col(prefix + c)),
        )
    return out.drop("_seq_rn", "_seq_prev_block")


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: str,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows of the key up to and including this one."""
    w = _window(keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_seq_local", F.sum(value).over(w))
    totals = df.groupBy(*keys, block).agg(F.sum(value).alias("_seq_total"))
    wb = _window(keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, block, F.coalesce(F.sum("_seq_total").over(wb), F.lit(0)).alias("_seq_before"))
    res = local.join(totals, [*keys, block], "left")
    return res.withColumn(out, F.col("_seq_local") + F.col("_seq_before")).drop("_seq_local", "_seq_before")


def with_running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    block_size: int,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier rows of the key (NULL for the first).

    ``order`` must be a whole-number column; blocks are ranges of
    ``block_size`` consecutive order values.
    """
    blocked = df.withColumn("_seq_block", F.floor(F.col(order) / F.lit(block_size)))
    w = _window(keys, "_seq_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_seq_local", F.max(value).over(w))
    maxima = blocked.groupBy(*keys, "_seq_block").agg(F.max(value).alias("_seq_block_max"))
    wb = _window(keys).orderBy("_seq_block").rowsBetween(Window.unboundedPreceding, -1)
    maxima = maxima.select(*keys, "_seq_block", F.max("_seq_block_max").over(wb).alias("_seq_before"))
    res = local.join(maxima, [*keys, "_seq_block"], "left")
    res = res.withColumn(out, F.greatest("_seq_local", "_seq_before"))
    return res.drop("_seq_block", "_seq_local", "_seq_before")
