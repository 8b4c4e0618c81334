"""Sharding by a two-pass external shuffle.

Pass one scatters the documents by a seeded hash into buckets that fit in
memory. Pass two shuffles each bucket (Fisher-Yates, seeded) and writes it.
The shuffled buckets, end to end, are one random order of all documents; equal
stretches of it are the shards, so their row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadpulse.llm.intermediates import written

BUCKET_BYTES = 32 << 20


def _shuffle_bucket(seed: int):
    """Arrow function over one bucket: its rows in random order, with their place in ``_at``."""

    def shuffle(key: tuple, table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("_crc", "ascending")]))
        order = np.random.default_rng([seed, key[0].as_py()]).permutation(table.num_rows)
        return table.take(pa.array(order)).append_column("_at", pa.array(np.arange(table.num_rows)))

    return shuffle


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``, ...) to ``path``, one folder per shard, and read them back.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard: gapless
    from 0, in random order. Shard sizes differ by one row at most. Reruns
    agree. A null text is kept as null. Rows with the same id and text are
    dealt like any others. Columns of ``docs`` named ``shard`` or ``slot`` are
    replaced. An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot").withColumn("_crc", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    size = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "_crc"), F.lit(1 + size // bucket_bytes)).cast("int")
    docs = docs.withColumn("_bucket", bucket)

    counts = docs.groupBy("_bucket").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("_bucket")) - F.col("rows")
    starts = written(counts.select("_bucket", before.alias("_start"), F.sum("rows").over(Window.partitionBy()).alias("_rows")), "buckets")

    schema = StructType([*docs.schema, StructField("_at", LongType())])
    shuffled = docs.groupBy("_bucket").applyInArrow(_shuffle_bucket(seed), schema).join(starts, "_bucket")
    place = F.col("_start") + F.col("_at")
    shuffled = shuffled.withColumn("_place", place).withColumn("shard", F.expr(f"cast((_place * {shards}) div _rows as int)"))
    first = F.expr(f"(shard * _rows + {shards - 1}) div {shards}")
    out = shuffled.withColumn("slot", F.col("_place") - first).drop("_crc", "_bucket", "_at", "_start", "_rows", "_place")
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(out.schema).parquet(path)
