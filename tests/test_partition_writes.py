"""Partitioned writes pass each row on to its partition's file instead of gathering and sorting all rows first."""

from __future__ import annotations

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import incremental, outputs
from roadpulse.streaming.feeds import start_prepare_readings

SCHEMA = "reading_id long, speed string, data_as_of string, link_id string, link_points string"


def readings(df):
    """Readings made up for the test, of five months in turn."""
    month = F.format_string("%02d/05/2020 08:00:00 AM", F.col("id") % 5 + 1)
    return df.select(F.col("id").alias("reading_id"), F.lit("1").alias("speed"), month.alias("data_as_of"), F.lit("a").alias("link_id"), F.sha2(F.col("id").cast("string"), 512).alias("link_points"))


def ends_when_files_are_open(df, path):
    """``df``, whose last rows come only once files of the partitions exist; fails if they don't appear."""

    def batches(rows):
        yield from rows
        deadline = time.time() + 15
        while not glob.glob(os.path.join(path, "**", "month=*", "*.parquet"), recursive=True, include_hidden=True):
            assert time.time() < deadline, "no row was written before the last one was read"
            time.sleep(0.1)

    return df.mapInArrow(batches, df.schema)


@pytest.mark.parametrize("write", ["full", "append", "overwrite"])
def test_batch_writes_do_not_sort(spark, scratch, write):
    path = os.path.join(scratch, "table")
    rows = ends_when_files_are_open(readings(spark.range(0, 50_000, 1, 1)), path)
    if write == "full":
        outputs.write_prepared_readings(rows, path)
    elif write == "append":
        incremental._append(outputs.prepare_readings(rows), path)
    else:
        incremental._overwrite_partitions(outputs.prepare_readings(rows), path, outputs.READING_PARTITIONS)
    stored = spark.read.parquet(path)
    assert stored.count() == 50_000
    assert {(r.month, r["count"]) for r in stored.groupBy("month").count().collect()} == {(m, 10_000) for m in range(1, 6)}


def test_streamed_write_does_not_sort(spark, scratch):
    source, path = os.path.join(scratch, "source"), os.path.join(scratch, "table")
    readings(spark.range(0, 50_000, 1, 1)).write.parquet(source)
    stream = ends_when_files_are_open(spark.readStream.schema(SCHEMA).parquet(source), path)
    with outputs.open_partition_files(spark):
        start_prepare_readings(stream, path, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert spark.read.parquet(path).count() == 50_000


def test_merged_files_come_from_tasks_of_their_own(spark, scratch):
    path = os.path.join(scratch, "table")
    for first in (0, 100):
        incremental.append_new_readings(readings(spark.range(first, first + 100)), path)
    before = sorted(spark.read.parquet(path).collect())
    assert incremental.compact_partitions(spark, path, "reading_id") == 5
    merged = glob.glob(os.path.join(path, "year=*", "month=*", "*.parquet"))
    assert len({os.path.basename(file).split("-")[1] for file in merged}) == len(merged) == 5
    assert sorted(spark.read.parquet(path).collect()) == before
