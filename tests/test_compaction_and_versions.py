"""Merged files and published versions, also after a run that stopped midway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import incremental, versions
from roadpulse.plans.incremental import append_new_readings, compact_partitions

SCHEMA = "reading_id long, speed string, travel_time string, data_as_of string, link_id string, link_points string, encoded_poly_line string"


def readings(spark, first, last):
    """Readings made up for the test, in two months and some without a usable time."""
    times = ["01/05/2020 08:00:00 AM", "02/05/2020 08:00:00 AM", "junk", None]
    rows = [(i, f" {i} ", None, times[i % 4], f"link {i % 3}", "40.7,-73.9 ", "") for i in range(first, last)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(spark, table):
    return sorted(map(tuple, spark.read.parquet(table).select(*sorted(spark.read.parquet(table).columns)).collect()), key=repr)


def files_of(table):
    return sorted(os.path.join(folder, f) for folder, _, names in os.walk(table) for f in names if f.endswith(".parquet") and "/_" not in folder)


@pytest.fixture
def table(spark, scratch):
    path = os.path.join(scratch, "table")
    for first in range(0, 200, 40):
        append_new_readings(readings(spark, first, first + 40), path)
    return path


def test_one_small_file_a_partition_and_no_row_changed(spark, table):
    before = rows_of(spark, table)
    assert compact_partitions(spark, table, "reading_id") == 3
    merged = files_of(table)
    assert rows_of(spark, table) == before
    assert len(merged) == 3
    assert compact_partitions(spark, table, "reading_id") == 0
    assert files_of(table) == merged
    assert append_new_readings(readings(spark, 0, 220), table) == 20
    assert spark.read.parquet(table).count() == 220


def test_large_partitions_get_several_files(spark, table):
    before = rows_of(spark, table)
    size = sum(os.path.getsize(f) for f in files_of(table)) // 6
    compact_partitions(spark, table, "reading_id", file_bytes=size)
    small = [os.path.dirname(f) for f in files_of(table) if os.path.getsize(f) * 2 < size]
    assert len(small) == len(set(small))
    assert rows_of(spark, table) == before


def test_a_stop_while_partitions_are_replaced(spark, table, monkeypatch):
    before = rows_of(spark, table)
    overwrite = incremental._overwrite_partitions

    def stop_midway(df, path, partition_cols):
        overwrite(df.where("month = 1").limit(3), path, partition_cols)
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "_overwrite_partitions", stop_midway)
    with pytest.raises(RuntimeError):
        compact_partitions(spark, table, "reading_id")
    monkeypatch.setattr(incremental, "_overwrite_partitions", overwrite)
    assert len(rows_of(spark, table)) < len(before)
    compact_partitions(spark, table, "reading_id")
    assert rows_of(spark, table) == before


def test_versions(spark, scratch, monkeypatch):
    first, second = spark.range(5).withColumn("part", F.col("id") % 2), spark.range(7).withColumn("part", F.lit(None).cast("long"))
    with pytest.raises(ValueError):
        versions.read_version(spark, scratch)
    assert versions.publish_version(first, scratch, 1, ("part",))
    assert not versions.publish_version(second, scratch, 1, ("part",))

    write = versions.write_partitioned

    def stop_midway(rows, path, *rest, **more):
        write(rows.limit(2), path, *rest, **more)
        raise RuntimeError("stopped")

    monkeypatch.setattr(versions, "write_partitioned", stop_midway)
    with pytest.raises(RuntimeError):
        versions.publish_version(second, scratch, 2, ("part",))
    monkeypatch.setattr(versions, "write_partitioned", write)
    assert versions.published_versions(spark, scratch) == [1]
    assert versions.read_version(spark, scratch).count() == 5

    assert versions.publish_version(second, scratch, 2, ("part",))
    assert versions.publish_version(first.where("false"), scratch, 3, ("part",))
    assert versions.read_version(spark, scratch).collect() == []
    assert sorted(r.id for r in versions.read_version(spark, scratch, 2).collect()) == list(range(7))
    counts = {r.version: r["count"] for r in versions.read_all_versions(spark, scratch).groupBy("version").count().collect()}
    assert counts == {1: 5, 2: 7}
