"""Incremental appends and merges give the full result whatever the batches, and tolerate repeats."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import differences
from roadpulse.operators.impact import impact_levels, stack_levels
from roadpulse.operators.readings import latest_readings, one_delivery_per_time, prepare_readings
from roadpulse.plans import incremental
from roadpulse.plans.incremental import (
    append_new_readings,
    merge_incident_impact,
    merge_latest_readings,
    read_latest_readings,
    store_readings,
)
from roadpulse.sources.tables import collision_reports, speed_readings


def _split(df, key, bounds):
    return [df.where((F.col(key) >= a) & (F.col(key) < b)) for a, b in zip(bounds, bounds[1:])]


def _rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_append_in_batches_equals_full_preparation(spark, data_dir, scratch):
    raw = speed_readings(spark, os.path.join(data_dir, "odd"))
    hi = raw.agg(F.max("reading_id")).first()[0]
    table = os.path.join(scratch, "prepared")
    batches = _split(raw, "reading_id", [0, hi // 5, hi // 2, hi + 1])
    assert append_new_readings(batches[1], table) > 0
    assert append_new_readings(batches[0], table) == 0  # older than the high mark: nothing added
    assert append_new_readings(batches[1], table) == 0  # a repeated batch adds nothing
    append_new_readings(batches[2], table)
    columns = prepare_readings(raw).columns
    got = _rows(spark.read.parquet(table), columns)
    expected = _rows(prepare_readings(raw.where(F.col("reading_id") >= hi // 5)), columns)
    assert differences(got, expected) == []


def test_unfinished_append_is_recognised(spark, data_dir, scratch):
    raw = speed_readings(spark, os.path.join(data_dir, "odd"))
    table = os.path.join(scratch, "prepared")
    first = raw.where(F.col("reading_id") < 100)
    append_new_readings(first, table)
    # A run that stopped after appending but before noting the append as done.
    second = raw.where((F.col("reading_id") >= 100) & (F.col("reading_id") < 200))
    hi = second.agg(F.max("reading_id")).first()[0]
    from roadpulse.plans.incremental import _note

    _note(spark, table, hi, "begun")
    prepare_readings(second).write.mode("append").partitionBy("year", "month").parquet(table)
    assert append_new_readings(raw.where(F.col("reading_id") < 200), table) == 0
    assert spark.read.parquet(table).count() == raw.where(F.col("reading_id") < 200).count()


def test_append_stopped_midway_is_completed(spark, data_dir, scratch):
    from roadpulse.plans.incremental import _note

    raw = speed_readings(spark, os.path.join(data_dir, "odd"))
    hi = raw.agg(F.max("reading_id")).first()[0]
    for name, stored in (("half", raw.where(F.col("reading_id") % 2 == 0)), ("none", None)):
        table = os.path.join(scratch, name)
        _note(spark, table, hi, "begun")
        if stored is not None:
            prepare_readings(stored).write.mode("append").partitionBy("year", "month").parquet(table)
        append_new_readings(raw, table)
        assert append_new_readings(raw, table) == 0
        columns = prepare_readings(raw).columns
        assert differences(_rows(spark.read.parquet(table), columns), _rows(prepare_readings(raw), columns)) == []


def test_latest_readings_merge_is_batch_independent(spark, data_dir, scratch):
    raw = speed_readings(spark, os.path.join(data_dir, "odd"))
    hi = raw.agg(F.max("reading_id")).first()[0]
    expected = _rows(latest_readings(raw), ["reading_id", "link_id", "reading_time", "speed", "link_points"])
    for name, bounds in (("two", [0, hi // 2, hi + 1]), ("four", [0, hi // 7, hi // 3, hi // 2, hi + 1])):
        table = os.path.join(scratch, name)
        batches = _split(raw, "reading_id", bounds)
        for b in batches:
            merge_latest_readings(b, table)
        merge_latest_readings(batches[0], table)  # an old batch again changes nothing
        got = _rows(read_latest_readings(spark, table), ["reading_id", "link_id", "reading_time", "speed", "link_points"])
        assert differences(got, expected) == []


def test_impact_merge_rebuilds_only_changed_years(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    readings, reports = speed_readings(spark, tables), collision_reports(spark, tables)
    table = os.path.join(scratch, "impact")
    lo, hi = reports.agg(F.min("collision_id"), F.max("collision_id")).first()
    batches = _split(reports, "collision_id", [lo, (lo + hi) // 2, hi + 1])
    merge_incident_impact(readings, batches[0], table)
    before = {p for p in os.listdir(table) if p.startswith("year=")}
    stamps = {p: os.path.getmtime(os.path.join(table, p)) for p in before}
    years = merge_incident_impact(readings, batches[1], table)
    for p in before:
        if int(p.split("=")[1]) not in years:
            assert os.path.getmtime(os.path.join(table, p)) == stamps[p]
    assert merge_incident_impact(readings, batches[1], table) == []  # nothing new the second time
    columns = ["crash_timestamp", "latitude", "longitude", "speed_15min_before", "speed_5min_after",
               "speed_15min_after", "speed_1hr_after", "region_size", "year"]
    expected = _rows(stack_levels(impact_levels(readings, reports)), columns)
    assert differences(_rows(spark.read.parquet(table), columns), expected) == []


def test_impact_merges_read_the_feed_once(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    feed, table = os.path.join(scratch, "feed"), os.path.join(scratch, "impact")
    speed_readings(spark, tables).write.parquet(feed)
    reports = collision_reports(spark, tables)
    stored = store_readings(spark.read.parquet(feed))
    os.rename(feed, os.path.join(scratch, "gone"))
    for part in (0, 1, 0):
        merge_incident_impact(stored, reports.where(F.col("collision_id") % 2 == part), table)
    expected = stack_levels(impact_levels(speed_readings(spark, tables), reports))
    assert differences(_rows(spark.read.parquet(table), expected.columns), _rows(expected, expected.columns)) == []


def test_latest_reading_is_found_without_shuffling_polylines(spark, capsys):
    noon, one = dt.datetime(2020, 5, 1, 12), dt.datetime(2020, 5, 1, 13)
    rows = [(1, "a", "1,2 3,4", noon, 5.0), (2, "a", None, noon, None), (3, "a", "1,2", one, 6.0), (3, "a", "1,2", one, 6.0)]
    timed = spark.createDataFrame(rows, "reading_id long, link_id string, link_points string, reading_time timestamp, speed double")
    latest = one_delivery_per_time(timed, keep_last=True)
    assert sorted(map(tuple, latest.collect())) == [(2, "a", noon, None, None), (3, "a", one, 6.0, "1,2")]
    capsys.readouterr()
    latest.explain(mode="formatted")
    picked = [line for line in capsys.readouterr().out.splitlines() if "max_by" in line]
    assert picked and not any("link_points" in line for line in picked)


def _stop_while_replacing(monkeypatch, keep):
    """Make the next replacement of partitions stop after those that ``keep`` selects, as a killed run would."""
    overwrite = incremental._overwrite_partitions

    def stopped(df, path, partition_cols):
        monkeypatch.setattr(incremental, "_overwrite_partitions", overwrite)
        overwrite(df.where(keep), path, partition_cols)
        raise InterruptedError

    monkeypatch.setattr(incremental, "_overwrite_partitions", stopped)


def test_stopped_merge_of_latest_readings_is_completed(spark, data_dir, scratch, monkeypatch):
    raw = speed_readings(spark, os.path.join(data_dir, "odd"))
    hi = raw.agg(F.max("reading_id")).first()[0]
    first, second = _split(raw, "reading_id", [0, hi // 2, hi + 1])
    table = os.path.join(scratch, "latest")
    merge_latest_readings(first, table)
    _stop_while_replacing(monkeypatch, "month % 2 = 0")
    with pytest.raises(InterruptedError):
        merge_latest_readings(second, table)
    # The stop also hit between the removal of a month and the arrival of its new files.
    last = latest_readings(second).agg(F.max("reading_time")).first()[0]
    os.rename(os.path.join(table, f"year={last.year}", f"month={last.month}"), os.path.join(scratch, "gone"))
    merge_latest_readings(second, table)
    columns = ["reading_id", "link_id", "reading_time", "speed", "link_points"]
    assert differences(_rows(read_latest_readings(spark, table), columns), _rows(latest_readings(raw), columns)) == []


def test_stopped_impact_merge_is_completed(spark, data_dir, scratch, monkeypatch):
    tables = os.path.join(data_dir, "sf0.001")
    readings, reports = speed_readings(spark, tables), collision_reports(spark, tables)
    table = os.path.join(scratch, "impact")
    _stop_while_replacing(monkeypatch, "region_size > 500")
    with pytest.raises(InterruptedError):
        merge_incident_impact(readings, reports, table)
    merge_incident_impact(readings, reports, table)
    expected = stack_levels(impact_levels(readings, reports))
    assert differences(_rows(spark.read.parquet(table), expected.columns), _rows(expected, expected.columns)) == []
