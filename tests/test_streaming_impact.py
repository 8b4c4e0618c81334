"""The streamed impact table equals the batch analysis over everything delivered, after restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import differences
from roadpulse.config import Period
from roadpulse.operators.impact import IMPACT_COLUMNS, incident_impact
from roadpulse.sources.tables import collision_reports, speed_readings
from roadpulse.streaming import feeds
from roadpulse.streaming.impact import ORIGIN_FOLDER, READING, REPORT, land, landed, start_incident_impact, tagged_feeds


def test_replayed_batch_lands_parsed_rows_once(spark, scratch):
    noon = dt.datetime(2020, 5, 1, 12)
    readings = spark.createDataFrame([(1, "a", "1,2", noon, 5.0)], "reading_id long, link_id string, link_points string, reading_time timestamp, speed double")
    fields = "collision_id long, crash_date string, crash_time string, latitude string, longitude string"
    reports = spark.createDataFrame([(1, "5/1/2020", "12:00", "1.5", "2.5"), (2, "5/1/2020", "12:00", "", "2.5")], fields)
    feeds_of_batch = tagged_feeds(readings, reports)
    for _ in range(2):
        land(feeds_of_batch, scratch, 7)
    found = [landed(spark, scratch, feeds_of_batch.schema, kind, Period()).collect() for kind in (READING, REPORT)]
    assert [[tuple(row) for row in rows] for rows in found] == [[(1, "a", "1,2", noon, 5.0, 7)], [(noon, 1.5, 2.5, 7)]]


def _deliver(parts, landing):
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(landing, f"delivery-{i:03d}"))


def _ranges(df, key, count):
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // count + 1
    return [df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step)) for i in range(count)]


def _run(spark, scratch, readings_schema, reports_schema):
    work, result, ck = (os.path.join(scratch, n) for n in ("landed", "impact", "ck"))
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        readings = feeds.feed_stream(spark, os.path.join(scratch, "readings", "delivery-*"), readings_schema, 1)
        reports = feeds.feed_stream(spark, os.path.join(scratch, "reports", "delivery-*"), reports_schema, 1)
        start_incident_impact(readings, reports, work, result, ck).awaitTermination()
    return spark.read.parquet(result), work


def _rows(df):
    return [tuple(r) for r in df.select(*IMPACT_COLUMNS).collect()]


def test_streamed_impact_over_split_feeds(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "odd")
    raw_readings, raw_reports = speed_readings(spark, tables), collision_reports(spark, tables)
    _deliver(_ranges(raw_readings, "reading_id", 3), os.path.join(scratch, "readings"))
    _deliver(_ranges(raw_reports, "collision_id", 3), os.path.join(scratch, "reports"))
    got, work = _run(spark, scratch, raw_readings.schema, raw_reports.schema)
    assert spark.read.json(os.path.join(work, ORIGIN_FOLDER, "*")).count() == 3
    assert differences(_rows(got), _rows(incident_impact(raw_readings, raw_reports))) == []


def test_later_batches_update_only_what_they_touch(spark, data_dir, scratch):
    """All polylines arrive first, so the grid corner stays put and later batches take the incremental path.

    The later reading deliveries repeat a slice of the feed: repeated
    deliveries count as separate readings, in the stream as in the batch analysis.
    """
    tables = os.path.join(data_dir, "odd")
    raw_readings, raw_reports = speed_readings(spark, tables), collision_reports(spark, tables)
    repeat = _ranges(raw_readings, "reading_id", 4)[1]
    _deliver([raw_readings, repeat, repeat], os.path.join(scratch, "readings"))
    _deliver(_ranges(raw_reports, "collision_id", 3), os.path.join(scratch, "reports"))
    got, work = _run(spark, scratch, raw_readings.schema, raw_reports.schema)
    corners = spark.read.json(os.path.join(work, ORIGIN_FOLDER, "*")).select("lat_min", "lon_min").distinct()
    assert corners.count() == 1
    delivered = raw_readings.unionByName(repeat).unionByName(repeat)
    assert differences(_rows(got), _rows(incident_impact(delivered, raw_reports))) == []
