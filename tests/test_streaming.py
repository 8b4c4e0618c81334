"""Streams over a landing folder that receives the feed in several files, stopped and restarted midway."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import differences
from roadpulse.operators.incidents import collisions_per_month
from roadpulse.operators.readings import prepare_readings, quarantine_readings
from roadpulse.sources.tables import collision_reports, speed_readings
from roadpulse.streaming import feeds


def _land(df, key, landing, parts):
    """Write ``df`` into ``landing`` as ``parts`` files in ``key`` order, one sub-folder per delivery."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(landing, f"delivery-{i:03d}"))


def _rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_prepare_and_quarantine_streams_with_restart(spark, data_dir, scratch):
    raw = speed_readings(spark, os.path.join(data_dir, "odd"))
    landing = os.path.join(scratch, "landing")
    _land(raw, "reading_id", landing, 4)
    pattern = os.path.join(landing, "delivery-*")
    sink, ck = os.path.join(scratch, "prepared"), os.path.join(scratch, "ck")
    qsink, qck = os.path.join(scratch, "quarantine"), os.path.join(scratch, "qck")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        feeds.start_prepare_readings(feeds.feed_stream(spark, pattern, raw.schema, 1), sink, ck).awaitTermination()
        feeds.start_quarantine_readings(feeds.feed_stream(spark, pattern, raw.schema, 1), qsink, qck).awaitTermination()
    cols = prepare_readings(raw).columns
    assert differences(_rows(spark.read.parquet(sink), cols), _rows(prepare_readings(raw), cols)) == []
    qcols = quarantine_readings(raw).columns
    assert differences(_rows(spark.read.parquet(qsink), qcols), _rows(quarantine_readings(raw), qcols)) == []


def test_partials_are_counted_once(spark, data_dir, scratch):
    raw = collision_reports(spark, os.path.join(data_dir, "odd"))
    landing = os.path.join(scratch, "landing")
    _land(raw, "collision_id", landing, 3)
    pattern = os.path.join(landing, "delivery-*")
    partials, ck = os.path.join(scratch, "partials"), os.path.join(scratch, "ck")
    for _ in range(2):
        stream = feeds.feed_stream(spark, pattern, raw.schema, 1)
        feeds.start_partials(stream, feeds.collision_count_partials, partials, ck).awaitTermination()
    got = feeds.collision_counts(feeds.read_partials(spark, partials, feeds.collision_count_partials(raw).schema))
    cols = ["year", "month", "reports", "persons_injured", "persons_killed"]
    assert spark.read.parquet(partials).select("batch_id").distinct().count() == 3
    assert differences(_rows(got, cols), _rows(collisions_per_month(raw), cols)) == []
