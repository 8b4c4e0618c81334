"""Streamed slowdown alerts equal those of the batch analysis, however the feeds are cut and restarted."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import differences
from roadpulse.operators.impact import impact_levels
from roadpulse.operators.spatial import link_grid
from roadpulse.sources.tables import collision_reports, speed_readings
from roadpulse.streaming import alerts, feeds

NOON = dt.datetime(2020, 5, 1, 12)
MATCHES = "crash_timestamp timestamp, latitude float, longitude float, link_id string, reading_time timestamp, minutes_offset double, speed double"


def _matches(spark, link, *offsets_and_speeds):
    rows = [(NOON, 1.0, 2.0, link, NOON + dt.timedelta(minutes=m), float(m), speed) for m, speed in offsets_and_speeds]
    return spark.createDataFrame(rows, MATCHES)


@pytest.mark.parametrize(
    "readings, expected",
    [
        ([(-5, 40.0), (0, 20.0), (10, 14.0), (10, 12.0), (20, 1.0)], (30.0, 10, 12.0)),
        ([(-5, 40.0), (10, 20.0), (30, None), (40, 0.0)], (40.0, 40, 0.0)),
        ([(-5, 40.0), (10, 20.0)], None),
        ([(-20, 40.0), (-5, None), (10, 1.0)], None),
    ],
)
def test_first_slow_reading_after_the_crash(spark, readings, expected):
    rows = [(r.speed_15min_before, (r.alert_time - NOON).seconds // 60, r.alert_speed) for r in alerts.slowdown_alerts(_matches(spark, "a", *readings)).collect()]
    assert rows == ([expected] if expected else [])


def test_late_reading_takes_an_alert_back_and_a_replay_changes_nothing(spark, scratch):
    matches, raised = os.path.join(scratch, "matches"), os.path.join(scratch, "alerts")
    batches = [_matches(spark, "a", (-5, 40.0), (10, 15.0)), _matches(spark, "b", (-5, 40.0), (9, 5.0)), _matches(spark, "a", (-6, 10.0))]
    links = []
    for batch_id, batch in [(0, batches[0]), (1, batches[1]), (1, batches[1]), (2, batches[2]), (2, batches[2])]:
        alerts.raise_alerts(batch, batch_id, matches, raised)
        links.append(sorted(r.link_id for r in alerts.current_alerts(spark, raised).collect()))
    assert links == [["a"], ["a", "b"], ["a", "b"], ["b"], ["b"]]


def test_streams_cut_into_deliveries_equal_the_batch_analysis(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    readings, reports = speed_readings(spark, tables), collision_reports(spark, tables)
    matches, raised, checkpoint = (os.path.join(scratch, name) for name in ("matches", "alerts", "checkpoint"))
    for part in (1, 0):  # later readings first; the second start resumes from the checkpoint
        readings.where(f"reading_id % 2 = {part}").coalesce(1).write.parquet(os.path.join(scratch, "readings", f"delivery-{part}"))
        reports.where(f"collision_id % 2 = {1 - part}").coalesce(1).write.parquet(os.path.join(scratch, "reports", f"delivery-{part}"))
        streams = [feeds.feed_stream(spark, os.path.join(scratch, name, "delivery-*"), df.schema) for name, df in (("readings", readings), ("reports", reports))]
        alerts.start_slowdown_alerts(*streams, link_grid(readings), matches, raised, checkpoint, share=0.9).awaitTermination()
    got = [tuple(r) for r in alerts.current_alerts(spark, raised).collect()]
    expected = [tuple(r) for r in alerts.slowdown_alerts(impact_levels(readings, reports).matches, share=0.9).collect()]
    assert got and differences(got, expected) == []


def test_repeated_reports_match_once_and_no_row_stays_in_streaming_state(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    readings, reports = speed_readings(spark, tables), collision_reports(spark, tables)
    matches, raised, checkpoint = (os.path.join(scratch, name) for name in ("matches", "alerts", "checkpoint"))
    for part in (0, 1):
        readings.where(f"reading_id % 2 = {part}").write.parquet(os.path.join(scratch, "readings", f"delivery-{part}"))
        reports.write.parquet(os.path.join(scratch, "reports", f"delivery-{part}"))
        streams = [feeds.feed_stream(spark, os.path.join(scratch, name, "delivery-*"), df.schema) for name, df in (("readings", readings), ("reports", reports))]
        alerts.start_slowdown_alerts(*streams, link_grid(readings), matches, raised, checkpoint).awaitTermination()
    assert spark.read.parquet(matches).count() == impact_levels(readings, reports).matches.count() > 0
    assert not os.path.exists(os.path.join(checkpoint, "state"))
