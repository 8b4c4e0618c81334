"""The time-bucketed window join returns exactly the rows of a plain range join."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.config import ImpactSettings
from roadpulse.operators.impact import window_join

BASE = dt.datetime(2020, 1, 1)


def _frames(spark, incidents, readings):
    pairs = spark.createDataFrame(
        [(i, link, BASE + dt.timedelta(seconds=t)) for i, (link, t) in enumerate(incidents)],
        "incident bigint, link_id string, crash_timestamp timestamp",
    ).withColumns(
        {
            "window_start": F.col("crash_timestamp") - F.expr("INTERVAL 15 MINUTES"),
            "window_end": F.col("crash_timestamp") + F.expr("INTERVAL 60 MINUTES"),
        }
    )
    reads = spark.createDataFrame(
        [(j, link, BASE + dt.timedelta(seconds=t)) for j, (link, t) in enumerate(readings)],
        "reading_id bigint, link_id string, reading_time timestamp",
    )
    return pairs, reads


def _plain(pairs, reads):
    cond = (pairs.link_id == reads.link_id) & reads.reading_time.between(pairs.window_start, pairs.window_end)
    return {(r["incident"], r["reading_id"]) for r in pairs.join(reads, cond).select("incident", "reading_id").collect()}


def _bucketed(pairs, reads):
    return {(r["incident"], r["reading_id"]) for r in window_join(pairs, reads, ImpactSettings()).select("incident", "reading_id").collect()}


def test_window_edges(spark):
    # Readings exactly at both window ends, and one second outside each.
    t = 50_000
    incidents = [("L", t)]
    readings = [("L", t - 900), ("L", t + 3600), ("L", t - 901), ("L", t + 3601), ("M", t)]
    pairs, reads = _frames(spark, incidents, readings)
    assert _bucketed(pairs, reads) == _plain(pairs, reads) == {(0, 0), (0, 1)}


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000))
def test_random_windows(spark, seed):
    rnd = random.Random(seed)
    links = ["a", "b", "c"]
    incidents = [(rnd.choice(links), rnd.randrange(0, 40_000)) for _ in range(20)]
    readings = [(rnd.choice(links), rnd.randrange(0, 45_000)) for _ in range(300)]
    pairs, reads = _frames(spark, incidents, readings)
    assert _bucketed(pairs, reads) == _plain(pairs, reads)
