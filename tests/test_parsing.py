"""Edge cases of the text parsers, the grid arithmetic and the log patterns, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.config import Grid
from roadpulse.functions.grid import cell_id, parent_cell
from roadpulse.functions.logs import line_kind
from roadpulse.operators.readings import quarantine_readings
from roadpulse.functions.text import parse_crash_timestamp, parse_decimal, parse_reading_time, parse_whole_number


def _one(spark, column, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(column(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03/01/2014 12:00:00 AM", dt.datetime(2014, 3, 1, 0, 0, 0)),
        ("03/01/2014 12:30:05 PM", dt.datetime(2014, 3, 1, 12, 30, 5)),
        ("10/31/2022 11:59:59 PM", dt.datetime(2022, 10, 31, 23, 59, 59)),
        ("02/30/2020 01:00:00 AM", None),
        ("03/01/2014 00:10:00 AM", None),
        ("03/01/2014 13:10:00 PM", None),
        ("2014-03-01 10:00:00", None),
        ("03/01/2014 10:00 AM", None),
        ("03/01/2014 03:04:60 AM", None),
        ("03/01/2014 03:04:05 AM\n", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_reading_time(spark, text, expected):
    assert _one(spark, parse_reading_time, text) == expected


@pytest.mark.parametrize(
    "date, time, expected",
    [
        ("03/01/2014", "9:7", dt.datetime(2014, 3, 1, 9, 7)),
        ("3/1/2014", "09:07", dt.datetime(2014, 3, 1, 9, 7)),
        ("03/01/2014", "7:05:33", dt.datetime(2014, 3, 1, 7, 5)),
        ("03/01/2014", "12:30 PM", dt.datetime(2014, 3, 1, 12, 30)),
        ("03/01/2014", "24:10", None),
        ("03/01/2014", "10:60", None),
        ("03/01/2014", "", None),
        ("2014-03-01", "10:00", None),
        ("02/30/2014", "10:00", None),
        (None, "10:00", None),
    ],
)
def test_crash_timestamp(spark, date, time, expected):
    df = spark.createDataFrame([(date, time)], "d string, t string")
    assert df.select(parse_crash_timestamp("d", "t").alias("r")).first()["r"] == expected


@pytest.mark.parametrize(
    "text, expected",
    [(" 40.75", 40.75), ("0", 0.0), ("-73.9", -73.9), (".5", 0.5), ("5.", 5.0), ("n/a", None), ("-", None),
     ("NaN", None), ("1e3", None), ("40.7.12", None), ("", None), (None, None)],
)
def test_decimal(spark, text, expected):
    assert _one(spark, parse_decimal, text) == expected


@pytest.mark.parametrize("text, expected", [(" 3 ", 3), ("0", 0), ("-1", -1), ("2.5", None), ("x", None), (None, None)])
def test_whole_number(spark, text, expected):
    assert _one(spark, parse_whole_number, text) == expected


def test_cell_truncates_toward_zero_and_packs_row_and_column(spark):
    grid = Grid()
    rows = [
        (40.5, -74.0, 40.5, -74.0),  # the origin itself
        (40.5 - grid.lat_step / 2, -74.0, 40.5, -74.0),  # half a cell south of the origin: still row 0
        (40.5 + 3.5 * grid.lat_step, -74.0 + 2.5 * grid.lon_step, 40.5, -74.0),
        (None, -74.0, 40.5, -74.0),
    ]
    df = spark.createDataFrame(rows, "lat float, lon float, lat_min float, lon_min float")
    cells = [r["c"] for r in df.select(cell_id("lat", "lon", "lat_min", "lon_min", grid).alias("c")).collect()]
    assert cells[0] == 0 and cells[1] == 0
    assert cells[2] == 3 * grid.stride + 2
    assert cells[3] is None


def test_parent_cell_rounds_down(spark):
    df = spark.createDataFrame([(-1,), (0,), (5,), (3001,)], "c int")
    assert [r["p"] for r in df.select(parent_cell("c").alias("p")).collect()] == [-1, 0, 2, 1500]


@pytest.mark.parametrize(
    "line, kind",
    [
        ("INFO Finished task 1.0 in stage 2.0 (TID 7) in 120 ms on host-1 (executor 07) (3/9)", "finished_executor"),
        ("INFO Finished task 1.0 in stage 2.0 (TID 7) in 5 ms on localhost (executor driver) (1/1)", "finished_driver"),
        ("WARN Lost task 3.0 in stage 1.0 (TID 9) (host-2 executor 4): boom", "lost"),
        ("INFO Starting task 0.0 in stage 1.0 (TID 1)", "started"),
        ("INFO MemoryStore: Block broadcast_1 stored", "other"),
    ],
)
def test_line_kind(spark, line, kind):
    assert _one(spark, line_kind, line) == kind


def test_number_beyond_range_is_null(spark):
    assert _one(spark, parse_decimal, "9" * 400) is None


def test_crash_date_with_line_break_is_null(spark):
    df = spark.createDataFrame([("03/01/2014\n", "9:07")], "d string, t string")
    assert df.select(parse_crash_timestamp("d", "t")).first()[0] is None


def test_polyline_checks_on_long_and_broken_text(spark):
    points = {1: " ".join(["40.5,-73.9"] * 10_000), 2: "40.5,-73.9\n", 3: "40.5,-73.9 ", 4: "40.5,-73.9"}
    rows = [(k, "1", "03/01/2014 03:04:05 AM", "10", text) for k, text in points.items()]
    raw = spark.createDataFrame(rows, "reading_id long, link_id string, data_as_of string, speed string, link_points string")
    assert sorted(r["reading_id"] for r in quarantine_readings(raw).collect()) == [2, 3]
