"""The impact of one incident, worked out by hand, from raw and from prepared readings.

Links, readings and the crash are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from roadpulse.config import ImpactSettings, Period
from roadpulse.operators.impact import incident_impact, square_cell_impact
from roadpulse.operators.readings import prepared_in_period
from roadpulse.plans.outputs import write_impact_from_prepared, write_prepared_readings

LINKS = {
    "A": ("40.7000,-74.0000 40.7010,-73.9990", {"08:44:59": 99, "08:45:00": 40, "09:00:00": 20, "09:05:00": 10, "09:15:00": 30, "10:00:00": 60, "10:00:01": 99}),
    "B": ("40.7020,-73.9980 40.7020,-73.9920", {"08:50:00": 50, "09:30:00": 10}),
    "C": ("40.7060,-73.9980 40.70", {"08:55:00": 10, "09:03:00": 5}),
    "D": ("40.7150,-73.9800", {"08:55:00": 70, "09:10:00": 35}),
}
PER_LINK = [(500, 30, 15, 20, 30), (500, 50, None, None, 10)]


@pytest.fixture
def feeds(spark):
    rows = [(link, points, f"03/05/2019 {time} AM", str(speed)) for link, (points, times) in LINKS.items() for time, speed in times.items()]
    rows = [(i, *row) for i, row in enumerate(rows)]
    readings = spark.createDataFrame(rows, "reading_id bigint, link_id string, link_points string, data_as_of string, speed string")
    columns = "collision_id bigint, crash_date string, crash_time string, latitude string, longitude string"
    return readings, spark.createDataFrame([(1, "03/05/2019", "9:00", "40.7015", "-73.9985")], columns)


def _speeds(df):
    names = ("region_size", "speed_15min_before", "speed_5min_after", "speed_15min_after", "speed_1hr_after")
    return sorted((tuple(r) for r in df.select(*names).collect()), key=lambda r: r[:2])


def test_coarser_levels_are_means_of_link_means(feeds):
    assert _speeds(incident_impact(*feeds)) == [*PER_LINK, (1000, 40, 15, 20, 20), (2000, 40, 15, 20, 20)]


def test_square_cells_widen_the_search(feeds):
    assert _speeds(square_cell_impact(*feeds)) == [*PER_LINK, (1000, 30, 10, 12.5, 15), (2000, 40, 10, 20, 20)]


def test_prepared_readings_give_the_same_impact_without_reading_id(feeds, scratch):
    readings, reports = feeds
    prepared = write_prepared_readings(readings.drop("reading_id"), os.path.join(scratch, "prepared"))
    impact = write_impact_from_prepared(prepared, reports, os.path.join(scratch, "impact"))
    assert _speeds(impact) == _speeds(incident_impact(readings, reports))


def test_period_without_readings_gives_an_empty_table(feeds, scratch):
    readings, reports = feeds
    prepared = write_prepared_readings(readings, os.path.join(scratch, "prepared"))
    settings = ImpactSettings(period=Period(dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)))
    assert write_impact_from_prepared(prepared, reports, os.path.join(scratch, "impact"), settings).count() == 0


def test_only_the_months_of_the_period_are_read(feeds, scratch, capsys):
    prepared = write_prepared_readings(feeds[0], os.path.join(scratch, "prepared"))
    capsys.readouterr()
    prepared_in_period(prepared).explain(mode="formatted")
    lines = capsys.readouterr().out.splitlines()
    partition_filters = next(line for line in lines if line.startswith("PartitionFilters"))
    assert "year" in partition_filters and "month" in partition_filters
    assert "data_as_of" in next(line for line in lines if line.startswith("PushedFilters"))
