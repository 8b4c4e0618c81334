"""The speed forecast beats the mean and knows nothing of later readings."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from roadpulse.operators.forecast import SPLIT, forecast_speed_after_incident, least_squares
from roadpulse.operators.impact import impact_levels
from roadpulse.operators.readings import readings_in_period
from roadpulse.sources.tables import collision_reports, speed_readings


def forecasts(readings, reports, split=SPLIT):
    rows = forecast_speed_after_incident(impact_levels(readings, reports), readings_in_period(readings), split).collect()
    return {tuple(row[:3]): (row.actual_speed, row.forecast_speed) for row in rows}


def test_straight_lines(spark):
    rows = spark.createDataFrame([(float(x), 2.0 * x + 1, 5.0) for x in range(9)] + [(None, 3.0, 5.0), (4.0, None, 5.0)], "x double, y double, same double")
    line, level = least_squares(rows, "y", [("x", "same"), ()])
    assert least_squares(rows.where("y is null"), "y", [()]) == [None]
    got = rows.where("x is not null").select(line.alias("line"), level.alias("level")).collect()
    assert all(abs(row.line - (2 * x + 1)) < 1e-6 for row, x in zip(got, range(9)))
    assert abs(got[0].level - (81 + 3) / 10) < 1e-9


def test_better_than_the_mean_and_blind_to_later_speeds(spark, data_dir):
    readings, reports = (reader(spark, os.path.join(data_dir, "sf0.01")) for reader in (speed_readings, collision_reports))
    found = forecasts(readings, reports)
    learned = impact_levels(readings, reports).rollup_1km.where(F.col("crash_timestamp") < F.lit(SPLIT))
    mean = learned.agg(F.avg("speed_15min_after")).first()[0]
    known = [(actual, forecast) for actual, forecast in found.values() if actual is not None]
    error = lambda pairs: sum(abs(actual - forecast) for actual, forecast in pairs) / len(known)
    assert len(known) > 100
    assert error(known) < 0.8 * error([(actual, mean) for actual, _ in known])
    assert all(forecast >= 0 for _, forecast in found.values())

    # the speeds of 2022 are made up for the test; earlier crashes keep their forecasts
    later = F.substring("data_as_of", 7, 4) >= "2022"
    changed = forecasts(readings.withColumn("speed", F.when(later, F.lit("99.0")).otherwise(F.col("speed"))), reports)
    before = [key for key in found if key[0] < dt.datetime(2021, 12, 31)]
    assert before and all(abs(found[key][1] - changed[key][1]) < 1e-9 for key in before)
