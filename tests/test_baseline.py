"""Jobs that compare speeds with the usual ones read the feed once."""

from __future__ import annotations

import os

import pytest

from roadpulse import jobs


@pytest.mark.parametrize("name", ["link_speed_baseline", "slowdown_against_baseline", "impact_recovery_curve"])
def test_readings_come_from_the_parsed_copy(spark, data_dir, name):
    files = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    assert files and not any("speed_readings.parquet" in file for file in files)
