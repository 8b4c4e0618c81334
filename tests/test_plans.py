"""Physical plans: pruned scans, no Cartesian products, no Python evaluation, equi-keyed window join."""

from __future__ import annotations

import os

import pytest

from roadpulse import jobs


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


NO_PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
NO_CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "name",
    ["readings_in_period", "link_cells", "incident_cells", "impact_per_link", "impact_rollup_1km", "impact_square_cells",
     "congestion_episodes", "late_readings", "executor_workload", "straggler_tasks", "top_collision_streets"],
)
def test_plan_shape(spark, data_dir, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")), capsys)
    for node in NO_PYTHON + NO_CARTESIAN:
        assert node not in plan, node


def test_reading_scan_reads_only_needed_columns(spark, data_dir, capsys):
    plan = _plan(jobs.readings_in_period(spark, os.path.join(data_dir, "sf0.001")), capsys)
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("owner", "borough", "link_name", "encoded_poly_line", "travel_time", "status"):
        assert unused not in schema


def test_window_join_is_keyed_on_link_and_bucket(spark, data_dir, capsys):
    plan = _plan(jobs.impact_per_link(spark, os.path.join(data_dir, "sf0.001")), capsys)
    joins = [line for line in plan.splitlines() if "HashJoin" in line or "SortMergeJoin" in line]
    assert joins
    keys = "\n".join(line for line in plan.splitlines() if line.startswith("Left keys"))
    assert "link_id" in keys and "_bucket" in keys
