"""Each job against its DuckDB reference SQL, on the smallest tables and on the tables with odd rows."""

from __future__ import annotations

import os

import pytest

from compare import differences, duck_rows
from roadpulse import jobs
from roadpulse.operators import baseline_sql, clusters_sql, distances_sql, impact_sql, incidents_sql, logs_sql, readings_sql

CASES = {
    "readings_in_period": (jobs.readings_in_period, readings_sql.READINGS_IN_PERIOD),
    "deduplicated_readings": (jobs.deduplicated_readings, readings_sql.DEDUPLICATED_READINGS),
    "duplicate_readings": (jobs.duplicate_readings, readings_sql.DUPLICATE_READINGS),
    "prepare_readings": (jobs.prepare_readings, readings_sql.PREPARE_READINGS),
    "reading_partitions": (jobs.reading_partitions, readings_sql.READING_PARTITIONS),
    "link_dimension": (jobs.link_dimension, readings_sql.LINK_DIMENSION),
    "link_geometry_history": (jobs.link_geometry_history, readings_sql.LINK_GEOMETRY_HISTORY),
    "monthly_link_speed": (jobs.monthly_link_speed, readings_sql.MONTHLY_LINK_SPEED),
    "hourly_link_profile": (jobs.hourly_link_profile, readings_sql.HOURLY_LINK_PROFILE),
    "reading_gaps": (jobs.reading_gaps, readings_sql.READING_GAPS),
    "late_readings": (jobs.late_readings, readings_sql.LATE_READINGS),
    "quarantine_readings": (jobs.quarantine_readings, readings_sql.QUARANTINE_READINGS),
    "polyline_defects": (jobs.polyline_defects, readings_sql.POLYLINE_DEFECTS),
    "congestion_episodes": (jobs.congestion_episodes, readings_sql.CONGESTION_EPISODES),
    "incidents_in_period": (jobs.incidents_in_period, incidents_sql.INCIDENTS_IN_PERIOD),
    "quarantine_incidents": (jobs.quarantine_incidents, incidents_sql.QUARANTINE_INCIDENTS),
    "coincident_reports": (jobs.coincident_reports, incidents_sql.COINCIDENT_REPORTS),
    "collisions_per_month": (jobs.collisions_per_month, incidents_sql.COLLISIONS_PER_MONTH),
    "collision_hour_profile": (jobs.collision_hour_profile, incidents_sql.COLLISION_HOUR_PROFILE),
    "injuries_by_borough_year": (jobs.injuries_by_borough_year, incidents_sql.INJURIES_BY_BOROUGH_YEAR),
    "vehicle_type_counts": (jobs.vehicle_type_counts, incidents_sql.VEHICLE_TYPE_COUNTS),
    "contributing_factor_counts": (jobs.contributing_factor_counts, incidents_sql.CONTRIBUTING_FACTOR_COUNTS),
    "top_collision_streets": (jobs.top_collision_streets, incidents_sql.TOP_COLLISION_STREETS),
    "recover_collision_positions": (jobs.recover_collision_positions, incidents_sql.RECOVERED_POSITIONS),
    "link_vertices": (jobs.link_vertices, impact_sql.LINK_VERTICES),
    "grid_bounds": (jobs.grid_bounds, impact_sql.GRID_BOUNDS),
    "link_cells": (jobs.link_cells, impact_sql.LINK_CELLS),
    "link_geometry": (jobs.link_geometry, impact_sql.LINK_GEOMETRY),
    "links_per_cell": (jobs.links_per_cell, impact_sql.LINKS_PER_CELL),
    "incident_cells": (jobs.incident_cells, impact_sql.INCIDENT_CELLS),
    "incident_link_pairs": (jobs.incident_link_pairs, impact_sql.INCIDENT_LINK_PAIRS),
    "incident_reading_matches": (jobs.incident_reading_matches, impact_sql.INCIDENT_READING_MATCHES),
    "impact_per_link": (jobs.impact_per_link, impact_sql.IMPACT_PER_LINK),
    "impact_rollup_1km": (jobs.impact_rollup_1km, impact_sql.IMPACT_ROLLUP_1KM),
    "impact_rollup_2km": (jobs.impact_rollup_2km, impact_sql.IMPACT_ROLLUP_2KM),
    "incident_impact": (jobs.incident_impact, impact_sql.INCIDENT_IMPACT),
    "impact_from_prepared_readings": (jobs.impact_from_prepared_readings, impact_sql.INCIDENT_IMPACT),
    "link_speed_baseline": (jobs.link_speed_baseline, baseline_sql.LINK_SPEED_BASELINE),
    "slowdown_against_baseline": (jobs.slowdown_against_baseline, baseline_sql.SLOWDOWN_AGAINST_BASELINE),
    "impact_recovery_curve": (jobs.impact_recovery_curve, baseline_sql.IMPACT_RECOVERY_CURVE),
    "impact_square_cells": (jobs.impact_square_cells, impact_sql.IMPACT_SQUARE_CELLS),
    "incidents_per_cell": (jobs.incidents_per_cell, impact_sql.INCIDENTS_PER_CELL),
    "unmatched_incidents": (jobs.unmatched_incidents, impact_sql.UNMATCHED_INCIDENTS),
    "incident_slowdown": (jobs.incident_slowdown, impact_sql.INCIDENT_SLOWDOWN),
    "top_slowdown_incidents": (jobs.top_slowdown_incidents, impact_sql.TOP_SLOWDOWN_INCIDENTS),
    "impact_by_year": (jobs.impact_by_year, impact_sql.IMPACT_BY_YEAR),
    "impact_by_hour": (jobs.impact_by_hour, impact_sql.IMPACT_BY_HOUR),
    "impact_by_borough": (jobs.impact_by_borough, impact_sql.IMPACT_BY_BOROUGH),
    "impact_by_contributing_factor": (jobs.impact_by_contributing_factor, impact_sql.IMPACT_BY_CONTRIBUTING_FACTOR),
    "impact_by_vehicle_type": (jobs.impact_by_vehicle_type, impact_sql.IMPACT_BY_VEHICLE_TYPE),
    "impact_by_severity": (jobs.impact_by_severity, impact_sql.IMPACT_BY_SEVERITY),
    "link_slowdown_ranking": (jobs.link_slowdown_ranking, impact_sql.LINK_SLOWDOWN_RANKING),
    "impact_coverage_by_month": (jobs.impact_coverage_by_month, impact_sql.IMPACT_COVERAGE_BY_MONTH),
    "impact_by_link_owner": (jobs.impact_by_link_owner, impact_sql.IMPACT_BY_LINK_OWNER),
    "publish_impact_versions": (jobs.publish_impact_versions, impact_sql.PUBLISH_IMPACT_VERSIONS),
    "nearest_link_per_incident": (jobs.nearest_link_per_incident, distances_sql.NEAREST_LINK_PER_INCIDENT),
    "collision_rate_per_link": (jobs.collision_rate_per_link, distances_sql.COLLISION_RATE_PER_LINK),
    "slowdown_by_distance": (jobs.slowdown_by_distance, distances_sql.SLOWDOWN_BY_DISTANCE),
    "secondary_incidents": (jobs.secondary_incidents, clusters_sql.SECONDARY_INCIDENTS),
    "collision_hotspots": (jobs.collision_hotspots, clusters_sql.COLLISION_HOTSPOTS),
    "executor_concurrency": (jobs.executor_concurrency, logs_sql.EXECUTOR_CONCURRENCY),
    "finished_tasks": (jobs.finished_tasks, logs_sql.FINISHED_TASKS),
    "executor_workload": (jobs.executor_workload, logs_sql.EXECUTOR_WORKLOAD),
    "executor_workload_per_app": (jobs.executor_workload_per_app, logs_sql.EXECUTOR_WORKLOAD_PER_APP),
    "stage_task_summary": (jobs.stage_task_summary, logs_sql.STAGE_TASK_SUMMARY),
    "lost_tasks_per_executor": (jobs.lost_tasks_per_executor, logs_sql.LOST_TASKS_PER_EXECUTOR),
    "host_workload": (jobs.host_workload, logs_sql.HOST_WORKLOAD),
    "straggler_tasks": (jobs.straggler_tasks, logs_sql.STRAGGLER_TASKS),
    "executor_load_balance": (jobs.executor_load_balance, logs_sql.EXECUTOR_LOAD_BALANCE),
    "log_line_kinds": (jobs.log_line_kinds, logs_sql.LOG_LINE_KINDS),
    "repeated_log_lines": (jobs.repeated_log_lines, logs_sql.REPEATED_LOG_LINES),
    "streaming_prepare_readings": (jobs.streaming_prepare_readings, readings_sql.PREPARE_READINGS),
    "streaming_quarantine_readings": (jobs.streaming_quarantine_readings, readings_sql.QUARANTINE_READINGS),
    "streaming_link_speed_windows": (jobs.streaming_link_speed_windows, readings_sql.STREAMING_LINK_SPEED_WINDOWS),
    "streaming_executor_workload": (jobs.streaming_executor_workload, logs_sql.EXECUTOR_WORKLOAD),
    "streaming_collision_counts": (jobs.streaming_collision_counts, incidents_sql.COLLISIONS_PER_MONTH),
    "streaming_incident_impact": (jobs.streaming_incident_impact, impact_sql.INCIDENT_IMPACT),
    "streaming_slowdown_alerts": (jobs.streaming_slowdown_alerts, impact_sql.SLOWDOWN_ALERTS),
}

ORDERED = {"executor_workload", "top_collision_streets", "top_slowdown_incidents"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    tables = os.path.join(data_dir, folder)
    df = job(spark, tables)
    columns, expected = duck_rows(tables, sql)
    assert df.columns == columns
    got = [tuple(r) for r in df.collect()]
    assert differences(got, expected, ordered=name in ORDERED) == []
