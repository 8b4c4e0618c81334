"""Every job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the three feeds as ``speed_readings.parquet``,
``collision_reports.parquet`` and ``executor_log.parquet``. Each function reads
what it needs and returns a lazy DataFrame; jobs whose work is a write (the
preparation, the impact output, the streams) write under a fresh folder of the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from roadpulse.config import ImpactSettings, Period
from roadpulse.operators import baseline, clusters, components, distances, forecast, impact, impact_reports, incidents, logs, readings, spatial
from roadpulse.plans.incremental import read_stored
from roadpulse.plans.outputs import open_partition_files, write_impact_from_prepared, write_incident_impact, write_prepared_readings
from roadpulse.plans.versions import publish_impact, read_all_versions
from roadpulse.session import materialize, run_dir
from roadpulse.sources.tables import (
    COLLISION_REPORTS,
    EXECUTOR_LOG,
    SPEED_READINGS,
    collision_reports,
    dense_readings,
    executor_log,
    speed_readings,
)
from roadpulse.streaming import alerts, feeds
from roadpulse.streaming import impact as impact_stream

PREPARED_COLUMNS = (
    "reading_id",
    "speed",
    "travel_time",
    "data_as_of",
    "link_id",
    "link_points",
    "encoded_poly_line",
    "year",
    "month",
)
IMPACT_OUTPUT_COLUMNS = impact.IMPACT_COLUMNS
#: One year less, then the whole standard period.
PUBLISHED_PERIODS = (Period(end=dt.datetime(2021, 10, 31)), Period())


def _levels(spark: SparkSession, tables_dir: str, settings: ImpactSettings = ImpactSettings()) -> impact.ImpactLevels:
    return impact.impact_levels(speed_readings(spark, tables_dir), collision_reports(spark, tables_dir), settings)


def _grid(spark: SparkSession, tables_dir: str) -> spatial.LinkGrid:
    return spatial.link_grid(speed_readings(spark, tables_dir))


# ------------------------------------------------------------------ readings


def readings_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.readings_in_period(speed_readings(spark, tables_dir))


def quarantine_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.quarantine_readings(speed_readings(spark, tables_dir))


def reading_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.reading_partitions(speed_readings(spark, tables_dir))


def link_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.link_dimension(speed_readings(spark, tables_dir))


def link_geometry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.link_geometry_history(speed_readings(spark, tables_dir))


def polyline_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.polyline_defects(speed_readings(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.duplicate_readings(speed_readings(spark, tables_dir))


def deduplicated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.deduplicated_readings(speed_readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.late_readings(speed_readings(spark, tables_dir))


def monthly_link_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.monthly_link_speed(speed_readings(spark, tables_dir))


def hourly_link_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.hourly_link_profile(speed_readings(spark, tables_dir))


def link_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.link_speed_quantiles(speed_readings(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.reading_gaps(speed_readings(spark, tables_dir))


def approx_active_links_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.approx_active_links_per_month(speed_readings(spark, tables_dir))


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.congestion_episodes(speed_readings(spark, tables_dir))


def prepare_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared readings partitioned by year and month, and read them back."""
    path = run_dir(spark, "prepared_readings")
    return write_prepared_readings(speed_readings(spark, tables_dir), path).select(*PREPARED_COLUMNS)


# ------------------------------------------------------------------ collision reports


def incidents_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.incidents_in_period(collision_reports(spark, tables_dir))


def quarantine_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.quarantine_incidents(collision_reports(spark, tables_dir))


def coincident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.coincident_reports(collision_reports(spark, tables_dir))


def collisions_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.collisions_per_month(collision_reports(spark, tables_dir))


def injuries_by_borough_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.injuries_by_borough_year(collision_reports(spark, tables_dir))


def vehicle_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.vehicle_type_counts(collision_reports(spark, tables_dir))


def contributing_factor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.contributing_factor_counts(collision_reports(spark, tables_dir))


def collision_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.collision_hour_profile(collision_reports(spark, tables_dir))


def recover_collision_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.recover_positions(collision_reports(spark, tables_dir))


def top_collision_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.top_collision_streets(collision_reports(spark, tables_dir))


# ------------------------------------------------------------------ spatial grid


def link_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.link_geometry(speed_readings(spark, tables_dir))


def link_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _grid(spark, tables_dir).vertices


def grid_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.grid_bounds(_grid(spark, tables_dir).vertices)


def link_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _grid(spark, tables_dir).link_cells


def links_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.links_per_cell(_grid(spark, tables_dir))


def approx_links_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.approx_links_per_cell(_grid(spark, tables_dir))


def link_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.link_corridors(_grid(spark, tables_dir).link_cells)


def incident_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _levels(spark, tables_dir).cells


def incidents_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = incidents.incidents_in_period(collision_reports(spark, tables_dir))
    return spatial.incidents_per_cell(reports, _grid(spark, tables_dir))


def incident_link_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _levels(spark, tables_dir).pairs.select(
        *incidents.INCIDENT_KEY, "cell_id_500", "link_id"
    )


def incident_reading_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _levels(spark, tables_dir).matches.drop("reading_time")


# ------------------------------------------------------------------ distances and clusters


def _geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct polylines, written once: they are few, and finding them reads the whole feed."""
    return materialize(spatial.link_geometry(speed_readings(spark, tables_dir)))


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.distinct_incidents(incidents.reports_in_period(collision_reports(spark, tables_dir)))


def nearest_link_per_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distances.nearest_links(_incidents(spark, tables_dir), _geometry(spark, tables_dir))


def collision_rate_per_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    geometry = _geometry(spark, tables_dir)
    return distances.collision_rate_per_link(distances.nearest_links(_incidents(spark, tables_dir), geometry), geometry)


def slowdown_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = readings.readings_in_period(dense_readings(spark, tables_dir))
    geometry = materialize(feed.select("link_id", "link_points").distinct())
    return distances.slowdown_by_distance(_incidents(spark, tables_dir), feed, geometry)


def secondary_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.secondary_incidents(_levels(spark, tables_dir).pairs)


def collision_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = incidents.incidents_in_period(collision_reports(spark, tables_dir))
    return clusters.collision_hotspots(reports, _grid(spark, tables_dir))


# ------------------------------------------------------------------ incident impact


def impact_per_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _levels(spark, tables_dir).per_link


def impact_rollup_1km(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _levels(spark, tables_dir).rollup_1km


def impact_rollup_2km(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _levels(spark, tables_dir).rollup_2km


def incident_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three impact levels partitioned by year and region size, and read them back."""
    path = run_dir(spark, "incident_impact")
    return write_incident_impact(_levels(spark, tables_dir), path).select(*IMPACT_OUTPUT_COLUMNS)


def impact_from_prepared_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the prepared readings, then measure the impact on them, reading only the period's months."""
    prepared = write_prepared_readings(speed_readings(spark, tables_dir), run_dir(spark, "prepared_readings"))
    path = run_dir(spark, "incident_impact")
    return write_impact_from_prepared(prepared, collision_reports(spark, tables_dir), path).select(*IMPACT_OUTPUT_COLUMNS)


def publish_impact_versions(spark: SparkSession, tables_dir: str, periods: tuple[Period, ...] = PUBLISHED_PERIODS) -> DataFrame:
    """Publish the impact of each period as a version of one table, numbered from 1; return all versions."""
    prepared = write_prepared_readings(speed_readings(spark, tables_dir), run_dir(spark, "prepared_readings"))
    path = run_dir(spark, "impact_versions")
    for version, period in enumerate(periods, start=1):
        publish_impact(prepared, collision_reports(spark, tables_dir), path, version, ImpactSettings(period=period))
    return read_all_versions(spark, path).select("version", *IMPACT_OUTPUT_COLUMNS)


def _stored_levels(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, impact.ImpactLevels]:
    """The period's readings, parsed and written once, and the levels built from them."""
    stored = readings.stored_in_period(speed_readings(spark, tables_dir))
    return stored, impact.levels_of(stored, incidents.reports_in_period(collision_reports(spark, tables_dir)))


def link_speed_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, levels = _stored_levels(spark, tables_dir)
    return baseline.link_speed_baseline(stored, levels.matches)


def slowdown_against_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, levels = _stored_levels(spark, tables_dir)
    return baseline.slowdown_against_baseline(stored, levels.matches)


def impact_recovery_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, levels = _stored_levels(spark, tables_dir)
    return baseline.impact_recovery_curve(stored, levels.matches)


def forecast_speed_after_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, levels = _stored_levels(spark, tables_dir)
    return forecast.forecast_speed_after_incident(levels, stored)


def impact_square_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact.square_cell_impact(speed_readings(spark, tables_dir), collision_reports(spark, tables_dir))


def unmatched_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact.unmatched_incidents(_levels(spark, tables_dir))


def incident_slowdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.incident_slowdown(_levels(spark, tables_dir))


def top_slowdown_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.top_slowdown_incidents(_levels(spark, tables_dir))


def impact_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.impact_by_year(_levels(spark, tables_dir))


def impact_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.impact_by_hour(_levels(spark, tables_dir))


def impact_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.impact_by_borough(_levels(spark, tables_dir), collision_reports(spark, tables_dir))


def impact_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.impact_by_severity(_levels(spark, tables_dir), collision_reports(spark, tables_dir))


def impact_by_contributing_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.impact_by_contributing_factor(_levels(spark, tables_dir), collision_reports(spark, tables_dir))


def impact_by_vehicle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.impact_by_vehicle_type(_levels(spark, tables_dir), collision_reports(spark, tables_dir))


def link_slowdown_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.link_slowdown_ranking(_levels(spark, tables_dir))


def impact_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.impact_coverage_by_month(_levels(spark, tables_dir), collision_reports(spark, tables_dir))


def impact_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.impact_speed_quantiles(_levels(spark, tables_dir))


def impact_by_link_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact_reports.impact_by_link_owner(_levels(spark, tables_dir), speed_readings(spark, tables_dir))


# ------------------------------------------------------------------ task logs


def finished_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.finished_tasks(executor_log(spark, tables_dir))


def executor_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.executor_workload(executor_log(spark, tables_dir))


def executor_workload_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.executor_workload_per_app(executor_log(spark, tables_dir))


def stage_task_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.stage_task_summary(executor_log(spark, tables_dir))


def lost_tasks_per_executor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.lost_tasks_per_executor(executor_log(spark, tables_dir))


def host_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.host_workload(executor_log(spark, tables_dir))


def task_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.task_duration_quantiles(executor_log(spark, tables_dir))


def straggler_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.straggler_tasks(executor_log(spark, tables_dir))


def executor_load_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.executor_load_balance(executor_log(spark, tables_dir))


def executor_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.executor_concurrency(executor_log(spark, tables_dir))


def log_line_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_line_kinds(executor_log(spark, tables_dir))


def repeated_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.repeated_log_lines(executor_log(spark, tables_dir))


# ------------------------------------------------------------------ streams


def _feed_pattern(tables_dir: str, name: str) -> str:
    """Glob naming the feed's files in ``tables_dir``; a stream source must name a folder or a pattern."""
    return os.path.join(tables_dir, f"{{{name}.parquet}}")


def _stream_of(spark: SparkSession, tables_dir: str, name: str, reader) -> DataFrame:
    schema = reader(spark, tables_dir).schema
    return feeds.feed_stream(spark, _feed_pattern(tables_dir, name), schema)


def streaming_prepare_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reading stream into the prepared layout until caught up; return the sink's rows."""
    base = run_dir(spark, "streaming_prepared_readings")
    sink, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    stream = _stream_of(spark, tables_dir, SPEED_READINGS, speed_readings)
    with open_partition_files(spark):
        feeds.start_prepare_readings(stream, sink, checkpoint).awaitTermination()
    schema = readings.prepare_readings(speed_readings(spark, tables_dir)).schema
    return read_stored(spark, sink, schema).select(*PREPARED_COLUMNS)


def streaming_quarantine_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reading stream through the checks into the quarantine sink; return its rows."""
    base = run_dir(spark, "streaming_quarantine")
    sink, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    stream = _stream_of(spark, tables_dir, SPEED_READINGS, speed_readings)
    feeds.start_quarantine_readings(stream, sink, checkpoint).awaitTermination()
    return read_stored(spark, sink, readings.quarantine_readings(speed_readings(spark, tables_dir)).schema)


def _run_partials(spark: SparkSession, tables_dir: str, name: str, reader, partial) -> DataFrame:
    base = run_dir(spark, f"streaming_{name}")
    sink, checkpoint = os.path.join(base, "partials"), os.path.join(base, "checkpoint")
    stream = _stream_of(spark, tables_dir, name, reader)
    feeds.start_partials(stream, partial, sink, checkpoint).awaitTermination()
    return feeds.read_partials(spark, sink, partial(reader(spark, tables_dir)).schema)


def streaming_link_speed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    partials = _run_partials(spark, tables_dir, SPEED_READINGS, speed_readings, feeds.link_window_partials)
    return feeds.link_speed_windows(partials)


def streaming_executor_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    partials = _run_partials(spark, tables_dir, EXECUTOR_LOG, executor_log, feeds.executor_partials)
    return feeds.executor_workload_totals(partials)


def streaming_collision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    partials = _run_partials(spark, tables_dir, COLLISION_REPORTS, collision_reports, feeds.collision_count_partials)
    return feeds.collision_counts(partials)


def streaming_incident_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both feeds through the streaming impact job until caught up; return the kept impact table."""
    base = run_dir(spark, "streaming_incident_impact")
    result = os.path.join(base, "impact")
    speeds = _stream_of(spark, tables_dir, SPEED_READINGS, speed_readings)
    reports = _stream_of(spark, tables_dir, COLLISION_REPORTS, collision_reports)
    query = impact_stream.start_incident_impact(
        speeds, reports, os.path.join(base, "landed"), result, os.path.join(base, "checkpoint")
    )
    query.awaitTermination()
    return read_stored(spark, result, impact.IMPACT_SCHEMA).select(*IMPACT_OUTPUT_COLUMNS)


def streaming_slowdown_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both feeds through the alert stream until caught up; return the alerts that hold."""
    base = run_dir(spark, "streaming_slowdown_alerts")
    matches, raised, checkpoint = (os.path.join(base, name) for name in ("matches", "alerts", "checkpoint"))
    speeds = _stream_of(spark, tables_dir, SPEED_READINGS, speed_readings)
    reports = _stream_of(spark, tables_dir, COLLISION_REPORTS, collision_reports)
    alerts.start_slowdown_alerts(speeds, reports, _grid(spark, tables_dir), matches, raised, checkpoint).awaitTermination()
    return alerts.current_alerts(spark, raised)
