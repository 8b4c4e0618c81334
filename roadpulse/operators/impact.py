"""Incident impact: mean speed on nearby links before and after each incident.

The chain is

    incidents -> cells -> pairs with links sharing the cell
              -> readings of those links inside the incident's time window
              -> per (incident, link) window means          (level 500)
              -> per incident unweighted mean of link means  (level 1000)
              -> the same over the level-1000 row            (level 2000)

The time-window join is an equi-join on (link, time bucket) plus the exact
range test. Buckets are as wide as the window, so a window touches at most two
buckets and a reading lies in exactly one: no match is lost or repeated, and a
link's history is split over many buckets instead of being compared whole with
every incident.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import ImpactSettings, Window
from roadpulse.functions.grid import coarsen, floor_index, parent_cell
from roadpulse.functions.text import epoch_seconds, minutes_between
from roadpulse.operators.incidents import INCIDENT_KEY, reports_in_period
from roadpulse.operators.readings import readings_in_period
from roadpulse.session import materialize
from roadpulse.operators.spatial import (
    LinkGrid,
    grid_of_readings,
    grid_origin,
    incident_cells,
    incident_link_pairs,
    link_geometry,
    link_vertices,
)

IMPACT_COLUMNS = (
    *INCIDENT_KEY,
    "speed_15min_before",
    "speed_5min_after",
    "speed_15min_after",
    "speed_1hr_after",
    "region_size",
    "year",
)

IMPACT_SCHEMA = (
    "crash_timestamp timestamp, latitude float, longitude float, speed_15min_before double, speed_5min_after double, "
    "speed_15min_after double, speed_1hr_after double, region_size int, year int"
)


def bucket_seconds(settings: ImpactSettings) -> int:
    """Width of the join's time bucket: the whole window length, at least one second."""
    return max(1, int(round((settings.lead_minutes + settings.lag_minutes) * 60)))


def _time_bucket(ts: Column | str, width: int) -> Column:
    return F.floor(epoch_seconds(ts) / F.lit(width))


def window_join(pairs: DataFrame, readings: DataFrame, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """Readings of each pair's link whose time lies in the pair's ``[window_start, window_end]``.

    ``pairs`` needs ``link_id``, ``window_start`` and ``window_end``;
    ``readings`` needs ``link_id`` and ``reading_time``. Both are
    joined on (link, bucket); adaptive execution picks the join from the bytes
    it measures.
    """
    width = bucket_seconds(settings)
    spread = pairs.withColumn(
        "_bucket",
        F.explode(F.sequence(_time_bucket("window_start", width), _time_bucket("window_end", width))),
    )
    keyed = readings.withColumn("_bucket", _time_bucket("reading_time", width))
    joined = keyed.join(spread, ["link_id", "_bucket"], "inner")
    return joined.where(F.col("reading_time").between(F.col("window_start"), F.col("window_end"))).drop("_bucket")


def reading_matches(pairs: DataFrame, readings: DataFrame, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """Every reading of a nearby link inside an incident's window, with its signed minute offset.

    ``reading_id`` is passed on if the readings have one.
    """
    ids = [c for c in ("reading_id",) if c in readings.columns]
    slim = readings.select(*ids, "link_id", "reading_time", "speed")
    joined = window_join(pairs, slim, settings)
    return joined.select(
        *INCIDENT_KEY,
        "cell_id_500",
        "link_id",
        *ids,
        "reading_time",
        minutes_between("reading_time", "crash_timestamp").alias("minutes_offset"),
        "speed",
    )


def window_means(offset: Column | str, speed: Column | str, windows: tuple[Window, ...]) -> list[Column]:
    """Mean speed over offsets inside each window, both ends included; NULL speeds skipped."""
    off = F.col(offset) if isinstance(offset, str) else offset
    return [F.avg(F.when(off.between(w.start_min, w.end_min), speed)).alias(w.name) for w in windows]


def per_link_means(matches: DataFrame, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """One row per (incident, link) with a match: the mean speed of each window.

    Partial aggregation runs before the shuffle, so only one small row per
    (incident, link, task) crosses the network.
    """
    return matches.groupBy(*INCIDENT_KEY, "cell_id_500", "link_id").agg(
        *window_means("minutes_offset", F.col("speed"), settings.windows)
    )


def rollup(level_rows: DataFrame, cell_column: str, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """One row per incident: the unweighted mean of its rows' window means, NULLs skipped.

    Grouping is on the incident alone (its cell is a function of its
    position), so stacking roll-ups reuses the same hash partitioning and the
    second level needs no shuffle.
    """
    names = settings.speed_columns
    return level_rows.groupBy(*INCIDENT_KEY).agg(
        F.min(cell_column).alias(cell_column), *[F.avg(n).alias(n) for n in names]
    )


@dataclass(frozen=True)
class ImpactLevels:
    """The three levels of the impact analysis and the inputs they were built from."""

    grid: LinkGrid
    cells: DataFrame
    pairs: DataFrame
    matches: DataFrame
    per_link: DataFrame
    rollup_1km: DataFrame
    rollup_2km: DataFrame


def impact_levels(
    raw_readings: DataFrame,
    raw_reports: DataFrame,
    settings: ImpactSettings = ImpactSettings(),
    reports: DataFrame | None = None,
) -> ImpactLevels:
    """Build every level of the impact analysis from the two raw feeds.

    ``reports`` may replace the period's reports (for incremental runs); it
    needs the incident key columns.
    """
    if reports is None:
        reports = reports_in_period(raw_reports, settings.period)
    return levels_of(readings_in_period(raw_readings, settings.period), reports, settings)


def levels_of(
    readings: DataFrame, reports: DataFrame, settings: ImpactSettings = ImpactSettings(), grid: LinkGrid | None = None
) -> ImpactLevels:
    """Build every level from readings and reports that are already parsed and cut to the period.

    ``grid`` is that of the readings, if it is known already.
    """
    grid = grid or grid_of_readings(readings, settings)
    cells = incident_cells(reports, grid, settings)
    pairs = incident_link_pairs(cells, grid.link_cells)
    matches = reading_matches(pairs, readings, settings)
    per_link = per_link_means(matches, settings)
    level_1km = rollup(per_link.withColumn("cell_id_1000", parent_cell("cell_id_500")), "cell_id_1000", settings)
    level_2km = rollup(level_1km.withColumn("cell_id_2000", parent_cell("cell_id_1000")), "cell_id_2000", settings)
    return ImpactLevels(grid, cells, pairs, matches, per_link, level_1km, level_2km)


def stack_levels(levels: ImpactLevels, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """The three levels in one long table tagged by ``region_size`` and crash ``year``.

    The per-link level feeds all three branches of the union; it is written to
    the shared checkpoint folder once and both roll-ups are computed from that
    copy, so the window join runs once instead of three times. Level-500 rows
    omit the link, so equal rows may repeat.
    """
    names = settings.speed_columns
    per_link = materialize(levels.per_link)
    level_1km = rollup(per_link.withColumn("cell_id_1000", parent_cell("cell_id_500")), "cell_id_1000", settings)
    level_2km = rollup(level_1km.withColumn("cell_id_2000", parent_cell("cell_id_1000")), "cell_id_2000", settings)
    tagged = [
        df.select(*INCIDENT_KEY, *names, F.lit(size).alias("region_size"))
        for df, size in ((per_link, 500), (level_1km, 1000), (level_2km, 2000))
    ]
    stacked = reduce(DataFrame.unionByName, tagged)
    return stacked.withColumn("year", F.year("crash_timestamp"))


def incident_impact(raw_readings: DataFrame, raw_reports: DataFrame, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """Per link at 500 m and per incident at 1 km and 2 km: mean speeds around each incident."""
    return stack_levels(impact_levels(raw_readings, raw_reports, settings), settings)


def unmatched_incidents(levels: ImpactLevels) -> DataFrame:
    """Incidents without an impact result: ``no_link`` in their cell, or ``no_reading`` in their window."""
    key = list(INCIDENT_KEY)
    missing = levels.cells.join(levels.per_link.select(*key).distinct(), key, "left_anti")
    linked = levels.pairs.select(*key).distinct().withColumn("_linked", F.lit(True))
    tagged = missing.join(linked, key, "left")
    reason = F.when(F.col("_linked").isNull(), "no_link").otherwise("no_reading")
    return tagged.select(*key, "cell_id_500", reason.alias("reason"))


def square_cell_impact(raw_readings: DataFrame, raw_reports: DataFrame, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """Variant where coarser levels use square cells and widen the search for links.

    Row and column are rounded down; level 1000 merges 2 x 2 base cells and
    level 2000 merges 4 x 4. A link is near an incident at a level when one of
    its vertices lies in the incident's cell at that level. Since the cells nest,
    each (incident, link) pair is matched once, at the widest level, and tagged
    with the finest level where it is near.
    """
    grid = settings.grid
    vertices = link_vertices(materialize(link_geometry(raw_readings, settings.period)))
    origin = grid_origin(vertices)
    levels = ((500, 1), (1000, 2), (2000, 4))
    widest = levels[-1][1]

    def placed(df: DataFrame, lat: str, lon: str) -> DataFrame:
        return df.withColumns(
            {
                "_r": floor_index(lat, origin["lat_min"], grid.lat_step),
                "_c": floor_index(lon, origin["lon_min"], grid.lon_step),
            }
        ).where(F.col("_r").isNotNull() & F.col("_c").isNotNull())

    link_sq = placed(vertices, "lat", "lon").select("link_id", "_r", "_c").distinct()
    incidents = reports_in_period(raw_reports, settings.period).select(*INCIDENT_KEY).distinct()
    inc_sq = placed(incidents, "latitude", "longitude")

    def keyed(df: DataFrame, factor: int) -> DataFrame:
        return df.withColumns({"_wide_r": coarsen("_r", factor), "_wide_c": coarsen("_c", factor)})

    wide = keyed(inc_sq, widest).join(
        keyed(link_sq, widest).select("link_id", F.col("_r").alias("_lr"), F.col("_c").alias("_lc"), "_wide_r", "_wide_c"),
        ["_wide_r", "_wide_c"],
    )
    finest = F.lit(levels[-1][0])
    for size, factor in reversed(levels[:-1]):
        same = (coarsen("_r", factor) == coarsen("_lr", factor)) & (coarsen("_c", factor) == coarsen("_lc", factor))
        finest = F.when(same, F.lit(size)).otherwise(finest)
    pairs = wide.groupBy(*INCIDENT_KEY, "link_id").agg(F.min(finest).alias("near_from"))
    spans = {
        "window_start": F.col("crash_timestamp") - F.expr(f"INTERVAL '{int(round(settings.lead_minutes * 60))}' SECOND"),
        "window_end": F.col("crash_timestamp") + F.expr(f"INTERVAL '{int(round(settings.lag_minutes * 60))}' SECOND"),
    }
    pairs = pairs.withColumns(spans)
    readings = readings_in_period(raw_readings, settings.period).select("reading_id", "link_id", "reading_time", "speed")
    matches = window_join(pairs, readings, settings).withColumn(
        "minutes_offset", minutes_between("reading_time", "crash_timestamp")
    )
    names = settings.speed_columns
    per_link = matches.groupBy(*INCIDENT_KEY, "link_id", "near_from").agg(
        *window_means("minutes_offset", F.col("speed"), settings.windows)
    )
    per_link = materialize(per_link)
    outputs = [per_link.where(F.col("near_from") == levels[0][0]).select(*INCIDENT_KEY, *names, F.lit(levels[0][0]).alias("region_size"))]
    for size, _ in levels[1:]:
        level = per_link.where(F.col("near_from") <= size).groupBy(*INCIDENT_KEY).agg(*[F.avg(n).alias(n) for n in names])
        outputs.append(level.select(*INCIDENT_KEY, *names, F.lit(size).alias("region_size")))
    return reduce(DataFrame.unionByName, outputs).withColumn("year", F.year("crash_timestamp"))
