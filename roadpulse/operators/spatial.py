"""Spatial operators: link polylines on the grid, incidents on the grid, and who is near whom.

"Near" means sharing a grid cell: a link is near an incident when one of its
polyline vertices lies in the incident's cell. The grid origin is the
south-west corner of all link vertices of the period. It is computed once, as
a one-row scalar subquery, and used as a constant by every expression that
needs it, so there is no cross join with a bounds table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import Grid, ImpactSettings, Period
from roadpulse.functions.grid import cell_id, parent_cell
from roadpulse.functions.text import parse_decimal
from roadpulse.operators.incidents import INCIDENT_KEY
from roadpulse.operators.readings import readings_in_period
from roadpulse.session import materialize


def link_geometry(raw_readings: DataFrame, period: Period = Period()) -> DataFrame:
    """Distinct (link, polyline text) pairs among the readings of the period.

    Collapsing to distinct polylines before any splitting keeps the vertex work
    proportional to the number of polyline versions, not of readings.
    """
    return readings_in_period(raw_readings, period).select("link_id", "link_points").distinct()


def link_vertices(geometry: DataFrame) -> DataFrame:
    """One row per polyline version and space-separated token, as 32-bit (lat, lon).

    Empty tokens (double or trailing spaces) are kept and give (NULL, NULL); a
    token without a usable second part gives a NULL longitude.
    """
    tokens = geometry.select("link_id", F.explode(F.split("link_points", " ", -1)).alias("token"))
    parts = F.split("token", ",", -1)
    return tokens.select(
        "link_id",
        parse_decimal(F.get(parts, 0), "float").alias("lat"),
        parse_decimal(F.get(parts, 1), "float").alias("lon"),
    )


def grid_bounds(vertices: DataFrame) -> DataFrame:
    """Exactly one row: least and greatest non-NULL latitude and longitude of all vertices."""
    return vertices.agg(
        F.min("lat").alias("lat_min"),
        F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"),
        F.max("lon").alias("lon_max"),
    )


def grid_origin(vertices: DataFrame) -> Column:
    """The grid origin as a scalar-subquery column with fields ``lat_min`` and ``lon_min``."""
    return grid_bounds(vertices).select(F.struct("lat_min", "lon_min")).scalar()


@dataclass(frozen=True)
class LinkGrid:
    """Links placed on the grid: the vertices, the grid origin and each link's cells."""

    vertices: DataFrame
    origin: Column
    grid: Grid

    def point_cell(self, lat: Column | str, lon: Column | str) -> Column:
        return cell_id(lat, lon, self.origin["lat_min"], self.origin["lon_min"], self.grid)

    @property
    def vertex_cells(self) -> DataFrame:
        """Vertices with their base cell; NULL when a coordinate is missing."""
        return self.vertices.withColumn("cell_id_500", self.point_cell("lat", "lon"))

    @property
    def link_cells(self) -> DataFrame:
        """Distinct (link_id, cell_id_500) with a non-NULL cell."""
        cells = self.vertex_cells.where(F.col("cell_id_500").isNotNull())
        return cells.select("link_id", "cell_id_500").distinct()


def link_grid(raw_readings: DataFrame, settings: ImpactSettings = ImpactSettings()) -> LinkGrid:
    """Place the link polylines of the raw feed's period on the grid."""
    return grid_of_readings(readings_in_period(raw_readings, settings.period), settings)


def grid_of_readings(readings: DataFrame, settings: ImpactSettings = ImpactSettings()) -> LinkGrid:
    """Place the link polylines of the given readings on the grid.

    The distinct polylines are written to the shared checkpoint folder first:
    they are few (links times polyline versions) and feed both the grid origin
    and every link's cells, so the readings are scanned for them once.
    """
    geometry = materialize(readings.select("link_id", "link_points").distinct())
    vertices = link_vertices(geometry)
    return LinkGrid(vertices=vertices, origin=grid_origin(vertices), grid=settings.grid)


def _seconds_interval(minutes: float) -> Column:
    return F.expr(f"INTERVAL '{int(round(minutes * 60))}' SECOND")


def incident_cells(incidents: DataFrame, grid: LinkGrid, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """Each distinct incident with its cells at 500 m, 1 km and 2 km and its time window.

    Coarser cells halve the packed id, rounding down; the window reaches from
    the earliest window start to the latest window end of the settings.
    """
    distinct = incidents.select(*INCIDENT_KEY).distinct()
    cell = grid.point_cell("latitude", "longitude")
    with_cells = distinct.withColumn("cell_id_500", cell)
    return with_cells.select(
        *INCIDENT_KEY,
        "cell_id_500",
        parent_cell("cell_id_500").alias("cell_id_1000"),
        parent_cell(parent_cell("cell_id_500")).alias("cell_id_2000"),
        (F.col("crash_timestamp") - _seconds_interval(settings.lead_minutes)).alias("window_start"),
        (F.col("crash_timestamp") + _seconds_interval(settings.lag_minutes)).alias("window_end"),
    )


def incident_link_pairs(cells: DataFrame, link_cells: DataFrame) -> DataFrame:
    """Incident and link pairs sharing a base cell; each pair once.

    ``link_cells`` is already distinct per (link, cell), so a link with many
    vertices in the cell still pairs once.
    """
    return cells.join(link_cells, "cell_id_500", "inner")


def links_per_cell(grid: LinkGrid) -> DataFrame:
    """Distinct links and vertex rows per base cell holding at least one vertex."""
    cells = grid.vertex_cells.where(F.col("cell_id_500").isNotNull())
    return cells.groupBy("cell_id_500").agg(
        F.count_distinct("link_id").alias("link_count"), F.count(F.lit(1)).alias("vertex_count")
    )


def incidents_per_cell(reports: DataFrame, grid: LinkGrid) -> DataFrame:
    """Incidents, reports and distinct nearby links per base cell holding an incident."""
    placed = reports.select(*INCIDENT_KEY).withColumn("cell_id_500", grid.point_cell("latitude", "longitude"))
    per_cell = placed.groupBy("cell_id_500").agg(
        F.count_distinct(*INCIDENT_KEY).alias("incidents"), F.count(F.lit(1)).alias("reports")
    )
    links = grid.link_cells.groupBy("cell_id_500").agg(F.count(F.lit(1)).alias("links"))
    joined = per_cell.join(links, "cell_id_500", "left")
    return joined.select("cell_id_500", "incidents", "reports", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))


def approx_links_per_cell(grid: LinkGrid, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct links per 1 km cell from a fixed-size HLL sketch per cell.

    Small cells stay in the sketch's exact list mode, so counts up to a few
    dozen are exact; larger ones have about ``1.04 / sqrt(2**lg_config_k)``
    relative standard error.
    """
    cells = grid.link_cells.withColumn("cell_id_1000", parent_cell("cell_id_500"))
    agg = cells.groupBy("cell_id_1000").agg(F.hll_sketch_agg("link_id", lg_config_k).alias("sketch"))
    return agg.select("cell_id_1000", F.hll_sketch_estimate("sketch").alias("link_estimate"))
