"""Incident impact kept current as readings and collision reports arrive as streams.

Both feeds run through one streaming query (their union), so each
micro-batch sees the readings and reports that arrived together. A batch:

1. lands its rows, parsed, in partition ``batch_id=<id>`` of the landed table,
   replacing that partition, so a batch replayed after a restart lands the same
   rows once and no later batch parses them again;
2. finds the incidents whose impact the batch can change:
   - incidents first reported in the batch;
   - incidents with a nearby link whose new readings fall inside the
     incident's time window;
   - incidents in a cell that gained a link (a new polyline);
3. recomputes those incidents from all landed rows with the batch analysis
   and rewrites the crash years they fall in, leaving other years untouched.

The grid is anchored at the south-west corner of all link vertices. When a
batch moves that corner, every cell id changes, so the batch rebuilds every
incident instead. The corner of each batch is stored with the landed rows.

Because every rewrite is computed from the landed tables, not from the
previous result, the stored result after any batch equals the batch analysis
over everything landed so far, however often a batch was replayed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from roadpulse.config import ImpactSettings, Period
from roadpulse.operators.impact import levels_of, stack_levels, window_join
from roadpulse.operators.incidents import INCIDENT_KEY, parsed_reports
from roadpulse.operators.readings import in_period, timed_readings
from roadpulse.operators.spatial import (
    LinkGrid,
    grid_bounds,
    grid_of_readings,
    incident_cells,
    incident_link_pairs,
    link_vertices,
)
from roadpulse.plans.incremental import finish_replacement, path_exists, read_stored, replace_partitions, table_exists
from roadpulse.plans.outputs import IMPACT_PARTITIONS
from roadpulse.session import materialize
from roadpulse.streaming.feeds import BATCH_COLUMN, _trigger

KIND = "_feed"
READING, REPORT = "reading", "report"
ROWS_FOLDER, ORIGIN_FOLDER = "rows", "grid_origin"
ORIGIN_SCHEMA = "batch_id bigint, lat_min float, lon_min float"


def tagged_feeds(readings: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """One stream holding parsed readings and the reports' incidents: a feed tag and each row as a struct of its own feed."""
    reports = parsed_reports(raw_reports).select(*INCIDENT_KEY).dropna()
    reading_row = F.struct(*readings.columns)
    report_row = F.struct(*reports.columns)
    a = readings.select(
        F.lit(READING).alias(KIND),
        reading_row.alias(READING),
        F.lit(None).cast(reports.select(report_row).schema[0].dataType).alias(REPORT),
    )
    b = reports.select(
        F.lit(REPORT).alias(KIND),
        F.lit(None).cast(readings.select(reading_row).schema[0].dataType).alias(READING),
        report_row.alias(REPORT),
    )
    return a.unionByName(b)


def land(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch of ``tagged_feeds``, replacing what an earlier run of the same batch stored."""
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN, KIND)
        .parquet(path)
    )


def landed(spark: SparkSession, path: str, schema: StructType, kind: str, period: Period) -> DataFrame:
    """Every landed row of a feed inside the period, with its ``batch_id``; ``schema`` is that of ``tagged_feeds``."""
    rows = read_stored(spark, path, StructType([*schema.fields]).add(BATCH_COLUMN, LongType()))
    time = {READING: "reading_time", REPORT: "crash_timestamp"}[kind]
    return rows.where(F.col(KIND) == kind).select(f"{kind}.*", BATCH_COLUMN).where(in_period(time, period))


def _stored_origin(spark: SparkSession, work_path: str, batch_id: int):
    """The grid corner stored by the latest earlier batch, or None."""
    folder = os.path.join(work_path, ORIGIN_FOLDER)
    if not path_exists(spark, folder):
        return None
    rows = spark.read.schema(ORIGIN_SCHEMA).json(os.path.join(folder, "*")).where(F.col("batch_id") < batch_id)
    latest = rows.agg(F.max_by(F.struct("lat_min", "lon_min"), F.col("batch_id")).alias("o")).first()["o"]
    return None if latest is None else (latest["lat_min"], latest["lon_min"])


def _store_origin(spark: SparkSession, work_path: str, batch_id: int, origin) -> None:
    row = spark.createDataFrame([(int(batch_id), *origin)], ORIGIN_SCHEMA)
    row.coalesce(1).write.mode("overwrite").json(os.path.join(work_path, ORIGIN_FOLDER, f"{batch_id:020d}"))


def affected_incidents(
    new_readings: DataFrame,
    old_readings: DataFrame,
    all_incidents: DataFrame,
    new_incidents: DataFrame,
    grid: LinkGrid,
    settings: ImpactSettings = ImpactSettings(),
) -> DataFrame:
    """Distinct incident keys whose impact a batch of new readings and reports can change.

    All rows are parsed and inside the period. Assumes the grid corner did not
    move, so old cell ids stay valid.
    """
    key = list(INCIDENT_KEY)
    cells = incident_cells(all_incidents, grid, settings)
    reported = new_incidents.select(*key)

    pairs = incident_link_pairs(cells, grid.link_cells)
    fresh = new_readings.select("link_id", "reading_time")
    in_window = window_join(pairs, fresh, settings).select(*key)

    def placed(readings: DataFrame) -> DataFrame:
        geometry = readings.select("link_id", "link_points").distinct()
        return LinkGrid(link_vertices(geometry), grid.origin, grid.grid).link_cells

    gained = placed(new_readings).join(placed(old_readings), ["link_id", "cell_id_500"], "left_anti")
    near_new_link = cells.join(gained.select("cell_id_500").distinct(), "cell_id_500", "left_semi").select(*key)
    return reported.unionByName(in_window).unionByName(near_new_link).distinct()


def refresh_incident_impact(
    work_path: str,
    landed_schema: StructType,
    result_path: str,
    batch_id: int,
    spark: SparkSession,
    settings: ImpactSettings = ImpactSettings(),
) -> bool:
    """Bring the stored impact up to date with everything landed through ``batch_id``.

    Returns True when every incident was rebuilt (first batch or a moved grid corner).
    """
    key = list(INCIDENT_KEY)
    rows_path = os.path.join(work_path, ROWS_FOLDER)
    readings, reports = (landed(spark, rows_path, landed_schema, kind, settings.period) for kind in (READING, REPORT))
    all_readings = readings.drop(BATCH_COLUMN)
    grid = grid_of_readings(all_readings, settings)
    corner = grid_bounds(grid.vertices).first()
    origin = (corner["lat_min"], corner["lon_min"])
    previous = _stored_origin(spark, work_path, batch_id)
    finish_replacement(spark, result_path, IMPACT_PARTITIONS)
    rebuild = previous is None or previous != origin or not table_exists(spark, result_path)

    if rebuild:
        touched = reports.select(*key).distinct()
    else:
        current = F.col(BATCH_COLUMN) == batch_id
        touched = affected_incidents(
            readings.where(current).drop(BATCH_COLUMN),
            readings.where(~current).drop(BATCH_COLUMN),
            reports.drop(BATCH_COLUMN),
            reports.where(current).drop(BATCH_COLUMN),
            grid,
            settings,
        )
    touched = materialize(touched)
    if rebuild or not touched.isEmpty():
        rows = stack_levels(levels_of(all_readings, touched, settings, grid), settings)
        if rebuild:
            # Years without a row left must go too, so the whole table is replaced.
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.partitionBy(*IMPACT_PARTITIONS).parquet(result_path)
        else:
            stored = spark.read.parquet(result_path)
            years = touched.select(F.year("crash_timestamp").alias("year")).distinct()
            kept = stored.join(years, "year", "left_semi").join(touched, key, "left_anti")
            replace_partitions(kept.unionByName(rows.select(*stored.columns)), result_path, IMPACT_PARTITIONS)
    _store_origin(spark, work_path, batch_id, origin)
    return rebuild


def start_incident_impact(
    readings: DataFrame,
    reports: DataFrame,
    work_path: str,
    result_path: str,
    checkpoint_path: str,
    settings: ImpactSettings = ImpactSettings(),
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the impact table at ``result_path`` current as both streams deliver rows.

    ``work_path`` holds the landed rows of both feeds, parsed; ``checkpoint_path`` the
    stream's offsets. The result has the rows of the batch impact analysis,
    partitioned by crash year.
    """
    stream = tagged_feeds(timed_readings(readings), reports)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        land(batch, os.path.join(work_path, ROWS_FOLDER), batch_id)
        refresh_incident_impact(work_path, stream.schema, result_path, batch_id, batch.sparkSession, settings)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()
