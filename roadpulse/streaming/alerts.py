"""Alerts for traffic that slows down near a fresh incident, raised while both feeds stream in.

Both feeds run through one streaming query. Each batch lands its rows, parsed,
under its own ``batch_id`` and joins its readings with all incidents and its new
incidents with earlier readings, so a match comes out once, whichever side
arrives first. Rows of any age still count. Of the earlier readings only those
around the new incidents are read: landed files follow the feed's order, so the
time range leaves most of them out.

Each batch stores its matches under the month of the crash and its own
``batch_id``, then judges the incidents and links it touched again from their
stored matches. What it finds goes to the alerts folder, also under its
``batch_id``: a late reading can move an alert, or take it back with an empty
one. A batch replayed after a restart replaces its own partitions, so no alert
is lost or repeated. The latest row of each incident and link counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.config import ImpactSettings
from roadpulse.operators.impact import reading_matches
from roadpulse.operators.incidents import INCIDENT_KEY
from roadpulse.operators.readings import timed_readings
from roadpulse.operators.spatial import LinkGrid, grid_bounds, incident_cells, incident_link_pairs
from roadpulse.plans.incremental import read_stored
from roadpulse.session import materialize
from roadpulse.streaming.feeds import BATCH_COLUMN, _trigger
from roadpulse.streaming.impact import READING, REPORT, land, landed, tagged_feeds

SHARE = 0.5
BEFORE = "speed_15min_before"
PAIR = (*INCIDENT_KEY, "link_id")
MONTH = "crash_month"
#: Folder of the matches table that holds the landed rows of both feeds.
LANDED_FOLDER = "_landed"

_PAIR_SCHEMA = "crash_timestamp timestamp, latitude float, longitude float, link_id string"
MATCH_SCHEMA = f"{_PAIR_SCHEMA}, reading_time timestamp, minutes_offset double, speed double, {MONTH} int, {BATCH_COLUMN} bigint"
ALERT_SCHEMA = f"{_PAIR_SCHEMA}, {BEFORE} double, alert_time timestamp, alert_speed double, {BATCH_COLUMN} bigint"


def judged_pairs(matches: DataFrame, share: float = SHARE, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """Per incident and link: the mean speed before the crash and the first reading after it below ``share`` of that.

    ``alert_time`` and ``alert_speed`` are NULL if there is no such reading or
    no speed before the crash. Of several readings at one time the slowest
    counts. The mean and the first slow reading share one shuffle.
    """
    [before] = [window for window in settings.windows if window.name == BEFORE]
    offset = F.col("minutes_offset")
    mean = F.avg(F.when(offset.between(before.start_min, before.end_min), F.col("speed"))).over(Window.partitionBy(*PAIR))
    slow = F.when((offset > 0) & (F.col("speed") < share * F.col(BEFORE)), F.struct("reading_time", "speed"))
    judged = matches.withColumn(BEFORE, mean).groupBy(*PAIR).agg(F.first(BEFORE).alias(BEFORE), F.min(slow).alias("slow"))
    return judged.select(*PAIR, BEFORE, F.col("slow.reading_time").alias("alert_time"), F.col("slow.speed").alias("alert_speed"))


def slowdown_alerts(matches: DataFrame, share: float = SHARE, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """The incidents and links with an alert, from all readings near incidents (``ImpactLevels.matches``)."""
    return judged_pairs(matches, share, settings).where(F.col("alert_time").isNotNull())


def _store(rows: DataFrame, path: str, *partitions: str) -> None:
    gathered = rows.hint("rebalance", *[F.col(name) for name in partitions])
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def raise_alerts(
    new_matches: DataFrame,
    batch_id: int,
    matches_path: str,
    alerts_path: str,
    share: float = SHARE,
    settings: ImpactSettings = ImpactSettings(),
) -> None:
    """Store a batch's matches and what now holds for the incidents and links that they touch."""
    spark, batch = new_matches.sparkSession, F.lit(batch_id).cast("bigint")
    month = F.year("crash_timestamp") * 100 + F.month("crash_timestamp")
    stored = new_matches.select(*PAIR, "reading_time", "minutes_offset", "speed", month.alias(MONTH), batch.alias(BATCH_COLUMN))
    _store(stored, matches_path, MONTH, BATCH_COLUMN)
    matches = read_stored(spark, matches_path, MATCH_SCHEMA).where(F.col(BATCH_COLUMN) <= batch)
    touched = matches.where(F.col(BATCH_COLUMN) == batch)
    months = [row[MONTH] for row in touched.select(MONTH).distinct().collect()]
    if months:
        of_touched = matches.where(F.col(MONTH).isin(months)).join(touched.select(*PAIR).distinct(), [*PAIR], "left_semi")
        _store(judged_pairs(of_touched, share, settings).withColumn(BATCH_COLUMN, batch), alerts_path, BATCH_COLUMN)


def new_matches(
    readings: DataFrame,
    incidents: DataFrame,
    batch_id: int,
    network: LinkGrid,
    link_cells: DataFrame,
    settings: ImpactSettings = ImpactSettings(),
) -> DataFrame:
    """Readings near incidents that no earlier batch could match, from the landed rows of both feeds."""
    new, earlier = F.col(BATCH_COLUMN) == batch_id, F.col(BATCH_COLUMN) < batch_id
    first_seen = incidents.where(new | earlier).groupBy(*INCIDENT_KEY).agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN))
    pairs = incident_link_pairs(incident_cells(first_seen, network, settings), link_cells)
    pairs = materialize(pairs.join(first_seen, [*INCIDENT_KEY]))
    matches = reading_matches(pairs.drop(BATCH_COLUMN), readings.where(new), settings)
    fresh = pairs.where(new).drop(BATCH_COLUMN)
    start, end = fresh.agg(F.min("window_start"), F.max("window_end")).first()
    if start is None:
        return matches
    around = readings.where(earlier & F.col("reading_time").between(start, end))
    return matches.unionByName(reading_matches(fresh, around, settings))


def current_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that hold after the batches so far."""
    found = F.struct(BEFORE, "alert_time", "alert_speed")
    latest = read_stored(spark, alerts_path, ALERT_SCHEMA).groupBy(*PAIR).agg(F.max_by(found, BATCH_COLUMN).alias("found"))
    return latest.select(*PAIR, "found.*").where(F.col("alert_time").isNotNull())


def start_slowdown_alerts(
    readings: DataFrame,
    reports: DataFrame,
    network: LinkGrid,
    matches_path: str,
    alerts_path: str,
    checkpoint_path: str,
    share: float = SHARE,
    settings: ImpactSettings = ImpactSettings(),
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Raise alerts from the streams of raw readings and raw reports on a known road ``network``."""
    corner = grid_bounds(network.vertices).first()
    origin = F.struct(*(F.lit(corner[name]).cast("float").alias(name) for name in ("lat_min", "lon_min")))
    fixed = LinkGrid(network.vertices, origin, network.grid)
    link_cells = materialize(fixed.link_cells)
    stream, landed_path = tagged_feeds(timed_readings(readings).drop("link_points"), reports), os.path.join(matches_path, LANDED_FOLDER)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        land(batch, landed_path, batch_id)
        known = [landed(batch.sparkSession, landed_path, stream.schema, kind, settings.period) for kind in (READING, REPORT)]
        raise_alerts(new_matches(*known, batch_id, fixed, link_cells, settings), batch_id, matches_path, alerts_path, share, settings)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()
