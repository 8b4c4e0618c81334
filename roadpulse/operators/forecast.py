"""Forecast of traffic speed near an incident for the quarter of an hour after the crash.

What is known at the crash: how fast the nearby links moved in the quarter of an
hour before, and how fast they usually are at that hour. Straight-line models of
the speed afterwards are fitted to earlier incidents, one for each set of these
that may be known. A fit needs only sums over the incidents, so Spark adds them
up and a few small equations remain for the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import ImpactSettings
from roadpulse.operators.impact import ImpactLevels, per_link_means, rollup
from roadpulse.functions.grid import parent_cell
from roadpulse.operators.incidents import INCIDENT_KEY
from roadpulse.session import materialize

SPLIT = dt.datetime(2021, 1, 1)
#: The link's mean over all hours counts like so many readings of the hour.
PRIOR_READINGS = 20
#: What a model may use, the most informative first.
MODELS = (("before", "usual"), ("before",), ("usual",), ())


def usual_speeds(readings: DataFrame) -> DataFrame:
    """Usual speed per link and hour of the day; hours with few readings lean on the link's mean."""
    spoken = readings.where("speed is not null").groupBy("link_id", F.hour("reading_time").alias("hour"))
    hours = materialize(spoken.agg(F.sum("speed").alias("total"), F.count(F.lit(1)).alias("n")))
    links = hours.groupBy("link_id").agg((F.sum("total") / F.sum("n")).alias("mean"))
    every = links.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    joined = every.join(hours, ["link_id", "hour"], "left")
    usual = (F.coalesce("total", F.lit(0.0)) + PRIOR_READINGS * F.col("mean")) / (F.coalesce("n", F.lit(0)) + PRIOR_READINGS)
    return joined.select("link_id", "hour", usual.alias("usual"))


def least_squares(rows: DataFrame, target: str, models: Sequence[Sequence[str]]) -> list[Column | None]:
    """For each set of columns, the straight-line estimate of ``target`` fitted to the rows that have them all.

    None stands for a set that no row has.
    """
    sums = []
    for number, names in enumerate(models):
        known = F.lit(True)
        for name in (target, *names):
            known = known & F.col(name).isNotNull()
        terms = [F.lit(1.0), *map(F.col, names), F.col(target)]
        sums += [F.sum(F.when(known, a * b)).alias(f"m{number}_{i}_{j}") for i, a in enumerate(terms) for j, b in enumerate(terms)]
    found, estimates = rows.agg(*sums).first(), []
    for number, names in enumerate(models):
        size = len(names) + 2
        moments = np.array([[found[f"m{number}_{i}_{j}"] or 0.0 for j in range(size)] for i in range(size)])
        if not moments[0, 0]:
            estimates.append(None)
            continue
        # the least-norm solution, so that columns that never vary do no harm
        weights = np.linalg.lstsq(moments[:-1, :-1] / moments[0, 0], moments[:-1, -1] / moments[0, 0], rcond=1e-10)[0]
        estimates.append(sum((F.lit(float(w)) * F.col(name) for w, name in zip(weights[1:], names)), F.lit(float(weights[0]))))
    return estimates


def forecast_speed_after_incident(
    levels: ImpactLevels, readings: DataFrame, split: dt.datetime = SPLIT, settings: ImpactSettings = ImpactSettings()
) -> DataFrame:
    """Actual and forecast mean speed in the 15 minutes after each incident from ``split`` on.

    One row per incident of the 1 km roll-up. The models learn from readings
    before ``split`` and from incidents whose quarter of an hour ended before
    it. A forecast reads no speed measured after its crash. It is null only if
    there is nothing to learn from.
    """
    at = F.lit(split).cast("timestamp")
    usual = usual_speeds(readings.where(F.col("reading_time") < at))
    pairs = levels.pairs.select(*INCIDENT_KEY, "link_id", F.hour("crash_timestamp").alias("hour"))
    usual = pairs.join(usual, ["link_id", "hour"]).groupBy(*INCIDENT_KEY).agg(F.avg("usual").alias("usual"))

    per_link = per_link_means(levels.matches, settings).withColumn("cell_id_1000", parent_cell("cell_id_500"))
    incidents = rollup(per_link, "cell_id_1000", settings).join(usual, list(INCIDENT_KEY), "left")
    known = [F.col("speed_15min_before").alias("before"), "usual", F.col("speed_15min_after").alias("actual_speed")]
    incidents = materialize(incidents.select(*INCIDENT_KEY, *known))

    learned = incidents.where(F.col("crash_timestamp") < at - F.expr("INTERVAL 15 MINUTE"))
    estimates = [estimate for estimate in least_squares(learned, "actual_speed", MODELS) if estimate is not None]
    forecast = F.greatest(F.coalesce(*estimates), F.lit(0.0)) if estimates else F.lit(None).cast("double")
    return incidents.where(F.col("crash_timestamp") >= at).select(*INCIDENT_KEY, "actual_speed", forecast.alias("forecast_speed"))
