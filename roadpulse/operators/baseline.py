"""What is normal on a road link, and how far traffic near incidents departs from it.

The usual speed of a link at an hour of the week is the mean of its ordinary
readings: those in no nearby incident's window. A reading is ordinary or not by
its link and time alone, so the busy (link, time) pairs are removed with an
equi-join on both, which spreads a hot link over its many times.

``matches`` are the readings near incidents (``ImpactLevels.matches``). Jobs that
need them twice write them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.impact import per_link_means
from roadpulse.operators.incidents import INCIDENT_KEY
from roadpulse.session import materialize

STEP_MINUTES = 5


def hour_of_week(ts: str) -> Column:
    """Whole hours since Monday 00:00, from 0 to 167."""
    return F.weekday(ts) * 24 + F.hour(ts)


def link_speed_baseline(readings: DataFrame, matches: DataFrame) -> DataFrame:
    """Mean speed of the ordinary readings per link and hour of the week."""
    busy = matches.select("link_id", "reading_time").distinct()
    spoken = readings.where(F.col("speed").isNotNull()).select("link_id", "reading_time", "speed")
    ordinary = spoken.join(busy, ["link_id", "reading_time"], "left_anti")
    return ordinary.groupBy("link_id", hour_of_week("reading_time").alias("hour_of_week")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("usual_speed")
    )


def slowdown_against_baseline(readings: DataFrame, matches: DataFrame) -> DataFrame:
    """Window means of each incident and nearby link, divided by the link's usual speed at the crash's hour.

    A ratio is NULL if either speed is missing or the usual speed is 0.
    """
    matches = materialize(matches)
    usual = link_speed_baseline(readings, matches).select("link_id", "hour_of_week", "usual_speed")
    per_link = per_link_means(matches).withColumn("hour_of_week", hour_of_week("crash_timestamp"))
    ratio = lambda speed: F.try_divide(speed, F.col("usual_speed"))
    return per_link.join(usual, ["link_id", "hour_of_week"], "left").select(
        *INCIDENT_KEY,
        "link_id",
        "usual_speed",
        ratio(F.col("speed_15min_before")).alias("before_15min_ratio"),
        ratio(F.col("speed_5min_after")).alias("after_5min_ratio"),
        ratio(F.col("speed_15min_after")).alias("after_15min_ratio"),
        ratio(F.col("speed_1hr_after")).alias("after_1hr_ratio"),
    )


def impact_recovery_curve(readings: DataFrame, matches: DataFrame) -> DataFrame:
    """Speed near incidents against the usual speed, in steps of five minutes from 15 before to 60 after.

    A step holds its start but not its end; the last one also holds minute 60.
    Readings are summed per incident and step first, so the few steps are
    merged from small partial rows.
    """
    matches = materialize(matches)
    usual = link_speed_baseline(readings, matches).select("link_id", "hour_of_week", "usual_speed")
    spoken = matches.where(F.col("speed").isNotNull()).withColumn("hour_of_week", hour_of_week("reading_time"))
    step = F.least(F.floor(F.col("minutes_offset") / STEP_MINUTES) * STEP_MINUTES, F.lit(60 - STEP_MINUTES)).cast("int")
    per_incident = spoken.join(usual, ["link_id", "hour_of_week"]).groupBy(step.alias("minutes_from"), *INCIDENT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed").alias("speeds"), F.sum("usual_speed").alias("usual_speeds")
    )
    steps = per_incident.groupBy("minutes_from").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("incidents"),
        (F.sum("speeds") / F.sum("n")).alias("mean_speed"),
        (F.sum("usual_speeds") / F.sum("n")).alias("mean_usual_speed"),
    )
    return steps.withColumn("relative_speed", F.try_divide("mean_speed", "mean_usual_speed"))
