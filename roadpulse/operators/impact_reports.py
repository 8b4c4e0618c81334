"""Summaries of the impact analysis: slowdowns, rankings and breakdowns by report attributes.

Each summary starts from an ``ImpactLevels`` (see ``roadpulse.operators.impact``)
and the raw feeds, so one analysis can feed many reports without
recomputing the spatial and time-window joins in different ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.config import Period
from roadpulse.functions.text import lower_label, parse_reading_time, parse_whole_number, strip, upper_label
from roadpulse.operators.impact import ImpactLevels
from roadpulse.operators.incidents import INCIDENT_KEY, reports_in_period
from roadpulse.operators.readings import in_period

BEFORE = "speed_15min_before"
AFTER = "speed_15min_after"


def _drop(before: Column | str = BEFORE, after: Column | str = AFTER) -> Column:
    return F.col(before) - F.col(after) if isinstance(before, str) else before - after


def incident_slowdown(levels: ImpactLevels) -> DataFrame:
    """Per incident: nearby mean speed 15 minutes before and after, their difference and ratio.

    A positive ``speed_drop`` means traffic slowed. The ratio is NULL when the
    before speed is 0 or either speed is NULL.
    """
    r = levels.rollup_1km
    ratio = F.when(F.col(BEFORE) != 0, F.col(AFTER) / F.col(BEFORE))
    return r.select(*INCIDENT_KEY, BEFORE, AFTER, _drop().alias("speed_drop"), ratio.alias("slowdown_ratio"))


def top_slowdown_incidents(levels: ImpactLevels, top: int = 100) -> DataFrame:
    """The ``top`` incidents with the largest non-NULL speed drop, ranked from 1.

    Ties go to the earlier incident, then the smaller latitude and longitude.
    """
    s = incident_slowdown(levels).where(F.col("speed_drop").isNotNull())
    order = [F.col("speed_drop").desc(), *[F.col(c).asc() for c in INCIDENT_KEY]]
    best = s.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *INCIDENT_KEY, BEFORE, AFTER, "speed_drop")


def impact_by_year(levels: ImpactLevels) -> DataFrame:
    """Incidents, mean before/after speeds and incidents that got slower, per crash year."""
    r = levels.rollup_1km
    slower = F.count(F.when(F.col(AFTER) < F.col(BEFORE), 1))
    return r.groupBy(F.year("crash_timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg(BEFORE).alias("mean_15min_before"),
        F.avg(AFTER).alias("mean_15min_after"),
        slower.alias("slower"),
    )


def impact_by_hour(levels: ImpactLevels) -> DataFrame:
    """Incidents and mean before/after speeds per hour of day of the crash."""
    r = levels.rollup_1km
    return r.groupBy(F.hour("crash_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg(BEFORE).alias("mean_15min_before"),
        F.avg(AFTER).alias("mean_15min_after"),
        F.avg("speed_1hr_after").alias("mean_1hr_after"),
    )


def reports_with_impact(levels: ImpactLevels, raw_reports: DataFrame, period: Period = Period()) -> DataFrame:
    """Each report of the period whose incident has an impact result, with that result.

    Reports sharing an incident each get a row.
    """
    reports = reports_in_period(raw_reports, period)
    impact = levels.rollup_1km.select(*INCIDENT_KEY, BEFORE, AFTER)
    return reports.join(impact, list(INCIDENT_KEY), "inner")


def _by_label(joined: DataFrame, label: Column, name: str) -> DataFrame:
    return joined.groupBy(label.alias(name)).agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(BEFORE).alias("mean_15min_before"),
        F.avg(AFTER).alias("mean_15min_after"),
    )


def impact_by_borough(levels: ImpactLevels, raw_reports: DataFrame, period: Period = Period()) -> DataFrame:
    """Reports and mean before/after speeds per borough (trimmed, upper case; blank is NULL)."""
    return _by_label(reports_with_impact(levels, raw_reports, period), upper_label("borough"), "borough")


def impact_by_contributing_factor(levels: ImpactLevels, raw_reports: DataFrame, period: Period = Period()) -> DataFrame:
    """Reports and mean before/after speeds per first-vehicle contributing factor (lower case)."""
    joined = reports_with_impact(levels, raw_reports, period)
    return _by_label(joined, lower_label("contributing_factor_vehicle_1"), "factor")


def impact_by_vehicle_type(levels: ImpactLevels, raw_reports: DataFrame, period: Period = Period()) -> DataFrame:
    """Reports and mean before/after speeds per first-vehicle type (lower case)."""
    joined = reports_with_impact(levels, raw_reports, period)
    return _by_label(joined, lower_label("vehicle_type_code_1"), "vehicle_type")


def impact_by_severity(levels: ImpactLevels, raw_reports: DataFrame, period: Period = Period()) -> DataFrame:
    """Reports, mean before/after speeds and mean drop per severity: fatal, injured or none."""
    joined = reports_with_impact(levels, raw_reports, period)
    killed = F.coalesce(parse_whole_number("number_of_persons_killed"), F.lit(0))
    injured = F.coalesce(parse_whole_number("number_of_persons_injured"), F.lit(0))
    severity = F.when(killed > 0, "fatal").when(injured > 0, "injured").otherwise("none")
    return joined.groupBy(severity.alias("severity")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(BEFORE).alias("mean_15min_before"),
        F.avg(AFTER).alias("mean_15min_after"),
        F.avg(_drop()).alias("mean_speed_drop"),
    )


def link_slowdown_ranking(levels: ImpactLevels) -> DataFrame:
    """Per link: incidents nearby, how many have both speeds, and the mean drop over those."""
    p = levels.per_link
    both = F.col(BEFORE).isNotNull() & F.col(AFTER).isNotNull()
    return p.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(both, 1)).alias("with_both"),
        F.avg(F.when(both, _drop())).alias("mean_drop"),
    )


def impact_coverage_by_month(levels: ImpactLevels, raw_reports: DataFrame, period: Period = Period()) -> DataFrame:
    """Per crash month: reports, distinct incidents, incidents with a nearby link and with a result."""
    key = list(INCIDENT_KEY)
    reports = reports_in_period(raw_reports, period).select(*key)
    linked = levels.pairs.select(*key).distinct().withColumn("_linked", F.lit(1))
    impacted = levels.rollup_1km.select(*key).withColumn("_impacted", F.lit(1))
    per_incident = reports.groupBy(*key).agg(F.count(F.lit(1)).alias("_reports"))
    flagged = per_incident.join(linked, key, "left").join(impacted, key, "left")
    return flagged.groupBy(F.year("crash_timestamp").alias("year"), F.month("crash_timestamp").alias("month")).agg(
        F.sum("_reports").alias("reports"),
        F.count(F.lit(1)).alias("incidents"),
        F.count("_linked").alias("linked"),
        F.count("_impacted").alias("impacted"),
    )


def impact_speed_quantiles(levels: ImpactLevels, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per crash year of per-link before and after speeds."""
    p = levels.per_link
    probs = [0.1, 0.5, 0.9]
    agg = p.groupBy(F.year("crash_timestamp").alias("year")).agg(
        F.percentile_approx(BEFORE, probs, accuracy).alias("b"),
        F.percentile_approx(AFTER, probs, accuracy).alias("a"),
    )
    cols = [F.col(side)[i].alias(f"{name}_p{int(q * 100)}") for side, name in (("b", "before"), ("a", "after")) for i, q in enumerate(probs)]
    return agg.select("year", *cols)


def impact_by_link_owner(levels: ImpactLevels, raw_readings: DataFrame, period: Period = Period()) -> DataFrame:
    """Per owning agency: per-link impact rows of its links and their mean before/after speeds.

    A link's owners are the distinct trimmed owner texts on its readings of the
    period; a row counts once for each owner of its link.
    """
    timed = raw_readings.select("link_id", "owner", parse_reading_time("data_as_of").alias("reading_time"))
    owners = (
        timed.where(in_period("reading_time", period))
        .select("link_id", strip("owner").alias("owner"))
        .where(F.col("owner").isNotNull())
        .distinct()
    )
    joined = levels.per_link.select("link_id", BEFORE, AFTER).join(owners, "link_id", "inner")
    return joined.groupBy("owner").agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.avg(BEFORE).alias("mean_15min_before"),
        F.avg(AFTER).alias("mean_15min_after"),
    )
