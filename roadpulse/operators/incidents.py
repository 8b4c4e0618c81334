"""Operators over the collision-report feed.

Input is the raw ``collision_reports`` table: ``collision_id`` plus text
fields. An incident is a (crash time, latitude, longitude) triple; reports
equal in all three are one incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.config import Period
from roadpulse.functions.text import (
    lower_label,
    parse_crash_timestamp,
    parse_decimal,
    parse_whole_number,
    upper_label,
)
from roadpulse.operators.readings import in_period

INCIDENT_KEY = ("crash_timestamp", "latitude", "longitude")

FACTOR_COLUMNS = tuple(f"contributing_factor_vehicle_{i}" for i in range(1, 6))
VEHICLE_TYPE_COLUMNS = tuple(f"vehicle_type_code_{i}" for i in range(1, 6))


def parsed_reports(raw: DataFrame) -> DataFrame:
    """Reports with ``crash_timestamp`` and 32-bit ``latitude``/``longitude``; other columns kept."""
    return raw.withColumns(
        {
            "crash_timestamp": parse_crash_timestamp("crash_date", "crash_time"),
            "latitude": parse_decimal("latitude", "float"),
            "longitude": parse_decimal("longitude", "float"),
        }
    )


def reports_in_period(raw: DataFrame, period: Period = Period()) -> DataFrame:
    """Parsed reports inside the period that have both coordinates; (0, 0) is kept."""
    df = parsed_reports(raw)
    return df.where(
        in_period("crash_timestamp", period) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


def incidents_in_period(raw: DataFrame, period: Period = Period()) -> DataFrame:
    """The reports the impact analysis uses, reduced to key, time and position."""
    return reports_in_period(raw, period).select("collision_id", *INCIDENT_KEY)


def distinct_incidents(reports: DataFrame) -> DataFrame:
    """One row per incident: reports equal in time and position merge."""
    return reports.select(*INCIDENT_KEY).distinct()


def quarantine_incidents(raw: DataFrame) -> DataFrame:
    """One row per report and failed check: ``bad_time`` or ``no_position``, with the raw text."""
    no_time = parse_crash_timestamp("crash_date", "crash_time").isNull()
    no_position = parse_decimal("latitude", "float").isNull() | parse_decimal("longitude", "float").isNull()
    checks = F.array(
        F.when(no_time, F.lit("bad_time")),
        F.when(no_position, F.lit("no_position")),
    )
    return raw.select(
        "collision_id",
        F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check_name"),
        "crash_date",
        "crash_time",
        "latitude",
        "longitude",
    )


def coincident_reports(raw: DataFrame, period: Period = Period()) -> DataFrame:
    """Incidents held by two or more reports, with the least and greatest report key."""
    agg = incidents_in_period(raw, period).groupBy(*INCIDENT_KEY).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("collision_id").alias("first_collision_id"),
        F.max("collision_id").alias("last_collision_id"),
    )
    return agg.where(F.col("reports") >= 2)


def recover_positions(raw: DataFrame) -> DataFrame:
    """Each report without a usable position, with the usual position of reports from the same street crossing.

    A position is unusable if a coordinate is missing or both are 0. A crossing
    is a pair of street names in either order. The medians of latitude and of
    longitude resist single misplaced reports. They are NULL if the crossing is
    unknown or no report there has a position. Reports are summed up per
    crossing and coordinate value before the shuffle, so a busy crossing is no
    hot spot.
    """
    streets = F.array(upper_label("on_street_name"), upper_label("cross_street_name"))
    crossing = F.when(F.forall(streets, lambda street: street.isNotNull()), F.array_sort(streets))
    reports = parsed_reports(raw).select("collision_id", "latitude", "longitude", crossing.alias("crossing"))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    usual = reports.where(placed & F.col("crossing").isNotNull()).groupBy("crossing").agg(
        F.count(F.lit(1)).alias("matching_reports"),
        F.median("latitude").alias("latitude"),
        F.median("longitude").alias("longitude"),
    )
    found = reports.where(~placed).select("collision_id", "crossing").join(usual, "crossing", "left")
    return found.select("collision_id", F.coalesce("matching_reports", F.lit(0)).cast("bigint").alias("matching_reports"), "latitude", "longitude")


def _timed(raw: DataFrame) -> DataFrame:
    return parsed_reports(raw).where(F.col("crash_timestamp").isNotNull())


def collisions_per_month(raw: DataFrame) -> DataFrame:
    """Reports, injured and killed persons per calendar month of every report whose time parses."""
    df = _timed(raw)
    return df.groupBy(F.year("crash_timestamp").alias("year"), F.month("crash_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(parse_whole_number("number_of_persons_injured")).alias("persons_injured"),
        F.sum(parse_whole_number("number_of_persons_killed")).alias("persons_killed"),
    )


def injuries_by_borough_year(raw: DataFrame) -> DataFrame:
    """Injured pedestrians, cyclists and motorists and persons killed per borough and year."""
    df = parsed_reports(raw)
    return df.groupBy(upper_label("borough").alias("borough"), F.year("crash_timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(parse_whole_number("number_of_pedestrians_injured")).alias("pedestrians_injured"),
        F.sum(parse_whole_number("number_of_cyclist_injured")).alias("cyclists_injured"),
        F.sum(parse_whole_number("number_of_motorist_injured")).alias("motorists_injured"),
        F.sum(parse_whole_number("number_of_persons_killed")).alias("persons_killed"),
    )


def _mentions(raw: DataFrame, columns: tuple[str, ...], name: str) -> DataFrame:
    """One row per non-empty value among ``columns``: (collision_id, position, label)."""
    values = F.array(*[F.struct(F.lit(i + 1).alias("position"), lower_label(c).alias(name)) for i, c in enumerate(columns)])
    exploded = raw.select("collision_id", F.explode(values).alias("m"))
    return exploded.select("collision_id", "m.position", f"m.{name}").where(F.col(name).isNotNull())


def vehicle_type_counts(raw: DataFrame) -> DataFrame:
    """Mentions and distinct reports per vehicle type, case variants merged (lower case)."""
    m = _mentions(raw, VEHICLE_TYPE_COLUMNS, "vehicle_type")
    return m.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("collision_id").alias("reports")
    )


def contributing_factor_counts(raw: DataFrame) -> DataFrame:
    """Mentions, distinct reports and first-vehicle mentions per contributing factor."""
    m = _mentions(raw, FACTOR_COLUMNS, "factor")
    return m.groupBy("factor").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("collision_id").alias("reports"),
        F.count(F.when(F.col("position") == 1, 1)).alias("first_vehicle"),
    )


def collision_hour_profile(raw: DataFrame) -> DataFrame:
    """Reports and injured persons per hour of day of every report whose time parses."""
    df = _timed(raw)
    return df.groupBy(F.hour("crash_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(parse_whole_number("number_of_persons_injured")).alias("persons_injured"),
    )


def top_collision_streets(raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` streets named most often as ``on_street_name``, ties by street text.

    The limit runs as a per-partition top-k followed by a merge of ``top`` rows
    per partition, so only the small final list is ranked in one task.
    """
    counts = raw.select(upper_label("on_street_name").alias("street")).where(F.col("street").isNotNull())
    counts = counts.groupBy("street").agg(F.count(F.lit(1)).alias("reports"))
    order = [F.col("reports").desc(), F.col("street").asc()]
    best = counts.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "street", "reports")
