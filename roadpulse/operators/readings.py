"""Operators over the speed-reading feed.

Input is the raw ``speed_readings`` table (all text plus ``reading_id``).
Every operator is a ``DataFrame -> DataFrame`` function made of built-in
expressions, so Catalyst prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.config import Period
from roadpulse.functions.text import (
    VERTEX_PATTERN,
    parse_decimal,
    parse_reading_time,
    strip,
)
from roadpulse.llm.intermediates import written
from roadpulse.operators.sequences import with_previous, with_running_max_before, with_running_sum
from roadpulse.session import materialize

# Descriptive columns that preparation drops; the analysis never reads them.
PREPARE_DROPPED_COLUMNS = ("status", "owner", "transcom_id", "borough", "link_name")


def in_period(ts: str, period: Period):
    """Closed-range test of a timestamp column against the analysis period."""
    fmt = "%Y-%m-%d %H:%M:%S"
    start = F.lit(period.start.strftime(fmt)).cast("timestamp")
    end = F.lit(period.end.strftime(fmt)).cast("timestamp")
    return F.col(ts).between(start, end)


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Readings with ``reading_time`` (timestamp) and numeric ``speed``, not cut to a period.

    Rows whose time does not parse are kept with a NULL ``reading_time``.
    """
    return raw.select(
        "reading_id",
        "link_id",
        "link_points",
        parse_reading_time("data_as_of").alias("reading_time"),
        parse_decimal("speed").alias("speed"),
    )


def timed_readings(raw: DataFrame) -> DataFrame:
    """``parsed_readings`` without the rows whose time does not parse."""
    return parsed_readings(raw).where(F.col("reading_time").isNotNull())


def readings_in_period(raw: DataFrame, period: Period = Period()) -> DataFrame:
    """Readings the impact analysis uses: parsed time inside the period, numeric speed.

    Null speeds are kept (they count as rows but not in means); repeated
    deliveries stay separate rows.
    """
    return parsed_readings(raw).where(in_period("reading_time", period))


def stored_in_period(raw: DataFrame, period: Period = Period()) -> DataFrame:
    """``readings_in_period`` from a written copy, for jobs that read them several times.

    Each text is parsed once, while the copy is written; later passes read only
    the columns that they need.
    """
    return written(parsed_readings(raw), "parsed_readings").where(in_period("reading_time", period))


def prepare_readings(raw: DataFrame) -> DataFrame:
    """The raw feed with a parsed ``data_as_of`` and ``year``/``month`` partition keys.

    One row per input row: repeated deliveries and unparseable times are kept;
    the descriptive columns are dropped and every other column passes through
    unchanged.
    """
    df = raw.drop(*PREPARE_DROPPED_COLUMNS).withColumn("data_as_of", parse_reading_time("data_as_of"))
    return df.withColumn("year", F.year("data_as_of")).withColumn("month", F.month("data_as_of"))


def prepared_in_period(prepared: DataFrame, period: Period = Period()) -> DataFrame:
    """``readings_in_period`` from stored prepared readings instead of the raw feed.

    The cut on the partition keys leaves the files of all other months unread;
    the cut on ``data_as_of`` reaches the Parquet reader. Works without a
    ``reading_id``, which exports lack.
    """
    month_number = F.col("year") * 12 + F.col("month")
    months = [t.year * 12 + t.month for t in (period.start, period.end)]
    kept = prepared.where(month_number.between(*months)).where(in_period("data_as_of", period))
    return kept.select(
        *[c for c in ("reading_id",) if c in prepared.columns],
        "link_id",
        "link_points",
        F.col("data_as_of").alias("reading_time"),
        parse_decimal("speed").alias("speed"),
    )


def _bad_points(points) -> object:
    """True when a polyline is NULL, empty, or has a space-separated token that is not ``lat,lon``.

    Each token is matched on its own: one pattern over a whole polyline would
    recurse once per vertex and overflow the stack on long ones.
    """
    return points.isNull() | F.exists(F.split(points, " "), lambda token: ~token.rlike(VERTEX_PATTERN))


def quarantine_readings(raw: DataFrame) -> DataFrame:
    """One row per reading and failed check: ``bad_time``, ``bad_speed`` or ``bad_points``.

    ``raw_value`` is the tested column's text, unchanged. A speed of 0 passes.
    """
    checks = F.array(
        F.when(parse_reading_time("data_as_of").isNull(), F.struct(F.lit("bad_time").alias("check_name"), F.col("data_as_of").alias("raw_value"))),
        F.when(parse_decimal("speed").isNull(), F.struct(F.lit("bad_speed").alias("check_name"), F.col("speed").alias("raw_value"))),
        F.when(_bad_points(F.col("link_points")), F.struct(F.lit("bad_points").alias("check_name"), F.col("link_points").alias("raw_value"))),
    )
    failed = raw.select("reading_id", "link_id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("c"))
    return failed.select("reading_id", "link_id", "c.check_name", "c.raw_value")


def reading_partitions(raw: DataFrame) -> DataFrame:
    """Rows and distinct links of each (year, month) partition that preparation writes.

    Rows whose time does not parse form the NULL partition.
    """
    prepared = prepare_readings(raw)
    return prepared.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("link_id").alias("links")
    )


def link_dimension(raw: DataFrame) -> DataFrame:
    """One row per link: reading count, first and last parsed time, polyline and name versions."""
    df = raw.select(
        "link_id",
        "link_points",
        parse_reading_time("data_as_of").alias("t"),
        strip("link_name").alias("name"),
    )
    return df.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("t").alias("first_reading"),
        F.max("t").alias("last_reading"),
        F.count_distinct("link_points").alias("polylines"),
        F.count_distinct("name").alias("names"),
    )


def link_geometry_history(raw: DataFrame) -> DataFrame:
    """When each (link, polyline text) version was first and last seen, over all rows."""
    df = raw.select("link_id", "link_points", parse_reading_time("data_as_of").alias("t"))
    return df.groupBy("link_id", "link_points").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
    )


def polyline_defects(raw: DataFrame) -> DataFrame:
    """Distinct polylines with malformed vertex tokens, with token and reading counts.

    Counting happens once per distinct (link, polyline), after the readings are
    collapsed, so the token work does not grow with the number of readings.
    """
    versions = raw.groupBy("link_id", "link_points").agg(F.count(F.lit(1)).alias("readings"))
    tokens = F.split(F.coalesce(F.col("link_points"), F.lit("")), " ", -1)
    counted = versions.select(
        "link_id",
        "link_points",
        F.size(tokens).cast("bigint").alias("tokens"),
        F.size(F.filter(tokens, lambda t: ~t.rlike(VERTEX_PATTERN))).cast("bigint").alias("bad_tokens"),
        "readings",
    )
    return counted.where(F.col("bad_tokens") > 0)


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """(link, time) pairs delivered more than once, and whether the copies disagree on speed.

    NULL speed text counts as a value of its own.
    """
    df = raw.select("link_id", "reading_id", parse_reading_time("data_as_of").alias("reading_time"), strip("speed").alias("s"))
    df = df.where(F.col("reading_time").isNotNull())
    marker = F.coalesce(F.concat(F.lit("v"), F.col("s")), F.lit("n"))
    grouped = df.groupBy("link_id", "reading_time").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("reading_id").alias("first_reading_id"),
        F.max("reading_id").alias("last_reading_id"),
        F.min(marker).alias("lo"),
        F.max(marker).alias("hi"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "link_id", "reading_time", "copies", "first_reading_id", "last_reading_id",
        (F.col("lo") != F.col("hi")).alias("speeds_differ"),
    )


def one_delivery_per_time(timed: DataFrame, keep_last: bool) -> DataFrame:
    """One of the ``timed_readings`` per (link, time): that with the greatest ``reading_id``, or the least.

    Polylines are long and few. They are numbered first, so that only their
    numbers are shuffled with the readings. ``timed`` is read twice.
    """
    polylines = timed.select("link_points").distinct().withColumn("polyline", F.monotonically_increasing_id())
    polylines = written(polylines, "polylines")
    numbered = timed.join(polylines, timed["link_points"].eqNullSafe(polylines["link_points"])).drop("link_points")
    row = F.struct("reading_id", "speed", "polyline")
    pick = F.max_by if keep_last else F.min_by
    kept = numbered.groupBy("link_id", "reading_time").agg(pick(row, F.col("reading_id")).alias("r"))
    kept = kept.select("r.reading_id", "link_id", "reading_time", "r.speed", "r.polyline")
    return kept.join(polylines, "polyline").select("reading_id", "link_id", "reading_time", "speed", "link_points")


def deduplicated_readings(raw: DataFrame) -> DataFrame:
    """One reading per (link, time): the first delivery, i.e. the least ``reading_id``.

    An aggregation with map-side partial results, so a hot link is spread over
    its many times and never gathered into one task.
    """
    return one_delivery_per_time(written(timed_readings(raw), "timed_readings"), keep_last=False)


def latest_readings(raw: DataFrame) -> DataFrame:
    """One reading per (link, time): the last delivery, i.e. the greatest ``reading_id``."""
    return one_delivery_per_time(written(timed_readings(raw), "timed_readings"), keep_last=True)


def late_readings(raw: DataFrame, lateness_seconds: int = 3600, block_rows: int = 1_000_000) -> DataFrame:
    """Readings that arrived more than ``lateness_seconds`` after a reading with a later time.

    Arrival order is ``reading_id`` order over all links. The running maximum
    of earlier-arrived times is computed in blocks of ``reading_id`` and
    stitched with a prefix maximum over the block summaries, so no single task
    holds the whole feed.
    """
    df = timed_readings(raw).select("reading_id", "link_id", "reading_time")
    df = df.withColumn("epoch", F.unix_timestamp("reading_time"))
    df = with_running_max_before(df, [], "reading_id", "epoch", "seen_max", block_size=block_rows)
    late = (F.col("seen_max") - F.col("epoch")).alias("lateness_seconds")
    return df.where(F.col("seen_max") - F.col("epoch") > lateness_seconds).select(
        "reading_id", "link_id", "reading_time", late
    )


def monthly_link_speed(raw: DataFrame, period: Period = Period()) -> DataFrame:
    """Mean speed, reading counts and share of zero speeds per link and calendar month."""
    df = readings_in_period(raw, period)
    return df.groupBy("link_id", F.year("reading_time").alias("year"), F.month("reading_time").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("speed").alias("speeds"),
        F.avg("speed").alias("mean_speed"),
        F.avg(F.when(F.col("speed").isNotNull(), (F.col("speed") == 0).cast("double"))).alias("zero_share"),
    )


def hourly_link_profile(raw: DataFrame, period: Period = Period()) -> DataFrame:
    """Reading count and mean speed per link and hour of day over the period."""
    df = readings_in_period(raw, period)
    return df.groupBy("link_id", F.hour("reading_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("mean_speed")
    )


def link_speed_quantiles(raw: DataFrame, period: Period = Period(), accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th speed percentiles per link (rank error <= n / accuracy)."""
    df = readings_in_period(raw, period).where(F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.1, 0.5, 0.9], accuracy)
    agg = df.groupBy("link_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("link_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def reading_gaps(raw: DataFrame, period: Period = Period(), gap_minutes: float = 60.0) -> DataFrame:
    """Stretches longer than ``gap_minutes`` between consecutive distinct reading times of a link.

    The previous time of each reading is found per (link, day) block and
    stitched across blocks, so a hot link is processed by many tasks. Both the
    blocks and their summary read the distinct times, which are written once.
    """
    times = readings_in_period(raw, period).select("link_id", "reading_time").distinct()
    times = materialize(times).withColumn("day", F.to_date("reading_time"))
    prev = with_previous(times, ["link_id"], "reading_time", "day", ["reading_time"], prefix="prev_")
    minutes = (F.unix_timestamp("reading_time") - F.unix_timestamp("prev_reading_time")) / 60.0
    gaps = prev.withColumn("gap_minutes", minutes).where(F.col("gap_minutes") > gap_minutes)
    return gaps.select(
        "link_id",
        F.col("prev_reading_time").alias("gap_start"),
        F.col("reading_time").alias("gap_end"),
        "gap_minutes",
    )


def approx_active_links_per_month(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rows and estimated distinct links per (year, month) of parsed time.

    The estimate is an HLL sketch of fixed size per month (``2**lg_config_k``
    registers, relative standard error about ``1.04 / sqrt(2**lg_config_k)``),
    merged map-side, so cost stays bounded whatever the number of links.
    """
    df = timed_readings(raw)
    agg = df.groupBy(F.year("reading_time").alias("year"), F.month("reading_time").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("link_id", lg_config_k).alias("sketch")
    )
    return agg.select("year", "month", "rows", F.hll_sketch_estimate("sketch").alias("active_links"))


def congestion_episodes(raw: DataFrame, period: Period = Period(), threshold: float = 10.0, max_gap_minutes: float = 60.0) -> DataFrame:
    """Maximal runs of consecutive readings of a link with a speed below ``threshold``.

    One reading per (link, time) (the first delivery) inside the period, in
    time order. A NULL speed, a speed at or above the threshold, or a gap over
    ``max_gap_minutes`` ends a run. Runs are numbered with a running count of
    run starts; both the previous-row lookup and the running count work per
    (link, day) block and are stitched across blocks, so a long or hot link is
    not processed by one task.
    """
    first = F.min_by("speed", "reading_id").alias("speed")
    df = readings_in_period(raw, period).groupBy("link_id", "reading_time").agg(first)
    df = materialize(df).withColumn("day", F.to_date("reading_time"))
    df = df.withColumn("low", F.coalesce(F.col("speed") < F.lit(threshold), F.lit(False)))
    prev = with_previous(df, ["link_id"], "reading_time", "day", ["reading_time", "low"], prefix="prev_")
    gap = (F.unix_timestamp("reading_time") - F.unix_timestamp("prev_reading_time")) / 60.0
    continues = F.coalesce(F.col("prev_low"), F.lit(False)) & (gap <= max_gap_minutes)
    flagged = prev.withColumn("_start", (F.col("low") & ~F.coalesce(continues, F.lit(False))).cast("long"))
    numbered = with_running_sum(flagged, ["link_id"], "reading_time", "day", "_start", "_episode")
    low = numbered.where(F.col("low"))
    return low.groupBy("link_id", "_episode").agg(
        F.min("reading_time").alias("episode_start"),
        F.max("reading_time").alias("episode_end"),
        F.count(F.lit(1)).alias("readings"),
        F.min("speed").alias("min_speed"),
        F.avg("speed").alias("mean_speed"),
    ).drop("_episode")
