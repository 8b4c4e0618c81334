"""Incidents that come together: soon after another on the same road, or in the same area more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.grid import floor_index
from roadpulse.functions.text import epoch_seconds
from roadpulse.operators.incidents import INCIDENT_KEY
from roadpulse.operators.spatial import LinkGrid
from roadpulse.session import materialize

DISTURBED_MINUTES = 60


def secondary_incidents(pairs: DataFrame, minutes: int = DISTURBED_MINUTES) -> DataFrame:
    """Incidents that follow another one within ``minutes`` on a link near both, with the first of those before.

    ``pairs`` holds each incident (its key) with each link near it once. Pairs are
    matched on the link and a time bucket as wide as the span, so a busy link is
    spread over its buckets and an incident meets only those of its own time.
    """
    bucket = F.floor(epoch_seconds("crash_timestamp") / F.lit(minutes * 60))
    later = pairs.select(*INCIDENT_KEY, "link_id", F.explode(F.array(bucket - 1, bucket)).alias("_bucket"))
    earlier = pairs.select(F.struct(*INCIDENT_KEY).alias("earlier"), "link_id", bucket.alias("_bucket"))
    seconds = epoch_seconds("crash_timestamp") - epoch_seconds("earlier.crash_timestamp")
    met = later.join(earlier, ["link_id", "_bucket"]).where((seconds > 0) & (seconds <= minutes * 60))
    found = met.groupBy(*INCIDENT_KEY).agg(F.count_distinct("earlier").alias("earlier_incidents"), F.min("earlier").alias("first"))
    after = (epoch_seconds("crash_timestamp") - epoch_seconds("first.crash_timestamp")) / 60
    return found.select(
        *INCIDENT_KEY,
        "earlier_incidents",
        F.col("first.crash_timestamp").alias("first_timestamp"),
        F.col("first.latitude").alias("first_latitude"),
        F.col("first.longitude").alias("first_longitude"),
        after.cast("bigint").alias("minutes_after"),
    )


def collision_hotspots(reports: DataFrame, grid: LinkGrid) -> DataFrame:
    """Getis-Ord Gi* score of every square of the base grid that has a report.

    A square's neighbourhood is itself and the adjoining squares with reports. The
    score says by how many standard deviations the neighbourhood's reports
    exceed what as many squares would have if reports fell anywhere. Reports at
    latitude and longitude 0 have no known place and are left out.
    """
    origin = grid.origin
    places = reports.where("not (latitude = 0 and longitude = 0)").select(
        floor_index("latitude", origin["lat_min"], grid.grid.lat_step).cast("int").alias("cell_row"),
        floor_index("longitude", origin["lon_min"], grid.grid.lon_step).cast("int").alias("cell_column"),
    )
    squares = materialize(places.dropna().groupBy("cell_row", "cell_column").agg(F.count(F.lit(1)).alias("reports")))
    every = squares.agg(F.count(F.lit(1)).alias("n"), F.avg("reports").alias("mean"), F.stddev_pop("reports").alias("spread"))
    every = every.select(F.struct("n", "mean", "spread")).scalar()

    # each square gives its count to itself and the eight around it; those without reports drop out of the join
    steps = F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r in (-1, 0, 1) for c in (-1, 0, 1)])
    given = squares.select("cell_row", "cell_column", "reports", F.inline(steps))
    given = given.groupBy((F.col("cell_row") + F.col("r")).alias("cell_row"), (F.col("cell_column") + F.col("c")).alias("cell_column"))
    near = given.agg(F.count(F.lit(1)).alias("nearby_squares"), F.sum("reports").alias("nearby_reports"))
    scored = squares.join(near, ["cell_row", "cell_column"])
    n, w = every["n"], F.col("nearby_squares")
    divisor = every["spread"] * F.sqrt(F.try_divide(n * w - w * w, n - 1))
    score = F.try_divide(F.col("nearby_reports") - every["mean"] * w, divisor)
    return scored.select("cell_row", "cell_column", "reports", "nearby_squares", "nearby_reports", score.alias("z_score"))
