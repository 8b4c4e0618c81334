"""Reference SQL (DuckDB) for incidents that come together in time or place."""

from roadpulse.operators.impact_sql import IMPACT_CTES

SECONDARY_INCIDENTS = f"""
WITH {IMPACT_CTES},
neighbours AS (
    SELECT DISTINCT b.crash_timestamp, b.latitude, b.longitude,
           {{'t': a.crash_timestamp, 'lat': a.latitude, 'lon': a.longitude}} AS earlier
    FROM pairs a JOIN pairs b USING (link_id)
    WHERE a.crash_timestamp < b.crash_timestamp AND a.crash_timestamp >= b.crash_timestamp - INTERVAL 60 MINUTE
),
firsts AS (SELECT crash_timestamp, latitude, longitude, count(*) AS earlier_incidents, min(earlier) AS f FROM neighbours GROUP BY ALL)
SELECT crash_timestamp, latitude, longitude, earlier_incidents, f.t AS first_timestamp, f.lat AS first_latitude, f.lon AS first_longitude,
       date_diff('minute', f.t, crash_timestamp) AS minutes_after
FROM firsts
"""

COLLISION_HOTSPOTS = f"""
WITH {IMPACT_CTES},
squares AS (
    SELECT CAST(floor(CAST(latitude - lat_min AS DOUBLE) / (CAST(500 AS DOUBLE) / 111000)) AS INTEGER) AS cell_row,
           CAST(floor(CAST(longitude - lon_min AS DOUBLE) / (CAST(500 AS DOUBLE) / 85000)) AS INTEGER) AS cell_column, count(*) AS reports
    FROM incidents, bounds WHERE NOT (latitude = 0 AND longitude = 0) AND lat_min IS NOT NULL GROUP BY ALL
),
every AS (SELECT count(*) AS n, avg(reports) AS m, stddev_pop(reports) AS s FROM squares),
near AS (
    SELECT a.cell_row, a.cell_column, a.reports, count(*) AS w, CAST(sum(b.reports) AS BIGINT) AS total
    FROM squares a JOIN squares b ON abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_column - b.cell_column) <= 1 GROUP BY ALL
)
SELECT cell_row, cell_column, reports, w AS nearby_squares, total AS nearby_reports,
       (total - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z_score
FROM near, every
"""
