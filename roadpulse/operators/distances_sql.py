"""Reference SQL (DuckDB) for distances between incidents and links: every incident against every segment."""

from roadpulse.operators.impact_sql import IMPACT_CTES
from roadpulse.operators.readings_sql import decimal_of

SEGMENT_CTES = f"""{IMPACT_CTES},
courses AS (
    SELECT link_id, link_points, list_filter(list_transform(string_split(link_points, ' '), lambda t: {{
        'lat': CAST({decimal_of("string_split(t, ',')[1]", "FLOAT")} AS DOUBLE),
        'lon': CAST({decimal_of("string_split(t, ',')[2]", "FLOAT")} AS DOUBLE)
    }}), lambda v: v.lat IS NOT NULL AND v.lon IS NOT NULL) AS course
    FROM geometry
),
numbered AS (SELECT link_id, link_points, course, unnest(range(1, greatest(len(course), 2))) AS k FROM courses WHERE len(course) > 0),
segments AS (SELECT link_id, link_points, course[k] AS a, coalesce(course[k + 1], course[k]) AS b FROM numbered),
offsets AS (
    SELECT crash_timestamp, latitude, longitude, link_id,
           (a.lat - latitude) * 111000 AS ay, (a.lon - longitude) * 85000 AS ax,
           (b.lat - a.lat) * 111000 AS dy, (b.lon - a.lon) * 85000 AS dx
    FROM (SELECT crash_timestamp, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude FROM incident_cells), segments
),
distances AS (
    SELECT *, coalesce(greatest(0, least(1, -(ay * dy + ax * dx) / nullif(dy * dy + dx * dx, 0))), 0) AS t FROM offsets
),
link_distances AS (
    SELECT crash_timestamp, latitude, longitude, link_id, min(sqrt((ay + t * dy) ** 2 + (ax + t * dx) ** 2)) AS distance_m
    FROM distances GROUP BY ALL
),
nearest AS (
    SELECT i.crash_timestamp, i.latitude, i.longitude, arg_min(d.link_id, (d.distance_m, d.link_id)) AS link_id, min(d.distance_m) AS distance_m
    FROM incident_cells i LEFT JOIN link_distances d
      ON d.crash_timestamp = i.crash_timestamp AND d.latitude = i.latitude AND d.longitude = i.longitude AND d.distance_m <= 500
    GROUP BY ALL
)"""

NEAREST_LINK_PER_INCIDENT = f"WITH {SEGMENT_CTES} SELECT crash_timestamp, latitude, longitude, link_id, distance_m FROM nearest"

COLLISION_RATE_PER_LINK = f"""
WITH {SEGMENT_CTES},
versions AS (
    SELECT link_id, link_points, sum(sqrt(((b.lat - a.lat) * 111000) ** 2 + ((b.lon - a.lon) * 85000) ** 2)) / 1000 AS km
    FROM segments GROUP BY ALL
),
lengths AS (SELECT link_id, max(km) AS length_km FROM versions GROUP BY link_id)
SELECT link_id, length_km, count(n.crash_timestamp) AS incidents, count(n.crash_timestamp) / nullif(length_km, 0) AS incidents_per_km
FROM lengths LEFT JOIN nearest n USING (link_id) GROUP BY link_id, length_km
"""

SLOWDOWN_BY_DISTANCE = f"""
WITH {SEGMENT_CTES.replace("speed_readings", "dense_readings")},
banded AS (
    SELECT *, CASE WHEN distance_m <= 500 THEN 0 WHEN distance_m <= 1000 THEN 500 ELSE 1000 END AS distance_from,
           CASE WHEN distance_m <= 500 THEN 500 WHEN distance_m <= 1000 THEN 1000 ELSE 2000 END AS distance_to
    FROM link_distances WHERE distance_m <= 2000
),
means AS (
    SELECT distance_from, distance_to, crash_timestamp, latitude, longitude, link_id,
           avg(speed) FILTER (WHERE reading_time <= crash_timestamp) AS before, avg(speed) FILTER (WHERE reading_time >= crash_timestamp) AS after
    FROM banded JOIN in_period USING (link_id)
    WHERE reading_time BETWEEN crash_timestamp - INTERVAL 15 MINUTE AND crash_timestamp + INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT distance_from, distance_to, count(*) AS pairs, count(DISTINCT (crash_timestamp, latitude, longitude)) AS incidents,
       avg(before) AS speed_15min_before, avg(after) AS speed_15min_after, avg(before) - avg(after) AS speed_drop
FROM means WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY distance_from, distance_to
"""
