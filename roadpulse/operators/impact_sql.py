"""Reference SQL (DuckDB) for the grid and the incident impact, over views ``speed_readings`` and ``collision_reports``.

The grid restates the cell arithmetic: offsets from the origin in 32-bit
float, quotients in double, truncation toward zero, ``row * 1000 + column``.
"""

from roadpulse.operators.incidents_sql import INCIDENTS_IN_PERIOD_CTE, lower_label_of, upper_label_of
from roadpulse.operators.readings_sql import READINGS_IN_PERIOD_CTE, decimal_of, whole_number_of

_LAT_STEP = "(CAST(500 AS DOUBLE) / CAST(111000 AS DOUBLE))"
_LON_STEP = "(CAST(500 AS DOUBLE) / CAST(85000 AS DOUBLE))"


def _index(value: str, origin: str, step: str) -> str:
    return f"TRY_CAST(trunc(CAST(CAST({value} AS FLOAT) - CAST({origin} AS FLOAT) AS DOUBLE) / {step}) AS INTEGER)"


def cell_of(lat: str, lon: str) -> str:
    """Packed base cell of a point against the ``bounds`` CTE; NULL when out of range or a coordinate is NULL."""
    row = _index(lat, "bounds.lat_min", _LAT_STEP)
    col = _index(lon, "bounds.lon_min", _LON_STEP)
    return f"TRY_CAST(CAST({row} AS BIGINT) * 1000 + {col} AS INTEGER)"


GRID_CTES = f"""{READINGS_IN_PERIOD_CTE},
geometry AS (SELECT DISTINCT link_id, link_points FROM in_period),
tokens AS (SELECT link_id, unnest(string_split(link_points, ' ')) AS token FROM geometry),
vertices AS (
    SELECT link_id,
           {decimal_of("string_split(token, ',')[1]", 'FLOAT')} AS lat,
           {decimal_of("string_split(token, ',')[2]", 'FLOAT')} AS lon
    FROM tokens
),
bounds AS (SELECT min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max FROM vertices),
vertex_cells AS (SELECT vertices.*, {cell_of('lat', 'lon')} AS cell_id_500 FROM vertices, bounds),
link_cells AS (SELECT DISTINCT link_id, cell_id_500 FROM vertex_cells WHERE cell_id_500 IS NOT NULL)"""

LINK_VERTICES = f"WITH {GRID_CTES} SELECT link_id, lat, lon FROM vertices"
GRID_BOUNDS = f"WITH {GRID_CTES} SELECT lat_min, lat_max, lon_min, lon_max FROM bounds"
LINK_CELLS = f"WITH {GRID_CTES} SELECT link_id, cell_id_500 FROM link_cells"
LINK_GEOMETRY = f"WITH {GRID_CTES} SELECT link_id, link_points FROM geometry"

LINKS_PER_CELL = f"""
WITH {GRID_CTES}
SELECT cell_id_500, count(DISTINCT link_id) AS link_count, count(*) AS vertex_count
FROM vertex_cells WHERE cell_id_500 IS NOT NULL GROUP BY cell_id_500
"""

IMPACT_CTES = f"""{GRID_CTES},
{INCIDENTS_IN_PERIOD_CTE.strip()},
incident_cells AS (
    SELECT crash_timestamp, latitude, longitude, cell_id_500,
           CAST(floor(cell_id_500 / 2) AS BIGINT) AS cell_id_1000,
           CAST(floor(CAST(floor(cell_id_500 / 2) AS BIGINT) / 2) AS BIGINT) AS cell_id_2000,
           crash_timestamp - INTERVAL 15 MINUTE AS window_start,
           crash_timestamp + INTERVAL 60 MINUTE AS window_end
    FROM (SELECT DISTINCT crash_timestamp, latitude, longitude,
                 {cell_of('latitude', 'longitude')} AS cell_id_500
          FROM incidents, bounds)
),
pairs AS (SELECT incident_cells.*, link_cells.link_id FROM incident_cells JOIN link_cells USING (cell_id_500)),
matches AS (
    SELECT p.crash_timestamp, p.latitude, p.longitude, p.cell_id_500, p.link_id, r.reading_id,
           (epoch(r.reading_time) - epoch(p.crash_timestamp)) / 60.0 AS minutes_offset, r.speed
    FROM pairs p JOIN in_period r
      ON r.link_id = p.link_id AND r.reading_time BETWEEN p.window_start AND p.window_end
),
per_link AS (
    SELECT crash_timestamp, latitude, longitude, cell_id_500, link_id,
           avg(CASE WHEN minutes_offset BETWEEN -15 AND 0 THEN speed END) AS speed_15min_before,
           avg(CASE WHEN minutes_offset BETWEEN 0 AND 5 THEN speed END) AS speed_5min_after,
           avg(CASE WHEN minutes_offset BETWEEN 0 AND 15 THEN speed END) AS speed_15min_after,
           avg(CASE WHEN minutes_offset BETWEEN 0 AND 60 THEN speed END) AS speed_1hr_after
    FROM matches GROUP BY 1, 2, 3, 4, 5
),
rollup_1km AS (
    SELECT crash_timestamp, latitude, longitude, min(CAST(floor(cell_id_500 / 2) AS BIGINT)) AS cell_id_1000,
           avg(speed_15min_before) AS speed_15min_before, avg(speed_5min_after) AS speed_5min_after,
           avg(speed_15min_after) AS speed_15min_after, avg(speed_1hr_after) AS speed_1hr_after
    FROM per_link GROUP BY 1, 2, 3
),
rollup_2km AS (
    SELECT crash_timestamp, latitude, longitude, CAST(floor(cell_id_1000 / 2) AS BIGINT) AS cell_id_2000,
           speed_15min_before, speed_5min_after, speed_15min_after, speed_1hr_after
    FROM rollup_1km
)"""

_KEY = "crash_timestamp, latitude, longitude"
_SPEEDS = "speed_15min_before, speed_5min_after, speed_15min_after, speed_1hr_after"

INCIDENT_CELLS = f"WITH {IMPACT_CTES} SELECT * FROM incident_cells"
INCIDENT_LINK_PAIRS = f"WITH {IMPACT_CTES} SELECT {_KEY}, cell_id_500, link_id FROM pairs"
INCIDENT_READING_MATCHES = f"WITH {IMPACT_CTES} SELECT * FROM matches"
IMPACT_PER_LINK = f"WITH {IMPACT_CTES} SELECT * FROM per_link"
IMPACT_ROLLUP_1KM = f"WITH {IMPACT_CTES} SELECT * FROM rollup_1km"
IMPACT_ROLLUP_2KM = f"WITH {IMPACT_CTES} SELECT * FROM rollup_2km"

INCIDENT_IMPACT = f"""
WITH {IMPACT_CTES},
stacked AS (
    SELECT {_KEY}, {_SPEEDS}, 500 AS region_size FROM per_link
    UNION ALL SELECT {_KEY}, {_SPEEDS}, 1000 FROM rollup_1km
    UNION ALL SELECT {_KEY}, {_SPEEDS}, 2000 FROM rollup_2km
)
SELECT {_KEY}, {_SPEEDS}, CAST(region_size AS INTEGER) AS region_size,
       CAST(year(crash_timestamp) AS INTEGER) AS year
FROM stacked
"""

INCIDENTS_PER_CELL = f"""
WITH {IMPACT_CTES},
placed AS (SELECT {_KEY}, {cell_of('latitude', 'longitude')} AS cell_id_500 FROM incidents, bounds),
per_cell AS (
    SELECT cell_id_500, count(DISTINCT ({_KEY})) AS incidents, count(*) AS reports
    FROM placed GROUP BY cell_id_500
),
links AS (SELECT cell_id_500, count(*) AS links FROM link_cells GROUP BY cell_id_500)
SELECT p.cell_id_500, p.incidents, p.reports, coalesce(l.links, 0) AS links
FROM per_cell p LEFT JOIN links l ON p.cell_id_500 IS NOT DISTINCT FROM l.cell_id_500
"""

UNMATCHED_INCIDENTS = f"""
WITH {IMPACT_CTES}
SELECT c.crash_timestamp, c.latitude, c.longitude, c.cell_id_500,
       CASE WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.crash_timestamp = c.crash_timestamp
                         AND p.latitude = c.latitude AND p.longitude = c.longitude)
            THEN 'no_reading' ELSE 'no_link' END AS reason
FROM incident_cells c
WHERE NOT EXISTS (SELECT 1 FROM per_link l WHERE l.crash_timestamp = c.crash_timestamp
                  AND l.latitude = c.latitude AND l.longitude = c.longitude)
"""

INCIDENT_SLOWDOWN = f"""
WITH {IMPACT_CTES}
SELECT {_KEY}, speed_15min_before, speed_15min_after, speed_15min_before - speed_15min_after AS speed_drop,
       CASE WHEN speed_15min_before <> 0 THEN speed_15min_after / speed_15min_before END AS slowdown_ratio
FROM rollup_1km
"""

TOP_SLOWDOWN_INCIDENTS = f"""
WITH {IMPACT_CTES},
s AS (SELECT {_KEY}, speed_15min_before, speed_15min_after, speed_15min_before - speed_15min_after AS speed_drop
      FROM rollup_1km WHERE speed_15min_before - speed_15min_after IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY speed_drop DESC, crash_timestamp, latitude, longitude) AS INTEGER) AS rank,
       {_KEY}, speed_15min_before, speed_15min_after, speed_drop
FROM s ORDER BY speed_drop DESC, crash_timestamp, latitude, longitude LIMIT 100
"""

IMPACT_BY_YEAR = f"""
WITH {IMPACT_CTES}
SELECT CAST(year(crash_timestamp) AS INTEGER) AS year, count(*) AS incidents,
       avg(speed_15min_before) AS mean_15min_before, avg(speed_15min_after) AS mean_15min_after,
       count(CASE WHEN speed_15min_after < speed_15min_before THEN 1 END) AS slower
FROM rollup_1km GROUP BY 1
"""

IMPACT_BY_HOUR = f"""
WITH {IMPACT_CTES}
SELECT CAST(hour(crash_timestamp) AS INTEGER) AS hour, count(*) AS incidents,
       avg(speed_15min_before) AS mean_15min_before, avg(speed_15min_after) AS mean_15min_after,
       avg(speed_1hr_after) AS mean_1hr_after
FROM rollup_1km GROUP BY 1
"""

_REPORTS_WITH_IMPACT = f"""reported AS (
    SELECT i.*, r.speed_15min_before, r.speed_15min_after
    FROM incidents i JOIN rollup_1km r USING ({_KEY})
)"""


def _by_label(label_sql: str, name: str) -> str:
    return f"""
WITH {IMPACT_CTES},
{_REPORTS_WITH_IMPACT}
SELECT {label_sql} AS {name}, count(*) AS reports,
       avg(speed_15min_before) AS mean_15min_before, avg(speed_15min_after) AS mean_15min_after
FROM reported GROUP BY 1
"""


IMPACT_BY_BOROUGH = _by_label(upper_label_of("borough"), "borough")
IMPACT_BY_CONTRIBUTING_FACTOR = _by_label(lower_label_of("contributing_factor_vehicle_1"), "factor")
IMPACT_BY_VEHICLE_TYPE = _by_label(lower_label_of("vehicle_type_code_1"), "vehicle_type")

IMPACT_BY_SEVERITY = f"""
WITH {IMPACT_CTES},
{_REPORTS_WITH_IMPACT}
SELECT CASE WHEN coalesce({whole_number_of('number_of_persons_killed')}, 0) > 0 THEN 'fatal'
            WHEN coalesce({whole_number_of('number_of_persons_injured')}, 0) > 0 THEN 'injured'
            ELSE 'none' END AS severity,
       count(*) AS reports, avg(speed_15min_before) AS mean_15min_before, avg(speed_15min_after) AS mean_15min_after,
       avg(speed_15min_before - speed_15min_after) AS mean_speed_drop
FROM reported GROUP BY 1
"""

LINK_SLOWDOWN_RANKING = f"""
WITH {IMPACT_CTES}
SELECT link_id, count(*) AS incidents,
       count(CASE WHEN speed_15min_before IS NOT NULL AND speed_15min_after IS NOT NULL THEN 1 END) AS with_both,
       avg(speed_15min_before - speed_15min_after) AS mean_drop
FROM per_link GROUP BY link_id
"""

IMPACT_COVERAGE_BY_MONTH = f"""
WITH {IMPACT_CTES},
per_incident AS (SELECT {_KEY}, count(*) AS n FROM incidents GROUP BY 1, 2, 3),
linked AS (SELECT DISTINCT {_KEY} FROM pairs)
SELECT CAST(year(i.crash_timestamp) AS INTEGER) AS year, CAST(month(i.crash_timestamp) AS INTEGER) AS month,
       sum(i.n) AS reports, count(*) AS incidents, count(l.crash_timestamp) AS linked, count(r.crash_timestamp) AS impacted
FROM per_incident i
LEFT JOIN linked l USING ({_KEY})
LEFT JOIN rollup_1km r USING ({_KEY})
GROUP BY 1, 2
"""

IMPACT_BY_LINK_OWNER = f"""
WITH {IMPACT_CTES},
owners AS (
    SELECT DISTINCT s.link_id, regexp_replace(s.owner, '^\\s+|\\s+$', '', 'g') AS owner
    FROM speed_readings s
    JOIN in_period p ON p.reading_id = s.reading_id
    WHERE s.owner IS NOT NULL
)
SELECT o.owner, count(*) AS link_rows, avg(l.speed_15min_before) AS mean_15min_before,
       avg(l.speed_15min_after) AS mean_15min_after
FROM per_link l JOIN owners o USING (link_id)
GROUP BY o.owner
"""


def _floor_index(value: str, origin: str, step: str) -> str:
    return f"CAST(floor(CAST(CAST({value} AS FLOAT) - CAST({origin} AS FLOAT) AS DOUBLE) / {step}) AS BIGINT)"


IMPACT_SQUARE_CELLS = f"""
WITH {IMPACT_CTES},
sq_links AS (
    SELECT DISTINCT link_id, {_floor_index('lat', 'bounds.lat_min', _LAT_STEP)} AS r,
           {_floor_index('lon', 'bounds.lon_min', _LON_STEP)} AS c
    FROM vertices, bounds WHERE lat IS NOT NULL AND lon IS NOT NULL
),
sq_incidents AS (
    SELECT DISTINCT {_KEY}, {_floor_index('latitude', 'bounds.lat_min', _LAT_STEP)} AS r,
           {_floor_index('longitude', 'bounds.lon_min', _LON_STEP)} AS c
    FROM incidents, bounds
),
near AS (
    SELECT i.crash_timestamp, i.latitude, i.longitude, l.link_id,
           min(CASE WHEN i.r = l.r AND i.c = l.c THEN 500
                    WHEN floor(i.r / 2) = floor(l.r / 2) AND floor(i.c / 2) = floor(l.c / 2) THEN 1000
                    ELSE 2000 END) AS near_from
    FROM sq_incidents i JOIN sq_links l ON floor(i.r / 4) = floor(l.r / 4) AND floor(i.c / 4) = floor(l.c / 4)
    GROUP BY 1, 2, 3, 4
),
sq_matches AS (
    SELECT n.*, (epoch(r.reading_time) - epoch(n.crash_timestamp)) / 60.0 AS minutes_offset, r.speed
    FROM near n JOIN in_period r ON r.link_id = n.link_id
     AND r.reading_time BETWEEN n.crash_timestamp - INTERVAL 15 MINUTE AND n.crash_timestamp + INTERVAL 60 MINUTE
),
sq_per_link AS (
    SELECT {_KEY}, link_id, near_from,
           avg(CASE WHEN minutes_offset BETWEEN -15 AND 0 THEN speed END) AS speed_15min_before,
           avg(CASE WHEN minutes_offset BETWEEN 0 AND 5 THEN speed END) AS speed_5min_after,
           avg(CASE WHEN minutes_offset BETWEEN 0 AND 15 THEN speed END) AS speed_15min_after,
           avg(CASE WHEN minutes_offset BETWEEN 0 AND 60 THEN speed END) AS speed_1hr_after
    FROM sq_matches GROUP BY 1, 2, 3, 4, 5
),
levels AS (
    SELECT {_KEY}, {_SPEEDS}, 500 AS region_size FROM sq_per_link WHERE near_from = 500
    UNION ALL
    SELECT {_KEY}, avg(speed_15min_before), avg(speed_5min_after), avg(speed_15min_after), avg(speed_1hr_after), 1000
    FROM sq_per_link WHERE near_from <= 1000 GROUP BY 1, 2, 3
    UNION ALL
    SELECT {_KEY}, avg(speed_15min_before), avg(speed_5min_after), avg(speed_15min_after), avg(speed_1hr_after), 2000
    FROM sq_per_link GROUP BY 1, 2, 3
)
SELECT {_KEY}, {_SPEEDS}, CAST(region_size AS INTEGER) AS region_size, CAST(year(crash_timestamp) AS INTEGER) AS year
FROM levels
"""

#: The same analysis cut to two periods, one after the other.
PUBLISH_IMPACT_VERSIONS = " UNION ALL ".join(
    f"SELECT {version} AS version, * FROM ({INCIDENT_IMPACT.replace('2022-10-31', last_day)})" for version, last_day in ((1, "2021-10-31"), (2, "2022-10-31"))
)


SLOWDOWN_ALERTS = f"""
WITH {IMPACT_CTES},
slow AS (
    SELECT {_KEY}, link_id, p.speed_15min_before, m.speed,
           crash_timestamp + to_seconds(CAST(round(m.minutes_offset * 60) AS BIGINT)) AS reading_time
    FROM matches m JOIN per_link p USING ({_KEY}, link_id)
    WHERE m.minutes_offset > 0 AND m.speed < 0.5 * p.speed_15min_before
)
SELECT {_KEY}, link_id, speed_15min_before, reading_time AS alert_time, speed AS alert_speed
FROM slow
QUALIFY row_number() OVER (PARTITION BY {_KEY}, link_id ORDER BY reading_time, speed) = 1
"""
