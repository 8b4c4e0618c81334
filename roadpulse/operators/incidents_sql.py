"""Reference SQL (DuckDB) for the collision-report jobs, over a view ``collision_reports``."""

from roadpulse.operators.readings_sql import STRIPPED, decimal_of, whole_number_of

_DATE = "'^(\\d{1,2})/(\\d{1,2})/(\\d{4})$'"
_TIME = "'^(\\d{1,2}):(\\d{1,2})'"


def _date_part(group: int) -> str:
    return f"CAST(regexp_extract(crash_date, {_DATE}, {group}) AS BIGINT)"


def _time_part(group: int) -> str:
    return f"CAST(regexp_extract(crash_time, {_TIME}, {group}) AS BIGINT)"


# crash_date M/d/yyyy with crash_time H:mm; text after the minutes is ignored.
CRASH_TIMESTAMP = (
    f"(CASE WHEN regexp_matches(crash_date, {_DATE}) AND regexp_matches(crash_time, {_TIME}) "
    f"AND {_time_part(1)} BETWEEN 0 AND 23 AND {_time_part(2)} BETWEEN 0 AND 59 "
    f"THEN try(make_timestamp({_date_part(3)}, {_date_part(1)}, {_date_part(2)}, {_time_part(1)}, {_time_part(2)}, 0)) END)"
)

PARSED_REPORTS = f"""
reports AS (
    SELECT *, {CRASH_TIMESTAMP} AS crash_timestamp,
           {decimal_of('latitude', 'FLOAT')} AS lat, {decimal_of('longitude', 'FLOAT')} AS lon
    FROM collision_reports
)"""

INCIDENTS_IN_PERIOD_CTE = f"""{PARSED_REPORTS},
incidents AS (
    SELECT collision_id, crash_timestamp, lat AS latitude, lon AS longitude, borough,
           contributing_factor_vehicle_1, vehicle_type_code_1, number_of_persons_killed, number_of_persons_injured
    FROM reports
    WHERE crash_timestamp BETWEEN TIMESTAMP '2014-03-01 00:00:00' AND TIMESTAMP '2022-10-31 00:00:00'
      AND lat IS NOT NULL AND lon IS NOT NULL
)"""

INCIDENTS_IN_PERIOD = f"""
WITH {INCIDENTS_IN_PERIOD_CTE}
SELECT collision_id, crash_timestamp, latitude, longitude FROM incidents
"""

QUARANTINE_INCIDENTS = f"""
WITH {PARSED_REPORTS}
SELECT collision_id, 'bad_time' AS check_name, crash_date, crash_time, latitude, longitude
FROM reports WHERE crash_timestamp IS NULL
UNION ALL
SELECT collision_id, 'no_position', crash_date, crash_time, latitude, longitude
FROM reports WHERE lat IS NULL OR lon IS NULL
"""

COINCIDENT_REPORTS = f"""
WITH {INCIDENTS_IN_PERIOD_CTE}
SELECT crash_timestamp, latitude, longitude, count(*) AS reports,
       min(collision_id) AS first_collision_id, max(collision_id) AS last_collision_id
FROM incidents GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

COLLISIONS_PER_MONTH = f"""
WITH {PARSED_REPORTS}
SELECT CAST(year(crash_timestamp) AS INTEGER) AS year, CAST(month(crash_timestamp) AS INTEGER) AS month,
       count(*) AS reports,
       CAST(sum({whole_number_of('number_of_persons_injured')}) AS BIGINT) AS persons_injured,
       CAST(sum({whole_number_of('number_of_persons_killed')}) AS BIGINT) AS persons_killed
FROM reports WHERE crash_timestamp IS NOT NULL GROUP BY 1, 2
"""

COLLISION_HOUR_PROFILE = f"""
WITH {PARSED_REPORTS}
SELECT CAST(hour(crash_timestamp) AS INTEGER) AS hour, count(*) AS reports,
       CAST(sum({whole_number_of('number_of_persons_injured')}) AS BIGINT) AS persons_injured
FROM reports WHERE crash_timestamp IS NOT NULL GROUP BY 1
"""

_BLANK_UPPER = "upper(CASE WHEN {s} <> '' THEN {s} END)"
_BLANK_LOWER = "lower(CASE WHEN {s} <> '' THEN {s} END)"


def upper_label_of(column: str) -> str:
    return _BLANK_UPPER.format(s=STRIPPED.format(column))


def lower_label_of(column: str) -> str:
    return _BLANK_LOWER.format(s=STRIPPED.format(column))


INJURIES_BY_BOROUGH_YEAR = f"""
WITH {PARSED_REPORTS}
SELECT {upper_label_of('borough')} AS borough, CAST(year(crash_timestamp) AS INTEGER) AS year, count(*) AS reports,
       CAST(sum({whole_number_of('number_of_pedestrians_injured')}) AS BIGINT) AS pedestrians_injured,
       CAST(sum({whole_number_of('number_of_cyclist_injured')}) AS BIGINT) AS cyclists_injured,
       CAST(sum({whole_number_of('number_of_motorist_injured')}) AS BIGINT) AS motorists_injured,
       CAST(sum({whole_number_of('number_of_persons_killed')}) AS BIGINT) AS persons_killed
FROM reports GROUP BY 1, 2
"""


def _mentions(prefix: str, name: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT collision_id, {i} AS position, {lower_label_of(f'{prefix}_{i}')} AS {name} FROM collision_reports"
        for i in range(1, 6)
    )
    return f"mentions AS (SELECT * FROM ({parts}) WHERE {name} IS NOT NULL)"


VEHICLE_TYPE_COUNTS = f"""
WITH {_mentions('vehicle_type_code', 'vehicle_type')}
SELECT vehicle_type, count(*) AS mentions, count(DISTINCT collision_id) AS reports
FROM mentions GROUP BY vehicle_type
"""

CONTRIBUTING_FACTOR_COUNTS = f"""
WITH {_mentions('contributing_factor_vehicle', 'factor')}
SELECT factor, count(*) AS mentions, count(DISTINCT collision_id) AS reports,
       count(CASE WHEN position = 1 THEN 1 END) AS first_vehicle
FROM mentions GROUP BY factor
"""

TOP_COLLISION_STREETS = f"""
WITH counts AS (
    SELECT {upper_label_of('on_street_name')} AS street, count(*) AS reports
    FROM collision_reports WHERE {upper_label_of('on_street_name')} IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY reports DESC, street) AS INTEGER) AS rank, street, reports
FROM counts ORDER BY reports DESC, street LIMIT 20
"""


RECOVERED_POSITIONS = f"""
WITH {PARSED_REPORTS},
placed AS (
    SELECT collision_id, lat, lon, lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) AS lost,
           least({upper_label_of('on_street_name')}, {upper_label_of('cross_street_name')}) AS street_a,
           greatest({upper_label_of('on_street_name')}, {upper_label_of('cross_street_name')}) AS street_b,
           {upper_label_of('on_street_name')} IS NOT NULL AND {upper_label_of('cross_street_name')} IS NOT NULL AS crossing
    FROM reports
),
usual AS (
    SELECT street_a, street_b, count(*) AS n, median(CAST(lat AS DOUBLE)) AS lat, median(CAST(lon AS DOUBLE)) AS lon
    FROM placed WHERE NOT lost AND crossing GROUP BY ALL
)
SELECT p.collision_id, coalesce(u.n, 0) AS matching_reports, u.lat AS latitude, u.lon AS longitude
FROM placed p LEFT JOIN usual u ON p.crossing AND p.street_a = u.street_a AND p.street_b = u.street_b
WHERE p.lost
"""
