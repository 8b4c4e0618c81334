"""Reference SQL (DuckDB) for the reading jobs, used by the tests as an independent statement of their results.

Each constant is one query over a view ``speed_readings`` holding the raw feed.
The text parsing is restated with DuckDB's own functions so that a bug in a
Spark column function does not hide in both sides.
"""

# Surrounding white space removed; used before every numeric parse.
STRIPPED = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL = "[+-]?(?:\\d+(?:\\.\\d*)?|\\.\\d+)"


def decimal_of(column: str, sql_type: str = "DOUBLE") -> str:
    """Stripped decimal text as ``sql_type``, NULL for anything else."""
    s = STRIPPED.format(column)
    return f"(CASE WHEN regexp_full_match({s}, '{DECIMAL}') THEN TRY_CAST({s} AS {sql_type}) END)"


def whole_number_of(column: str) -> str:
    s = STRIPPED.format(column)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?\\d+') THEN TRY_CAST({s} AS BIGINT) END)"


# data_as_of as MM/dd/yyyy hh:mm:ss AM|PM on a 12-hour clock.
READING_TIME = (
    "(CASE WHEN regexp_full_match(data_as_of, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2} (AM|PM)') "
    "THEN try_strptime(data_as_of, '%m/%d/%Y %I:%M:%S %p') END)"
)

IN_PERIOD = "BETWEEN TIMESTAMP '2014-03-01 00:00:00' AND TIMESTAMP '2022-10-31 00:00:00'"

PARSED_READINGS = f"""
parsed AS (
    SELECT reading_id, link_id, link_points, {READING_TIME} AS reading_time, {decimal_of('speed')} AS speed
    FROM speed_readings
)"""

READINGS_IN_PERIOD_CTE = f"""{PARSED_READINGS},
in_period AS (SELECT * FROM parsed WHERE reading_time {IN_PERIOD})"""

READINGS_IN_PERIOD = f"""
WITH {READINGS_IN_PERIOD_CTE}
SELECT reading_id, link_id, link_points, reading_time, speed FROM in_period
"""

DEDUPLICATED_READINGS = f"""
WITH {PARSED_READINGS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link_id, reading_time ORDER BY reading_id) AS rn
    FROM parsed WHERE reading_time IS NOT NULL
)
SELECT reading_id, link_id, reading_time, speed, link_points FROM ranked WHERE rn = 1
"""

UPSERT_LATEST_READINGS = f"""
WITH {PARSED_READINGS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link_id, reading_time ORDER BY reading_id DESC) AS rn
    FROM parsed WHERE reading_time IS NOT NULL
)
SELECT reading_id, link_id, reading_time, speed, link_points FROM ranked WHERE rn = 1
"""

DUPLICATE_READINGS = f"""
SELECT link_id, reading_time, count(*) AS copies, min(reading_id) AS first_reading_id,
       max(reading_id) AS last_reading_id,
       count(DISTINCT coalesce('v' || {STRIPPED.format('speed')}, 'n')) > 1 AS speeds_differ
FROM (SELECT *, {READING_TIME} AS reading_time FROM speed_readings)
WHERE reading_time IS NOT NULL
GROUP BY link_id, reading_time
HAVING count(*) > 1
"""

PREPARE_READINGS = f"""
SELECT reading_id, speed, travel_time, {READING_TIME} AS data_as_of, link_id, link_points, encoded_poly_line,
       CAST(year({READING_TIME}) AS INTEGER) AS year, CAST(month({READING_TIME}) AS INTEGER) AS month
FROM speed_readings
"""

READING_PARTITIONS = f"""
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       count(*) AS readings, count(DISTINCT link_id) AS links
FROM (SELECT link_id, {READING_TIME} AS t FROM speed_readings)
GROUP BY 1, 2
"""

LINK_DIMENSION = f"""
SELECT link_id, count(*) AS readings, min(t) AS first_reading, max(t) AS last_reading,
       count(DISTINCT link_points) AS polylines, count(DISTINCT {STRIPPED.format('link_name')}) AS names
FROM (SELECT *, {READING_TIME} AS t FROM speed_readings)
GROUP BY link_id
"""

LINK_GEOMETRY_HISTORY = f"""
SELECT link_id, link_points, count(*) AS readings, min(t) AS first_seen, max(t) AS last_seen
FROM (SELECT *, {READING_TIME} AS t FROM speed_readings)
GROUP BY link_id, link_points
"""

MONTHLY_LINK_SPEED = f"""
WITH {READINGS_IN_PERIOD_CTE}
SELECT link_id, CAST(year(reading_time) AS INTEGER) AS year, CAST(month(reading_time) AS INTEGER) AS month,
       count(*) AS readings, count(speed) AS speeds, avg(speed) AS mean_speed,
       avg(CASE WHEN speed IS NOT NULL THEN CAST(speed = 0 AS DOUBLE) END) AS zero_share
FROM in_period GROUP BY 1, 2, 3
"""

HOURLY_LINK_PROFILE = f"""
WITH {READINGS_IN_PERIOD_CTE}
SELECT link_id, CAST(hour(reading_time) AS INTEGER) AS hour, count(*) AS readings, avg(speed) AS mean_speed
FROM in_period GROUP BY 1, 2
"""

READING_GAPS = f"""
WITH {READINGS_IN_PERIOD_CTE},
times AS (SELECT DISTINCT link_id, reading_time FROM in_period),
ordered AS (
    SELECT link_id, reading_time,
           lag(reading_time) OVER (PARTITION BY link_id ORDER BY reading_time) AS prev_time
    FROM times
)
SELECT link_id, prev_time AS gap_start, reading_time AS gap_end,
       (epoch(reading_time) - epoch(prev_time)) / 60.0 AS gap_minutes
FROM ordered
WHERE (epoch(reading_time) - epoch(prev_time)) / 60.0 > 60
"""

LATE_READINGS = f"""
WITH {PARSED_READINGS},
timed AS (SELECT reading_id, link_id, reading_time, CAST(epoch(reading_time) AS BIGINT) AS e FROM parsed WHERE reading_time IS NOT NULL),
seen AS (
    SELECT *, max(e) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
    FROM timed
)
SELECT reading_id, link_id, reading_time, seen_max - e AS lateness_seconds
FROM seen WHERE seen_max - e > 3600
"""

QUARANTINE_READINGS = f"""
WITH checks AS (
    SELECT reading_id, link_id, 'bad_time' AS check_name, data_as_of AS raw_value
    FROM speed_readings WHERE {READING_TIME} IS NULL
    UNION ALL
    SELECT reading_id, link_id, 'bad_speed', speed FROM speed_readings WHERE {decimal_of('speed')} IS NULL
    UNION ALL
    SELECT reading_id, link_id, 'bad_points', link_points FROM speed_readings
    WHERE link_points IS NULL OR link_points = ''
       OR len(list_filter(string_split(link_points, ' '), lambda t: NOT regexp_full_match(t, '{DECIMAL},{DECIMAL}'))) > 0
)
SELECT * FROM checks
"""

POLYLINE_DEFECTS = f"""
WITH versions AS (
    SELECT link_id, link_points, count(*) AS readings FROM speed_readings GROUP BY link_id, link_points
),
tokens AS (SELECT *, string_split(coalesce(link_points, ''), ' ') AS toks FROM versions)
SELECT link_id, link_points, CAST(len(toks) AS BIGINT) AS tokens,
       CAST(len(list_filter(toks, lambda t: NOT regexp_full_match(t, '{DECIMAL},{DECIMAL}'))) AS BIGINT) AS bad_tokens,
       readings
FROM tokens
WHERE len(list_filter(toks, lambda t: NOT regexp_full_match(t, '{DECIMAL},{DECIMAL}'))) > 0
"""

CONGESTION_EPISODES = f"""
WITH {PARSED_READINGS},
first_delivery AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY link_id, reading_time ORDER BY reading_id) AS rn
        FROM parsed WHERE reading_time IS NOT NULL
    ) WHERE rn = 1 AND reading_time {IN_PERIOD}
),
flagged AS (
    SELECT link_id, reading_time, speed, coalesce(speed < 10, false) AS low,
           lag(reading_time) OVER w AS prev_time, lag(coalesce(speed < 10, false)) OVER w AS prev_low
    FROM first_delivery
    WINDOW w AS (PARTITION BY link_id ORDER BY reading_time)
),
starts AS (
    SELECT *, CAST(low AND NOT coalesce(prev_low AND (epoch(reading_time) - epoch(prev_time)) / 60.0 <= 60, false) AS INTEGER) AS s
    FROM flagged
),
numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY link_id ORDER BY reading_time) AS episode FROM starts
)
SELECT link_id, min(reading_time) AS episode_start, max(reading_time) AS episode_end, count(*) AS readings,
       min(speed) AS min_speed, avg(speed) AS mean_speed
FROM numbered WHERE low GROUP BY link_id, episode
"""

STREAMING_LINK_SPEED_WINDOWS = f"""
WITH {PARSED_READINGS},
timed AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, reading_time) AS window_start FROM parsed WHERE reading_time IS NOT NULL)
SELECT link_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS readings, avg(speed) AS mean_speed
FROM timed GROUP BY link_id, window_start
"""
