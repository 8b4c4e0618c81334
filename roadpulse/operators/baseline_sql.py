"""Reference SQL (DuckDB) for usual speeds and departures from them, over views ``speed_readings`` and ``collision_reports``."""

from roadpulse.operators.impact_sql import IMPACT_CTES

_HOUR_OF_WEEK = "CAST((isodow({0}) - 1) * 24 + hour({0}) AS INTEGER)"

BASELINE_CTES = f"""{IMPACT_CTES},
baseline AS (
    SELECT link_id, {_HOUR_OF_WEEK.format("reading_time")} AS hour_of_week, count(*) AS readings, avg(speed) AS usual_speed
    FROM in_period r
    WHERE speed IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM pairs p WHERE p.link_id = r.link_id AND r.reading_time BETWEEN p.window_start AND p.window_end
    )
    GROUP BY 1, 2
)"""

LINK_SPEED_BASELINE = f"WITH {BASELINE_CTES} SELECT * FROM baseline"

SLOWDOWN_AGAINST_BASELINE = f"""
WITH {BASELINE_CTES}
SELECT p.crash_timestamp, p.latitude, p.longitude, p.link_id, b.usual_speed,
       p.speed_15min_before / nullif(b.usual_speed, 0) AS before_15min_ratio,
       p.speed_5min_after / nullif(b.usual_speed, 0) AS after_5min_ratio,
       p.speed_15min_after / nullif(b.usual_speed, 0) AS after_15min_ratio,
       p.speed_1hr_after / nullif(b.usual_speed, 0) AS after_1hr_ratio
FROM per_link p LEFT JOIN baseline b
  ON b.link_id = p.link_id AND b.hour_of_week = {_HOUR_OF_WEEK.format("p.crash_timestamp")}
"""

IMPACT_RECOVERY_CURVE = f"""
WITH {BASELINE_CTES},
timed AS (
    SELECT m.*, m.crash_timestamp + to_seconds(CAST(round(m.minutes_offset * 60) AS BIGINT)) AS reading_time FROM matches m
),
steps AS (
    SELECT CAST(least(floor(t.minutes_offset / 5) * 5, 55) AS INTEGER) AS minutes_from, t.*, b.usual_speed
    FROM timed t JOIN baseline b ON b.link_id = t.link_id AND b.hour_of_week = {_HOUR_OF_WEEK.format("t.reading_time")}
    WHERE t.speed IS NOT NULL
)
SELECT minutes_from, count(*) AS readings, count(DISTINCT (crash_timestamp, latitude, longitude)) AS incidents,
       avg(speed) AS mean_speed, avg(usual_speed) AS mean_usual_speed, avg(speed) / nullif(avg(usual_speed), 0) AS relative_speed
FROM steps GROUP BY 1
"""
