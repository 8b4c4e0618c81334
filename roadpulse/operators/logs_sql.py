"""Reference SQL (DuckDB) for the task-log jobs, over a view ``executor_log``."""

from roadpulse.functions.logs import FINISHED_IN_STAGE, FINISHED_ON_EXECUTOR, FINISHED_WITH_HOST, LOST_ON_EXECUTOR


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


_DONE = _quoted(FINISHED_ON_EXECUTOR)
_HOST = _quoted(FINISHED_WITH_HOST)
_STAGE = _quoted(FINISHED_IN_STAGE)
_LOST = _quoted(LOST_ON_EXECUTOR)

FINISHED_TASKS_CTE = f"""tasks AS (
    SELECT line_id, app_id, regexp_extract(value, {_DONE}, 2) AS executor_id,
           CAST(regexp_extract(value, {_DONE}, 1) AS BIGINT) AS duration_ms, value
    FROM executor_log WHERE regexp_matches(value, {_DONE})
)"""

FINISHED_TASKS = f"WITH {FINISHED_TASKS_CTE} SELECT line_id, app_id, executor_id, duration_ms FROM tasks"

EXECUTOR_WORKLOAD = f"""
WITH {FINISHED_TASKS_CTE}
SELECT executor_id, count(*) AS task_count, CAST(sum(duration_ms) AS BIGINT) AS total_ms,
       sum(duration_ms) / 1000.0 AS total_seconds
FROM tasks GROUP BY executor_id
ORDER BY CAST(executor_id AS HUGEINT), executor_id
"""

EXECUTOR_WORKLOAD_PER_APP = f"""
WITH {FINISHED_TASKS_CTE}
SELECT app_id, executor_id, count(*) AS task_count, CAST(sum(duration_ms) AS BIGINT) AS total_ms,
       sum(duration_ms) / 1000.0 AS total_seconds
FROM tasks GROUP BY app_id, executor_id
"""

STAGE_TASK_SUMMARY = f"""
SELECT app_id, CAST(regexp_extract(value, {_STAGE}, 1) AS INTEGER) AS stage_id,
       CAST(regexp_extract(value, {_STAGE}, 2) AS INTEGER) AS stage_attempt,
       count(*) AS tasks, CAST(sum(CAST(regexp_extract(value, {_STAGE}, 3) AS BIGINT)) AS BIGINT) AS total_ms,
       max(CAST(regexp_extract(value, {_STAGE}, 3) AS BIGINT)) AS max_ms,
       count(CASE WHEN contains(value, '(executor driver)') THEN 1 END) AS driver_tasks
FROM executor_log WHERE regexp_matches(value, {_STAGE})
GROUP BY 1, 2, 3
"""

LOST_TASKS_PER_EXECUTOR = f"""
SELECT app_id, regexp_extract(value, {_LOST}, 1) AS executor_id, count(*) AS lost_tasks
FROM executor_log WHERE regexp_matches(value, {_LOST})
GROUP BY 1, 2
"""

HOST_WORKLOAD = f"""
SELECT regexp_extract(value, {_HOST}, 2) AS host, count(*) AS task_count,
       CAST(sum(CAST(regexp_extract(value, {_HOST}, 1) AS BIGINT)) AS BIGINT) AS total_ms,
       count(DISTINCT regexp_extract(value, {_HOST}, 3)) AS executors
FROM executor_log WHERE regexp_matches(value, {_HOST})
GROUP BY 1
"""

STRAGGLER_TASKS = f"""
WITH {FINISHED_TASKS_CTE},
staged AS (
    SELECT *, CAST(regexp_extract(value, {_STAGE}, 1) AS INTEGER) AS stage_id,
           CAST(regexp_extract(value, {_STAGE}, 2) AS INTEGER) AS stage_attempt
    FROM tasks
),
medians AS (
    SELECT app_id, stage_id, stage_attempt, median(duration_ms) AS stage_median_ms
    FROM staged GROUP BY 1, 2, 3
)
SELECT s.line_id, s.app_id, s.stage_id, s.stage_attempt, s.executor_id, s.duration_ms,
       CAST(m.stage_median_ms AS DOUBLE) AS stage_median_ms
FROM staged s JOIN medians m USING (app_id, stage_id, stage_attempt)
WHERE s.duration_ms > 3 * m.stage_median_ms
"""

EXECUTOR_LOAD_BALANCE = f"""
WITH {FINISHED_TASKS_CTE},
per_exec AS (SELECT app_id, executor_id, count(*) AS n FROM tasks GROUP BY 1, 2)
SELECT app_id, count(*) AS executors, CAST(sum(n) AS BIGINT) AS tasks, max(n) AS max_tasks,
       max(n) / (sum(n) / count(*)) AS imbalance
FROM per_exec GROUP BY app_id
"""

LOG_LINE_KINDS = f"""
SELECT app_id,
       CASE WHEN regexp_matches(value, {_DONE}) THEN 'finished_executor'
            WHEN contains(value, 'Finished task ') AND contains(value, '(executor driver)') THEN 'finished_driver'
            WHEN contains(value, 'Lost task ') THEN 'lost'
            WHEN contains(value, 'Starting task ') THEN 'started'
            ELSE 'other' END AS kind,
       count(*) AS lines, CAST(max(length(value)) AS INTEGER) AS longest
FROM executor_log GROUP BY 1, 2
"""

REPEATED_LOG_LINES = """
WITH ordered AS (
    SELECT line_id, app_id, value,
           lag(line_id) OVER (PARTITION BY app_id ORDER BY line_id) AS previous_line_id,
           lag(value) OVER (PARTITION BY app_id ORDER BY line_id) AS previous_value
    FROM executor_log
)
SELECT line_id, app_id, previous_line_id FROM ordered WHERE value = previous_value
"""

EXECUTOR_CONCURRENCY = f"""
WITH {FINISHED_TASKS_CTE},
timed AS (
    SELECT DISTINCT app_id, value, executor_id, duration_ms,
           epoch_ms(try_strptime('20' || regexp_extract(value, '^(\\d\\d/\\d\\d/\\d\\d \\d\\d:\\d\\d:[0-5]\\d)(\\D|$)', 1), '%Y/%m/%d %H:%M:%S')) AS end_ms
    FROM tasks
),
ran AS (SELECT *, end_ms - duration_ms AS start_ms FROM timed WHERE end_ms IS NOT NULL),
at_start AS (
    SELECT a.app_id, a.executor_id, a.start_ms, count(*) AS running
    FROM (SELECT DISTINCT app_id, executor_id, start_ms FROM ran WHERE duration_ms > 0) a
    JOIN ran b ON b.app_id = a.app_id AND b.executor_id = a.executor_id AND b.start_ms <= a.start_ms AND b.end_ms > a.start_ms
    GROUP BY ALL
),
peaks AS (SELECT app_id, executor_id, max(running) AS peak, arg_max(start_ms, (running, -start_ms)) AS first_ms FROM at_start GROUP BY ALL),
before AS (
    SELECT *, max(end_ms) OVER (PARTITION BY app_id, executor_id ORDER BY start_ms, end_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM ran
),
busy AS (SELECT app_id, executor_id, count(*) AS tasks, sum(duration_ms) AS task_ms, sum(greatest(0, end_ms - greatest(start_ms, coalesce(reached, start_ms)))) AS busy_ms FROM before GROUP BY ALL)
SELECT app_id, executor_id, tasks, coalesce(peak, 0) AS peak_tasks, make_timestamp(first_ms * 1000) AS peak_start, busy_ms, task_ms / nullif(busy_ms, 0) AS mean_tasks
FROM busy LEFT JOIN peaks USING (app_id, executor_id)
"""
