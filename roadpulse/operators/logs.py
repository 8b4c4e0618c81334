"""Operators over Spark driver logs: task counts and working time per executor, host and stage.

Input is an ``executor_log`` table ``(line_id, app_id, value)``, one row per
log line (see ``roadpulse.sources.tables.read_log_lines`` for plain-text logs).
Everything is a grouped aggregation with map-side partial results; no log is
gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.logs import (
    FINISHED_IN_STAGE,
    FINISHED_ON_EXECUTOR,
    FINISHED_ON_DRIVER_MARK,
    FINISHED_WITH_HOST,
    LOST_ON_EXECUTOR,
    group_number,
    group_text,
    line_kind,
)
from roadpulse.operators.sequences import with_previous, with_running_sum


def finished_tasks(log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of a task finished on a numbered executor, with executor and duration.

    Repeated lines stay separate rows; tasks finished on the driver give none.
    ``extra`` names further columns of ``log`` to carry along.
    """
    df = log.where(F.col("value").rlike(FINISHED_ON_EXECUTOR))
    return df.select(
        "line_id",
        "app_id",
        F.regexp_extract("value", FINISHED_ON_EXECUTOR, 2).alias("executor_id"),
        F.regexp_extract("value", FINISHED_ON_EXECUTOR, 1).try_cast("bigint").alias("duration_ms"),
        *extra,
    )


def _workload(tasks: DataFrame, keys: list[str]) -> DataFrame:
    agg = tasks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("task_count"), F.sum("duration_ms").alias("total_ms")
    )
    return agg.withColumn("total_seconds", F.col("total_ms") / F.lit(1000.0))


def executor_order(executor: str = "executor_id") -> list:
    """Numeric order of executor ids, then text order, so 2 precedes 10 and 07 precedes 7."""
    return [F.col(executor).try_cast("decimal(38,0)"), F.col(executor)]


def executor_workload(log: DataFrame) -> DataFrame:
    """Finished tasks, total and total-seconds working time per executor, in executor order.

    The final sort runs over one row per executor, which is tiny.
    """
    return _workload(finished_tasks(log), ["executor_id"]).orderBy(*executor_order())


def executor_workload_per_app(log: DataFrame) -> DataFrame:
    """Finished tasks and working time per (application, executor)."""
    return _workload(finished_tasks(log), ["app_id", "executor_id"])


def stage_task_summary(log: DataFrame) -> DataFrame:
    """Per application and stage attempt: finished tasks, total and longest duration, driver tasks."""
    df = log.where(F.col("value").rlike(FINISHED_IN_STAGE)).select(
        "app_id",
        group_number("value", FINISHED_IN_STAGE, 1).try_cast("int").alias("stage_id"),
        group_number("value", FINISHED_IN_STAGE, 2).try_cast("int").alias("stage_attempt"),
        group_number("value", FINISHED_IN_STAGE, 3).alias("duration_ms"),
        F.col("value").contains(FINISHED_ON_DRIVER_MARK).alias("on_driver"),
    )
    return df.groupBy("app_id", "stage_id", "stage_attempt").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"),
        F.count(F.when(F.col("on_driver"), 1)).alias("driver_tasks"),
    )


def lost_tasks_per_executor(log: DataFrame) -> DataFrame:
    """Lost-task lines per (application, executor); the executor is the first one named after the mark."""
    df = log.where(F.col("value").rlike(LOST_ON_EXECUTOR)).select(
        "app_id", group_text("value", LOST_ON_EXECUTOR, 1).alias("executor_id")
    )
    return df.groupBy("app_id", "executor_id").agg(F.count(F.lit(1)).alias("lost_tasks"))


def host_workload(log: DataFrame) -> DataFrame:
    """Finished tasks, working time and distinct executors per worker host."""
    df = log.where(F.col("value").rlike(FINISHED_WITH_HOST)).select(
        group_text("value", FINISHED_WITH_HOST, 2).alias("host"),
        group_number("value", FINISHED_WITH_HOST, 1).alias("duration_ms"),
        group_text("value", FINISHED_WITH_HOST, 3).alias("executor_id"),
    )
    return df.groupBy("host").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.sum("duration_ms").alias("total_ms"),
        F.count_distinct("executor_id").alias("executors"),
    )


def task_duration_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per executor: exact task count and maximum, approximate median and 95th percentile."""
    q = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    agg = finished_tasks(log).groupBy("executor_id").agg(
        F.count(F.lit(1)).alias("tasks"), q.alias("q"), F.max("duration_ms").alias("max_ms")
    )
    return agg.select("executor_id", "tasks", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), "max_ms")


def straggler_tasks(log: DataFrame, factor: float = 3.0) -> DataFrame:
    """Finished tasks slower than ``factor`` times the exact median task time of their stage.

    Stage and attempt come from the same line as the duration, so the log is
    scanned once. The median is an exact percentile whose buffer holds one
    counter per distinct duration, merged map-side, so a stage with many tasks
    does not need its rows gathered in one place. Lines without a stage number
    have no stage median and give no row.
    """
    tasks = finished_tasks(log.withColumns(
        {
            "stage_id": group_number("value", FINISHED_IN_STAGE, 1).try_cast("int"),
            "stage_attempt": group_number("value", FINISHED_IN_STAGE, 2).try_cast("int"),
        }
    ), extra=("stage_id", "stage_attempt"))
    stage = ["app_id", "stage_id", "stage_attempt"]
    medians = tasks.groupBy(*stage).agg(F.median("duration_ms").alias("stage_median_ms"))
    joined = tasks.join(medians, stage)
    slow = joined.where(F.col("duration_ms") > F.lit(factor) * F.col("stage_median_ms"))
    return slow.select("line_id", *stage, "executor_id", "duration_ms", "stage_median_ms")


def executor_load_balance(log: DataFrame) -> DataFrame:
    """Per application: executors, tasks, the busiest executor's tasks, and max over mean tasks."""
    per_exec = finished_tasks(log).groupBy("app_id", "executor_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_exec.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("executors"), F.sum("n").alias("tasks"), F.max("n").alias("max_tasks")
    )
    mean = F.col("tasks") / F.col("executors")
    return agg.withColumn("imbalance", F.col("max_tasks") / mean)


def log_line_kinds(log: DataFrame) -> DataFrame:
    """Lines and longest line length per application and kind of line."""
    df = log.select("app_id", line_kind("value").alias("kind"), F.length("value").alias("len"))
    return df.groupBy("app_id", "kind").agg(F.count(F.lit(1)).alias("lines"), F.max("len").alias("longest"))


def repeated_log_lines(log: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """Lines equal to the previous line (by ``line_id``) of the same application.

    The previous line is found per block of ``block_lines`` ids and stitched
    across blocks, so one busy application is spread over many tasks.
    """
    df = log.select("line_id", "app_id", "value").withColumn("_block", F.floor(F.col("line_id") / F.lit(block_lines)))
    prev = with_previous(df, ["app_id"], "line_id", "_block", ["line_id", "value"], prefix="previous_")
    same = prev.where(F.col("value") == F.col("previous_value"))
    return same.select("line_id", "app_id", F.col("previous_line_id"))


def _line_millis(line: str) -> Column:
    """Milliseconds since the epoch of the time that begins a log line, written ``yy/MM/dd HH:mm:ss``; years from 2000 on."""
    part = lambda place: F.substring(line, place, 2).try_cast("int")
    time_ = F.try_make_timestamp(part(1) + 2000, part(4), part(7), part(10), part(13), part(16))
    return F.when(F.col(line).rlike(r"^\d\d/\d\d/\d\d \d\d:\d\d:[0-5]\d(\D|$)"), F.unix_millis(time_))


def executor_concurrency(log: DataFrame) -> DataFrame:
    """Per (application, executor): tasks running at once at the peak and on average, and the time it was busy.

    A finished task ran for its duration up to the time of its line; equal
    lines report the same task. The count of running tasks only changes where a
    task starts or ends, so it is a running sum over those moments. They are
    summed up in blocks of an hour, so a busy executor is spread over tasks.
    """
    tasks = finished_tasks(log, extra=("value",)).withColumn("end_ms", _line_millis("value"))
    tasks = tasks.where("end_ms is not null and duration_ms is not null").dropDuplicates(["app_id", "value"])
    keys = ["app_id", "executor_id"]
    tasks = tasks.withColumn("start_ms", F.try_subtract("end_ms", "duration_ms"))
    totals = tasks.groupBy(*keys).agg(F.count(F.lit(1)).alias("tasks"), F.sum("duration_ms").alias("task_ms"))

    moments = F.array(F.struct(F.col("start_ms").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end_ms").alias("at"), F.lit(-1).alias("change")))
    changes = tasks.where("duration_ms > 0").select(*keys, F.inline(moments)).groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("hour", F.floor(F.col("at") / 3_600_000))
    running = with_running_sum(changes, keys, "at", "hour", "change", "running")
    running = with_previous(running, keys, "at", "hour", ["at"])
    busy = F.when(F.col("running") > F.col("change"), F.col("at") - F.col("prev_at")).otherwise(0)
    peaks = running.groupBy(*keys).agg(F.max(F.struct("running", (-F.col("at")).alias("earliest"))).alias("peak"), F.sum(busy).alias("busy_ms"))
    joined = totals.join(peaks.select(*keys, F.col("peak.running").alias("peak"), (-F.col("peak.earliest")).alias("at"), "busy_ms"), keys, "left")
    return joined.select(
        *keys,
        "tasks",
        F.coalesce("peak", F.lit(0)).alias("peak_tasks"),
        F.timestamp_millis("at").alias("peak_start"),
        F.coalesce("busy_ms", F.lit(0)).alias("busy_ms"),
        F.try_divide("task_ms", "busy_ms").alias("mean_tasks"),
    )
