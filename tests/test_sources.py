"""Readers for CSV exports and text logs give the same rows as the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import differences
from roadpulse.operators.logs import executor_workload
from roadpulse.sources.tables import (
    COLLISION_CSV_COLUMNS,
    collision_reports,
    executor_log,
    read_collision_csv,
    read_csv_with_header,
    read_log_lines,
    snake_case,
    speed_readings,
)


def _rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def _csv_writer(df):
    # Keep the padding of odd values: the CSV writer trims it by default.
    return (
        df.write.option("header", True)
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
    )


def _blank_as_null(df):
    # A CSV field holds no empty text distinct from a missing value.
    return df.select([F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in df.columns])


def test_reading_csv_with_header_round_trip(spark, data_dir, scratch):
    raw = speed_readings(spark, os.path.join(data_dir, "odd"))
    path = os.path.join(scratch, "readings_csv")
    upper = raw.select([F.col(c).cast("string").alias(c.upper()) for c in raw.columns])
    _csv_writer(upper).csv(path)
    back = read_csv_with_header(spark, path)
    assert back.columns == raw.columns
    expected = _blank_as_null(raw.withColumn("reading_id", F.col("reading_id").cast("string")))
    assert differences(_rows(back, raw.columns), _rows(expected, raw.columns)) == []


def test_collision_csv_binds_fields_by_position(spark, data_dir, scratch):
    raw = collision_reports(spark, os.path.join(data_dir, "odd"))
    names = [snake_case(c) for c in COLLISION_CSV_COLUMNS]
    path = os.path.join(scratch, "collisions_csv")
    _csv_writer(raw.select([F.col(n).cast("string").alias(h) for n, h in zip(names, COLLISION_CSV_COLUMNS)])).csv(path)
    back = read_collision_csv(spark, path)
    assert sorted(back.columns) == sorted(raw.columns)
    assert differences(_rows(back, raw.columns), _rows(_blank_as_null(raw), raw.columns)) == []


def test_text_logs_read_as_lines(spark, data_dir, scratch):
    log = executor_log(spark, os.path.join(data_dir, "sf0.001"))
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    for app in [r["app_id"] for r in log.select("app_id").distinct().collect()]:
        lines = [r["value"] for r in log.where(F.col("app_id") == app).orderBy("line_id").collect()]
        with open(os.path.join(folder, f"{app}.log"), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    lines = read_log_lines(spark, folder)
    assert lines.count() == log.count()
    assert [tuple(r) for r in executor_workload(lines).collect()] == [tuple(r) for r in executor_workload(log).collect()]
    first = lines.groupBy("app_id").agg(F.min_by("value", "line_id").alias("v"))
    expected = log.groupBy("app_id").agg(F.min_by("value", "line_id").alias("v"))
    assert differences(_rows(first, ["app_id", "v"]), _rows(expected.withColumn("app_id", F.concat("app_id", F.lit(".log"))), ["app_id", "v"])) == []
