"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.operators.logs import finished_tasks
from roadpulse.operators.readings import readings_in_period, timed_readings
from roadpulse.sources.tables import executor_log, speed_readings


def _tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_active_links_within_five_percent(spark, data_dir):
    tables = _tables(data_dir)
    est = {(r["year"], r["month"]): (r["rows"], r["active_links"]) for r in jobs.approx_active_links_per_month(spark, tables).collect()}
    exact_df = timed_readings(speed_readings(spark, tables)).groupBy(
        F.year("reading_time").alias("y"), F.month("reading_time").alias("m")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("link_id").alias("d"))
    exact = {(r["y"], r["m"]): (r["n"], r["d"]) for r in exact_df.collect()}
    assert est.keys() == exact.keys()
    for k, (n, d) in exact.items():
        assert est[k][0] == n
        assert abs(est[k][1] - d) <= 0.05 * d


def test_links_per_cell_estimate(spark, data_dir):
    tables = _tables(data_dir)
    est = {r["cell_id_1000"]: r["link_estimate"] for r in jobs.approx_links_per_cell(spark, tables).collect()}
    cells = jobs.link_cells(spark, tables).withColumn("p", F.floor(F.col("cell_id_500") / 2))
    exact = {r["p"]: r["d"] for r in cells.groupBy("p").agg(F.count_distinct("link_id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for k, d in exact.items():
        assert est[k] == d if d <= 20 else abs(est[k] - d) <= 0.1 * d


def _rank_ok(values: list[float], got: float, p: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and any(abs(r - target) <= 0.01 * n for r in ranks)


def test_link_speed_quantiles(spark, data_dir):
    tables = _tables(data_dir)
    got = {r["link_id"]: r for r in jobs.link_speed_quantiles(spark, tables).collect()}
    values = defaultdict(list)
    for r in readings_in_period(speed_readings(spark, tables)).where(F.col("speed").isNotNull()).select("link_id", "speed").collect():
        values[r["link_id"]].append(r["speed"])
    assert got.keys() == values.keys()
    for link, vs in values.items():
        row = got[link]
        assert row["n"] == len(vs)
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert _rank_ok(vs, row[name], p), (link, name)


def test_task_duration_quantiles(spark, data_dir):
    tables = _tables(data_dir)
    got = {r["executor_id"]: r for r in jobs.task_duration_quantiles(spark, tables).collect()}
    values = defaultdict(list)
    for r in finished_tasks(executor_log(spark, tables)).collect():
        values[r["executor_id"]].append(r["duration_ms"])
    assert got.keys() == values.keys()
    for ex, vs in values.items():
        row = got[ex]
        assert row["tasks"] == len(vs) and row["max_ms"] == max(vs)
        assert _rank_ok(vs, row["p50_ms"], 0.5) and _rank_ok(vs, row["p95_ms"], 0.95)


def test_impact_speed_quantiles(spark, data_dir):
    tables = _tables(data_dir)
    got = {r["year"]: r for r in jobs.impact_speed_quantiles(spark, tables).collect()}
    per_link = jobs.impact_per_link(spark, tables).withColumn("year", F.year("crash_timestamp")).collect()
    years = {r["year"] for r in per_link}
    assert got.keys() == years
    for y in years:
        for side, col in (("before", "speed_15min_before"), ("after", "speed_15min_after")):
            vs = [r[col] for r in per_link if r["year"] == y and r[col] is not None]
            for p in (0.1, 0.5, 0.9):
                value = got[y][f"{side}_p{int(p * 100)}"]
                assert (value is None) if not vs else _rank_ok(vs, value, p)
