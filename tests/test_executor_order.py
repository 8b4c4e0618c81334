"""Executor totals come in numeric executor order, and ids keep their leading zeros."""

from __future__ import annotations

from roadpulse.operators.logs import executor_workload

# Made-up scheduler log lines for the test.
LINES = [
    "Finished task 0.0 in stage 1.0 (TID 1) in 100 ms on h1 (executor 10) (1/4)",
    "Finished task 1.0 in stage 1.0 (TID 2) in 50 ms on h1 (executor 2) (2/4)",
    "Finished task 1.0 in stage 1.0 (TID 2) in 50 ms on h1 (executor 2) (2/4)",
    "Finished task 2.0 in stage 1.0 (TID 3) in 7 ms on h2 (executor 07) (3/4)",
    "Finished task 3.0 in stage 1.0 (TID 4) in 9 ms on h2 (executor 7) (4/4)",
    "Finished task 4.0 in stage 1.0 (TID 5) in 3 ms on localhost (executor driver) (1/1)",
    "Lost task 5.0 in stage 1.0 (TID 6) (h3 executor 3): gone",
]


def test_order_and_counts(spark):
    log = spark.createDataFrame([(i, "app", v) for i, v in enumerate(LINES)], "line_id bigint, app_id string, value string")
    rows = [tuple(r) for r in executor_workload(log).collect()]
    assert rows == [
        ("2", 2, 100, 0.1),
        ("07", 1, 7, 0.007),
        ("7", 1, 9, 0.009),
        ("10", 1, 100, 0.1),
    ]


def test_no_finished_line_gives_empty_result(spark):
    log = spark.createDataFrame([(1, "app", "nothing here")], "line_id bigint, app_id string, value string")
    assert executor_workload(log).count() == 0
