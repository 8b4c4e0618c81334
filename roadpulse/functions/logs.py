"""Column functions that read Spark scheduler log lines.

The patterns are unanchored and take the first match of a line, like a
``re.search`` over the line. Executor ids stay text, so ``07`` and ``7`` are
different executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A task that finished on a numbered executor: group 1 is the duration in ms,
# group 2 the executor id. Tasks finished on the driver do not match.
FINISHED_ON_EXECUTOR = r"Finished task .+ in (\d+) ms on .+ \(executor (\d+)\)"

# The same line with the host between " ms on " and " (executor ": groups are
# duration, host and executor id.
FINISHED_WITH_HOST = r"Finished task .+ in (\d+) ms on (.+) \(executor (\d+)\)"

# Any finished task with its stage: groups are stage id, stage attempt and duration.
FINISHED_IN_STAGE = r"Finished task .*? in stage (\d+)\.(\d+).* in (\d+) ms on "

# A lost task with the first executor id named after it.
LOST_ON_EXECUTOR = r"Lost task .*? executor (\d+)"

FINISHED_ON_DRIVER_MARK = "(executor driver)"
FINISHED_MARK = "Finished task "
LOST_MARK = "Lost task "
STARTED_MARK = "Starting task "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_text(line: Column | str, pattern: str, group: int) -> Column:
    """Text of one group of the first match, NULL when the line does not match."""
    s = _col(line)
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, group))


def group_number(line: Column | str, pattern: str, group: int) -> Column:
    """Digits of one group as bigint, NULL when the line does not match or overflows."""
    return group_text(line, pattern, group).try_cast("bigint")


def is_finished_on_executor(line: Column | str) -> Column:
    return _col(line).rlike(FINISHED_ON_EXECUTOR)


def is_finished_on_driver(line: Column | str) -> Column:
    s = _col(line)
    return s.contains(FINISHED_MARK) & s.contains(FINISHED_ON_DRIVER_MARK)


def line_kind(line: Column | str) -> Column:
    """First kind that applies: finished_executor, finished_driver, lost, started or other."""
    s = _col(line)
    return (
        F.when(is_finished_on_executor(s), "finished_executor")
        .when(is_finished_on_driver(s), "finished_driver")
        .when(s.contains(LOST_MARK), "lost")
        .when(s.contains(STARTED_MARK), "started")
        .otherwise("other")
    )
