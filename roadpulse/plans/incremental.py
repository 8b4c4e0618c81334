"""Incremental jobs: append new readings, merge the small files this leaves, extend impact results, keep the latest readings.

All are safe to rerun after a stop:

- ``append_new_readings`` keeps a progress log beside the table. A run notes
  the highest ``reading_id`` it is about to append, appends, and then notes the
  append as done. A run that finds a noted but unfinished append checks the
  table for rows of that range; Parquet statistics on ``reading_id`` let that
  check skip nearly every file, because ids grow with arrival.
- ``merge_incident_impact`` and ``merge_latest_readings`` rebuild only the
  partitions a batch touches, from the stored partition plus the batch. The
  rebuilt content is independent of how often the batch was merged, so merging
  a batch again gives the same table.

Partitions are replaced one after another, so a stop can leave some of them
missing. Their whole new content is therefore written beside the table and
noted first. The next merge finds a noted but unfinished replacement and
completes it from that copy before it reads the table.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.config import ImpactSettings
from roadpulse.llm.intermediates import written
from roadpulse.operators.impact import levels_of, stack_levels
from roadpulse.operators.incidents import INCIDENT_KEY, reports_in_period
from roadpulse.operators.readings import one_delivery_per_time, prepare_readings, stored_in_period, timed_readings
from roadpulse.operators.spatial import LinkGrid, grid_of_readings
from roadpulse.plans.outputs import IMPACT_PARTITIONS, OPEN_FILE_BYTES, READING_PARTITIONS, open_partition_files, write_partitioned
from roadpulse.session import materialize

PROGRESS_FOLDER = "_progress"
REPLACEMENTS_FOLDER = "_replacements"
COMPACTIONS_FOLDER = "_compactions"
#: Size that a merged file should reach.
FILE_BYTES = 128 << 20
LATEST_SCHEMA = "reading_id bigint, link_id string, reading_time timestamp, speed double, link_points string"
LATEST_COLUMNS = ("reading_id", "link_id", "reading_time", "speed", "link_points")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system (local, HDFS or an object store)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds partitions or files of a table, not only logs and unfinished writes."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath)) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(hpath))


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table that a job keeps at ``path``; without rows if none was ever stored."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: tuple[str, ...]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    with open_partition_files(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("parquet.block.size", OPEN_FILE_BYTES)
            .partitionBy(*partition_cols)
            .parquet(path)
        )


def _where_partition(row: Row, partition_cols: tuple[str, ...]) -> Column:
    return reduce(and_, (F.col(c).eqNullSafe(F.lit(row[c])) for c in partition_cols))


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_cols: tuple[str, ...],
    log: str = PROGRESS_FOLDER,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; ``finish_replacement`` completes it after a stop.

    ``df`` may read the table itself: its rows are written out before any
    partition goes. ``arrange`` may deal the rows to the tasks that write the
    partitions; it gets them stored by partition. ``log`` names the folder of the table where the progress is noted.
    """
    spark = df.sparkSession
    number = max(time.time_ns(), 1 + max((mark or 0 for mark in _marks(spark, path, log))))
    content = os.path.join(path, REPLACEMENTS_FOLDER, f"{number:020d}")
    if arrange:
        write_partitioned(df, content, partition_cols)
    else:
        df.write.parquet(content)
    _note(spark, path, number, "begun", log)
    rows = spark.read.schema(df.schema).parquet(content)
    _overwrite_partitions(arrange(rows) if arrange else rows, path, partition_cols)
    _note(spark, path, number, "done", log)
    hpath, fs = _file_system(spark, content)
    fs.delete(hpath, True)


def finish_replacement(spark: SparkSession, path: str, partition_cols: tuple[str, ...], log: str = PROGRESS_FOLDER) -> None:
    """Complete the replacement of partitions that an earlier run began and did not finish, if there is one."""
    done, begun = _marks(spark, path, log)
    if begun is not None and (done is None or begun > done):
        content = spark.read.parquet(os.path.join(path, REPLACEMENTS_FOLDER, f"{begun:020d}"))
        _overwrite_partitions(content, path, partition_cols)
        _note(spark, path, begun, "done", log)


# ---------------------------------------------------------------- small files


def _crowded_partitions(spark: SparkSession, path: str, partition_cols: tuple[str, ...], file_bytes: int) -> list[Row]:
    """Partitions with several files smaller than half of ``file_bytes``, and how many files would hold their bytes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select(*partition_cols, "length")
    sizes = files.groupBy(*partition_cols).agg(
        F.count_if(F.col("length") * 2 < file_bytes).alias("small"), F.greatest(F.lit(1), F.floor(F.sum("length") / file_bytes)).alias("files")
    )
    return sizes.where("small > 1").select(*partition_cols, "files").collect()


def _gathered(rows: DataFrame, crowded: list[Row], partition_cols: tuple[str, ...], shrink: int) -> DataFrame:
    """Every crowded partition in as many tasks as it shall have files; whole files go to a task, without a shuffle."""
    parts = [rows.where(_where_partition(row, partition_cols)).coalesce(max(1, row["files"] // shrink)) for row in crowded]
    while len(parts) > 1:
        parts = [reduce(DataFrame.union, parts[i : i + 2]) for i in range(0, len(parts), 2)]
    return parts[0]


def compact_partitions(
    spark: SparkSession, path: str, key: str, partition_cols: tuple[str, ...] = READING_PARTITIONS, file_bytes: int = FILE_BYTES
) -> int:
    """Merge the small files that repeated appends leave in a table, without changing a row.

    Afterwards each partition has at most one file smaller than half of
    ``file_bytes``. Partitions that are so already stay untouched, so a second run
    changes nothing. After a stop the next run first completes what was begun.
    Appends keep their own progress and go on as before. Files are merged whole,
    so no row is shuffled and ``key``, the table's key, plays no part in it.
    Returns how many partitions were merged. Do not append or read during a run.
    """
    if not table_exists(spark, path):
        return 0
    finish_replacement(spark, path, partition_cols, COMPACTIONS_FOLDER)
    merged, shrink = set(), 1
    # merged files can be small again if they compress better or are uneven; each pass makes fewer
    while crowded := _crowded_partitions(spark, path, partition_cols, file_bytes):
        wanted = reduce(or_, (_where_partition(row, partition_cols) for row in crowded))
        arrange = lambda rows, crowded=crowded, shrink=shrink: _gathered(rows, crowded, partition_cols, shrink)
        replace_partitions(spark.read.parquet(path).where(wanted), path, partition_cols, COMPACTIONS_FOLDER, arrange)
        merged |= {tuple(row[c] for c in partition_cols) for row in crowded}
        shrink *= 2
    return len(merged)


# ---------------------------------------------------------------- appends


def _note(spark: SparkSession, table_path: str, high_mark: int, state: str, log: str = PROGRESS_FOLDER) -> None:
    entry = spark.createDataFrame([(int(high_mark), state)], "high_mark bigint, state string")
    entry.coalesce(1).write.mode("overwrite").json(os.path.join(table_path, log, f"{high_mark:020d}-{state}"))


def _marks(spark: SparkSession, table_path: str, log: str = PROGRESS_FOLDER) -> tuple[int | None, int | None]:
    """(greatest finished high mark, greatest begun high mark) from the progress log."""
    if not path_exists(spark, os.path.join(table_path, log)):
        return None, None
    marks = spark.read.schema("high_mark bigint, state string").json(os.path.join(table_path, log, "*"))
    row = marks.agg(
        F.max(F.when(F.col("state") == "done", F.col("high_mark"))).alias("done"),
        F.max(F.when(F.col("state") == "begun", F.col("high_mark"))).alias("begun"),
    ).first()
    return row["done"], row["begun"]


def _append(prepared: DataFrame, table_path: str) -> None:
    with open_partition_files(prepared.sparkSession):
        writer = prepared.write.mode("append").option("parquet.block.size", OPEN_FILE_BYTES)
        writer.partitionBy(*READING_PARTITIONS).parquet(table_path)


def append_new_readings(batch_raw: DataFrame, table_path: str) -> int:
    """Prepare the rows of ``batch_raw`` newer than the table's high mark and append them.

    Rows are partitioned by year and month as in the full preparation. Returns
    the number of rows appended; a batch with no new rows changes nothing. If
    an earlier append was stopped midway, the rows that it had stored are left
    out, so that running its batch again completes the table.
    """
    spark = batch_raw.sparkSession
    done, begun = _marks(spark, table_path)
    is_new = F.lit(True) if done is None else F.col("reading_id") > F.lit(done)
    new = batch_raw.where(is_new)
    high = new.agg(F.max("reading_id")).first()[0]
    if high is None:
        return 0
    prepared = prepare_readings(new)
    if begun is not None and (done is None or begun > done):
        stored = spark.read.schema(prepared.schema).parquet(table_path).where(is_new).select("reading_id")
        new = new.join(materialize(stored), "reading_id", "left_anti").select(batch_raw.columns)
        prepared = prepare_readings(new)
    count = new.count()
    if count:
        _note(spark, table_path, high, "begun")
        _append(prepared, table_path)
    _note(spark, table_path, high, "done")
    return count


# ---------------------------------------------------------------- merges


@dataclass(frozen=True)
class StoredReadings:
    """Parsed readings of the analysed period and the links' grid, kept for many merges of reports."""

    readings: DataFrame
    grid: LinkGrid


def store_readings(raw_readings: DataFrame, settings: ImpactSettings = ImpactSettings()) -> StoredReadings:
    """Parse the raw feed once for all later calls of ``merge_incident_impact`` with the same settings."""
    readings = stored_in_period(raw_readings, settings.period)
    return StoredReadings(readings, grid_of_readings(readings, settings))


def merge_incident_impact(
    readings: DataFrame | StoredReadings,
    new_reports_raw: DataFrame,
    table_path: str,
    settings: ImpactSettings = ImpactSettings(),
) -> list[int]:
    """Extend the stored impact table with the incidents of a batch of new reports.

    An incident already in the table (by crash time and position) is left as it
    is. New incidents are analysed against the readings, and each crash year
    they fall in is rebuilt: its stored rows minus any earlier rows of these
    incidents, plus their new rows. Other years are not touched. Returns the
    rebuilt years.

    ``readings`` are the raw feed, or what ``store_readings`` made of it: then
    a merge parses no reading again and reads only times near its incidents.
    """
    spark = new_reports_raw.sparkSession
    key = list(INCIDENT_KEY)
    batch = reports_in_period(new_reports_raw, settings.period).select(*key).distinct()
    finish_replacement(spark, table_path, IMPACT_PARTITIONS)
    stored = spark.read.parquet(table_path) if table_exists(spark, table_path) else None
    if stored is not None:
        known = stored.where(F.col("region_size") == 1000).select(*key)
        batch = batch.join(known, key, "left_anti")
    fresh = materialize(batch)
    first, last = fresh.agg(F.min("crash_timestamp"), F.max("crash_timestamp")).first()
    if first is None:
        return []
    known = readings if isinstance(readings, StoredReadings) else store_readings(readings, settings)
    lead, lag = (dt.timedelta(minutes=m) for m in (settings.lead_minutes, settings.lag_minutes))
    near = known.readings.where(F.col("reading_time").between(first - lead, last + lag))
    rows = materialize(stack_levels(levels_of(near, fresh, settings, known.grid), settings))
    years = rows.select("year").distinct()
    if rows.isEmpty():
        return []
    content = rows
    if stored is not None:
        kept = stored.join(years, "year", "left_semi").join(fresh, key, "left_anti")
        content = kept.unionByName(rows)
    replace_partitions(content, table_path, IMPACT_PARTITIONS)
    return sorted(r["year"] for r in years.collect())


def merge_latest_readings(batch_raw: DataFrame, table_path: str) -> None:
    """Merge a delivery batch into the table of latest readings, one per (link, time).

    The row with the greatest ``reading_id`` wins. Only the (year, month)
    partitions of the batch's reading times are rebuilt; rows whose time does
    not parse are left out.
    """
    spark = batch_raw.sparkSession
    month = {"year": F.year("reading_time"), "month": F.month("reading_time")}
    rows = written(timed_readings(batch_raw), "timed_readings")
    if rows.isEmpty():
        return
    finish_replacement(spark, table_path, READING_PARTITIONS)
    if table_exists(spark, table_path):
        months = rows.select(*[c.alias(name) for name, c in month.items()]).distinct()
        stored = spark.read.parquet(table_path).join(F.broadcast(months), list(READING_PARTITIONS), "left_semi")
        rows = stored.select(*LATEST_COLUMNS).unionByName(rows)
    replace_partitions(one_delivery_per_time(rows, keep_last=True).withColumns(month), table_path, READING_PARTITIONS)


def read_latest_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored latest readings with the columns of the merge's result."""
    return read_stored(spark, table_path, LATEST_SCHEMA).select(*LATEST_COLUMNS)
